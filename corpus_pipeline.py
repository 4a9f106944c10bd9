"""From raw documents to training data: the whole corpus through five stages.

Documents without a recognisable language go, then exact copies, then near-duplicates; the sources
are mixed to their target weights; and the mix is encoded into subword ids. Every stage is written
as Parquet and read back before the next one starts, so a lost executor or a restart costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.llm import block_naming, languages, mixing, simhash, subwords
from ridelake.llm.tables import documents, staged


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text resembles a known language."""
    return languages.with_known_language(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of identical texts."""
    return block_naming.without_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    return mixing.mixed_documents(docs)


def subword_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix."""
    return subwords.encode_documents(docs, subwords.read_model())


STAGES = [
    ("language ID", language_id),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("subword ids", subword_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded training data made from the ``documents`` table in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
