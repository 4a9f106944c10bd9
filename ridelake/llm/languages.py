"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are bound into one
vector: the product of the first, the second permuted once and the third permuted twice, so order
counts. The vectors of all letter triples of a document are added up (bundled), and likewise those
of all training documents of a language. The language whose bundle makes the smallest angle with
the document's is predicted.

Training sums are whole numbers, added up by Spark per language and dimension, so the profiles do
not depend on the order of the work.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.shipping import ship_library
from ridelake.llm.tables import documents
from ridelake.llm.words import return_memory

DIMENSIONS = 2048
SYMBOLS = 64
#: About so many training documents of each language are bundled, chosen by a hash of their id.
TRAINING_ROWS = 5_000
#: Real texts of so many letters score at least this much, while random letters and scripts that were
#: not learned stay below it: their cosines scatter around 0 by 1 / sqrt(DIMENSIONS). Shorter texts
#: have too few letter triples to tell.
LEAST_SCORE = 0.1
LEAST_LETTERS = 20
UNDETERMINED = "und"


@cache
def _symbols() -> np.ndarray:
    """The symbol of each code point: 0 for what is no letter, 1 to 26 for a to z, and the other
    letters spread over the rest."""
    rest = SYMBOLS - 27
    table = np.zeros(0x110000, dtype=np.uint8)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    table[letters] = 27 + letters % rest
    table[ord("a") : ord("z") + 1] = range(1, 27)
    return table


@cache
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return first, np.roll(first, 1, axis=1), np.roll(first, 2, axis=1)


def profile(text: str | None) -> np.ndarray | None:
    """The bundled vector of ``text``, of length 1; None if it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate([[0], _symbols()[codes], [0]]).astype(np.int32)
    if not letters.any():
        return None
    triples = (letters[:-2] * SYMBOLS + letters[1:-1]) * SYMBOLS + letters[2:]
    found, counts = np.unique(triples[letters[1:-1] > 0], return_counts=True)
    a, b, c = _letter_vectors()
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    for at in range(0, len(found), 1024):
        part = found[at : at + 1024]
        bound = a[part // SYMBOLS**2] * b[part // SYMBOLS % SYMBOLS] * c[part % SYMBOLS]
        total += counts[at : at + 1024].astype(np.float32) @ bound.astype(np.float32)
    return total / max(float(np.linalg.norm(total)), 1e-9)


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each language in ``labelled`` (``text``, ``lang``), of length 1. Rows
    without a language or without a letter teach nothing."""

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                if (vector := profile(text)) is not None:
                    whole = np.rint(vector * 10_000).astype(np.int64)
                    sums[lang] = sums.get(lang, 0) + whole
        if sums:
            yield pd.DataFrame({"lang": list(sums), "bundle": list(sums.values())})

    ship_library(labelled.sparkSession)
    rows = (
        labelled.where("lang is not null")
        .select("lang", "text")
        .mapInPandas(bundle, "lang string, bundle array<bigint>")
        .select("lang", F.posexplode("bundle").alias("at", "value"))
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    profiles = {}
    for lang, values in rows.groupby("lang"):
        vector = values.sort_values("at")["value"].to_numpy(np.float64)
        profiles[lang] = (vector / max(np.linalg.norm(vector), 1e-9)).astype(np.float32)
    return profiles


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_from_sample(labelled: DataFrame, training_rows: int) -> dict[str, np.ndarray]:
    """Profiles from about ``training_rows`` rows of each language, chosen by a hash of their id. A
    language with fewer rows is learned from all of them."""
    usable = labelled.where("lang is not null").select("doc_id", "lang", "text")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("rows"))
    drawn = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)), F.lit(0)) / (1 << 30)
    # One short row for each language; the driver holds a whole profile of each anyway.
    sized = usable.join(F.broadcast(sizes), "lang")
    return learn_profiles(sized.where(drawn * F.col("rows") < training_rows))


def identify_languages(
    docs: DataFrame, training: DataFrame | None = None, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.

    Profiles are learned from ``training`` (default: ``docs``) without its held-out rows; about
    ``training_rows`` documents of each language are used. ``score`` is the cosine with the predicted language's
    profile, 0 at least. NULL texts, texts without a letter, and any text if there was nothing to
    learn from, are ``und`` with score 0.
    """
    training = docs if training is None else training
    profiles = learn_from_sample(training.where(~held_out(F.col("doc_id"))), training_rows)
    langs = sorted(profiles)
    matrix = np.stack([profiles[x] for x in langs]) if langs else None

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, scores = [], []
            for text in batch["text"]:
                vector = profile(text) if langs else None
                near = matrix @ vector if vector is not None else None
                best.append(UNDETERMINED if near is None else langs[int(near.argmax())])
                scores.append(0.0 if near is None else float(np.clip(near.max(), 0, 1)))
            yield batch[["doc_id", "held_out"]].assign(lang_pred=best, score=scores)
        return_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInPandas(
        predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double"
    )


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text may be in a known language, with all their columns.

    Rejected are texts without a letter, NULL and empty ones included, and texts of at least
    ``LEAST_LETTERS`` letters whose best cosine is under ``LEAST_SCORE``. If no row has a language,
    every text with a letter stays.
    """
    profiles = learn_from_sample(docs, TRAINING_ROWS)
    matrix = np.stack([profiles[x] for x in sorted(profiles)]) if profiles else None

    def is_known(text: str | None) -> bool:
        vector = profile(text)
        if vector is None or matrix is None or (matrix @ vector).max() >= LEAST_SCORE:
            return vector is not None
        return sum(map(str.isalpha, text)) < LEAST_LETTERS

    @F.pandas_udf("boolean")
    def known(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([is_known(text) for text in texts], dtype=bool)
        return_memory()

    return docs.where(known("text"))


def languages_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which language is each document written in?"""
    return identify_languages(documents(spark, base_dir).select("doc_id", "text", "lang"))
