"""What the corpus operators share: reading tables, telling rows apart, staging small results.

A document is a row with ``doc_id`` and ``text``. Operators read only the columns they name, so
further columns of any name never clash with theirs. A NULL text counts as empty. Rows are told
apart by ``doc_id`` and a digest of the text; rows equal in both are copies of one another and get
the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.session import new_run_dir
from ridelake.sources.feeds import read_table

#: Words are runs of characters other than blank, tab and the line separators 0x0A to 0x0D.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    It cuts the lineage, survives lost executors, and lets adaptive execution split a hot key on
    the other side of a later join.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_digest():
    """SHA-256 of the row's text as 32 bytes; NULL text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256))


def with_row_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a key of whole numbers that tells texts apart and orders them by
    ``doc_id``, NULL first: ``id`` and ``tie``.

    ``tie`` is 0 unless an id stands on several different texts; then it is a hash of the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        text.alias("text"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("id"),
    )
    mark = F.xxhash64("text")
    repeated = staged(
        rows.groupBy("id")
        .agg(F.min(mark).alias("low"), F.max(mark).alias("high"))
        .where("low <> high")
        .select("id", F.lit(True).alias("repeated")),
        "repeated-ids",
    )
    if repeated.isEmpty():
        return rows.withColumn("tie", F.lit(0).cast("bigint"))
    tie = F.when(F.col("repeated"), mark).otherwise(F.lit(0)).cast("bigint")
    return rows.join(repeated, "id", "left").withColumn("tie", tie).drop("repeated")


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and text digest are in ``kept`` (``doc_id``,
    ``digest``, ``copies``), all columns unchanged.

    Rows that repeat both id and text count as one, which appears ``copies`` times.
    """
    rows = docs.select(
        F.col("doc_id").alias("id"), text_digest().alias("digest"), F.struct("*").alias("row")
    )
    wanted = (
        kept.groupBy(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
        .agg(F.sum("copies").cast("int").alias("copies"))
        .where("copies > 0")
    )
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
    repeats = Window.partitionBy("id", "digest").orderBy("id")
    return (
        rows.join(wanted, same)
        .withColumn("repeat", F.row_number().over(repeats))
        .where("repeat = 1")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )
