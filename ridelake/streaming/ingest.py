"""Ingest: landed ride files into the raw zone, each file exactly once.

A file-source stream with a checkpoint remembers which files it has taken; the Parquet file sink
commits each batch atomically through its metadata log. Stopping and restarting at any point
neither loses nor repeats a file, and a rerun with no new file adds nothing. Rows are kept as
they are, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridelake.schemas import RIDE_FEED_SCHEMA
from ridelake.streaming.source import csv_file_stream, run_until_caught_up


def ingest_landed_files(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    checkpoint_dir: str,
    schema: StructType = RIDE_FEED_SCHEMA,
) -> None:
    """Take every file now in ``landing_dir`` that was not taken before into ``raw_dir``."""
    writer = (
        csv_file_stream(spark, landing_dir, schema)
        .writeStream.format("parquet")
        .option("path", raw_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    run_until_caught_up(spark, writer)


def read_raw_zone(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw zone as committed by the stream (files of failed batches are ignored)."""
    return spark.read.parquet(raw_dir)
