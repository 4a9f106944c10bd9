"""Streaming de-duplication: each ride ID passes once, from the first file that carries it.

Within a micro-batch the first file in landing order (landed_at, then src_file) wins, and among
its rows the smallest; across batches an ID already emitted by an earlier batch is dropped, however
late the copy comes. The emitted rows are the raw zone itself: each batch appends its new IDs to
``batch=<id>``, and the IDs emitted so far are read from batches before the current one, so a
replayed batch never re-emits and never loses an ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import row_per_key_by_file
from ridelake.schemas import RIDE_FEED_COLUMNS, RIDE_FEED_SCHEMA
from ridelake.streaming.source import (
    read_batches,
    ride_file_stream,
    run_until_caught_up,
    write_batch,
)

_ROW_SCHEMA = RIDE_FEED_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")


def first_arrivals(batch: DataFrame) -> DataFrame:
    """One row per ID of the batch: the smallest row of the earliest file carrying it."""
    return row_per_key_by_file(batch.select(*RIDE_FEED_COLUMNS), ["id"], latest=False)


class FirstArrivalSink:
    """foreachBatch sink appending the rows of IDs never emitted before."""

    def __init__(self, raw_dir: str):
        self.raw_dir = raw_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        emitted = read_batches(spark, self.raw_dir, _ROW_SCHEMA, before=batch_id).select("id")
        fresh = first_arrivals(batch).join(emitted, "id", "left_anti")
        write_batch(fresh.select(*RIDE_FEED_COLUMNS), self.raw_dir, batch_id)


def run_ride_dedup(
    spark: SparkSession, landing_dir: str, raw_dir: str, checkpoint_dir: str
) -> None:
    writer = (
        ride_file_stream(spark, landing_dir)
        .writeStream.foreachBatch(FirstArrivalSink(raw_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    run_until_caught_up(spark, writer)


def emitted_rides(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_batches(spark, raw_dir, _ROW_SCHEMA).select(*RIDE_FEED_COLUMNS)
