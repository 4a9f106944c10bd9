"""Rides that both writers sent, matched as they arrive in either feed.

Two landing folders are read as one stream. Each batch keeps its rows in ``<out_dir>/arrived`` and writes
the matches that it completes to ``<out_dir>/matches``, however far apart the two halves arrive. What arrived
earlier is kept in files, not in the memory of the running query: a batch reads the IDs of all rows so far,
and whole rows only of the IDs that it can match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import clean_key
from ridelake.operators import broadcast_if_small
from ridelake.plans.rides import harmonize_alt_layout
from ridelake.schemas import ALT_RIDE_SCHEMA, RIDE_COLUMNS, RIDE_KEY_PREFIX_WIDTHS, RIDE_SCHEMA
from ridelake.streaming.source import (
    csv_file_stream,
    read_batches,
    ride_file_stream,
    run_until_caught_up,
    write_batch,
)

MATCH_SCHEMA = (
    "id string, main_pickup timestamp_ntz, alt_pickup timestamp_ntz, main_fare double, "
    "alt_fare double, differing array<string>"
)
ARRIVED_SCHEMA = (
    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RIDE_SCHEMA) + ", from_main boolean"
)


def match_writers(main: DataFrame, alt: DataFrame, batch_id: int) -> DataFrame:
    """One row per match of a row of ``main`` with a row of ``alt`` of the same raw ID: pickup and fare of
    both, and ``differing``, the names of the columns in which they differ. NULL equals only NULL; keys
    are compared without prefixes.

    Both have the standard layout and distinct rows, and ``since``, the batch that first brought a row;
    only matches complete since ``batch_id`` are returned.
    """
    own = main.select("id", F.struct(*RIDE_COLUMNS, "since").alias("main"))
    other = alt.select(F.col("id").alias("alt_id"), F.struct(*RIDE_COLUMNS, "since").alias("alt"))

    def value(side: str, column: str) -> Column:
        width = RIDE_KEY_PREFIX_WIDTHS.get(column)
        return clean_key(F.col(side)[column], width) if width else F.col(side)[column]

    differing = [
        F.when(~value("main", c).eqNullSafe(value("alt", c)), F.lit(c))
        for c in RIDE_COLUMNS
        if c != "id"
    ]
    pairs = own.join(other, F.col("id") == F.col("alt_id"))
    return pairs.where(F.greatest("main.since", "alt.since") == batch_id).select(
        "id",
        F.col("main.pickup_datetime").alias("main_pickup"),
        F.col("alt.pickup_datetime").alias("alt_pickup"),
        F.col("main.fare").alias("main_fare"),
        F.col("alt.fare").alias("alt_fare"),
        F.array_compact(F.array(*differing)).alias("differing"),
    )


def completed_matches(arrived: DataFrame, batch_id: int) -> DataFrame:
    """The matches whose second half came with batch ``batch_id``, the latest one of ``arrived``.

    A row counts from the first batch that brought it, so copies complete nothing.
    """
    shared = (
        arrived.groupBy("id")
        .agg(
            F.max("batch").alias("latest"),
            F.bool_or("from_main").alias("in_main"),
            F.bool_and("from_main").alias("in_main_only"),
        )
        .where((F.col("latest") == batch_id) & F.col("in_main") & ~F.col("in_main_only"))
        .select("id")
        .checkpoint()
    )
    rows = (
        arrived.join(broadcast_if_small(shared), "id", "left_semi")
        .groupBy(*RIDE_COLUMNS, "from_main")
        .agg(F.min("batch").alias("since"))
        .checkpoint()
    )
    main, alt = rows.where("from_main"), rows.where("not from_main")
    return match_writers(main, alt, batch_id)


class MatchSink:
    """foreachBatch sink that keeps the batch's rows and writes the matches they complete."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{self.out_dir}/arrived", batch_id)
        arrived = read_batches(
            batch.sparkSession, f"{self.out_dir}/arrived", ARRIVED_SCHEMA, before=batch_id + 1
        )
        write_batch(completed_matches(arrived, batch_id), f"{self.out_dir}/matches", batch_id)


def run_writer_match(
    spark: SparkSession,
    main_dir: str,
    alt_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    shuffle_partitions: int | None = None,
) -> None:
    """Take the files that are new in either landing folder and add their matches.

    ``shuffle_partitions`` is the session's own if not given.
    """
    main = ride_file_stream(spark, main_dir).select(*RIDE_COLUMNS, F.lit(True).alias("from_main"))
    alt = harmonize_alt_layout(csv_file_stream(spark, alt_dir, ALT_RIDE_SCHEMA))
    writer = (
        main.unionByName(alt.withColumn("from_main", F.lit(False)))
        .writeStream.foreachBatch(MatchSink(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    run_until_caught_up(spark, writer, shuffle_partitions)


def matched_rides(spark: SparkSession, out_dir: str) -> DataFrame:
    """All matches written so far."""
    return read_batches(spark, f"{out_dir}/matches", MATCH_SCHEMA).drop("batch")
