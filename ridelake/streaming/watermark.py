"""Hourly ride counts with a 48-hour watermark, and a quarantine for rows behind it.

Before each landed file the watermark is the latest pickup of all earlier files minus the delay;
a row whose pickup is below the watermark in force for its file is late. Late rows go to a
quarantine sink instead of the counts.

Spark's built-in watermark drops late rows silently and judges them by window end, so the
watermark is kept here explicitly: the latest pickup seen so far is saved per micro-batch, and
within a batch each file's watermark comes from the files before it in landing order
(landed_at, then src_file). A batch may therefore hold any number of files, as long as files
arrive in landing order. The per-file table has one row per file of the batch, and its running
maximum in landing order is computed range by range, so even a backfill of every file ever landed
is spread over the cluster.

Counts are kept as per-batch partial sums per hour; the hourly table is their sum, which makes a
replayed batch harmless (its folder is rewritten) and the result independent of batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import cents, epoch_micros_ntz
from ridelake.functions.expressions import FARE_DECIMAL
from ridelake.operators import broadcast_if_small
from ridelake.operators.numbering import running_total_in_key_order
from ridelake.streaming.source import (
    read_batches,
    ride_file_stream,
    run_until_caught_up,
    write_batch,
)

DEFAULT_DELAY_HOURS = 48


def file_watermarks(batch: DataFrame, seen: DataFrame, delay_hours: int) -> DataFrame:
    """One row per file of the batch with the watermark in force for it.

    ``seen`` is a one-row table holding the latest pickup of all earlier batches (or NULL).
    """
    files = batch.groupBy("src_file", "landed_at").agg(
        F.max("pickup_datetime").alias("_file_max")
    )
    # Landing order as one sortable key: zero-padded landing time, then the file name.
    landed = F.lpad(epoch_micros_ntz("landed_at").cast("string"), 20, "0")
    order = F.concat(landed, F.lit("|"), F.col("src_file"))
    # A backfill batch may hold every file ever landed: the running maximum over earlier files
    # is computed range by range rather than in one task.
    with_prior = running_total_in_key_order(
        files.withColumn("_order", order), "_order", F.col("_file_max"), "_prior", how="max"
    )
    prior = F.greatest(F.col("_prior"), F.col("_seen_max"))
    return with_prior.crossJoin(F.broadcast(seen)).select(
        "src_file",
        "landed_at",
        "_file_max",
        (prior - F.expr(f"INTERVAL {delay_hours} HOURS")).alias("watermark"),
    )


def split_late_rows(batch: DataFrame, watermarks: DataFrame) -> DataFrame:
    """The batch's rows with their file's watermark and a late flag."""
    flagged = batch.join(
        broadcast_if_small(watermarks.select("src_file", "landed_at", "watermark")),
        ["src_file", "landed_at"],
    )
    late = F.coalesce(F.col("pickup_datetime") < F.col("watermark"), F.lit(False))
    return flagged.withColumn("_late", late)


def latest_pickup_before(spark: SparkSession, progress_dir: str, batch_id: int) -> DataFrame:
    """One row, ``_seen_max``: the latest pickup of all batches before ``batch_id``, or NULL."""
    seen = read_batches(spark, progress_dir, "max_pickup timestamp_ntz", before=batch_id)
    return seen.agg(F.max("max_pickup").alias("_seen_max"))


def save_latest_pickup(marks: DataFrame, seen: DataFrame, progress_dir: str, batch_id: int) -> None:
    """Save the latest pickup of earlier batches (``seen``) and of this batch's files."""
    latest = marks.crossJoin(F.broadcast(seen)).agg(
        F.greatest(F.max("_file_max"), F.max("_seen_max")).alias("max_pickup")
    )
    write_batch(latest, progress_dir, batch_id)


class HourlyCountsSink:
    """foreachBatch sink writing partial hourly counts, quarantined rows and the seen maximum."""

    def __init__(self, out_dir: str, delay_hours: int = DEFAULT_DELAY_HOURS):
        self.out_dir = out_dir
        self.delay_hours = delay_hours

    @property
    def partials_dir(self) -> str:
        return f"{self.out_dir}/hourly_partials"

    @property
    def quarantine_dir(self) -> str:
        return f"{self.out_dir}/late_rows"

    @property
    def progress_dir(self) -> str:
        return f"{self.out_dir}/max_pickup"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = latest_pickup_before(spark, self.progress_dir, batch_id)
        # The landed text is parsed once, for the columns that the outputs need.
        landed = batch.select("id", "src_file", "landed_at", "pickup_datetime", "fare").persist()
        marks = file_watermarks(landed, seen, self.delay_hours).persist()
        rows = split_late_rows(landed, marks)
        try:
            late = rows.where("_late").select(
                "id", "src_file", "pickup_datetime", "landed_at", "watermark"
            )
            write_batch(late, self.quarantine_dir, batch_id)
            on_time = rows.where(~F.col("_late"))
            partial = on_time.groupBy(
                F.window("pickup_datetime", "1 hour").start.alias("window_start")
            ).agg(
                F.count(F.lit(1)).alias("ride_count"),
                F.coalesce(F.sum(cents("fare")), F.lit(0).cast(FARE_DECIMAL)).alias("fare"),
            )
            write_batch(partial, self.partials_dir, batch_id)
            save_latest_pickup(marks, seen, self.progress_dir, batch_id)
        finally:
            marks.unpersist()
            landed.unpersist()


def run_hourly_counts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    delay_hours: int = DEFAULT_DELAY_HOURS,
) -> HourlyCountsSink:
    """Process every landed file not yet taken; returns the sink that names the outputs."""
    sink = HourlyCountsSink(out_dir, delay_hours)
    writer = (
        ride_file_stream(spark, landing_dir)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    run_until_caught_up(spark, writer)
    return sink


def hourly_counts(spark: SparkSession, sink: HourlyCountsSink) -> DataFrame:
    """The hourly table: partial counts of all batches summed per window."""
    parts = read_batches(
        spark,
        sink.partials_dir,
        "window_start timestamp_ntz, ride_count bigint, fare decimal(30,2)",
    )
    return parts.groupBy("window_start").agg(
        F.sum("ride_count").cast("bigint").alias("ride_count"),
        F.sum("fare").cast("double").alias("total_fare"),
    ).select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "ride_count",
        "total_fare",
    )


def late_rows(spark: SparkSession, sink: HourlyCountsSink) -> DataFrame:
    """Every quarantined row with the watermark that made it late."""
    return read_batches(
        spark,
        sink.quarantine_dir,
        "id string, src_file string, pickup_datetime timestamp_ntz, landed_at timestamp_ntz, "
        "watermark timestamp_ntz",
    ).drop("batch")
