"""Drivers gone idle, reported once per spell while ride files keep arriving.

A driver's pickups form stretches of activity: within one, no two pickups in a row are further apart than
the idle time. Each batch turns its on-time rides into stretches, merges them with those still open and
reports the ones that the watermark has left behind by more than the idle time: no ride that is still on
time can prolong them. Only the open stretches are kept from batch to batch, a few per driver at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions import clean_key, seconds_between
from ridelake.operators.sessions import sessionize
from ridelake.schemas import RIDE_KEY_PREFIX_WIDTHS
from ridelake.streaming.source import (
    read_batches,
    ride_file_stream,
    run_until_caught_up,
    write_batch,
)
from ridelake.streaming.watermark import (
    DEFAULT_DELAY_HOURS,
    file_watermarks,
    latest_pickup_before,
    save_latest_pickup,
    split_late_rows,
)

DEFAULT_IDLE_HOURS = 72

_STRETCHES = (
    "driver_id int, active_since timestamp_ntz, idle_since timestamp_ntz, ride_count bigint, "
    "reported boolean"
)


def active_stretches(rides: DataFrame, idle_hours: int) -> DataFrame:
    """Per driver the stretches of pickups without a gap of more than ``idle_hours``."""
    one = F.lit(1).cast("bigint")
    found = sessionize(
        rides, "driver_id", "pickup_datetime", idle_hours * 3600, {"ride_count": (one, "sum")}
    )
    return found.select(
        "driver_id",
        F.col("session_start").alias("active_since"),
        F.col("session_last").alias("idle_since"),
        "ride_count",
    )


def merge_stretches(stretches: DataFrame, idle_hours: int) -> DataFrame:
    """Join a driver's stretches that overlap or lie at most ``idle_hours`` apart."""
    in_order = Window.partitionBy("driver_id").orderBy("active_since", "idle_since")
    reached = F.max("idle_since").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = seconds_between(reached, F.col("active_since")) > idle_hours * 3600
    return (
        stretches.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("stretch", F.sum("begins").over(in_order))
        .groupBy("driver_id", "stretch")
        .agg(
            F.min("active_since").alias("active_since"),
            F.max("idle_since").alias("idle_since"),
            F.sum("ride_count").alias("ride_count"),
        )
        .drop("stretch")
    )


class IdleSpellsSink:
    """foreachBatch sink writing each batch's stretches: those reported as idle, and those still open.

    A batch starts from the stretches that the batch before it left, so a replayed batch writes the same
    rows again.
    """

    def __init__(self, out_dir: str, idle_hours: int, delay_hours: int):
        self.stretches_dir = f"{out_dir}/stretches"
        self.progress_dir = f"{out_dir}/max_pickup"
        self.idle_hours = idle_hours
        self.delay_hours = delay_hours

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        driver = clean_key("driver_id", RIDE_KEY_PREFIX_WIDTHS["driver_id"])
        # The landed text is parsed once; four columns of it are needed twice.
        rides = batch.select("src_file", "landed_at", "pickup_datetime", driver.alias("driver_id"))
        rides = rides.persist()
        try:
            seen = latest_pickup_before(spark, self.progress_dir, batch_id)
            marks = file_watermarks(rides, seen, self.delay_hours)
            save_latest_pickup(marks, seen, self.progress_dir, batch_id)
            on_time = split_late_rows(rides, marks).where(~F.col("_late"))
            known = on_time.where("driver_id IS NOT NULL AND pickup_datetime IS NOT NULL")
            before = read_batches(spark, self.stretches_dir, _STRETCHES)
            before = before.where((F.col("batch") == batch_id - 1) & ~F.col("reported"))
            stretches = merge_stretches(
                active_stretches(known, self.idle_hours).unionByName(before.drop("batch", "reported")),
                self.idle_hours,
            )
            latest = latest_pickup_before(spark, self.progress_dir, batch_id + 1)
            final = F.col("idle_since") + F.expr(
                f"INTERVAL {self.idle_hours + self.delay_hours} HOURS"
            ) < F.col("_seen_max")
            judged = stretches.crossJoin(F.broadcast(latest)).withColumn(
                "reported", F.coalesce(final, F.lit(False))
            )
            write_batch(judged.drop("_seen_max"), self.stretches_dir, batch_id)
        finally:
            rides.unpersist()


def run_idle_spells(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    idle_hours: int = DEFAULT_IDLE_HOURS,
    delay_hours: int = DEFAULT_DELAY_HOURS,
) -> None:
    """Take every landed file not yet taken and report the idle spells that became final.

    Rides more than ``delay_hours`` behind the latest pickup of earlier files come too late to count.
    """
    writer = (
        ride_file_stream(spark, landing_dir)
        .writeStream.foreachBatch(IdleSpellsSink(out_dir, idle_hours, delay_hours))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    run_until_caught_up(spark, writer)


def idle_spells(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every spell reported so far: the active stretch before it and the pickup it began with."""
    stretches = read_batches(spark, f"{out_dir}/stretches", _STRETCHES)
    return stretches.where("reported").drop("reported", "batch")
