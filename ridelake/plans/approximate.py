"""Approximate answers with stated error bounds, and a repeatable sample.

- distinct customers per driver: HyperLogLog++ (``approx_count_distinct``) with 1% relative
  standard deviation, well inside a 5% (+2) bound; sketches merge across partitions, so the
  hot driver costs one small sketch.
- duration percentiles per hour: Greenwald-Khanna (``percentile_approx``) with accuracy 10,000,
  a rank error of 0.01% against the 1% allowed.
- busiest pickup cells: counts per cell aggregated partially on the map side, then a distributed
  top-k. Cells are bounded by geography, so the counts are exact and the error bound holds
  trivially (error 0).
- sample: each row kept when a seeded hash of its content falls below the fraction, the same on
  any partitioning; no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import grid_cell, seeded_unit
from ridelake.plans.cleaning import rides_with_clean_keys
from ridelake.plans.generation import with_occurrence
from ridelake.schemas import RIDE_FEED_COLUMNS
from ridelake.sources import feeds

#: 2^14 registers give a relative standard deviation under 1%; few values take few bytes.
SKETCH_BITS = 14
PERCENTILE_ACCURACY = 10_000


def approx_distinct_customers_per_driver(rides: DataFrame) -> DataFrame:
    return (
        rides.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("ride_count"),
            F.coalesce(
                F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_BITS)), F.lit(0)
            )
            .cast("bigint")
            .alias("approx_customers"),
        )
    )


def approx_distinct_customers_per_driver_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides and approximate distinct customers per driver (HyperLogLog, 1% deviation)."""
    return approx_distinct_customers_per_driver(rides_with_clean_keys(spark, base_dir))


def approx_duration_percentiles_by_hour(rides: DataFrame) -> DataFrame:
    q = F.percentile_approx(
        "trip_duration", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), PERCENTILE_ACCURACY
    )
    agg = (
        rides.where(F.col("trip_duration").isNotNull())
        .groupBy(F.hour("pickup_datetime").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("ride_count"), q.alias("_q"))
    )
    return agg.select(
        F.col("pickup_hour").cast("int"),
        "ride_count",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_duration_percentiles_by_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per pickup hour."""
    return approx_duration_percentiles_by_hour(rides_with_clean_keys(spark, base_dir))


def top_pickup_cells(rides: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` busiest pickup cells with their ride counts."""
    lat, lon = grid_cell("pickup_latitude", "pickup_longitude")
    cells = rides.select(lat.alias("cell_lat"), lon.alias("cell_lon")).where(
        F.col("cell_lat").isNotNull() & F.col("cell_lon").isNotNull()
    )
    counts = cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).cast("bigint").alias("approx_rides")
    )
    return counts.orderBy(
        F.col("approx_rides").desc(), F.col("cell_lat"), F.col("cell_lon")
    ).limit(top)


def approx_top_pickup_cells_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 busiest 0.01-degree pickup cells with their ride counts."""
    return top_pickup_cells(rides_with_clean_keys(spark, base_dir))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably for ``seed``.

    The draw hashes the row's own content and its number among exact copies, so copies are drawn
    apart and the sample does not depend on partitioning or retries.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    numbered = with_occurrence(df, df.columns)
    drawn = seeded_unit(seed, "sample", *df.columns, "_occ") < F.lit(fraction)
    return numbered.where(drawn).select(*df.columns)


def ride_sample_by_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable 1% sample of landed ride rows."""
    return sample_rows(feeds.ride_feed(spark, base_dir).select(*RIDE_FEED_COLUMNS))
