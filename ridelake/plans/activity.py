"""Distinct active customers for any range of dates, from one stored summary per day.

Distinct counts of days cannot be added up, since a customer who rides on several days counts once.
So each day keeps a sketch of its customers (HyperLogLog). Sketches merge: the customers of a range of
dates are estimated from its days' sketches alone, and rides are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.cleaning import CLEAN_RIDE_SQL, rides_with_clean_keys
from ridelake.session import new_run_dir

#: Size of a sketch: 2**14 registers, for a standard error of 0.8% whatever the number of customers.
SKETCH_BITS = 14
#: Columns of the rolling report and the number of dates that each looks back on.
ROLLING_DAYS = {"active_1d": 1, "active_7d": 7, "active_30d": 30}


def daily_customer_sketches(rides: DataFrame) -> DataFrame:
    """``ride_date`` and ``customers``, a sketch of the customers with a pickup on that date. Dates on
    which no ride has a known customer have an empty sketch."""
    return rides.groupBy(F.to_date("pickup_datetime").alias("ride_date")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")
    )


def active_customers(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (``first_date``, ``last_date``, both included, and any other columns) with
    ``customers``: the estimated number of distinct customers in that range."""
    days = ranges.select("*", F.explode(F.sequence("first_date", "last_date")).alias("ride_date"))
    merged = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return (
        days.join(sketches, "ride_date", "left")
        .groupBy(*ranges.columns)
        .agg(F.coalesce(merged, F.lit(0)).cast("bigint").alias("customers"))
    )


def active_customers_rolling(sketches: DataFrame) -> DataFrame:
    """Per calendar date, rideless ones included: customers active on it, and on the 7 and 30 dates
    that end with it."""
    bounds = sketches.agg(F.min("ride_date").alias("low"), F.max("ride_date").alias("high"))
    dates = bounds.where("low is not null").select(
        "low", F.explode(F.sequence("low", "high")).alias("last_date")
    )
    looks_back = F.explode(F.array(*(F.lit(n) for n in ROLLING_DAYS.values()))).alias("days")
    ranges = dates.select("*", looks_back).select(
        F.greatest("low", F.date_sub("last_date", F.col("days") - 1)).alias("first_date"),
        "last_date",
        "days",
    )
    counts = active_customers(sketches, ranges)
    return counts.groupBy(F.col("last_date").alias("ride_date")).agg(
        *(F.max(F.when(F.col("days") == n, F.col("customers"))).alias(name)
          for name, n in ROLLING_DAYS.items())
    )


def active_customers_rolling_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store each day's customer sketch, then estimate active customers per day, week and 30 days."""
    path = new_run_dir(spark, "customer-sketches")
    daily_customer_sketches(rides_with_clean_keys(spark, base_dir)).write.parquet(path)
    return active_customers_rolling(spark.read.parquet(path))


# The exact numbers (DuckDB), which the estimates must come close to.
EXACT_ACTIVE_CUSTOMERS_SQL = f"""
WITH seen AS (
  SELECT DISTINCT pickup_datetime::DATE AS d, customer_id FROM ({CLEAN_RIDE_SQL})),
dates AS (
  SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS ride_date FROM seen)
SELECT ride_date,
       count(DISTINCT customer_id) FILTER (WHERE d = ride_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (WHERE d > ride_date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d
FROM dates LEFT JOIN seen ON d <= ride_date AND d > ride_date - 30
GROUP BY ride_date
"""
