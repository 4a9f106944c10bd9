"""How many rides will begin in each part of the city, hour by hour, over the next week?

The forecast of a cell and hour of the week is a mean over the weeks known so far. Most cells have few
rides, so the mean is drawn towards what the cell's own number of rides and the city's weekly rhythm
suggest, as if that had been seen for ``PRIOR_WEEKS`` weeks more. All sums are whole numbers; the result
does not depend on how the rides are spread over the cluster.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import grid_cell
from ridelake.plans.cleaning import write_zone
from ridelake.plans.rides import dedup_latest
from ridelake.session import new_run_dir
from ridelake.sources import feeds

PRIOR_WEEKS = 12
CELL = ["cell_lat", "cell_lon"]


def rides_per_cell_and_hour(rides: DataFrame) -> DataFrame:
    """``ride_count`` per pickup cell and clock hour; rides without a pickup point have no cell."""
    cell_lat, cell_lon = grid_cell("pickup_latitude", "pickup_longitude")
    return (
        rides.select(
            cell_lat.alias("cell_lat"),
            cell_lon.alias("cell_lon"),
            F.window("pickup_datetime", "1 hour").start.alias("hour_start"),
        )
        .where("cell_lat IS NOT NULL AND cell_lon IS NOT NULL")
        .groupBy(*CELL, "hour_start")
        .agg(F.count(F.lit(1)).alias("ride_count"))
    )


def hour_of_week(hour_start: str) -> Column:
    """0 for the hour that begins Monday at midnight, up to 167."""
    return F.weekday(hour_start) * 24 + F.hour(hour_start)


def forecast_week(counts: DataFrame, first_day: datetime.date) -> DataFrame:
    """``forecast_rides`` for the 168 hours from ``first_day`` on, of every cell with earlier rides.

    ``counts`` holds the rides per cell and hour. Only hours before ``first_day`` are used.
    """
    start = F.lit(first_day).cast("timestamp_ntz")
    history = counts.where(F.col("hour_start") < start).withColumn("slot", hour_of_week("hour_start"))
    known = history.agg(F.min(F.to_date("hour_start")), F.sum("ride_count")).first()
    weeks = (first_day - (known[0] or first_day)).days / 7 or 1.0
    rides = F.sum("ride_count")
    cells = history.groupBy(*CELL).agg(rides.alias("cell_rides"))
    # At most one row per hour of the week.
    rhythm = F.broadcast(history.groupBy("slot").agg(rides.alias("slot_rides")))
    own = history.groupBy(*CELL, "slot").agg(rides.alias("own_rides"))
    hours = F.sequence(start, start + F.expr("INTERVAL 167 HOURS"), F.expr("INTERVAL 1 HOUR"))
    suggested = F.col("cell_rides") * F.coalesce("slot_rides", F.lit(0)) / F.lit(known[1])
    mean = (F.coalesce("own_rides", F.lit(0)) + PRIOR_WEEKS / weeks * suggested) / (weeks + PRIOR_WEEKS)
    return (
        cells.withColumn("hour_start", F.explode(hours))
        .withColumn("slot", hour_of_week("hour_start"))
        .join(rhythm, "slot", "left")
        .join(own, [*CELL, "slot"], "left")
        .select(*CELL, "hour_start", mean.alias("forecast_rides"))
    )


def compare_with_actual(forecast: DataFrame, counts: DataFrame) -> DataFrame:
    """The forecast beside the rides that came, and those of the same hour a week before."""
    before = counts.select(
        *CELL,
        (F.col("hour_start") + F.expr("INTERVAL 168 HOURS")).alias("hour_start"),
        F.col("ride_count").alias("week_before_rides"),
    )
    actual = counts.select(*CELL, "hour_start", F.col("ride_count").alias("actual_rides"))
    key = [*CELL, "hour_start"]
    return forecast.join(actual, key, "left").join(before, key, "left").select(
        *key,
        F.coalesce("actual_rides", F.lit(0)).cast("bigint").alias("actual_rides"),
        F.coalesce("week_before_rides", F.lit(0)).cast("bigint").alias("week_before_rides"),
        "forecast_rides",
    )


def pickup_demand_forecast(feed: DataFrame, next_week_path: str) -> DataFrame:
    """Write the forecast for the week after the latest pickup to ``next_week_path``; return one made the
    same way for the latest week, from the rides before it, beside what happened."""
    counts = rides_per_cell_and_hour(dedup_latest(feed)).checkpoint()
    # Without any ride there are no cells to forecast, whatever the date.
    latest = counts.agg(F.max(F.to_date("hour_start"))).first()[0] or datetime.date(2000, 1, 1)
    write_zone(forecast_week(counts, latest + datetime.timedelta(days=1)), next_week_path)
    return compare_with_actual(forecast_week(counts, latest - datetime.timedelta(days=6)), counts)


def pickup_demand_forecast_job(
    spark: SparkSession, base_dir: str, zone_dir: str | None = None
) -> DataFrame:
    """Forecast rides per pickup cell and hour for a week ahead, and prove it on the last known week.

    The coming week goes to ``pickup_demand`` in the zone folder.
    """
    zone = zone_dir or new_run_dir(spark, "demand")
    return pickup_demand_forecast(feeds.ride_feed(spark, base_dir), f"{zone}/pickup_demand")
