"""How drivers spend the time between and during rides: empty runs and double bookings.

Both jobs take one row per ride ID, its latest copy, and compare each ride with the same driver's
others along the driver's time line, in hourly pieces, so that a fleet account with a large share of
all rides is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import clean_key, haversine_km, seconds_between
from ridelake.operators.nearby import has_point
from ridelake.operators.running import running_aggregates
from ridelake.plans.rides import RIDE_DEDUP_LATEST_SQL, dedup_latest
from ridelake.schemas import RIDE_KEY_PREFIX_WIDTHS
from ridelake.sources import feeds


def rides_of_known_drivers(feed: DataFrame) -> DataFrame:
    """The latest copy of each ride that names a driver: raw ``id``, clean ``driver_id``."""
    driver = clean_key("driver_id", RIDE_KEY_PREFIX_WIDTHS["driver_id"])
    return dedup_latest(feed).withColumn("driver_id", driver).where("driver_id is not null")


def driver_empty_runs(rides: DataFrame) -> DataFrame:
    """Per ride: how long and how far its driver went without a passenger before it.

    ``rides`` has one row per ride of a known driver. The run begins at the driver's last dropoff at or
    before the pickup, of a ride with a sound duration. Rides still in progress at the pickup do not
    matter.
    """
    finished = F.struct(
        F.col("dropoff_datetime").alias("at"),
        "id",
        F.col("dropoff_latitude").alias("latitude"),
        F.col("dropoff_longitude").alias("longitude"),
    )
    # At one moment dropoffs come before pickups, so a ride can follow the last one at once.
    ends = rides.where("dropoff_datetime > pickup_datetime").select(
        "driver_id", F.col("dropoff_datetime").alias("at"), F.lit(0).alias("is_pickup"),
        finished.alias("finished"),
    )
    begins = rides.select(
        "driver_id", F.col("pickup_datetime").alias("at"), F.lit(1).alias("is_pickup"),
        "id", "pickup_latitude", "pickup_longitude",
    )
    runs = running_aggregates(
        begins.unionByName(ends, allowMissingColumns=True),
        key="driver_id",
        at="at",
        order=["at", "is_pickup"],
        before={"previous": ("max", F.col("finished"))},
    )
    placed = has_point("pickup_latitude", "pickup_longitude") & has_point(
        "previous.latitude", "previous.longitude"
    )
    km = haversine_km(
        "previous.latitude", "previous.longitude", "pickup_latitude", "pickup_longitude"
    )
    return runs.where("is_pickup = 1").select(
        "id",
        "driver_id",
        F.col("at").alias("pickup_datetime"),
        F.col("previous.id").alias("prev_id"),
        F.col("previous.at").alias("prev_dropoff"),
        seconds_between("previous.at", "at").alias("idle_seconds"),
        F.when(placed, km).alias("empty_km"),
    )


def driver_empty_runs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long and how far did each driver go without a passenger before each ride?"""
    return driver_empty_runs(rides_of_known_drivers(feeds.ride_feed(spark, base_dir)))


def driver_double_bookings(feed: DataFrame) -> DataFrame:
    """Rides that overlap another ride of the same driver, with how many and the first of them.

    Overlaps are counted, not listed: the rides begun before this one ended, without those that had
    ended when it began and without itself. Of the rides not yet ended at the pickup, the first to
    begin is the first overlap; if that is the ride itself, it is the next one to begin.
    """
    rides = rides_of_known_drivers(feed).where("dropoff_datetime > pickup_datetime")
    begun = F.struct(F.col("pickup_datetime").alias("at"), "id")
    row = ["driver_id", "id", "pickup_datetime", "dropoff_datetime", begun.alias("ride")]
    ends = rides.select(*row, F.col("dropoff_datetime").alias("at"), F.lit(0).alias("is_pickup"))
    begins = rides.select(*row, F.col("pickup_datetime").alias("at"), F.lit(1).alias("is_pickup"))
    is_pickup = F.col("is_pickup") == 1
    events = running_aggregates(
        begins.unionByName(ends),
        key="driver_id",
        at="at",
        order=["at", "is_pickup", "id"],
        before={
            "begun": ("sum", F.col("is_pickup").cast("bigint")),
            "ended": ("sum", (1 - F.col("is_pickup")).cast("bigint")),
        },
        after={
            "first_open": ("min", F.when(~is_pickup, F.col("ride"))),
            "next_begun": ("min", F.when(is_pickup, F.col("ride"))),
        },
    )
    own = F.col("first_open.id") == F.col("id")
    first = F.when(own, F.col("next_begun.id")).otherwise(F.col("first_open.id"))
    return (
        events.groupBy("id", "driver_id", "pickup_datetime", "dropoff_datetime")
        .agg(
            (F.max(F.when(~is_pickup, F.col("begun"))) - F.max(F.when(is_pickup, F.col("ended"))) - 1)
            .alias("overlapping_rides"),
            F.max(F.when(is_pickup, first)).alias("first_overlap_id"),
        )
        .where("overlapping_rides > 0")
    )


def driver_double_bookings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which rides of one driver overlap in time, so that one person cannot have driven them?"""
    return driver_double_bookings(feeds.ride_feed(spark, base_dir))


# --- reference SQL (DuckDB): compares all rides of a driver --------------------------------

RIDES_OF_KNOWN_DRIVERS_SQL = f"""
WITH rides AS (
  SELECT * REPLACE (TRY_CAST(trim(substr(driver_id, 10)) AS INTEGER) AS driver_id)
  FROM ({RIDE_DEDUP_LATEST_SQL})),
known AS (SELECT * FROM rides WHERE driver_id IS NOT NULL)"""

DRIVER_EMPTY_RUNS_SQL = RIDES_OF_KNOWN_DRIVERS_SQL + """
SELECT r.id, r.driver_id, r.pickup_datetime, p.id AS prev_id, p.dropoff_datetime AS prev_dropoff,
       date_diff('second', p.dropoff_datetime, r.pickup_datetime)::BIGINT AS idle_seconds,
       CASE WHEN (r.pickup_latitude <> 0 OR r.pickup_longitude <> 0)
             AND (p.dropoff_latitude <> 0 OR p.dropoff_longitude <> 0) THEN
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(r.pickup_latitude - p.dropoff_latitude) / 2), 2)
           + cos(radians(p.dropoff_latitude)) * cos(radians(r.pickup_latitude))
             * pow(sin(radians(r.pickup_longitude - p.dropoff_longitude) / 2), 2)
         ))) + 0 * (r.pickup_latitude + r.pickup_longitude + p.dropoff_latitude
                    + p.dropoff_longitude) END AS empty_km
FROM known r LEFT JOIN known p
  ON r.driver_id = p.driver_id AND p.dropoff_datetime > p.pickup_datetime
     AND p.dropoff_datetime <= r.pickup_datetime
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.dropoff_datetime DESC NULLS LAST,
                           p.id DESC) = 1
"""

DRIVER_DOUBLE_BOOKINGS_SQL = RIDES_OF_KNOWN_DRIVERS_SQL + """
SELECT a.id, a.driver_id, a.pickup_datetime, a.dropoff_datetime,
       count(*)::BIGINT AS overlapping_rides,
       first(b.id ORDER BY b.pickup_datetime, b.id) AS first_overlap_id
FROM known a JOIN known b
  ON a.driver_id = b.driver_id AND a.id <> b.id
     AND a.dropoff_datetime > a.pickup_datetime AND b.dropoff_datetime > b.pickup_datetime
     AND a.pickup_datetime < b.dropoff_datetime AND b.pickup_datetime < a.dropoff_datetime
GROUP BY ALL
"""
