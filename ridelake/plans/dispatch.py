"""Was the nearest free driver sent? Each ride compared with the drivers who stood free at its pickup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import haversine_km
from ridelake.operators.nearby import (
    cells_in_reach,
    has_point,
    mean_company,
    own_cell,
    stretches_reached,
)
from ridelake.operators.running import running_aggregates
from ridelake.plans.driver_time import (
    DRIVER_EMPTY_RUNS_SQL,
    RIDES_OF_KNOWN_DRIVERS_SQL,
    driver_empty_runs,
    rides_of_known_drivers,
)
from ridelake.sources import feeds

# A driver's position is known for this long after a dropoff.
FREE_MINUTES = 15
# Radii searched one after the other; only rides that found nobody go on to the next. Where drivers
# stand close together, most rides are settled among the few within the first radius.
SEARCH_KM = (0.125, 0.5, 2.0)
# Each search sends all free drivers over the network. Where a ride has no more than this many around it,
# the widest search alone is cheaper.
MAX_COMPANY = 500
# Stretches of time are longer than a driver's position is known, so that most rides look into one only.
STRETCH_MINUTES = 2 * FREE_MINUTES


def free_spells(rides: DataFrame) -> DataFrame:
    """When and where drivers stood free: from a dropoff that left them without a ride, up to
    ``FREE_MINUTES`` later and before their next pickup (``busy_at``).

    Rides are first summed per driver and moment, so what happens at one moment counts at once.
    """
    spot = F.struct("id", F.col("dropoff_latitude").alias("latitude"),
                    F.col("dropoff_longitude").alias("longitude"))
    begins = rides.select("driver_id", F.col("pickup_datetime").alias("at"), F.lit(1).alias("change"))
    ends = rides.select(
        "driver_id", F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"),
        spot.alias("spot"),
    )
    moments = begins.unionByName(ends, allowMissingColumns=True).groupBy("driver_id", "at").agg(
        F.sum("change").alias("change"),
        F.count_if(F.col("change") > 0).alias("pickups"),
        F.max("spot").alias("spot"),
    )
    timed = running_aggregates(
        moments,
        key="driver_id",
        at="at",
        order=["at"],
        before={"open": ("sum", F.col("change"))},
        after={"busy_at": ("min", F.when(F.col("pickups") > 0, F.col("at")))},
    )
    free = timed.where(F.col("spot").isNotNull() & (F.col("open") + F.col("change") == 0))
    return free.select(
        "driver_id", F.col("at").alias("free_at"), "busy_at", "spot.latitude", "spot.longitude"
    ).where(has_point("latitude", "longitude"))


def _stretch(at: str) -> F.Column:
    """The start of the stretch of time that a moment falls into."""
    return F.window(at, f"{STRETCH_MINUTES} minutes").start


def search_radii(spells: DataFrame) -> tuple[float, ...]:
    """The radii to search one after the other: all where free drivers stand dense, else only the last."""
    places = spells.select(
        _stretch("free_at").alias("stretch"), own_cell("latitude", "longitude", SEARCH_KM[-1]).alias("cell")
    )
    dense = mean_company(places, places.columns) > MAX_COMPANY
    return SEARCH_KM if dense else SEARCH_KM[-1:]


def nearest_free_drivers(rides: DataFrame, spells: DataFrame) -> DataFrame:
    """Per ride ID the free driver closest to its pickup and the distance; rides without one within
    the last radius are left out. Equal distances: the smallest driver ID.

    Rides look into every cell and stretch of time in their reach, and free drivers are in one only: the
    wider searches have few rides left, but all drivers.
    """
    pickup = ("pickup_latitude", "pickup_longitude")
    waiting = rides.where(has_point(*pickup)).select(
        "id", F.col("pickup_datetime").alias("at"), *pickup, _stretch("pickup_datetime").alias("own_stretch")
    )
    reached = stretches_reached("at", "own_stretch", FREE_MINUTES * 60, STRETCH_MINUTES * 60)
    known_until = F.col("free_at") + F.expr(f"INTERVAL {FREE_MINUTES} MINUTES")
    spots = spells.select(
        "driver_id", "latitude", "longitude", "free_at", "busy_at", known_until.alias("known_until"),
        _stretch("free_at").alias("stretch"),
    )
    found = []
    for km in search_radii(spells):
        nearest = (
            waiting.withColumn("stretch", F.explode(reached))
            .withColumn("cell", F.explode(cells_in_reach(*pickup, km)))
            .drop("own_stretch")
            .join(spots.withColumn("cell", own_cell("latitude", "longitude", km)), ["stretch", "cell"])
            .where((F.col("at") >= F.col("free_at")) & (F.col("at") <= F.col("known_until")))
            .where(F.col("busy_at").isNull() | (F.col("at") < F.col("busy_at")))
            .withColumn("nearest_km", haversine_km("latitude", "longitude", *pickup))
            .where(F.col("nearest_km") <= km)
            .groupBy("id")
            .agg(F.min(F.struct("nearest_km", "driver_id")).alias("nearest"))
            .checkpoint()
        )
        found.append(nearest)
        waiting = waiting.join(nearest, "id", "left_anti")
    return reduce(DataFrame.union, found).select(
        "id", F.col("nearest.driver_id").alias("nearest_driver_id"), "nearest.nearest_km"
    )


def dispatch_audit(feed: DataFrame) -> DataFrame:
    """Per ride: how far its driver came, and which free driver stood closest to the pickup.

    A driver is free while none of their rides is in progress, for 15 minutes after the last dropoff,
    and stands where that ride ended. Free drivers more than 2 km away do not count.
    """
    rides = rides_of_known_drivers(feed).where("dropoff_datetime > pickup_datetime").select(
        "id", "driver_id", "pickup_datetime", "dropoff_datetime", "pickup_latitude",
        "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
    ).checkpoint()
    own = driver_empty_runs(rides).select("id", F.col("empty_km").alias("own_km"))
    nearest = nearest_free_drivers(rides, free_spells(rides).checkpoint())
    return (
        rides.select("id", "driver_id", "pickup_datetime")
        .join(own, "id", "left")
        .join(nearest, "id", "left")
    )


def dispatch_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Did a free driver stand closer to each pickup than the driver who took the ride?"""
    return dispatch_audit(feeds.ride_feed(spark, base_dir))


# --- reference SQL (DuckDB): compares each ride with all dropoffs of the last 15 minutes ----

DISPATCH_AUDIT_SQL = RIDES_OF_KNOWN_DRIVERS_SQL + f""",
r AS (SELECT * FROM known WHERE dropoff_datetime > pickup_datetime),
last_seen AS (
  SELECT r.id, r.pickup_datetime AS at, r.pickup_latitude AS lat, r.pickup_longitude AS lon,
         p.driver_id, p.dropoff_latitude AS plat, p.dropoff_longitude AS plon
  FROM r JOIN r p ON p.dropoff_datetime <= r.pickup_datetime
                 AND p.dropoff_datetime >= r.pickup_datetime - INTERVAL {FREE_MINUTES} MINUTE
  QUALIFY row_number() OVER (PARTITION BY r.id, p.driver_id
                             ORDER BY p.dropoff_datetime DESC, p.id DESC) = 1),
free AS (
  SELECT *, 2 * 6371.0 * asin(least(1.0, sqrt(
              pow(sin(radians(lat - plat) / 2), 2)
              + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))) AS km
  FROM last_seen s
  WHERE (lat <> 0 OR lon <> 0) AND (plat <> 0 OR plon <> 0)
    AND lat + lon + plat + plon IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM r q WHERE q.driver_id = s.driver_id AND q.pickup_datetime <= s.at
                                        AND q.dropoff_datetime > s.at)),
nearest AS (SELECT * FROM free WHERE km <= {SEARCH_KM[-1]}
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY km, driver_id) = 1)
SELECT r.id, r.driver_id, r.pickup_datetime, e.empty_km AS own_km,
       n.driver_id AS nearest_driver_id, n.km AS nearest_km
FROM r LEFT JOIN ({DRIVER_EMPTY_RUNS_SQL}) e USING (id) LEFT JOIN nearest n USING (id)
"""
