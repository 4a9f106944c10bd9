"""Time-line reports: concurrency, driver utilization and shifts, customer gaps, daily series.

Each job is arranged so that no ordered pass sees more than a bounded slice: per-instant event
sums for sweeps, per-hour chunks for sessions and gaps, per-value counts for percentiles, and
one row per calendar day for moving averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions import cents, seconds_between
from ridelake.functions.expressions import FARE_DECIMAL
from ridelake.operators.intervals import busy_seconds_per_day, peak_per_day, split_at_midnight
from ridelake.operators.sessions import hour_chunk, sessionize
from ridelake.plans.cleaning import CLEAN_RIDE_SQL, rides_with_clean_keys


def concurrent_rides_peak(rides: DataFrame) -> DataFrame:
    """Per date: the most rides in progress at one instant and when that peak first holds."""
    segments = split_at_midnight(rides, "pickup_datetime", "dropoff_datetime")
    return peak_per_day(segments).select(
        F.col("day").alias("ride_date"),
        F.col("peak").cast("bigint").alias("peak_rides"),
        "peak_start",
    )


def concurrent_rides_peak_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return concurrent_rides_peak(rides_with_clean_keys(spark, base_dir))


def driver_utilization_daily(rides: DataFrame) -> DataFrame:
    """Per driver and date: seconds carrying passengers (union of rides) and share of the day."""
    segments = split_at_midnight(
        rides.where(F.col("driver_id").isNotNull()),
        "pickup_datetime",
        "dropoff_datetime",
        keep=["driver_id"],
    )
    busy = busy_seconds_per_day(segments, ["driver_id"])
    return busy.where(F.col("busy_seconds") > 0).select(
        "driver_id",
        F.col("day").alias("ride_date"),
        "busy_seconds",
        (F.col("busy_seconds") / F.lit(86400.0)).alias("utilization"),
    )


def driver_utilization_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_utilization_daily(rides_with_clean_keys(spark, base_dir))


def driver_shift_sessions(rides: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Each driver's rides grouped into shifts split by breaks longer than ``gap_minutes``."""
    sessions = sessionize(
        rides.where(F.col("driver_id").isNotNull()),
        key="driver_id",
        ts="pickup_datetime",
        gap_seconds=gap_minutes * 60,
        aggs={
            "_end": (F.greatest("pickup_datetime", "dropoff_datetime"), "max"),
            "_rides": (F.lit(1), "sum"),
            "_fare": (cents("fare"), "sum"),
        },
    )
    return sessions.select(
        "driver_id",
        F.col("session_start").alias("shift_start"),
        F.col("_end").alias("shift_end"),
        F.col("_rides").cast("bigint").alias("rides"),
        F.coalesce("_fare", F.lit(0).cast(FARE_DECIMAL)).cast("double").alias("total_fare"),
    )


def driver_shift_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_shift_sessions(rides_with_clean_keys(spark, base_dir))


def customer_ride_gaps(rides: DataFrame) -> DataFrame:
    """For each ride, the same customer's latest strictly earlier pickup and the gap to it.

    Only a customer's distinct pickup instants are put in order, within (customer, hour) chunks of
    at most 3,600 whole seconds; the first instant of a chunk takes the last one of the customer's
    previous active hour. Rides then look up their instant, so a customer with a large share of all
    rides is spread over many tasks.
    """
    r = rides.where(F.col("customer_id").isNotNull()).select("id", "customer_id", "pickup_datetime")
    instants = (
        r.select("customer_id", "pickup_datetime")
        .distinct()
        .withColumn("_hour", hour_chunk("pickup_datetime"))
    )
    in_hour = Window.partitionBy("customer_id", "_hour").orderBy("pickup_datetime")
    hours = instants.groupBy("customer_id", "_hour").agg(F.max("pickup_datetime").alias("_last"))
    by_hour = Window.partitionBy("customer_id").orderBy("_hour")
    previous = (
        instants.withColumn("_prev_in_hour", F.lag("pickup_datetime").over(in_hour))
        .join(
            hours.select("customer_id", "_hour", F.lag("_last").over(by_hour).alias("_prev_hour")),
            ["customer_id", "_hour"],
        )
        .select(
            "customer_id",
            "pickup_datetime",
            F.coalesce("_prev_in_hour", "_prev_hour").alias("prev_pickup"),
        )
    )
    return r.join(previous, ["customer_id", "pickup_datetime"]).select(
        "id",
        "customer_id",
        "pickup_datetime",
        "prev_pickup",
        seconds_between(F.col("prev_pickup"), F.col("pickup_datetime")).alias("gap_seconds"),
    )


def customer_ride_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_ride_gaps(rides_with_clean_keys(spark, base_dir))


def driver_daily_earnings(rides: DataFrame) -> DataFrame:
    """Per driver and date: rides, fares, duration, first pickup, last dropoff, running fare."""
    daily = (
        rides.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id", F.to_date("pickup_datetime").alias("ride_date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("ride_count"),
            F.coalesce(F.sum(cents("fare")), F.lit(0).cast(FARE_DECIMAL)).alias("_fare"),
            F.coalesce(F.sum("trip_duration"), F.lit(0)).cast("bigint").alias("total_duration"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("dropoff_datetime").alias("last_dropoff"),
        )
    )
    w = (
        Window.partitionBy("driver_id")
        .orderBy("ride_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily.select(
        "driver_id",
        "ride_date",
        "ride_count",
        F.col("_fare").cast("double").alias("total_fare"),
        "total_duration",
        "first_pickup",
        "last_dropoff",
        F.sum("_fare").over(w).cast("double").alias("cumulative_fare"),
    )


def driver_daily_earnings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_daily_earnings(rides_with_clean_keys(spark, base_dir))


def daily_rides_moving_average(rides: DataFrame, days: int = 7) -> DataFrame:
    """Daily rides and fares with ``days``-day moving means, days without rides included.

    Each day's totals are spread to the ``days`` dates whose window contains it and summed per
    date, an aggregation instead of a window over the whole calendar in one task.
    """
    daily = rides.groupBy(F.to_date("pickup_datetime").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(cents("fare")).alias("_fare")
    )
    bounds = daily.agg(F.min("ride_date").alias("_lo"), F.max("ride_date").alias("_hi"))
    calendar = bounds.select(
        F.explode(F.sequence("_lo", "_hi")).alias("ride_date"), "_hi"
    )
    full = calendar.join(daily, "ride_date", "left").select(
        "ride_date",
        "_hi",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("ride_count"),
        F.coalesce("_fare", F.lit(0).cast(FARE_DECIMAL)).alias("_fare"),
    )
    spread = full.select(
        F.explode(
            F.sequence(F.col("ride_date"), F.least(F.date_add("ride_date", days - 1), F.col("_hi")))
        ).alias("target"),
        "ride_count",
        "_fare",
    )
    moving = spread.groupBy("target").agg(
        F.count(F.lit(1)).alias("_days"),
        F.sum("ride_count").alias("_n7"),
        F.sum("_fare").alias("_f7"),
    )
    return full.join(moving, full.ride_date == moving.target).select(
        "ride_date",
        "ride_count",
        F.col("_fare").cast("double").alias("total_fare"),
        (F.col("_n7").cast("double") / F.col("_days")).alias("ma7_rides"),
        (F.col("_f7").cast("double") / F.col("_days")).alias("ma7_fare"),
    )


def daily_rides_moving_average_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_rides_moving_average(rides_with_clean_keys(spark, base_dir))


def nearest_rank_percentiles(
    df: DataFrame, group: str, value: str, percents: dict[str, int]
) -> DataFrame:
    """Exact nearest-rank percentiles per group: pK = least v with count(<= v) >= K% of n.

    Values are first counted per (group, value); the ordered pass then runs over distinct values,
    not rows, so a group with billions of rows but few distinct durations stays small.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(group).orderBy(value)
    cum = counts.select(
        group,
        value,
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(group)).alias("_n"),
    )
    aggs = [F.max("_n").cast("bigint").alias("ride_count")]
    for name, k in percents.items():
        aggs.append(F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * k, F.col(value))).alias(name))
    return cum.groupBy(group).agg(*aggs)


def duration_percentiles_by_hour(rides: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile duration per pickup hour."""
    hours = rides.select(F.hour("pickup_datetime").alias("pickup_hour"), "trip_duration")
    out = nearest_rank_percentiles(hours, "pickup_hour", "trip_duration",
                                   {"p50": 50, "p90": 90, "p99": 99})
    return out.select(
        F.col("pickup_hour").cast("int"),
        "ride_count",
        F.col("p50").cast("int"),
        F.col("p90").cast("int"),
        F.col("p99").cast("int"),
    )


def duration_percentiles_by_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duration_percentiles_by_hour(rides_with_clean_keys(spark, base_dir))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

_DAY_SEGMENTS = f"""
WITH r AS ({CLEAN_RIDE_SQL}),
v AS (SELECT * FROM r WHERE dropoff_datetime > pickup_datetime),
s AS (SELECT v.*, d::DATE AS day,
             greatest(pickup_datetime, d) AS seg_start,
             least(dropoff_datetime, d + INTERVAL 1 DAY) AS seg_end
      FROM v, LATERAL unnest(generate_series(date_trunc('day', pickup_datetime),
                                             dropoff_datetime - INTERVAL 1 MICROSECOND,
                                             INTERVAL 1 DAY)) AS g(d))
"""

CONCURRENT_RIDES_PEAK_SQL = _DAY_SEGMENTS + """,
e AS (SELECT day, seg_start AS t, 1 AS dl FROM s UNION ALL SELECT day, seg_end, -1 FROM s),
a AS (SELECT day, t, sum(dl) AS dl FROM e GROUP BY day, t),
c AS (SELECT day, t, sum(dl) OVER (PARTITION BY day ORDER BY t) AS open FROM a
      WHERE t < day + INTERVAL 1 DAY)
SELECT day AS ride_date, max(open)::BIGINT AS peak_rides, arg_min(t, (-open, t)) AS peak_start
FROM c GROUP BY day
"""

DRIVER_UTILIZATION_DAILY_SQL = _DAY_SEGMENTS + """,
e AS (SELECT driver_id, day, seg_start AS t, 1 AS dl FROM s WHERE driver_id IS NOT NULL
      UNION ALL SELECT driver_id, day, seg_end, -1 FROM s WHERE driver_id IS NOT NULL),
a AS (SELECT driver_id, day, t, sum(dl) AS dl FROM e GROUP BY ALL),
c AS (SELECT *, sum(dl) OVER (PARTITION BY driver_id, day ORDER BY t) AS open,
             lead(t) OVER (PARTITION BY driver_id, day ORDER BY t) AS nt FROM a),
b AS (SELECT driver_id, day, sum(date_diff('second', t, nt))::BIGINT AS busy_seconds
      FROM c WHERE open > 0 AND nt IS NOT NULL GROUP BY ALL)
SELECT driver_id, day AS ride_date, busy_seconds, busy_seconds / 86400.0 AS utilization
FROM b WHERE busy_seconds > 0
"""

DRIVER_SHIFT_SESSIONS_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}),
o AS (SELECT *, lag(pickup_datetime) OVER (PARTITION BY driver_id ORDER BY pickup_datetime) AS p
      FROM r WHERE driver_id IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN p IS NULL OR date_diff('second', p, pickup_datetime) > 3600
                         THEN 1 ELSE 0 END)
                  OVER (PARTITION BY driver_id ORDER BY pickup_datetime
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM o)
SELECT driver_id, min(pickup_datetime) AS shift_start,
       max(greatest(pickup_datetime, coalesce(dropoff_datetime, pickup_datetime))) AS shift_end,
       count(*)::BIGINT AS rides, coalesce(sum(TRY_CAST(fare AS DECIMAL(20,2))), 0)::DOUBLE
         AS total_fare
FROM n GROUP BY driver_id, k
"""

CUSTOMER_RIDE_GAPS_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}),
g AS (SELECT id, customer_id, pickup_datetime,
             max(pickup_datetime) OVER (PARTITION BY customer_id ORDER BY pickup_datetime
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
               AS prev_pickup
      FROM r WHERE customer_id IS NOT NULL)
SELECT *, date_diff('second', prev_pickup, pickup_datetime)::BIGINT AS gap_seconds FROM g
"""

DRIVER_DAILY_EARNINGS_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}),
d AS (SELECT driver_id, pickup_datetime::DATE AS ride_date, count(*)::BIGINT AS ride_count,
             coalesce(sum(TRY_CAST(fare AS DECIMAL(20,2))), 0) AS f,
             coalesce(sum(trip_duration), 0)::BIGINT AS total_duration,
             min(pickup_datetime) AS first_pickup, max(dropoff_datetime) AS last_dropoff
      FROM r WHERE driver_id IS NOT NULL GROUP BY ALL)
SELECT driver_id, ride_date, ride_count, f::DOUBLE AS total_fare, total_duration, first_pickup,
       last_dropoff,
       sum(f) OVER (PARTITION BY driver_id ORDER BY ride_date)::DOUBLE AS cumulative_fare
FROM d
"""

DAILY_RIDES_MOVING_AVERAGE_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}),
d AS (SELECT pickup_datetime::DATE AS ride_date, count(*) AS n,
             sum(TRY_CAST(fare AS DECIMAL(20,2))) AS f FROM r GROUP BY 1),
c AS (SELECT g::DATE AS ride_date FROM (SELECT min(ride_date) lo, max(ride_date) hi FROM d),
        LATERAL unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS t(g)),
f AS (SELECT c.ride_date, coalesce(d.n, 0)::BIGINT AS ride_count, coalesce(d.f, 0) AS fd
      FROM c LEFT JOIN d ON c.ride_date = d.ride_date)
SELECT ride_date, ride_count, fd::DOUBLE AS total_fare,
       sum(ride_count) OVER w::DOUBLE / count(*) OVER w AS ma7_rides,
       sum(fd) OVER w::DOUBLE / count(*) OVER w AS ma7_fare
FROM f WINDOW w AS (ORDER BY ride_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

DURATION_PERCENTILES_BY_HOUR_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}),
v AS (SELECT hour(pickup_datetime) AS h, trip_duration AS d,
             row_number() OVER (PARTITION BY hour(pickup_datetime) ORDER BY trip_duration) AS k,
             count(*) OVER (PARTITION BY hour(pickup_datetime)) AS n
      FROM r WHERE trip_duration IS NOT NULL)
SELECT h::INTEGER AS pickup_hour, max(n)::BIGINT AS ride_count,
       min(d) FILTER (WHERE k * 100 >= n * 50)::INTEGER AS p50,
       min(d) FILTER (WHERE k * 100 >= n * 90)::INTEGER AS p90,
       min(d) FILTER (WHERE k * 100 >= n * 99)::INTEGER AS p99
FROM v GROUP BY h
"""
