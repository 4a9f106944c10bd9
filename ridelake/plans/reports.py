"""Reports on drivers, customers and ride patterns.

Every report reads every landed ride row (repeats included) with clean keys. Plans aggregate the
rides first and join dimensions afterwards, so the join sees one row per key instead of one row
per ride; partial aggregation also collapses hot keys (a corporate customer with a tenth of all
rides) before the shuffle. Dimensions are broadcast only after their row count is checked.

Fare totals are exact to the cent: fares are summed as decimals and converted to double once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions import (
    age_band,
    cents,
    fare_total,
    grid_cell,
    haversine_km,
    iso_weekday,
    normalized_gender,
    pickup_month,
    seconds_between,
)
from ridelake.functions.expressions import FARE_DECIMAL
from ridelake.operators import broadcast_if_small
from ridelake.plans.cleaning import (
    CLEAN_RIDE_SQL,
    DEDUP_CUSTOMER_SQL,
    DEDUP_DRIVER_SQL,
    rides_with_clean_keys,
)
from ridelake.plans.dimensions import customer_dimension, driver_dimension
from ridelake.sources import feeds

DRIVER_ATTRS = ["driver_name", "driver_age", "driver_gender", "driver_experience_years"]
CUSTOMER_ATTRS = ["customer_name", "customer_age", "customer_gender", "customer_location"]


def _avg_fare(total: str, n: str) -> F.Column:
    return F.when(F.col(n) > 0, F.col(total) / F.col(n))


# --- star join -----------------------------------------------------------------------------


def ride_star_join(rides: DataFrame, drivers: DataFrame, customers: DataFrame) -> DataFrame:
    """Each ride with its driver's and customer's attributes; unmatched rides keep NULLs."""
    d = broadcast_if_small(drivers.select("driver_id", *DRIVER_ATTRS))
    c = broadcast_if_small(customers.select("customer_id", *CUSTOMER_ATTRS))
    return rides.join(d, "driver_id", "left").join(c, "customer_id", "left").select(
        *rides.columns, *DRIVER_ATTRS, *CUSTOMER_ATTRS
    )


def ride_star_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ride_star_join(
        rides_with_clean_keys(spark, base_dir),
        driver_dimension(spark, base_dir),
        customer_dimension(spark, base_dir),
    )


# --- drivers -------------------------------------------------------------------------------


def driver_performance(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """One row per driver: rides, distinct customers, duration and fares; zeros when idle."""
    per_driver = (
        rides.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("ride_count"),
            F.count_distinct("customer_id").alias("distinct_customers"),
            F.sum("trip_duration").alias("total_duration"),
            F.sum(cents("fare")).alias("_fare"),
            F.count("fare").alias("_fares"),
        )
    )
    d = drivers.select("driver_id", "driver_name", "driver_experience_years")
    out = d.join(per_driver, "driver_id", "left")
    return out.select(
        "driver_id",
        "driver_name",
        "driver_experience_years",
        F.coalesce("ride_count", F.lit(0)).cast("bigint").alias("ride_count"),
        F.coalesce("distinct_customers", F.lit(0)).cast("bigint").alias("distinct_customers"),
        F.coalesce("total_duration", F.lit(0)).cast("bigint").alias("total_duration"),
        F.coalesce("_fare", F.lit(0).cast(FARE_DECIMAL)).cast("double").alias("total_fare"),
        F.when(
            F.col("_fares") > 0, F.col("_fare").cast("double") / F.col("_fares")
        ).alias("avg_fare"),
    )


def driver_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_performance(
        rides_with_clean_keys(spark, base_dir), driver_dimension(spark, base_dir)
    )


def driver_experience_summary(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Drivers, rides and fares by years of experience (NULL and odd values as groups)."""
    per_driver = (
        rides.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("_rides"),
            F.sum(cents("fare")).alias("_fare"),
            F.count("fare").alias("_fares"),
            F.sum("trip_duration").alias("_dur"),
            F.count("trip_duration").alias("_durs"),
        )
    )
    joined = drivers.select("driver_id", "driver_experience_years").join(
        per_driver, "driver_id", "left"
    )
    agg = joined.groupBy("driver_experience_years").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.coalesce(F.sum("_rides"), F.lit(0)).alias("ride_count"),
        F.coalesce(F.sum("_fare"), F.lit(0).cast(FARE_DECIMAL)).cast("double").alias("total_fare"),
        F.coalesce(F.sum("_fares"), F.lit(0)).alias("_fares"),
        F.sum("_dur").alias("_dur"),
        F.coalesce(F.sum("_durs"), F.lit(0)).alias("_durs"),
    )
    return agg.select(
        "driver_experience_years",
        F.col("drivers").cast("bigint"),
        F.col("ride_count").cast("bigint"),
        "total_fare",
        F.when(F.col("_fares") > 0, F.col("total_fare") / F.col("_fares")).alias("avg_fare"),
        F.when(F.col("_durs") > 0, F.col("_dur").cast("double") / F.col("_durs")).alias(
            "avg_duration"
        ),
    )


def driver_experience_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_experience_summary(
        rides_with_clean_keys(spark, base_dir), driver_dimension(spark, base_dir)
    )


def driver_top10_by_month(rides: DataFrame, top: int = 10) -> DataFrame:
    """Per pickup month the ``top`` drivers by total fare, then rides, then lowest ID.

    ``row_number() <= top`` lets Spark keep a per-partition top-k before the shuffle
    (window group limit), so each month's ranking sees only candidates, not every driver.
    """
    monthly = (
        rides.where(F.col("driver_id").isNotNull())
        .groupBy(pickup_month("pickup_datetime").alias("pickup_month"), "driver_id")
        .agg(
            F.count(F.lit(1)).alias("ride_count"),
            F.coalesce(F.sum(cents("fare")), F.lit(0).cast(FARE_DECIMAL)).alias("_fare"),
        )
    )
    w = Window.partitionBy("pickup_month").orderBy(
        F.col("_fare").desc(), F.col("ride_count").desc(), F.col("driver_id").asc()
    )
    return (
        monthly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(
            "pickup_month",
            F.col("rank").cast("int"),
            "driver_id",
            F.col("ride_count").cast("bigint"),
            F.col("_fare").cast("double").alias("total_fare"),
        )
    )


def driver_top10_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_top10_by_month(rides_with_clean_keys(spark, base_dir))


# --- customers -----------------------------------------------------------------------------


def customer_preference(rides: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per known customer with rides: profile, spend and most frequent vendor and hour.

    ``mode(..., deterministic=True)`` keeps a small value-to-count map per group (two vendors,
    24 hours), so it aggregates partially and a hot customer costs no more than any other.
    """
    per_customer = (
        rides.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("ride_count"),
            fare_total("fare").alias("total_fare"),
            F.avg("passenger_count").alias("avg_passengers"),
            F.mode("vendor_id", deterministic=True).alias("preferred_vendor_id"),
            F.mode(F.hour("pickup_datetime"), deterministic=True).alias("preferred_hour"),
        )
    )
    c = customers.select("customer_id", "customer_age", "customer_gender", "customer_location")
    return c.join(per_customer, "customer_id", "inner").select(
        "customer_id",
        "customer_age",
        "customer_gender",
        "customer_location",
        F.col("ride_count").cast("bigint"),
        "total_fare",
        F.col("avg_passengers").cast("double"),
        F.col("preferred_vendor_id").cast("int"),
        F.col("preferred_hour").cast("int"),
    )


def customer_preference_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_preference(
        rides_with_clean_keys(spark, base_dir), customer_dimension(spark, base_dir)
    )


def location_key(location: str) -> F.Column:
    """A city name with surrounding white space removed and lower-cased (Unicode rules)."""
    return F.lower(F.regexp_replace(F.col(location), r"^\s+|\s+$", ""))


def revenue_by_customer_location(rides: DataFrame, customers: DataFrame) -> DataFrame:
    """Rides, customers and fares by normalized home city; unknowns form one NULL group.

    Rides are first reduced to one row per customer key (the hot customer becomes one row),
    then joined to the dimension and regrouped by city.
    """
    per_customer = rides.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rides"), F.sum(cents("fare")).alias("_fare")
    )
    c = broadcast_if_small(customers.select("customer_id", "customer_location"))
    joined = per_customer.join(c, "customer_id", "left")
    return joined.groupBy(location_key("customer_location").alias("location_key")).agg(
        F.sum("_rides").cast("bigint").alias("ride_count"),
        F.count("customer_id").cast("bigint").alias("distinct_customers"),
        F.coalesce(F.sum("_fare"), F.lit(0).cast(FARE_DECIMAL)).cast("double").alias(
            "total_fare"
        ),
    )


def revenue_by_customer_location_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_by_customer_location(
        rides_with_clean_keys(spark, base_dir), customer_dimension(spark, base_dir)
    )


def customer_age_gender_summary(rides: DataFrame, customers: DataFrame) -> DataFrame:
    """Rides and fares by age band and normalized gender of known customers.

    Rides are reduced to one row per customer before meeting the dimension.
    """
    per_customer = (
        rides.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_rides"),
            F.sum(cents("fare")).alias("_fare"),
            F.sum("trip_duration").alias("_dur"),
            F.count("trip_duration").alias("_durs"),
        )
    )
    c = broadcast_if_small(
        customers.select(
            "customer_id",
            age_band("customer_age").alias("age_band"),
            normalized_gender("customer_gender").alias("gender"),
        )
    )
    joined = per_customer.join(c, "customer_id", "inner")
    agg = joined.groupBy("age_band", "gender").agg(
        F.sum("_rides").cast("bigint").alias("ride_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_customers"),
        F.coalesce(F.sum("_fare"), F.lit(0).cast(FARE_DECIMAL)).cast("double").alias(
            "total_fare"
        ),
        F.sum("_dur").alias("_dur"),
        F.sum("_durs").alias("_durs"),
    )
    return agg.select(
        "age_band",
        "gender",
        "ride_count",
        "distinct_customers",
        "total_fare",
        F.when(F.col("_durs") > 0, F.col("_dur").cast("double") / F.col("_durs")).alias(
            "avg_duration"
        ),
    )


def customer_age_gender_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_age_gender_summary(
        rides_with_clean_keys(spark, base_dir), customer_dimension(spark, base_dir)
    )


def customer_lifetime_summary(rides: DataFrame) -> DataFrame:
    """Per customer key: first and last pickup, rides, active days and spend."""
    agg = (
        rides.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            F.count(F.lit(1)).cast("bigint").alias("ride_count"),
            F.count_distinct(F.to_date("pickup_datetime")).cast("bigint").alias("active_days"),
            fare_total("fare").alias("total_fare"),
        )
    )
    span_days = (
        seconds_between("first_pickup", "last_pickup").cast("double")
        / F.lit(86400.0)
    )
    return agg.withColumn(
        "avg_days_between",
        F.when(F.col("ride_count") > 1, span_days / (F.col("ride_count") - 1)),
    )


def customer_lifetime_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_lifetime_summary(rides_with_clean_keys(spark, base_dir))


def customer_driver_pairs(rides: DataFrame, min_rides: int = 2) -> DataFrame:
    """Customer and driver pairs with at least ``min_rides`` rides together."""
    return (
        rides.where(F.col("customer_id").isNotNull() & F.col("driver_id").isNotNull())
        .groupBy("customer_id", "driver_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("ride_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            fare_total("fare").alias("total_fare"),
        )
        .where(F.col("ride_count") >= min_rides)
    )


def customer_driver_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_driver_pairs(rides_with_clean_keys(spark, base_dir))


def customer_monthly_cohorts(rides: DataFrame) -> DataFrame:
    """Cohorts by month of first ride, counted in each month their members ride.

    Rides are first reduced to one row per (customer, month), so the join to each customer's
    cohort and the final grouping work on at most a few rows per customer.
    """
    monthly = (
        rides.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.trunc("pickup_datetime", "month").alias("_month"))
        .agg(F.count(F.lit(1)).alias("_rides"))
    )
    w = Window.partitionBy("customer_id")
    with_cohort = monthly.withColumn("_cohort", F.min("_month").over(w))
    sizes = with_cohort.where(F.col("_month") == F.col("_cohort")).groupBy("_cohort").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    active = with_cohort.groupBy("_cohort", "_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_rides").alias("rides")
    )
    return active.join(sizes, "_cohort").select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort_month"),
        F.date_format("_month", "yyyy-MM").alias("active_month"),
        F.months_between("_month", "_cohort").cast("int").alias("months_since"),
        F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        F.col("rides").cast("bigint"),
    )


def customer_monthly_cohorts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_monthly_cohorts(rides_with_clean_keys(spark, base_dir))


# --- time and place patterns ---------------------------------------------------------------


def ride_patterns(rides: DataFrame) -> DataFrame:
    """Rides, passengers, mean duration and fare by ISO weekday and pickup hour."""
    return rides.groupBy(
        iso_weekday("pickup_datetime").alias("iso_weekday"),
        F.hour("pickup_datetime").alias("pickup_hour"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("ride_count"),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("total_passengers"),
        F.avg("trip_duration").cast("double").alias("avg_duration"),
        fare_total("fare").alias("total_fare"),
    )


def ride_patterns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ride_patterns(rides_with_clean_keys(spark, base_dir))


def daily_ride_summary(rides: DataFrame) -> DataFrame:
    """Daily rides, active drivers and customers, passengers, duration and fares."""
    agg = rides.groupBy(F.to_date("pickup_datetime").alias("ride_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("ride_count"),
        F.count_distinct("driver_id").cast("bigint").alias("distinct_drivers"),
        F.count_distinct("customer_id").cast("bigint").alias("distinct_customers"),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("total_passengers"),
        F.coalesce(F.sum("trip_duration"), F.lit(0)).cast("bigint").alias("total_duration"),
        fare_total("fare").alias("total_fare"),
        F.count("fare").alias("_fares"),
    )
    return agg.withColumn("avg_fare", _avg_fare("total_fare", "_fares")).drop("_fares")


def daily_ride_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_ride_summary(rides_with_clean_keys(spark, base_dir))


def vendor_daily_kpis(rides: DataFrame) -> DataFrame:
    """Per vendor and date: rides, mean duration, fares and share stored before sending."""
    stored = F.upper(F.trim(F.col("store_and_fwd_flag"))) == F.lit("Y")
    agg = rides.groupBy("vendor_id", F.to_date("pickup_datetime").alias("ride_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("ride_count"),
        F.avg("trip_duration").cast("double").alias("avg_duration"),
        fare_total("fare").alias("total_fare"),
        F.count_if(stored).cast("bigint").alias("stored_rides"),
    )
    return agg.withColumn("stored_share", F.col("stored_rides") / F.col("ride_count"))


def vendor_daily_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return vendor_daily_kpis(rides_with_clean_keys(spark, base_dir))


def passenger_count_distribution(rides: DataFrame) -> DataFrame:
    """How rides spread over passenger counts (NULL as its own value), with shares."""
    agg = rides.groupBy("passenger_count").agg(
        F.count(F.lit(1)).cast("bigint").alias("ride_count"),
        F.avg("fare").alias("avg_fare"),
        F.avg("trip_duration").cast("double").alias("avg_duration"),
    )
    # One row per distinct passenger count: a bounded table, so a global window is cheap.
    total = F.sum("ride_count").over(Window.partitionBy())
    return agg.select(
        "passenger_count",
        "ride_count",
        (F.col("ride_count") / total).alias("share"),
        "avg_fare",
        "avg_duration",
    )


def passenger_count_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return passenger_count_distribution(rides_with_clean_keys(spark, base_dir))


def fare_rollup_vendor_month_weekday(rides: DataFrame) -> DataFrame:
    """Rides and fares by vendor, month and weekday with subtotals and a grand total."""
    base = rides.select(
        "vendor_id",
        pickup_month("pickup_datetime").alias("pickup_month"),
        iso_weekday("pickup_datetime").alias("iso_weekday"),
        "fare",
    )
    agg = base.rollup("vendor_id", "pickup_month", "iso_weekday").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).cast("bigint").alias("ride_count"),
        fare_total("fare").alias("total_fare"),
    )
    # grouping_id sets one bit per rolled-up column: 0 -> 3 columns used, 1 -> 2, 3 -> 1, 7 -> 0.
    level = 3 - (
        F.col("_gid").bitwiseAND(1).cast("int")
        + F.shiftright("_gid", 1).bitwiseAND(1).cast("int")
        + F.shiftright("_gid", 2).bitwiseAND(1).cast("int")
    )
    return agg.select(
        level.cast("int").alias("level"),
        "vendor_id",
        "pickup_month",
        "iso_weekday",
        "ride_count",
        "total_fare",
    )


def fare_rollup_vendor_month_weekday_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fare_rollup_vendor_month_weekday(rides_with_clean_keys(spark, base_dir))


def trip_distance_speed(rides: DataFrame) -> DataFrame:
    """Great-circle distance and average speed of every ride (raw id kept)."""
    dist = haversine_km("pickup_latitude", "pickup_longitude", "dropoff_latitude",
                        "dropoff_longitude")
    return rides.select("id", "trip_duration", dist.alias("distance_km")).withColumn(
        "speed_kmh",
        F.when(
            F.col("trip_duration") > 0,
            F.col("distance_km") / (F.col("trip_duration") / F.lit(3600.0)),
        ),
    )


def trip_distance_speed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_distance_speed(feeds.ride_feed(spark, base_dir))


def pickup_grid_hourly_counts(rides: DataFrame) -> DataFrame:
    """Pickups per 0.01-degree cell and hour of day, with mean duration."""
    cell_lat, cell_lon = grid_cell("pickup_latitude", "pickup_longitude")
    cells = rides.select(
        cell_lat.alias("cell_lat"),
        cell_lon.alias("cell_lon"),
        F.hour("pickup_datetime").alias("pickup_hour"),
        "trip_duration",
    ).where(F.col("cell_lat").isNotNull() & F.col("cell_lon").isNotNull())
    return cells.groupBy("cell_lat", "cell_lon", "pickup_hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("ride_count"),
        F.avg("trip_duration").cast("double").alias("avg_duration"),
    )


def pickup_grid_hourly_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pickup_grid_hourly_counts(rides_with_clean_keys(spark, base_dir))


def od_flow_matrix(rides: DataFrame) -> DataFrame:
    """Rides, mean duration and fares between pickup and dropoff grid cells."""
    flat, flon = grid_cell("pickup_latitude", "pickup_longitude")
    tlat, tlon = grid_cell("dropoff_latitude", "dropoff_longitude")
    cells = rides.select(
        flat.alias("from_lat"),
        flon.alias("from_lon"),
        tlat.alias("to_lat"),
        tlon.alias("to_lon"),
        "trip_duration",
        "fare",
    ).where(
        F.col("from_lat").isNotNull()
        & F.col("from_lon").isNotNull()
        & F.col("to_lat").isNotNull()
        & F.col("to_lon").isNotNull()
    )
    return cells.groupBy("from_lat", "from_lon", "to_lat", "to_lon").agg(
        F.count(F.lit(1)).cast("bigint").alias("ride_count"),
        F.avg("trip_duration").cast("double").alias("avg_duration"),
        fare_total("fare").alias("total_fare"),
    )


def od_flow_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return od_flow_matrix(rides_with_clean_keys(spark, base_dir))


# --- operations --------------------------------------------------------------------------


def hourly_supply_demand(rides: DataFrame) -> DataFrame:
    """Per clock hour of pickup: rides started, drivers who started one, rides per driver."""
    agg = rides.groupBy(F.window("pickup_datetime", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("ride_count"),
        F.count_distinct("driver_id").cast("bigint").alias("active_drivers"),
        fare_total("fare").alias("total_fare"),
    )
    return agg.select(
        "hour_start",
        "ride_count",
        "active_drivers",
        F.when(F.col("active_drivers") > 0, F.col("ride_count") / F.col("active_drivers")).alias(
            "rides_per_driver"
        ),
        "total_fare",
    )


def hourly_supply_demand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_supply_demand(rides_with_clean_keys(spark, base_dir))


def customer_churn_risk(rides: DataFrame, idle_days: int = 30) -> DataFrame:
    """Per customer key: rides, spend, last pickup, days idle as of the latest pickup date,
    and whether that exceeds ``idle_days``."""
    keyed = rides.where(F.col("customer_id").isNotNull())
    per_customer = keyed.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("ride_count"),
        fare_total("fare").alias("total_fare"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
    # The as-of date is one row: a proven-small broadcast.
    as_of = rides.agg(F.max(F.to_date("pickup_datetime")).alias("_as_of"))
    idle = F.datediff(F.col("_as_of"), F.to_date("last_pickup")).cast("int")
    return per_customer.crossJoin(F.broadcast(as_of)).select(
        "customer_id",
        "ride_count",
        "total_fare",
        "last_pickup",
        idle.alias("days_since_last"),
        (idle > idle_days).alias("at_risk"),
    )


def customer_churn_risk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_churn_risk(rides_with_clean_keys(spark, base_dir))


# Average speeds outside these bounds point at meter or GPS faults.
MAX_PLAUSIBLE_KMH = 150.0
MIN_PLAUSIBLE_KMH = 1.0
SLOW_CHECK_MIN_SECONDS = 600


def driver_speed_outliers(rides: DataFrame) -> DataFrame:
    """Per driver: rides with a computable speed, too fast, too slow, and the outlier share."""
    with_driver = rides.select("driver_id", "trip_duration", "pickup_latitude",
                               "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
    dist = haversine_km("pickup_latitude", "pickup_longitude", "dropoff_latitude",
                        "dropoff_longitude")
    speed = F.when(F.col("trip_duration") > 0, dist / (F.col("trip_duration") / F.lit(3600.0)))
    rows = with_driver.where(F.col("driver_id").isNotNull()).select(
        "driver_id", "trip_duration", speed.alias("speed_kmh")
    ).where(F.col("speed_kmh").isNotNull())
    fast = F.col("speed_kmh") > MAX_PLAUSIBLE_KMH
    slow = (F.col("speed_kmh") < MIN_PLAUSIBLE_KMH) & (
        F.col("trip_duration") >= SLOW_CHECK_MIN_SECONDS
    )
    agg = rows.groupBy("driver_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rides_with_speed"),
        F.count_if(fast).cast("bigint").alias("too_fast"),
        F.count_if(slow).cast("bigint").alias("too_slow"),
    )
    return agg.withColumn(
        "outlier_share", (F.col("too_fast") + F.col("too_slow")) / F.col("rides_with_speed")
    )


def driver_speed_outliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return driver_speed_outliers(rides_with_clean_keys(spark, base_dir))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

_FARE_SUM = "coalesce(sum(TRY_CAST(fare AS DECIMAL(20,2))), 0)::DOUBLE"

RIDE_STAR_JOIN_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}), d AS ({DEDUP_DRIVER_SQL}), c AS ({DEDUP_CUSTOMER_SQL})
SELECT r.*, d.driver_name, d.driver_age, d.driver_gender, d.driver_experience_years,
       c.customer_name, c.customer_age, c.customer_gender, c.customer_location
FROM r LEFT JOIN d ON r.driver_id = d.driver_id LEFT JOIN c ON r.customer_id = c.customer_id
"""

DRIVER_PERFORMANCE_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}), d AS ({DEDUP_DRIVER_SQL}),
a AS (SELECT driver_id, count(*) AS n, count(DISTINCT customer_id) AS dc,
             sum(trip_duration) AS dur, sum(TRY_CAST(fare AS DECIMAL(20,2))) AS f,
             count(fare) AS nf
      FROM r WHERE driver_id IS NOT NULL GROUP BY driver_id)
SELECT d.driver_id, d.driver_name, d.driver_experience_years,
       coalesce(a.n, 0)::BIGINT AS ride_count, coalesce(a.dc, 0)::BIGINT AS distinct_customers,
       coalesce(a.dur, 0)::BIGINT AS total_duration, coalesce(a.f, 0)::DOUBLE AS total_fare,
       CASE WHEN a.nf > 0 THEN a.f::DOUBLE / a.nf END AS avg_fare
FROM d LEFT JOIN a ON d.driver_id = a.driver_id
"""

DRIVER_EXPERIENCE_SUMMARY_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}), d AS ({DEDUP_DRIVER_SQL}),
a AS (SELECT driver_id, count(*) AS n, sum(TRY_CAST(fare AS DECIMAL(20,2))) AS f,
             count(fare) AS nf, sum(trip_duration) AS dur, count(trip_duration) AS nd
      FROM r WHERE driver_id IS NOT NULL GROUP BY driver_id),
g AS (SELECT d.driver_experience_years, count(*) AS drivers, coalesce(sum(a.n), 0) AS ride_count,
             coalesce(sum(a.f), 0)::DOUBLE AS total_fare, coalesce(sum(a.nf), 0) AS nf,
             sum(a.dur) AS dur, coalesce(sum(a.nd), 0) AS nd
      FROM d LEFT JOIN a ON d.driver_id = a.driver_id GROUP BY d.driver_experience_years)
SELECT driver_experience_years, drivers::BIGINT AS drivers, ride_count::BIGINT AS ride_count,
       total_fare, CASE WHEN nf > 0 THEN total_fare / nf END AS avg_fare,
       CASE WHEN nd > 0 THEN dur::DOUBLE / nd END AS avg_duration
FROM g
"""

DRIVER_TOP10_BY_MONTH_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}),
m AS (SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, driver_id,
             count(*) AS ride_count, coalesce(sum(TRY_CAST(fare AS DECIMAL(20,2))), 0) AS f
      FROM r WHERE driver_id IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY pickup_month
                                   ORDER BY f DESC, ride_count DESC, driver_id) AS rk FROM m)
SELECT pickup_month, rk::INTEGER AS rank, driver_id, ride_count::BIGINT AS ride_count,
       f::DOUBLE AS total_fare
FROM k WHERE rk <= 10
"""

CUSTOMER_PREFERENCE_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}), c AS ({DEDUP_CUSTOMER_SQL}),
a AS (SELECT customer_id, count(*) AS ride_count, {_FARE_SUM} AS total_fare,
             avg(passenger_count) AS avg_passengers
      FROM r WHERE customer_id IS NOT NULL GROUP BY customer_id),
v AS (SELECT customer_id, vendor_id, row_number() OVER (PARTITION BY customer_id
              ORDER BY count(*) DESC, vendor_id) AS k
      FROM r WHERE customer_id IS NOT NULL AND vendor_id IS NOT NULL
      GROUP BY customer_id, vendor_id),
h AS (SELECT customer_id, hour(pickup_datetime) AS hr, row_number() OVER (
              PARTITION BY customer_id ORDER BY count(*) DESC, hour(pickup_datetime)) AS k
      FROM r WHERE customer_id IS NOT NULL GROUP BY customer_id, hour(pickup_datetime))
SELECT c.customer_id, c.customer_age, c.customer_gender, c.customer_location,
       a.ride_count::BIGINT AS ride_count, a.total_fare, a.avg_passengers::DOUBLE AS avg_passengers,
       v.vendor_id AS preferred_vendor_id, h.hr::INTEGER AS preferred_hour
FROM c JOIN a ON c.customer_id = a.customer_id
LEFT JOIN v ON v.customer_id = a.customer_id AND v.k = 1
LEFT JOIN h ON h.customer_id = a.customer_id AND h.k = 1
"""

REVENUE_BY_CUSTOMER_LOCATION_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}), c AS ({DEDUP_CUSTOMER_SQL})
SELECT lower(regexp_replace(c.customer_location, '^\\s+|\\s+$', '', 'g')) AS location_key,
       count(*)::BIGINT AS ride_count, count(DISTINCT r.customer_id)::BIGINT AS distinct_customers,
       {_FARE_SUM} AS total_fare
FROM r LEFT JOIN c ON r.customer_id = c.customer_id
GROUP BY 1
"""

CUSTOMER_AGE_GENDER_SUMMARY_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}), c AS ({DEDUP_CUSTOMER_SQL}),
j AS (SELECT r.*, CASE WHEN c.customer_age BETWEEN 18 AND 24 THEN '18-24'
                      WHEN c.customer_age BETWEEN 25 AND 34 THEN '25-34'
                      WHEN c.customer_age BETWEEN 35 AND 44 THEN '35-44'
                      WHEN c.customer_age BETWEEN 45 AND 54 THEN '45-54'
                      WHEN c.customer_age BETWEEN 55 AND 64 THEN '55-64'
                      WHEN c.customer_age BETWEEN 65 AND 80 THEN '65-80'
                      ELSE 'invalid' END AS age_band,
             CASE WHEN lower(trim(c.customer_gender)) IN ('male', 'm') THEN 'Male'
                  WHEN lower(trim(c.customer_gender)) IN ('female', 'f') THEN 'Female'
                  ELSE 'Unknown' END AS gender
      FROM r JOIN c ON r.customer_id = c.customer_id)
SELECT age_band, gender, count(*)::BIGINT AS ride_count,
       count(DISTINCT customer_id)::BIGINT AS distinct_customers, {_FARE_SUM} AS total_fare,
       avg(trip_duration)::DOUBLE AS avg_duration
FROM j GROUP BY ALL
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL})
SELECT customer_id, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       count(*)::BIGINT AS ride_count,
       count(DISTINCT pickup_datetime::DATE)::BIGINT AS active_days, {_FARE_SUM} AS total_fare,
       CASE WHEN count(*) > 1 THEN
         (date_diff('second', min(pickup_datetime), max(pickup_datetime))::DOUBLE / 86400.0)
         / (count(*) - 1) END AS avg_days_between
FROM r WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_DRIVER_PAIRS_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL})
SELECT customer_id, driver_id, count(*)::BIGINT AS ride_count,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       {_FARE_SUM} AS total_fare
FROM r WHERE customer_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY customer_id, driver_id HAVING count(*) >= 2
"""

CUSTOMER_MONTHLY_COHORTS_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}),
f AS (SELECT customer_id, date_trunc('month', min(pickup_datetime)) AS cohort
      FROM r WHERE customer_id IS NOT NULL GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort),
m AS (SELECT r.customer_id, date_trunc('month', pickup_datetime) AS month, count(*) AS n
      FROM r WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month, strftime(m.month, '%Y-%m') AS active_month,
       date_diff('month', f.cohort, m.month)::INTEGER AS months_since,
       any_value(s.cohort_size)::BIGINT AS cohort_size,
       count(*)::BIGINT AS active_customers, sum(m.n)::BIGINT AS rides
FROM m JOIN f ON m.customer_id = f.customer_id JOIN s ON s.cohort = f.cohort
GROUP BY f.cohort, m.month
"""

RIDE_PATTERNS_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL})
SELECT isodow(pickup_datetime)::INTEGER AS iso_weekday,
       hour(pickup_datetime)::INTEGER AS pickup_hour, count(*)::BIGINT AS ride_count,
       coalesce(sum(passenger_count), 0)::BIGINT AS total_passengers,
       avg(trip_duration)::DOUBLE AS avg_duration, {_FARE_SUM} AS total_fare
FROM r GROUP BY 1, 2
"""

DAILY_RIDE_SUMMARY_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL})
SELECT pickup_datetime::DATE AS ride_date, count(*)::BIGINT AS ride_count,
       count(DISTINCT driver_id)::BIGINT AS distinct_drivers,
       count(DISTINCT customer_id)::BIGINT AS distinct_customers,
       coalesce(sum(passenger_count), 0)::BIGINT AS total_passengers,
       coalesce(sum(trip_duration), 0)::BIGINT AS total_duration, {_FARE_SUM} AS total_fare,
       CASE WHEN count(fare) > 0 THEN {_FARE_SUM} / count(fare) END AS avg_fare
FROM r GROUP BY 1
"""

VENDOR_DAILY_KPIS_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL})
SELECT vendor_id, pickup_datetime::DATE AS ride_date, count(*)::BIGINT AS ride_count,
       avg(trip_duration)::DOUBLE AS avg_duration, {_FARE_SUM} AS total_fare,
       count(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) = 'Y')::BIGINT AS stored_rides,
       count(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) = 'Y')::DOUBLE / count(*)
         AS stored_share
FROM r GROUP BY 1, 2
"""

PASSENGER_COUNT_DISTRIBUTION_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL})
SELECT passenger_count, count(*)::BIGINT AS ride_count,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share, avg(fare) AS avg_fare,
       avg(trip_duration)::DOUBLE AS avg_duration
FROM r GROUP BY passenger_count
"""

FARE_ROLLUP_VENDOR_MONTH_WEEKDAY_SQL = f"""
WITH r AS (SELECT vendor_id, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
                  isodow(pickup_datetime)::INTEGER AS iso_weekday, fare
           FROM ({CLEAN_RIDE_SQL}))
SELECT (3 - (grouping(vendor_id) + grouping(pickup_month) + grouping(iso_weekday)))::INTEGER
         AS level,
       vendor_id, pickup_month, iso_weekday, count(*)::BIGINT AS ride_count,
       {_FARE_SUM} AS total_fare
FROM r GROUP BY ROLLUP (vendor_id, pickup_month, iso_weekday)
"""

TRIP_DISTANCE_SPEED_SQL = """
WITH d AS (
  SELECT id, trip_duration,
         CASE WHEN dropoff_latitude - pickup_latitude + dropoff_longitude - pickup_longitude
                   IS NOT NULL THEN 2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
           + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
             * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)))) END AS distance_km
  FROM ride_feed)
SELECT id, trip_duration, distance_km,
       CASE WHEN trip_duration > 0 THEN distance_km / (trip_duration / 3600.0) END AS speed_kmh
FROM d
"""

_CELL = """CASE WHEN {lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT ({lat} = 0 AND {lon} = 0)
        THEN floor({c} / 0.01)::INTEGER END"""


def _cell(lat: str, lon: str, which: str) -> str:
    return _CELL.format(lat=lat, lon=lon, c=lat if which == "lat" else lon)


PICKUP_GRID_HOURLY_COUNTS_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}),
c AS (SELECT {_cell('pickup_latitude', 'pickup_longitude', 'lat')} AS cell_lat,
             {_cell('pickup_latitude', 'pickup_longitude', 'lon')} AS cell_lon,
             hour(pickup_datetime)::INTEGER AS pickup_hour, trip_duration FROM r)
SELECT cell_lat, cell_lon, pickup_hour, count(*)::BIGINT AS ride_count,
       avg(trip_duration)::DOUBLE AS avg_duration
FROM c WHERE cell_lat IS NOT NULL GROUP BY ALL
"""

OD_FLOW_MATRIX_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}),
c AS (SELECT {_cell('pickup_latitude', 'pickup_longitude', 'lat')} AS from_lat,
             {_cell('pickup_latitude', 'pickup_longitude', 'lon')} AS from_lon,
             {_cell('dropoff_latitude', 'dropoff_longitude', 'lat')} AS to_lat,
             {_cell('dropoff_latitude', 'dropoff_longitude', 'lon')} AS to_lon,
             trip_duration, fare FROM r)
SELECT from_lat, from_lon, to_lat, to_lon, count(*)::BIGINT AS ride_count,
       avg(trip_duration)::DOUBLE AS avg_duration, {_FARE_SUM} AS total_fare
FROM c WHERE from_lat IS NOT NULL AND to_lat IS NOT NULL GROUP BY ALL
"""

HOURLY_SUPPLY_DEMAND_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL})
SELECT date_trunc('hour', pickup_datetime) AS hour_start, count(*)::BIGINT AS ride_count,
       count(DISTINCT driver_id)::BIGINT AS active_drivers,
       CASE WHEN count(DISTINCT driver_id) > 0
            THEN count(*)::DOUBLE / count(DISTINCT driver_id) END AS rides_per_driver,
       {_FARE_SUM} AS total_fare
FROM r GROUP BY 1
"""

CUSTOMER_CHURN_RISK_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}),
a AS (SELECT max(pickup_datetime::DATE) AS as_of FROM r),
c AS (SELECT customer_id, count(*)::BIGINT AS ride_count, {_FARE_SUM} AS total_fare,
             max(pickup_datetime) AS last_pickup
      FROM r WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, ride_count, total_fare, last_pickup,
       date_diff('day', last_pickup::DATE, as_of)::INTEGER AS days_since_last,
       date_diff('day', last_pickup::DATE, as_of) > 30 AS at_risk
FROM c, a
"""

DRIVER_SPEED_OUTLIERS_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}),
s AS (SELECT driver_id, trip_duration,
             CASE WHEN trip_duration > 0 AND dropoff_latitude - pickup_latitude
                       + dropoff_longitude - pickup_longitude IS NOT NULL THEN
               2 * 6371.0 * asin(least(1.0, sqrt(
                 pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
                 + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                   * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2))))
               / (trip_duration / 3600.0) END AS v
      FROM r WHERE driver_id IS NOT NULL)
SELECT driver_id, count(*)::BIGINT AS rides_with_speed,
       count(*) FILTER (WHERE v > 150.0)::BIGINT AS too_fast,
       count(*) FILTER (WHERE v < 1.0 AND trip_duration >= 600)::BIGINT AS too_slow,
       (count(*) FILTER (WHERE v > 150.0)
        + count(*) FILTER (WHERE v < 1.0 AND trip_duration >= 600))
         ::DOUBLE / count(*) AS outlier_share
FROM s WHERE v IS NOT NULL GROUP BY driver_id
"""
