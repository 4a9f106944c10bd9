"""Reports compared with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest
from oracle_compare import assert_same_rows

from ridelake.plans import dimensions, reports

CASES = [
    (reports.driver_performance_job, reports.DRIVER_PERFORMANCE_SQL),
    (reports.ride_star_join_job, reports.RIDE_STAR_JOIN_SQL),
    (reports.driver_experience_summary_job, reports.DRIVER_EXPERIENCE_SUMMARY_SQL),
    (reports.driver_top10_by_month_job, reports.DRIVER_TOP10_BY_MONTH_SQL),
    (reports.customer_preference_job, reports.CUSTOMER_PREFERENCE_SQL),
    (reports.revenue_by_customer_location_job, reports.REVENUE_BY_CUSTOMER_LOCATION_SQL),
    (reports.customer_age_gender_summary_job, reports.CUSTOMER_AGE_GENDER_SUMMARY_SQL),
    (reports.customer_lifetime_summary_job, reports.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (reports.customer_driver_pairs_job, reports.CUSTOMER_DRIVER_PAIRS_SQL),
    (reports.customer_monthly_cohorts_job, reports.CUSTOMER_MONTHLY_COHORTS_SQL),
    (reports.ride_patterns_job, reports.RIDE_PATTERNS_SQL),
    (reports.daily_ride_summary_job, reports.DAILY_RIDE_SUMMARY_SQL),
    (reports.vendor_daily_kpis_job, reports.VENDOR_DAILY_KPIS_SQL),
    (reports.passenger_count_distribution_job, reports.PASSENGER_COUNT_DISTRIBUTION_SQL),
    (reports.fare_rollup_vendor_month_weekday_job, reports.FARE_ROLLUP_VENDOR_MONTH_WEEKDAY_SQL),
    (reports.trip_distance_speed_job, reports.TRIP_DISTANCE_SPEED_SQL),
    (reports.pickup_grid_hourly_counts_job, reports.PICKUP_GRID_HOURLY_COUNTS_SQL),
    (reports.od_flow_matrix_job, reports.OD_FLOW_MATRIX_SQL),
    (reports.hourly_supply_demand_job, reports.HOURLY_SUPPLY_DEMAND_SQL),
    (reports.customer_churn_risk_job, reports.CUSTOMER_CHURN_RISK_SQL),
    (reports.driver_speed_outliers_job, reports.DRIVER_SPEED_OUTLIERS_SQL),
    (dimensions.customer_dimension_dedup_job, dimensions.CUSTOMER_DIMENSION_DEDUP_SQL),
    (dimensions.driver_dimension_dedup_job, dimensions.DRIVER_DIMENSION_DEDUP_SQL),
    (dimensions.dimension_duplicate_keys_job, dimensions.DIMENSION_DUPLICATE_KEYS_SQL),
    (dimensions.dimension_domain_checks_job, dimensions.DIMENSION_DOMAIN_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_preference_ties_go_to_the_lowest_and_idle_drivers_get_zeros(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    t = dt.datetime(2025, 1, 6, 9, 0, 0)
    rides = spark.createDataFrame(
        [(1, 1, t, t, 1, 0.0, 0.0, 0.0, 0.0, "N", 60, 10, 5, 6.0),
         (2, 2, t.replace(hour=10), t, None, 0.0, 0.0, 0.0, 0.0, "N", 60, 10, 5, None)],
        "id int, vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
        "passenger_count int, pickup_longitude double, pickup_latitude double, "
        "dropoff_longitude double, dropoff_latitude double, store_and_fwd_flag string, "
        "trip_duration int, driver_id int, customer_id int, fare double",
    )
    customers = spark.createDataFrame(
        [(5, "Ann", 30, "Female", "Lyon")],
        "customer_id int, customer_name string, customer_age int, customer_gender string, "
        "customer_location string",
    )
    pref = reports.customer_preference(rides, customers).first()
    assert (pref.preferred_vendor_id, pref.preferred_hour, pref.avg_passengers) == (1, 9, 1.0)
    assert pref.total_fare == 6.0 and pref.ride_count == 2
    drivers = spark.createDataFrame(
        [(10, "Bo", 40, "Male", 3), (11, "Cy", 50, "Male", 9)],
        "driver_id int, driver_name string, driver_age int, driver_gender string, "
        "driver_experience_years int",
    )
    perf = {r.driver_id: r for r in reports.driver_performance(rides, drivers).collect()}
    assert (perf[10].ride_count, perf[10].total_fare, perf[10].avg_fare) == (2, 6.0, 6.0)
    idle = perf[11]
    assert (idle.ride_count, idle.distinct_customers, idle.total_duration, idle.total_fare,
            idle.avg_fare) == (0, 0, 0, 0.0, None)
    assert rides.where(F.col("fare").isNull()).count() == 1
