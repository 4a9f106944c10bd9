"""Time-line jobs compared with reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import pytest
from oracle_compare import assert_same_rows

from ridelake.plans import timelines

CASES = [
    (timelines.concurrent_rides_peak_job, timelines.CONCURRENT_RIDES_PEAK_SQL),
    (timelines.driver_utilization_daily_job, timelines.DRIVER_UTILIZATION_DAILY_SQL),
    (timelines.driver_shift_sessions_job, timelines.DRIVER_SHIFT_SESSIONS_SQL),
    (timelines.customer_ride_gaps_job, timelines.CUSTOMER_RIDE_GAPS_SQL),
    (timelines.driver_daily_earnings_job, timelines.DRIVER_DAILY_EARNINGS_SQL),
    (timelines.daily_rides_moving_average_job, timelines.DAILY_RIDES_MOVING_AVERAGE_SQL),
    (timelines.duration_percentiles_by_hour_job, timelines.DURATION_PERCENTILES_BY_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def _rides(spark, rows):
    return spark.createDataFrame(
        rows,
        "driver_id int, customer_id int, pickup_datetime timestamp_ntz, "
        "dropoff_datetime timestamp_ntz, fare double",
    ).selectExpr("*", "1 AS id")


def _ts(text):
    import datetime

    return datetime.datetime.fromisoformat(text)


def test_overlaps_count_once_and_split_at_midnight(spark):
    rides = _rides(
        spark,
        [
            (1, 1, _ts("2025-01-01 23:00:00"), _ts("2025-01-02 01:00:00"), 1.0),
            (1, 1, _ts("2025-01-01 23:30:00"), _ts("2025-01-02 00:30:00"), 1.0),
            (1, 1, _ts("2025-01-01 23:30:00"), _ts("2025-01-02 00:30:00"), 1.0),
            (1, 1, _ts("2025-01-03 10:00:00"), _ts("2025-01-03 09:00:00"), 1.0),
            (1, 1, _ts("2025-01-03 10:00:00"), None, 1.0),
        ],
    )
    got = {
        str(r.ride_date): r.busy_seconds
        for r in timelines.driver_utilization_daily(rides).collect()
    }
    assert got == {"2025-01-01": 3600, "2025-01-02": 3600}
    peaks = {str(r.ride_date): (r.peak_rides, str(r.peak_start))
             for r in timelines.concurrent_rides_peak(rides).collect()}
    assert peaks["2025-01-01"] == (3, "2025-01-01 23:30:00")
    assert peaks["2025-01-02"] == (3, "2025-01-02 00:00:00")


def test_shifts_stitch_across_midnight(spark):
    rides = _rides(
        spark,
        [
            (7, 1, _ts("2025-01-01 23:30:00"), _ts("2025-01-01 23:50:00"), 1.25),
            (7, 1, _ts("2025-01-02 00:20:00"), _ts("2025-01-02 00:40:00"), 2.5),
            (7, 1, _ts("2025-01-02 02:00:00"), None, None),
            (7, 1, _ts("2025-01-02 02:00:00"), _ts("2025-01-02 02:05:00"), 1.0),
        ],
    )
    got = sorted(
        (str(r.shift_start), str(r.shift_end), r.rides, r.total_fare)
        for r in timelines.driver_shift_sessions(rides).collect()
    )
    assert got == [
        ("2025-01-01 23:30:00", "2025-01-02 00:40:00", 2, 3.75),
        ("2025-01-02 02:00:00", "2025-01-02 02:05:00", 2, 1.0),
    ]


def test_gaps_share_previous_pickup_at_same_instant(spark):
    rides = _rides(
        spark,
        [
            (1, 5, _ts("2025-01-01 10:00:00"), None, 1.0),
            (1, 5, _ts("2025-01-03 10:00:00"), None, 1.0),
            (1, 5, _ts("2025-01-03 10:00:00"), None, 1.0),
        ],
    )
    got = sorted(
        (str(r.pickup_datetime), r.gap_seconds)
        for r in timelines.customer_ride_gaps(rides).collect()
    )
    assert got == [
        ("2025-01-01 10:00:00", None),
        ("2025-01-03 10:00:00", 172800),
        ("2025-01-03 10:00:00", 172800),
    ]
