"""Ride versions and active customers, against reference SQL and by hand."""

from __future__ import annotations

import datetime

import pytest
from oracle_compare import assert_same_rows, duckdb_rows

from ridelake.plans import activity, history
from ridelake.sources import feeds


def test_history_matches_reference_sql(spark, sf001, odd_dir):
    for base in (sf001, odd_dir):
        job = history.ride_version_history_job(spark, base)
        assert_same_rows(job, base, history.RIDE_VERSION_HISTORY_SQL)


def test_changes_between_two_landings(spark, sf0001):
    rides = feeds.ride_feed(spark, sf0001).first().asDict()
    # Made-up landings of three rides.
    landings = [("id1", 1, 5.0), ("id1", 3, 6.0), ("id1", 4, 5.0), ("id2", 1, 5.0), ("id2", 3, 7.0),
                ("id3", 3, None), ("id3", 4, None)]
    rows = [
        rides | {"id": i, "fare": fare, "landed_at": datetime.datetime(2025, 1, day)}
        for i, day, fare in landings
    ]
    schema = feeds.ride_feed(spark, sf0001).schema
    feed = spark.createDataFrame([tuple(r[f] for f in schema.names) for r in rows], schema)
    versions = history.ride_version_history(feed)
    assert versions.count() == 6

    def changes(since, until):
        found = history.ride_changes(versions, f"2025-01-0{since}", f"2025-01-0{until}")
        return {(r.id, r.change, tuple(r.changed)) for r in found.collect()}

    assert changes(2, 3) == {
        ("id1", "changed", ("fare",)), ("id2", "changed", ("fare",)), ("id3", "added", ())
    }
    assert changes(2, 4) == {("id2", "changed", ("fare",)), ("id3", "added", ())}
    assert changes(4, 5) == set()


def test_active_customers_stay_within_their_error(spark, sf001, odd_dir):
    for base in (sf001, odd_dir):
        columns, exact = duckdb_rows(base, activity.EXACT_ACTIVE_CUSTOMERS_SQL)
        got = activity.active_customers_rolling_job(spark, base)
        assert got.columns == columns
        found = {r.ride_date: tuple(r)[1:] for r in got.collect()}
        assert found.keys() == {row[0] for row in exact}
        for day, *numbers in exact:
            for estimate, number in zip(found[day], numbers, strict=True):
                assert abs(estimate - number) <= 0.05 * number + 2


def test_any_range_is_answered_from_the_sketches(spark):
    day = datetime.date(2025, 1, 1)
    rows = [(datetime.datetime(2025, 1, d), c) for d in (1, 2, 5) for c in range(10 * d)]
    rides = spark.createDataFrame([*rows, (datetime.datetime(2025, 1, 9), None)],
                                  "pickup_datetime timestamp_ntz, customer_id int")
    sketches = activity.daily_customer_sketches(rides)
    later = [day + datetime.timedelta(n) for n in range(10)]
    ranges = [(later[0], later[1]), (later[2], later[3]), (later[0], later[9])]
    ranges = spark.createDataFrame(ranges, "first_date date, last_date date")
    got = activity.active_customers(sketches, ranges).collect()
    assert [r.customers for r in sorted(got)] == pytest.approx([20, 50, 0], abs=1)
