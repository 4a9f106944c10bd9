"""Quality checks and ride-layout jobs compared with reference SQL, plus edge cases."""

from __future__ import annotations

import math

import pytest

from ridelake.plans import quality


def test_min_value_edges(spark):
    df = spark.createDataFrame(
        [(0.0,), (-0.0,), (None,), (math.nan,), (-0.1,), (-math.inf,), (3.5,)], "fare double"
    )
    row = quality.min_value_report(df).collect()[0]
    assert row.violations == 2 and row.passed is False


def test_null_counts_ignore_nan_and_empty_text(spark):
    df = spark.createDataFrame([(math.nan, ""), (None, None), (1.0, "x")], "a double, b string")
    got = {r.column_name: r.violations for r in quality.null_counts(df, "t").collect()}
    assert got == {"a": 1, "b": 1}


def test_schema_match_names_the_position(spark):
    swapped = spark.createDataFrame([], "customer_name string, customer_id int")
    rows = {r.position: r for r in quality.schema_match(spark, swapped, "customer").collect()}
    assert rows[1].passed is False and rows[1].actual == "customer_name:string"
    assert rows[5].actual is None and rows[5].expected == "customer_location:string"


def test_schema_check_reads_many_rows_in_several_files(spark, tmp_path):
    """One customer at the very end has an age that is no number."""
    rows = spark.range(0, 150_000, 1, 1).selectExpr(
        "id AS customer_id", "'Ann' AS customer_name",
        "IF(id = 149999, 'old', '30') AS customer_age", "'Female' AS customer_gender",
        "'Lyon' AS customer_location",
    )
    inferred = quality.write_and_infer(rows, str(tmp_path / "customer"))
    assert len(list((tmp_path / "customer").glob("*.csv"))) == 2
    report = quality.schema_match_report(spark, {"customer": inferred}).collect()
    assert [r.position for r in report if not r.passed] == [3]


def test_gate_passes_clean_tables_and_fails_each_rule(spark, tmp_path):
    customers = spark.createDataFrame(
        [(1000001, "Ann", 30, "Female", "Lyon")],
        "customer_id int, customer_name string, customer_age int, customer_gender string, "
        "customer_location string",
    )
    drivers = spark.createDataFrame(
        [(1000002, "Bob", 40, "Male", 5)],
        "driver_id int, driver_name string, driver_age int, driver_gender string, "
        "driver_experience_years int",
    )
    ride_sql = (
        "SELECT 7 AS id, 1 AS vendor_id, TIMESTAMP_NTZ'2025-01-01 10:00:00' AS pickup_datetime,"
        " TIMESTAMP_NTZ'2025-01-01 10:10:00' AS dropoff_datetime, 1 AS passenger_count,"
        " 21.0D AS pickup_longitude, 52.0D AS pickup_latitude, 21.1D AS dropoff_longitude,"
        " 52.1D AS dropoff_latitude, 'N' AS store_and_fwd_flag, 600 AS trip_duration,"
        " 1000002 AS driver_id, 1000001 AS customer_id, {fare} AS fare"
    )
    good = spark.sql(ride_sql.format(fare="60.0D"))
    tables = {"customer": customers, "driver": drivers, "ride": good}
    ok = quality.verdict(quality.gate_reports(tables)).collect()[0]
    assert ok.passed is True and ok.failed_checks == 0 and ok.failed == []

    bad = spark.sql(ride_sql.format(fare="-1.0D"))
    res = quality.verdict(
        quality.gate_reports({**tables, "ride": bad})
    ).collect()[0]
    assert res.passed is False and res.failed == ["ride.min_value.fare"]

    # One NULL fare among known ones: an all-NULL column would also infer as string.
    nulls = good.unionByName(spark.sql(ride_sql.format(fare="CAST(NULL AS DOUBLE)")))
    res = quality.verdict(
        quality.gate_reports({**tables, "ride": nulls})
    ).collect()[0]
    assert res.failed == ["ride.not_null.fare"]

    empty = customers.limit(0)
    res = quality.verdict(
        quality.gate_reports({**tables, "customer": empty})
    ).collect()[0]
    assert res.passed is False and "customer.schema." in res.failed


@pytest.mark.parametrize(
    "ddl,bad_position",
    [
        ("customer_id int, customer_name string, customer_age int, customer_gender string, "
         "Customer_location string", 5),
        ("customer_id bigint, customer_name string, customer_age int, customer_gender string, "
         "customer_location string", 1),
        ("customer_id int, customer_name string, customer_age int, customer_gender string, "
         "customer_location string, extra string", 6),
        ("customer_id int, customer_name string, customer_age int, customer_gender string", 5),
    ],
    ids=["case", "type", "extra", "missing"],
)
def test_schema_drift_fails_at_its_position(spark, ddl, bad_position):
    df = spark.createDataFrame([], ddl)
    rows = {r.position: r.passed for r in quality.schema_match(spark, df, "customer").collect()}
    assert rows[bad_position] is False
    assert all(ok for pos, ok in rows.items() if pos != bad_position)


def _trip_rows(spark, rows):
    from ridelake.schemas import TRIP_SCHEMA

    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_validation_names_every_broken_rule_and_nulls_only_break_missing(spark):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1, 10, 0, 0)
    t1 = dt.datetime(2025, 1, 1, 10, 10, 0)
    # Made-up trips with deliberately bad values for the test.
    rows = [
        ("id1", 1, t0, t1, 1, 9.1, 45.4, 9.2, 45.5, "N", 600),
        ("id2", 1, t1, t0, 0, 0.0, 0.0, 200.0, 45.5, "n", 0),
        ("id3", None, t0, None, None, 9.1, 45.4, 9.2, 45.5, None, None),
    ]
    got = {r.id: (r.reasons, r.valid)
           for r in quality.validate_trips(_trip_rows(spark, rows)).collect()}
    assert got["id1"] == ([], True)
    assert got["id2"] == (["coordinates", "duration", "flag", "passengers", "time_order"], False)
    assert got["id3"] == (["missing"], False)


def test_fare_issues_are_checked_in_order(spark):
    df = spark.createDataFrame(
        [("a", 600, None), ("b", None, -1.0), ("c", None, 5.0), ("d", 600, 60.004),
         ("e", 600, 60.006), ("f", 600, 60.0)],
        "id string, trip_duration int, fare double",
    )
    got = {r.id: r.issue for r in quality.fare_recompute_check(df).collect()}
    assert got == {"a": "null", "b": "negative", "c": "mismatch", "e": "mismatch"}


def test_late_arrival_needs_more_than_one_day(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [("a", "f", dt.datetime(2025, 1, 1, 23, 59, 59), dt.datetime(2025, 1, 2, 0, 0, 1)),
         ("b", "f", dt.datetime(2025, 1, 1, 0, 0, 0), dt.datetime(2025, 1, 3, 0, 0, 0)),
         ("c", "f", dt.datetime(2025, 1, 1, 12, 0, 0), dt.datetime(2025, 1, 2, 23, 0, 0))],
        "id string, src_file string, pickup_datetime timestamp_ntz, landed_at timestamp_ntz",
    )
    got = {r.id: r.days_late for r in quality.late_arrivals(df).collect()}
    assert got == {"b": 2}
