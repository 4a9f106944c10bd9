"""Hand-made rows with the values that jobs must give for them. All names and rides are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridelake.functions import haversine_km
from ridelake.operators.rows import row_per_key_by_file
from ridelake.plans import approximate, models, quality
from ridelake.sources import csv_scan_infer, csv_sink_overwrite, csv_sink_timestamp_format
from ridelake.sources.csv import csv_scan_schema


def test_distance_is_null_without_a_coordinate(spark):
    df = spark.createDataFrame(
        [(52.0, 21.0, None, 21.0), (52.0, 21.0, 52.0, 21.0)], "a double, b double, c double, d double"
    )
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got == [None, 0.0]


def test_latest_file_wins_across_a_clock_change(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 'early', TIMESTAMP_NTZ'2025-03-09 02:30:00', 'b'),"
        " (1, 'late', TIMESTAMP_NTZ'2025-03-09 03:10:00', 'a'), (2, 'none', NULL, 'a'),"
        " (2, 'some', TIMESTAMP_NTZ'2025-01-01 00:00:00', 'a') AS t(id, v, landed_at, src_file)"
    )
    latest = row_per_key_by_file(df, ["id"])
    assert {r.id: r.v for r in latest.collect()} == {1: "late", 2: "some"}
    first = row_per_key_by_file(df, ["id"], latest=False)
    assert {r.id: r.v for r in first.collect()} == {1: "early", 2: "some"}
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange")


def test_csv_keeps_line_breaks_in_text(spark, tmp_path):
    text = ["Ann\nLee", 'quote " and \\ slash', " blank ", "", None, "a\r\nb"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(text)], "i int, t string")
    csv_sink_overwrite(df, str(tmp_path / "t"))
    got = csv_scan_schema(spark, str(tmp_path / "t"), df.schema).orderBy("i").collect()
    assert [r.t for r in got] == text


def test_inferred_types_are_numbers_times_or_text(spark, tmp_path):
    df = spark.createDataFrame([("true", "12345678901234567890", "7")], "a string, b string, c string")
    csv_sink_overwrite(df, str(tmp_path / "t"))
    assert [t for _, t in csv_scan_infer(spark, str(tmp_path / "t")).dtypes] == [
        "string",
        "double",
        "int",
    ]


def test_gate_takes_names_with_line_breaks(spark):
    customers = spark.createDataFrame(
        [(1000001, "Ann\nLee", 30, "Female", "Lyon")],
        "customer_id int, customer_name string, customer_age int, customer_gender string, "
        "customer_location string",
    )
    assert quality.verdict(quality.gate_reports({"customer": customers})).first().passed


def test_equal_rows_are_sampled_apart(spark):
    df = spark.range(20_000).select(F.lit("same").alias("v"))
    assert 9_000 < approximate.sample_rows(df, 0.5, 1).count() < 11_000


def test_hotspots_count_stray_pickups(spark):
    points = [(52 + i % 7 / 100, 21 + i % 5 / 100) for i in range(3000)] + [(-80.0, 170.0)]
    df = spark.createDataFrame(points, "pickup_latitude double, pickup_longitude double")
    got = models.pickup_hotspots(df, k=3).collect()
    assert sum(r.ride_count for r in got) == 3001
    assert all(r.center_lat > 50 for r in got)


def test_times_are_written_in_the_format_asked_for(spark, tmp_path):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 02:30:00' AS t")
    csv_sink_timestamp_format(df, str(tmp_path / "t"), "dd.MM.yyyy HH:mm")
    assert [r.value for r in spark.read.text(str(tmp_path / "t")).collect()] == [
        "t",
        "09.03.2025 02:30",
    ]
