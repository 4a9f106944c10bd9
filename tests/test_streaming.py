"""Streaming jobs on small landing folders built by the tests, run in several waves."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.plans import pipeline, quality
from ridelake.schemas import ALT_RIDE_SCHEMA, RIDE_FEED_COLUMNS, RIDE_FEED_SCHEMA
from ridelake.sources import csv_sink_append, feeds
from ridelake.streaming import dedup, idle, ingest, matching, watermark


def _ride(rid, pickup, src, landed, fare=1.0, driver="driver_id1000001", dur=60):
    p = dt.datetime.fromisoformat(pickup)
    return (
        rid, 1, p, p + dt.timedelta(seconds=dur), 1, 9.1, 45.4, 9.2, 45.5, "N", dur,
        driver, "cus_id1000002", fare, src, dt.datetime.fromisoformat(landed),
    )


def _land(spark, landing, rows):
    csv_sink_append(spark.createDataFrame(rows, RIDE_FEED_SCHEMA).coalesce(1), landing)


def test_ingest_takes_each_file_once_and_resumes(spark, tmp_path):
    land, raw, ck = (str(tmp_path / x) for x in ("land", "raw", "ck"))
    first = [_ride("id1", "2025-01-01 10:00:00", "f1", "2025-01-02 02:00:00")] * 2
    _land(spark, land, first)
    ingest.ingest_landed_files(spark, land, raw, ck)
    ingest.ingest_landed_files(spark, land, raw, ck)
    assert ingest.read_raw_zone(spark, raw).count() == 2
    _land(spark, land, [_ride("id2", "2025-01-02 10:00:00", "f2", "2025-01-03 02:00:00")])
    ingest.ingest_landed_files(spark, land, raw, ck)
    got = ingest.read_raw_zone(spark, raw).select(*RIDE_FEED_COLUMNS)
    assert sorted(r.id for r in got.collect()) == ["id1", "id1", "id2"]


def test_ingest_rejects_swapped_columns(spark, tmp_path):
    land, raw, ck = (str(tmp_path / x) for x in ("land", "raw", "ck"))
    rows = [_ride("id1", "2025-01-01 10:00:00", "f1", "2025-01-02 02:00:00")]
    df = spark.createDataFrame(rows, RIDE_FEED_SCHEMA)
    swapped = df.select("vendor_id", "id", *RIDE_FEED_COLUMNS[2:])
    csv_sink_append(swapped, land)
    with pytest.raises(Exception):
        ingest.ingest_landed_files(spark, land, raw, ck)
    if (tmp_path / "raw").exists():
        assert spark.read.schema(RIDE_FEED_SCHEMA).parquet(raw).count() == 0


def test_ingest_rejects_a_header_in_capitals(spark, tmp_path):
    land, raw, ck = (str(tmp_path / x) for x in ("land", "raw", "ck"))
    rows = [_ride("id1", "2025-01-01 10:00:00", "f1", "2025-01-02 02:00:00")]
    df = spark.createDataFrame(rows, RIDE_FEED_SCHEMA)
    csv_sink_append(df.toDF(*(c.upper() for c in df.columns)), land)
    with pytest.raises(Exception):
        ingest.ingest_landed_files(spark, land, raw, ck)
    if (tmp_path / "raw").exists():
        assert spark.read.schema(RIDE_FEED_SCHEMA).parquet(raw).count() == 0
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_writers_match_whichever_sends_first(spark, tmp_path):
    # Made-up rides of both writers; the second one writes times as text and puts keys first.
    land, alt, out, ck = (str(tmp_path / x) for x in ("land", "alt", "out", "ck"))

    def alt_rows(*rides):
        rows = [
            (r[0], r[12], r[11], r[1], str(r[2]), str(r[3]), *r[4:11], r[13]) for r in rides
        ]
        csv_sink_append(spark.createDataFrame(rows, ALT_RIDE_SCHEMA), alt)

    one = _ride("id1", "2025-01-01 10:00:00", "f1", "2025-01-02 02:00:00")
    two = _ride("id2", "2025-01-01 11:00:00", "f2", "2025-01-09 02:00:00", fare=2.0)
    _land(spark, land, [one, one])
    alt_rows(_ride("id2", "2025-01-01 11:00:00", "", "2025-01-02 02:00:00", fare=3.0))
    matching.run_writer_match(spark, land, alt, out, ck, 2)
    assert matching.matched_rides(spark, out).isEmpty()
    _land(spark, land, [two])
    alt_rows(one, one)
    for _ in range(2):
        matching.run_writer_match(spark, land, alt, out, ck, 2)
    got = matching.matched_rides(spark, out).collect()
    assert sorted((r.id, r.main_fare, r.alt_fare, r.differing) for r in got) == [
        ("id1", 1.0, 1.0, []), ("id2", 2.0, 3.0, ["fare"])
    ]
    # A copy completes nothing; a changed row matches what the other writer sent before. Nothing of this
    # is held in the query's state.
    _land(spark, land, [two, _ride("id1", "2025-01-01 10:00:00", "f3", "2025-01-10 02:00:00", fare=4.0)])
    alt_rows(one)
    matching.run_writer_match(spark, land, alt, out, ck, 2)
    got = matching.matched_rides(spark, out).collect()
    assert sorted((r.id, r.main_fare, r.alt_fare) for r in got) == [
        ("id1", 1.0, 1.0), ("id1", 4.0, 1.0), ("id2", 2.0, 3.0)
    ]
    assert not (tmp_path / "ck" / "state").exists()


def test_watermark_quarantines_rows_behind_earlier_files(spark, tmp_path):
    land, out, ck = (str(tmp_path / x) for x in ("land", "out", "ck"))
    _land(spark, land, [
        _ride("a", "2025-01-10 10:00:00", "f1", "2025-01-10 12:00:00", fare=1.25),
        _ride("b", "2025-01-05 09:30:00", "f2", "2025-01-10 13:00:00", fare=2.0),
    ])
    watermark.run_hourly_counts(spark, land, out, ck)
    _land(spark, land, [
        _ride("c", "2025-01-08 10:00:00", "f3", "2025-01-11 01:00:00", fare=3.0),
        _ride("d", "2025-01-08 09:59:59", "f3", "2025-01-11 01:00:00", fare=4.0),
        _ride("e", "2025-01-10 10:20:00", "f3", "2025-01-11 01:00:00", fare=5.0),
    ])
    sink = watermark.run_hourly_counts(spark, land, out, ck)
    late = {r.id: str(r.watermark) for r in watermark.late_rows(spark, sink).collect()}
    assert late == {"b": "2025-01-08 10:00:00", "d": "2025-01-08 10:00:00"}
    hours = {str(r.window_start): (r.ride_count, r.total_fare)
             for r in watermark.hourly_counts(spark, sink).collect()}
    assert hours == {"2025-01-10 10:00:00": (2, 6.25), "2025-01-08 10:00:00": (1, 3.0)}


def test_dedup_emits_each_id_once_from_its_first_file(spark, tmp_path):
    land, out, ck = (str(tmp_path / x) for x in ("land", "out", "ck"))
    _land(spark, land, [
        _ride("a", "2025-01-01 10:00:00", "f2", "2025-01-02 03:00:00", fare=9.0),
        _ride("a", "2025-01-01 10:00:00", "f1", "2025-01-02 02:00:00", fare=7.0),
        _ride("a", "2025-01-01 10:00:00", "f1", "2025-01-02 02:00:00", fare=5.0),
    ])
    dedup.run_ride_dedup(spark, land, out, ck)
    _land(spark, land, [
        _ride("a", "2025-01-01 10:00:00", "f3", "2025-01-03 02:00:00", fare=1.0),
        _ride("b", "2025-01-02 10:00:00", "f3", "2025-01-03 02:00:00", fare=2.0),
    ])
    dedup.run_ride_dedup(spark, land, out, ck)
    got = {r.id: (r.src_file, r.fare) for r in dedup.emitted_rides(spark, out).collect()}
    assert got == {"a": ("f1", 5.0), "b": ("f3", 2.0)}


def test_daily_refresh_is_rerun_safe_and_rejection_keeps_tables(spark, tmp_path):
    # Small made-up feeds for the test: clean ones publish, a dirty one is rejected.
    trips = spark.createDataFrame(
        [_ride(f"id{i}", "2025-01-01 10:00:00", "f", "2025-01-02 00:00:00")[:11]
         for i in range(1, 21)],
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RIDE_FEED_SCHEMA.fields[:11]),
    )
    drivers = spark.createDataFrame(
        [("driver_id1000001", "Ann Lee", 30, "Female", 3), ("driver_id1000002", "Bo Li", 40,
                                                             "Male", 7)],
        "driver_id string, driver_name string, driver_age int, driver_gender string, "
        "driver_experience_years int",
    )
    customers = spark.createDataFrame(
        [("cus_id1000003", "Cy Ng", 25, "Male", "Milano")],
        "customer_id string, customer_name string, customer_age int, customer_gender string, "
        "customer_location string",
    )
    db, run = "ridelake_test_daily", str(tmp_path / "run")
    first = pipeline.publish_rides(spark, trips, drivers, customers, run, db)
    assert {(r.table_name, r.status, r.rows_published) for r in first.collect()} == {
        ("customer", "published", 1), ("driver", "published", 2), ("ride", "published", 20)
    }
    before = sorted(spark.table(f"{db}.ride").collect())
    again = pipeline.publish_rides(spark, trips, drivers, customers, run, db)
    assert {r.status for r in again.collect()} == {"published"}
    assert sorted(spark.table(f"{db}.ride").collect()) == before
    fewer = pipeline.publish_rides(spark, trips.limit(5), drivers, customers, run, db)
    assert {r.rows_published for r in fewer.collect()} == {1, 2, 5}
    pipeline.publish_rides(spark, trips, drivers, customers, run, db)
    assert sorted(spark.table(f"{db}.ride").collect()) == before
    dirty = customers.withColumn("customer_age", F.lit(None).cast("int")).unionByName(customers)
    out = pipeline.publish_rides(
        spark, trips, drivers, dirty, run, db
    )
    assert {r.status for r in out.collect()} == {"rejected"}
    assert sorted(spark.table(f"{db}.ride").collect()) == before
    assert spark.table(f"{db}.customer").count() == 1


def test_daily_run_publishes_the_valid_trips(spark, sf0001):
    valid = quality.validate_trips(feeds.trip_train(spark, sf0001)).where("valid").count()
    for _ in range(2):
        out = pipeline.daily_warehouse_refresh_job(spark, sf0001).collect()
        assert {(r.table_name, r.status, r.rows_published) for r in out} == {
            ("customer", "published", 50_000),
            ("driver", "published", 7_000),
            ("ride", "published", valid),
        }


def test_idle_spells_are_reported_once(spark, tmp_path):
    # Made-up rides. An idle time of 24 hours and a watermark 48 hours behind the latest pickup.
    land, out, ck = (str(tmp_path / x) for x in ("land", "out", "ck"))
    other = "driver_id1000009"

    def spells():
        idle.run_idle_spells(spark, land, out, ck, idle_hours=24)
        found = idle.idle_spells(spark, out).collect()
        return sorted((r.driver_id, str(r.active_since), str(r.idle_since), r.ride_count) for r in found)

    _land(spark, land, [
        _ride("id1", "2025-01-01 10:00:00", "f1", "2025-01-05 02:00:00"),
        _ride("id2", "2025-01-02 10:00:00", "f1", "2025-01-05 02:00:00"),  # exactly 24 hours later
        _ride("id3", "2025-01-04 10:00:00", "f1", "2025-01-05 02:00:00", driver=other),
    ])
    assert spells() == []
    # On time, and between two stretches of the driver that it joins.
    _land(spark, land, [
        _ride("id4", "2025-01-04 08:00:00", "f2", "2025-01-06 02:00:00"),
        _ride("id5", "2025-01-03 09:00:00", "f2", "2025-01-06 02:00:00"),
    ])
    assert spells() == []
    _land(spark, land, [_ride("id6", "2025-01-08 10:00:01", "f3", "2025-01-09 02:00:00", driver=other)])
    first = [
        (1000001, "2025-01-01 10:00:00", "2025-01-04 08:00:00", 4),
        (1000009, "2025-01-04 10:00:00", "2025-01-04 10:00:00", 1),
    ]
    assert spells() == first
    assert spells() == first
    # Too late to change a reported spell; the next ride begins a new stretch.
    _land(spark, land, [
        _ride("id7", "2025-01-05 07:00:00", "f4", "2025-01-10 02:00:00"),
        _ride("id8", "2025-01-09 07:00:00", "f4", "2025-01-10 02:00:00"),
        _ride("id9", "2025-01-20 07:00:00", "f4", "2025-01-21 02:00:00", driver=other),
    ])
    assert spells() == sorted([
        *first,
        (1000001, "2025-01-09 07:00:00", "2025-01-09 07:00:00", 1),
        (1000009, "2025-01-08 10:00:01", "2025-01-08 10:00:01", 1),
    ])
