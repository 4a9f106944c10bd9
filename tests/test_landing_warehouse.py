"""Landing CSV round trips, the warehouse catalog and gated publishing."""

from __future__ import annotations

import pytest
from oracle_compare import assert_same_rows

from ridelake.plans import cleaning, landing, warehouse

CASES = [
    (landing.landing_csv_write_job, landing.LANDING_CSV_WRITE_SQL),
    (landing.warehouse_typed_read_job, landing.WAREHOUSE_TYPED_READ_SQL),
    (warehouse.warehouse_overwrite_load_job, cleaning.CLEAN_RIDE_SQL),
    (warehouse.ride_partitioned_publish_job, warehouse.RIDE_PARTITIONED_PUBLISH_SQL),
    (cleaning.clean_ride_ids_job, cleaning.CLEAN_RIDE_SQL),
    (cleaning.clean_customer_ids_job, cleaning.CLEAN_CUSTOMER_SQL),
    (cleaning.clean_driver_ids_job, cleaning.CLEAN_DRIVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_inferred_schema_of_landed_rides(spark, sf0001):
    got = [tuple(r) for r in landing.landing_csv_infer_read_job(spark, sf0001).collect()]
    types = {name: t for _, name, t in got}
    assert [n for _, n, _ in sorted(got)][:3] == ["id", "vendor_id", "pickup_datetime"]
    assert types["id"] == types["driver_id"] == types["customer_id"] == "string"
    assert types["vendor_id"] == types["trip_duration"] == "int"
    assert types["fare"] == types["pickup_latitude"] == "double"
    assert types["pickup_datetime"] == types["dropoff_datetime"] == "timestamp"


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    from ridelake.sources import csv_scan_schema, csv_sink_overwrite

    rows = [(" lead", 'say "hi", twice', ""), (None, "a,b", "trail ")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    csv_sink_overwrite(df, str(tmp_path / "t"))
    csv_sink_overwrite(df, str(tmp_path / "t"))
    back = csv_scan_schema(spark, str(tmp_path / "t"), df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_infer_edge_values(spark, tmp_path):
    from ridelake.sources import csv_scan_infer

    path = tmp_path / "e.csv"
    path.write_text("a,b,c,d\n0012345,3000000000,2016-03-14 17:24:55,\n")
    df = csv_scan_infer(spark, str(path))
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "int", "bigint", "timestamp", "string"
    ]
    assert df.first()["a"] == 12345 and df.first()["d"] is None


def test_landed_files_stay_small_and_all_count_for_the_types(spark, tmp_path):
    """A file is read by one task, so many rows from one task become several files."""
    from ridelake.sources import csv_scan_infer, csv_sink_overwrite

    path = str(tmp_path / "many")
    last = "CASE WHEN id = 249999 THEN 'x' ELSE '1' END AS late"
    csv_sink_overwrite(spark.range(0, 250_000, 1, 1).selectExpr("id", last), path)
    assert len(list((tmp_path / "many").glob("*.csv"))) == 3
    assert csv_scan_infer(spark, path).dtypes == [("id", "int"), ("late", "string")]


def test_create_tables_keeps_existing_rows(spark, sf0001, tmp_path):
    db = "ridelake_test_keep"
    schemas = warehouse.clean_schemas(spark, sf0001)
    warehouse.create_warehouse_tables(spark, db, str(tmp_path / "wh"), schemas)
    warehouse.overwrite_load(cleaning.clean_driver_ids_job(spark, sf0001), f"{db}.driver")
    before = spark.table(f"{db}.driver").count()
    warehouse.create_warehouse_tables(spark, db, str(tmp_path / "wh"), schemas)
    assert spark.table(f"{db}.driver").count() == before > 0
    desc = warehouse.describe_tables(spark, db).collect()
    assert len(desc) == 24
    ride_types = {r.column_name: r.data_type for r in desc if r.table_name == "ride"}
    assert ride_types["pickup_datetime"] == "timestamp_ntz" and ride_types["id"] == "int"


def test_rejected_publish_leaves_earlier_tables(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    base = sf0001
    rides = cleaning.clean_rides(cleaning.feeds.ride_feed(spark, base))
    good = {
        "customer": spark.createDataFrame(
            [(1000001, "Ann", 30, "Female", "Lyon")],
            "customer_id int, customer_name string, customer_age int, "
            "customer_gender string, customer_location string",
        ),
        "driver": spark.createDataFrame(
            [(1000002, "Bob", 40, "Male", 5)],
            "driver_id int, driver_name string, driver_age int, driver_gender string, "
            "driver_experience_years int",
        ),
        "ride": rides.dropna().where(F.col("fare") >= 0),
    }
    db = "ridelake_test_gate"
    out = warehouse.gated_publish(spark, good, db, str(tmp_path / "wh"), str(tmp_path / "s1"))
    got = {r.table_name: (r.status, r.rows_published) for r in out.collect()}
    n = good["ride"].count()
    assert got == {"customer": ("published", 1), "driver": ("published", 1),
                   "ride": ("published", n)}

    dirty = {**good, "ride": rides}
    out = warehouse.gated_publish(spark, dirty, db, str(tmp_path / "wh"), str(tmp_path / "s2"))
    assert {r.status for r in out.collect()} == {"rejected"}
    assert {r.rows_published for r in out.collect()} == {0}
    assert spark.table(f"{db}.ride").count() == n


def test_partitioned_publish_replaces_only_present_dates(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    rides = cleaning.clean_rides(cleaning.feeds.ride_feed(spark, sf0001))
    path = str(tmp_path / "by_date")
    warehouse.publish_by_pickup_date(rides, path)
    first = {r.pickup_date: r.rows for r in warehouse.partition_counts(spark, path).collect()}
    one_day = rides.where(F.to_date("pickup_datetime") == F.lit("2025-03-01")).limit(1)
    warehouse.publish_by_pickup_date(one_day, path)
    second = {r.pickup_date: r.rows for r in warehouse.partition_counts(spark, path).collect()}
    changed = {d for d in first if first[d] != second.get(d)}
    assert {str(d) for d in changed} <= {"2025-03-01"}


def test_second_load_replaces_the_first_and_sources_survive(spark, tmp_path):
    db = "ridelake_test_loads"
    schema = "driver_id int, driver_name string, driver_age int, driver_gender string, " \
             "driver_experience_years int"
    warehouse.create_warehouse_tables(
        spark, db, str(tmp_path / "wh"), {"driver": spark.createDataFrame([], schema).schema}
    )
    first = spark.createDataFrame([(1, "A", 30, "Male", 2), (2, "B", 40, "Female", 3)], schema)
    second = spark.createDataFrame([(3, "C", 50, "Male", 4)], schema)
    first.write.parquet(str(tmp_path / "src1"))
    second.write.parquet(str(tmp_path / "src2"))
    warehouse.overwrite_load(spark.read.parquet(str(tmp_path / "src1")), f"{db}.driver")
    warehouse.overwrite_load(spark.read.parquet(str(tmp_path / "src2")), f"{db}.driver")
    assert [r.driver_id for r in spark.table(f"{db}.driver").collect()] == [3]
    assert spark.read.parquet(str(tmp_path / "src1")).count() == 2
    # Columns are matched by name, whatever their order in the source.
    reordered = second.select(*reversed(second.columns))
    warehouse.overwrite_load(reordered, f"{db}.driver")
    assert tuple(spark.table(f"{db}.driver").first()) == (3, "C", 50, "Male", 4)


def test_null_pickups_go_to_their_own_partition(spark, tmp_path):
    import datetime as dt

    rides = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1, 10, 0, 0)), (2, None), (3, None)],
        "id int, pickup_datetime timestamp_ntz",
    )
    path = str(tmp_path / "by_date")
    warehouse.publish_by_pickup_date(rides, path)
    got = {(str(r.pickup_date) if r.pickup_date else None): r.rows
           for r in warehouse.partition_counts(spark, path).collect()}
    assert got == {"2025-01-01": 1, None: 2}


def test_typed_read_by_position_keeps_text_and_nulls_bad_numbers(spark, tmp_path):
    from ridelake.sources import delimited_scan_typed

    path = tmp_path / "t.csv"
    path.write_text('code,name,amount\n0012,"Doe, J",x\n0013,,7\n')
    df = delimited_scan_typed(spark, str(path), spark.createDataFrame(
        [], "a string, b string, c int").schema)
    assert sorted(tuple(r) for r in df.collect()) == [("0012", "Doe, J", None), ("0013", None, 7)]


def test_a_new_clean_zone_replaces_the_previous_one(spark):
    schema = "driver_id int, driver_name string"
    first = cleaning.publish_zone(spark.createDataFrame([(1, "Ann"), (2, None)], schema), "clean_test")
    second = spark.createDataFrame([(3, "Bob")], schema)
    cleaning.publish_zone(second, "clean_test")
    assert spark.table("clean_test").collect() == second.collect()
    assert first.count() == 2
