"""The warehouse built from everything that landed, and the reports on it."""

from __future__ import annotations

import pytest
from oracle_compare import assert_same_rows
from pyspark.sql import functions as F

from ridelake.plans import landed_warehouse
from ridelake.sources import feeds


@pytest.fixture(params=["sf0001", "odd_dir"])
def base(request) -> str:
    return request.getfixturevalue(request.param)


def test_warehouse_and_reports_match_reference_sql(spark, base, tmp_path):
    zone = str(tmp_path)
    db = f"landed_{tmp_path.name.replace('-', '_')}"
    build = landed_warehouse.landed_warehouse_build_job(spark, base, zone, db)
    assert_same_rows(build, base, landed_warehouse.LANDED_WAREHOUSE_BUILD_SQL)
    assert_same_rows(spark.table(f"{db}.ride"), base, landed_warehouse.PUBLISHED_RIDES_SQL)
    for _ in range(2):
        reports = landed_warehouse.warehouse_report_build_job(spark, base, zone, db)
        assert_same_rows(reports, base, landed_warehouse.WAREHOUSE_REPORT_BUILD_SQL)
    unknown = spark.table(f"{db}.driver_performance").where("driver_id IS NULL").collect()
    strangers = spark.table(f"{db}.ride").join(spark.table(f"{db}.driver"), "driver_id", "left_anti")
    assert [r.ride_count for r in unknown] == [n for n in [strangers.count()] if n]
    reasons = spark.read.parquet(f"{zone}/quarantine/ride").select(F.explode("reasons").alias("r"))
    assert {"negative_fare", "missing_driver_id"} <= {r.r for r in reasons.distinct().collect()}


def test_rejected_build_changes_nothing(spark, sf0001, tmp_path):
    tables = [
        feeds.ride_feed(spark, sf0001),
        feeds.ride_feed_alt(spark, sf0001),
        feeds.customer_feed(spark, sf0001),
        feeds.driver_feed(spark, sf0001),
    ]
    zone, db = str(tmp_path), "landed_rejected"
    landed_warehouse.build_landed_warehouse(spark, *tables, zone, db)
    before = spark.table(f"{db}.ride").count()
    # A driver file without a single complete row leaves nothing to publish.
    tables[3] = tables[3].withColumn("driver_name", F.lit(None).cast("string"))
    outcome = landed_warehouse.build_landed_warehouse(spark, *tables, zone, db).collect()
    assert {(r.status, r.rows_published) for r in outcome} == {("rejected", 0)}
    driver = next(r for r in outcome if r.table_name == "driver")
    assert (driver.quarantined_rows, driver.duplicate_rows) == (driver.source_rows, 0)
    assert spark.table(f"{db}.ride").count() == before
