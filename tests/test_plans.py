"""Physical plans: no Python evaluation, equi-joins for key draws, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ridelake.plans import  generation, reports
from ridelake.sources import feeds


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_key_draws_are_equi_joins(spark, sf0001):
    df = generation.enrich_trips_weighted(
        feeds.trip_train(spark, sf0001),
        feeds.driver_feed(spark, sf0001),
        feeds.customer_feed(spark, sf0001),
    )
    text = plan_text(df)
    assert "HashJoin" in text or "SortMergeJoin" in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_reports_read_only_the_columns_they_need(spark, sf0001):
    text = plan_text(reports.driver_performance_job(spark, sf0001))
    assert "ReadSchema: struct<trip_duration:int,driver_id:string,customer_id:string,fare:double>" in text


def test_filters_reach_the_scan(spark, sf0001):
    df = feeds.ride_feed(spark, sf0001).where(F.col("vendor_id") == 2).select("id")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(vendor_id), EqualTo(vendor_id,2)]" in text


def test_broadcast_only_under_measured_bounds(spark):
    from ridelake.operators import broadcast_if_small, measured_size

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).select((F.col("id") % 10).alias("k"))
        dim = spark.range(10).select(F.col("id").alias("k"), F.lit("x" * 50).alias("name"))
        rows, size = measured_size(dim)
        assert rows == 10 and size >= 10 * 50
        small = plan_text(facts.join(broadcast_if_small(dim), "k"))
        assert "BroadcastHashJoin" in small
        capped = plan_text(facts.join(broadcast_if_small(dim, max_bytes=100), "k"))
        assert "BroadcastHashJoin" not in capped
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
