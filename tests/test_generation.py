"""Generated dimensions, weights and key draws: bounds, repeatability and brute-force checks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridelake.operators import index_in_key_order
from ridelake.plans import generation
from ridelake.sources import feeds


def test_unique_ids_are_distinct_and_in_range(spark):
    ids = generation.unique_prefixed_ids(spark, 20_000, "cus_id", 42)
    stats = ids.agg(
        F.count_distinct("key").alias("d"),
        F.min(F.substr("key", F.lit(7)).cast("int")).alias("lo"),
        F.max(F.substr("key", F.lit(7)).cast("int")).alias("hi"),
        F.min(F.length("key")).alias("len"),
    ).first()
    assert stats.d == 20_000 and stats.lo >= 1_000_000 and stats.hi <= 9_999_999
    assert stats.len == 13
    with pytest.raises(ValueError):
        generation.unique_prefixed_ids(spark, 9_000_001, "cus_id", 42)


def test_index_in_key_order_matches_global_row_number(spark):
    df = spark.range(5000).select(F.format_string("k%06d", (F.col("id") * 7919) % 5000).alias("k"))
    got = index_in_key_order(df.repartition(13), "k", "idx", ranges=7)
    want = df.withColumn("want", F.row_number().over(Window.orderBy("k")) - 1)
    bad = got.join(want, "k").where(F.col("idx") != F.col("want")).count()
    assert bad == 0 and got.count() == 5000


def test_generated_customers_repeatable_and_in_domain(spark, sf0001):
    src = feeds.customer_feed(spark, sf0001)
    a = generation.generate_customers(spark, src, n=3000, seed=7)
    b = generation.generate_customers(spark, src.repartition(5), n=3000, seed=7)
    c = generation.generate_customers(spark, src, n=3000, seed=8)
    assert a.count() == 3000 and a.select("customer_id").distinct().count() == 3000
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() > 0
    assert a.dropna().count() == 3000
    s = a.agg(F.min("customer_age"), F.max("customer_age"),
              F.count_distinct("customer_age"), F.count_distinct("customer_gender")).first()
    assert tuple(s) == (18, 80, 63, 2)
    names = src.select(F.trim("customer_name").alias("n")).distinct()
    assert a.join(names, a.customer_name == names.n, "left_anti").count() == 0


def test_generated_drivers_respect_age_range(spark, sf0001):
    src = feeds.driver_feed(spark, sf0001)
    d = generation.generate_drivers(spark, src, n=2000, seed=3, ages=(25, 70))
    s = d.agg(F.min("driver_age"), F.max("driver_age"), F.min("driver_experience_years"),
              F.max("driver_experience_years")).first()
    assert tuple(s) == (25, 70, 1, 20)


def test_weights_sum_to_one(spark, sf0001):
    w = generation.normalize_key_weights_job(spark, sf0001)
    sums = {r.dimension: r.s for r in w.groupBy("dimension").agg(F.sum("weight").alias("s"))
            .collect()}
    assert set(sums) == {"driver", "customer"}
    assert all(abs(v - 1.0) < 1e-9 for v in sums.values())
    assert w.where(F.col("weight") <= 0).count() == 0


def test_uniform_enrichment_keeps_rows_and_has_no_orphans(spark, sf001):
    trips = feeds.trip_train(spark, sf001)
    drivers = feeds.driver_feed(spark, sf001)
    customers = feeds.customer_feed(spark, sf001)
    a = generation.enrich_trips_uniform(trips, drivers, customers)
    b = generation.enrich_trips_uniform(trips.repartition(7), drivers.repartition(3), customers)
    assert a.count() == trips.count()
    assert a.exceptAll(b).count() == 0
    assert a.join(drivers.select("driver_id").distinct(), "driver_id", "left_anti").count() == 0
    assert a.where(F.col("fare") != F.col("trip_duration") / 10.0).count() == 0
    per = a.groupBy("driver_id").count().agg(F.min("count"), F.max("count")).first()
    expected = trips.count() / drivers.select("driver_id").distinct().count()
    assert per[0] > expected * 0.4 and per[1] < expected * 1.8


def test_weighted_draw_equals_brute_force_range_join(spark):
    members = spark.createDataFrame(
        [("a", 5), ("b", 0), ("c", 12), ("d", 1), ("e", 30)], "member_id string, w long"
    )
    rows = spark.range(3000).select(F.col("id").cast("string").alias("k"))
    got = generation.assign_weighted(rows, ["k"], members, "w", "m", 11, "t")
    intervals, total, _ = generation.weight_intervals(members, "w")
    u = rows.withColumn("_u", generation.seeded_hash(11, "t", "k") % F.lit(total))
    brute = u.crossJoin(intervals.select(F.col("member_id").alias("m"), "_lo", "_hi")).where(
        (F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi"))
    ).select("k", "m")
    assert got.count() == 3000
    assert got.select("k", "m").exceptAll(brute).count() == 0
    assert got.where(F.col("m") == "b").count() == 0


def test_weighted_shares_follow_weights(spark):
    members = spark.createDataFrame([("a", 1), ("b", 3), ("c", 6)], "member_id string, w long")
    rows = spark.range(100_000).select(F.col("id").cast("string").alias("k"))
    got = generation.assign_weighted(rows, ["k"], members, "w", "m", 5, "t")
    share = {r.m: r["count"] / 100_000 for r in got.groupBy("m").count().collect()}
    assert abs(share["a"] - 0.1) < 0.01 and abs(share["c"] - 0.6) < 0.01


def test_empty_dimension_is_an_error(spark):
    empty = spark.createDataFrame([], "member_id string, w long")
    rows = spark.range(3).select(F.col("id").cast("string").alias("k"))
    with pytest.raises(ValueError):
        generation.assign_uniform(rows, ["k"], empty.select("member_id"), "m", 1, "t")
    with pytest.raises(ValueError):
        generation.assign_weighted(rows, ["k"], empty, "w", "m", 1, "t")


def test_weighted_enrichment_layout(spark, sf0001):
    df = generation.enrich_trips_weighted_job(spark, sf0001)
    assert df.columns[:3] == ["ride_id", "cus_id", "driver_id"]
    assert df.count() == feeds.trip_train(spark, sf0001).count()
    assert df.where(F.col("cus_id").isNull() | F.col("driver_id").isNull()).count() == 0


def test_occurrence_numbering_keeps_rows_exactly(spark):
    import math

    # Made-up trips: exact copies, a negative zero and a NaN must all come back unchanged.
    rows = [("a", -0.0, 1.0), ("a", -0.0, 1.0), ("a", 0.0, 1.0), ("b", math.nan, 2.0)]
    df = spark.createDataFrame(rows, "id string, x double, y double")
    got = generation.with_occurrence(df, ["id", "x", "y"]).collect()
    back = sorted((r.id, math.copysign(1, r.x) if r.x == 0 else r.x, r._occ) for r in got
                  if not (r.x != r.x))
    assert back == [("a", -1.0, 1), ("a", -1.0, 2), ("a", 1.0, 1)]
    assert sum(1 for r in got if r.x != r.x) == 1


def test_index_with_adaptive_ranges_matches_global_row_number(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        df = spark.range(20000).select(
            F.format_string("k%06d", (F.col("id") * 7919) % 20000).alias("k")
        )
        got = index_in_key_order(df.repartition(9), "k", "idx")
        want = df.withColumn("want", F.row_number().over(Window.orderBy("k")) - 1)
        assert got.join(want, "k").where(F.col("idx") != F.col("want")).count() == 0
        assert got.count() == 20000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
