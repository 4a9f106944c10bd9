"""Models and approximate answers, checked by held-out error, brute force and stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ridelake.plans import approximate, models, reports, timelines
from ridelake.plans.cleaning import rides_with_clean_keys
from ridelake.sources import feeds


def test_duration_model_beats_hourly_median(spark, sf001):
    row = models.trip_duration_model_job(spark, sf001).first()
    total = row.train_rows + row.test_rows
    assert 0.15 <= row.test_rows / total <= 0.25
    assert row.rmsle < 0.9 * row.baseline_rmsle


def test_scoring_gives_one_positive_prediction_per_test_trip(spark, odd_dir):
    got = models.trip_duration_scoring_job(spark, odd_dir)
    test = feeds.trip_test(spark, odd_dir)
    assert got.count() == test.count() == got.select("id").distinct().count()
    assert got.where(F.col("predicted_duration").isNull() | (F.col("predicted_duration") < 1)).count() == 0


def test_kmeans_assigns_each_point_to_its_nearest_centre(spark, sf0001):
    rides = rides_with_clean_keys(spark, sf0001)
    out = models.pickup_hotspots(rides, k=4, seed=3).collect()
    centres = [(r.center_lat, r.center_lon) for r in out]
    points = models.pickup_points(rides).collect()
    assert sum(r.ride_count for r in out) == len(points)
    counts = [0] * len(centres)
    for p in points:
        d = [(p[0] - a) ** 2 + (p[1] - b) ** 2 for a, b in centres]
        counts[d.index(min(d))] += 1
    assert counts == [r.ride_count for r in out]


def test_approx_distinct_within_bound(spark, sf001):
    rides = rides_with_clean_keys(spark, sf001)
    approx = approximate.approx_distinct_customers_per_driver(rides)
    exact = reports.driver_performance(
        rides, rides.select("driver_id").distinct().where("driver_id IS NOT NULL")
        .withColumn("driver_name", F.lit(None).cast("string"))
        .withColumn("driver_experience_years", F.lit(None).cast("int"))
    ).select("driver_id", F.col("distinct_customers").alias("exact"), F.col("ride_count").alias("n"))
    joined = approx.join(exact, "driver_id")
    assert joined.count() == approx.count()
    bad = joined.where(
        (F.abs(F.col("approx_customers") - F.col("exact")) > F.col("exact") * 0.05 + 2)
        | (F.col("ride_count") != F.col("n"))
    )
    assert bad.count() == 0


def test_approx_percentiles_within_rank_error(spark, sf001):
    rides = rides_with_clean_keys(spark, sf001)
    approx = approximate.approx_duration_percentiles_by_hour(rides).collect()
    values = {}
    for r in rides.where("trip_duration IS NOT NULL").select(
        F.hour("pickup_datetime").alias("h"), "trip_duration"
    ).collect():
        values.setdefault(r.h, []).append(r.trip_duration)
    for row in approx:
        v = values[row.pickup_hour]
        n = len(v)
        assert row.ride_count == n
        for k, p in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert sum(x <= p for x in v) >= (k - 0.01) * n
            assert sum(x < p for x in v) <= (k + 0.01) * n


def test_exact_percentiles_are_nearest_rank(spark, sf0001):
    rides = rides_with_clean_keys(spark, sf0001)
    got = {r.pickup_hour: r for r in timelines.duration_percentiles_by_hour(rides).collect()}
    values = {}
    for r in rides.where("trip_duration IS NOT NULL").select(
        F.hour("pickup_datetime").alias("h"), "trip_duration"
    ).collect():
        values.setdefault(r.h, []).append(r.trip_duration)
    for h, v in values.items():
        v.sort()
        def rank(k, v=v):
            return v[max(1, math.ceil(k * len(v) / 100)) - 1]

        assert (got[h].p50, got[h].p90, got[h].p99) == (rank(50), rank(90), rank(99))


def test_top_cells_cover_heavy_hitters(spark, sf001):
    rides = rides_with_clean_keys(spark, sf001)
    top = {(r.cell_lat, r.cell_lon): r.approx_rides
           for r in approximate.top_pickup_cells(rides).collect()}
    exact = reports.pickup_grid_hourly_counts(rides).groupBy("cell_lat", "cell_lon").agg(
        F.sum("ride_count").alias("n")
    ).collect()
    total = sum(r.n for r in exact)
    assert len(top) <= 20
    for r in exact:
        if r.n >= 0.02 * total:
            assert (r.cell_lat, r.cell_lon) in top
        if (r.cell_lat, r.cell_lon) in top:
            assert abs(top[(r.cell_lat, r.cell_lon)] - r.n) <= 0.005 * total


def test_sample_is_repeatable_and_near_fraction(spark, sf001):
    rides = feeds.ride_feed(spark, sf001)
    a = approximate.sample_rows(rides, 0.01, 42)
    b = approximate.sample_rows(rides.repartition(5), 0.01, 42)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    per_day = rides.groupBy(F.to_date("pickup_datetime").alias("d")).count()
    kept = a.groupBy(F.to_date("pickup_datetime").alias("d")).agg(F.count(F.lit(1)).alias("k"))
    for r in per_day.join(kept, "d", "left").fillna(0, ["k"]).collect():
        n = r["count"]
        assert abs(r.k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
