"""Scalar expressions: key cleaning, fares, cent sums, seeded hashes, zone-free time math."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.functions import (
    age_band,
    clean_key,
    derive_fare,
    fare_total,
    normalized_gender,
    seconds_between,
    seeded_hash,
    strip_prefix,
)
from ridelake.plans.cleaning import retype_keys


def test_strip_prefix_does_not_check_the_prefix(spark):
    df = spark.createDataFrame(
        [("cus_id1234567",), ("XXXXXX42",), ("1234567",), ("abc",), (None,)], "k string"
    )
    got = [r[0] for r in df.select(strip_prefix("k", 6)).collect()]
    assert got == ["1234567", "42", "7", "", None]


def test_clean_key_edges(spark):
    df = spark.createDataFrame(
        [("cus_id1234567",), ("CUS_ID0001234",), ("cus_id1234567 ",), ("abc",), (None,),
         ("cus_id",), ("cus_id9999999999",)],
        "k string",
    )
    got = [r[0] for r in df.select(clean_key("k", 6)).collect()]
    assert got == [1234567, 1234, 1234567, None, None, None, None]


def test_retype_keys(spark):
    df = spark.createDataFrame([("0012345", "x"), ("", "y"), ("3000000000", "z")], "k string, v string")
    assert [tuple(r) for r in retype_keys(df, ["k"]).collect()] == [
        (12345, "x"), (None, "y"), (None, "z")
    ]


def test_fare_is_a_tenth_of_duration(spark):
    df = spark.createDataFrame([(663,), (3,), (0,), (-5,), (None,)], "d int")
    got = [r[0] for r in df.select(derive_fare("d")).collect()]
    assert got == [66.3, 0.3, 0.0, -0.5, None]
    other = [r[0] for r in df.select(derive_fare("d", "0.25")).collect()]
    assert other == [165.75, 0.75, 0.0, -1.25, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10_000, max_value=100_000), min_size=1, max_size=30))
def test_fare_totals_are_exact_cents(spark, durations):
    df = spark.createDataFrame([(d,) for d in durations], "d int").select(
        derive_fare("d").alias("fare")
    )
    got = df.agg(fare_total("fare")).first()[0]
    assert got == float(sum(durations)) / 10.0 or math.isclose(got, sum(durations) / 10.0,
                                                              abs_tol=1e-9)


def test_fare_total_skips_null_and_is_zero_when_empty(spark):
    df = spark.createDataFrame([(None,), (math.nan,)], "fare double")
    assert df.agg(fare_total("fare")).first()[0] == 0.0


def test_seeded_hash_is_repeatable_and_seed_dependent(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    a = df.select(seeded_hash(1, "s", "k").alias("h")).collect()
    b = df.repartition(7).select("k", seeded_hash(1, "s", "k").alias("h"))
    c = df.select(seeded_hash(2, "s", "k").alias("h")).collect()
    assert sorted(r.h for r in a) == sorted(r.h for r in b.collect())
    assert sorted(r.h for r in a) != sorted(r.h for r in c)
    assert min(r.h for r in a) >= 0 and max(r.h for r in a) < 2**60


def test_seconds_between_ignores_daylight_saving(spark):
    # 02:21:52 does not exist in New York on 2025-03-09; zoneless math must not care.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2025, 3, 9, 2, 21, 52), dt.datetime(2025, 3, 9, 3, 2, 20))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        assert df.select(seconds_between("a", "b")).first()[0] == 2428
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_age_band_and_gender(spark):
    df = spark.createDataFrame(
        [(17, " Female"), (18, "m"), (80, "FEMALE"), (81, "x"), (None, None)],
        "a int, g string",
    )
    got = [tuple(r) for r in df.select(age_band("a"), normalized_gender("g")).collect()]
    assert got == [("invalid", "Female"), ("18-24", "Male"), ("65-80", "Female"),
                   ("invalid", "Unknown"), ("invalid", "Unknown")]
