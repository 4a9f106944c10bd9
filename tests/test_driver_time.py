"""Empty runs and double bookings, against SQL that compares all rides of a driver."""

from __future__ import annotations

import datetime

import pytest
from oracle_compare import assert_same_rows
from pyspark.sql import functions as F

from ridelake.operators.running import running_aggregates
from ridelake.plans import driver_time

CASES = [
    (driver_time.driver_empty_runs_job, driver_time.DRIVER_EMPTY_RUNS_SQL),
    (driver_time.driver_double_bookings_job, driver_time.DRIVER_DOUBLE_BOOKINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, job, sql):
    for base in (sf001, odd_dir):
        assert_same_rows(job(spark, base), base, sql)


def test_running_aggregates_cross_hours(spark):
    start = datetime.datetime(2025, 3, 9, 1, 30)
    rows = [(k, start + datetime.timedelta(minutes=25 * i), i) for k in (1, 2) for i in range(12)]
    events = spark.createDataFrame(rows, "key int, at timestamp_ntz, n bigint")
    odd = F.when(F.col("n") % 2 == 1, F.col("n"))
    got = running_aggregates(
        events,
        "key",
        "at",
        ["at"],
        before={"total": ("sum", F.col("n")), "last_odd": ("max", odd)},
        after={"next_odd": ("min", odd)},
    ).collect()
    assert len(got) == 24
    for r in got:
        odds = [i for i in range(12) if i % 2]
        assert r.total == sum(range(r.n))
        assert r.last_odd == max((i for i in odds if i < r.n), default=None)
        assert r.next_odd == min((i for i in odds if i > r.n), default=None)
