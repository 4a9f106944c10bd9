"""Time intervals: splitting at midnight and sweeping start/end events.

A sweep needs its events in time order. Instead of sorting every ride of a day (or of a busy
driver) in one task, events are first summed per instant: ``(group, date, instant) -> delta``.
Partial aggregation does that on the map side, and a date has at most 86,400 distinct whole-second
instants, so the ordered pass per group and date is bounded however many rides there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import seconds_between


def split_at_midnight(
    df: DataFrame, start: str, end: str, keep: list[str] | None = None
) -> DataFrame:
    """One row per (interval, date it covers): ``day``, ``seg_start``, ``seg_end``.

    Intervals are half-open ``[start, end)``; those with a NULL end or ``end <= start`` are
    dropped. An interval ending exactly at midnight does not cover the next date.
    """
    keep = list(keep or [])
    s, e = F.col(start), F.col(end)
    at_midnight = e == F.to_date(e).cast("timestamp_ntz")
    end_date = F.when(at_midnight, F.date_sub(F.to_date(e), 1)).otherwise(F.to_date(e))
    valid = df.where(e.isNotNull() & s.isNotNull() & (e > s))
    days = valid.select(
        *keep,
        start,
        end,
        F.explode(F.sequence(F.to_date(s), end_date)).alias("day"),
    )
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add(F.col("day"), 1).cast("timestamp_ntz")
    return days.select(
        *keep,
        "day",
        F.greatest(F.col(start), day_start).alias("seg_start"),
        F.least(F.col(end), day_end).alias("seg_end"),
    )


def instant_deltas(segments: DataFrame, groups: list[str]) -> DataFrame:
    """Net change of the open-interval count at each instant: ``(groups, day, t, delta)``."""
    starts = segments.select(*groups, "day", F.col("seg_start").alias("t"), F.lit(1).alias("d"))
    ends = segments.select(*groups, "day", F.col("seg_end").alias("t"), F.lit(-1).alias("d"))
    return (
        starts.unionByName(ends)
        .groupBy(*groups, "day", "t")
        .agg(F.sum("d").cast("bigint").alias("delta"))
    )


def running_counts(deltas: DataFrame, groups: list[str]) -> DataFrame:
    """Open intervals right after each instant, and the next instant of the same group and day."""
    w = Window.partitionBy(*groups, "day").orderBy("t")
    return deltas.select(
        *groups,
        "day",
        "t",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("open"),
        F.lead("t").over(w).alias("next_t"),
    )


def peak_per_day(segments: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Per group and day: the most intervals open at once, and the first instant it holds."""
    groups = list(groups or [])
    counts = running_counts(instant_deltas(segments, groups), groups)
    in_day = counts.where(F.col("t") < F.date_add("day", 1).cast("timestamp_ntz"))
    return in_day.groupBy(*groups, "day").agg(
        F.max("open").alias("peak"),
        F.min_by("t", F.struct(-F.col("open"), F.col("t"))).alias("peak_start"),
    )


def busy_seconds_per_day(segments: DataFrame, groups: list[str]) -> DataFrame:
    """Per group and day: seconds covered by the union of the intervals (overlaps once)."""
    counts = running_counts(instant_deltas(segments, groups), groups)
    covered = counts.where((F.col("open") > 0) & F.col("next_t").isNotNull())
    return covered.groupBy(*groups, "day").agg(
        F.sum(seconds_between("t", "next_t")).cast("bigint").alias("busy_seconds")
    )
