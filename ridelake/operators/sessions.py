"""Sessionization that survives a hot key.

Splitting a key's events into sessions by gaps needs them in time order. A window over all rides of
one driver puts a fleet driver with a large share of all rides into one task. Here events of a key
at the same instant are first merged, so an hour of whole seconds has at most 3,600 rows; they are
sessionized within (key, hour) chunks in parallel; then the chunk sessions, at
most a few per key and hour, are stitched: a chunk session joins the previous one when the gap
between the previous session's last event and its first event is within the limit. The result
equals a single ordered pass over all events of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import seconds_between


def hour_chunk(ts: str) -> Column:
    """The clock hour of a zoneless timestamp as text ('yyyy-MM-dd HH'), ordered like time."""
    return F.date_format(F.col(ts), "yyyy-MM-dd HH")


def sessionize(
    df: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    aggs: dict[str, tuple[Column, str]],
) -> DataFrame:
    """Sessions of ``key`` split where consecutive ``ts`` are more than ``gap_seconds`` apart.

    ``aggs`` maps an output name to ``(per-row column, combine)`` where combine is ``'sum'``,
    ``'min'`` or ``'max'``; each session gets ``session_start`` (first ``ts``) and
    ``session_last`` (last ``ts``) besides. Equal timestamps always share a session.
    """
    combine = {"sum": F.sum, "min": F.min, "max": F.max}
    rows = (
        df.select(key, ts, *[c.alias(n) for n, (c, _) in aggs.items()])
        .groupBy(key, ts)
        .agg(*[combine[how](n).alias(n) for n, (_, how) in aggs.items()])
        .withColumn("_chunk", hour_chunk(ts))
    )
    w = Window.partitionBy(key, "_chunk").orderBy(ts)
    prev = F.lag(ts).over(w)
    is_new = F.when(
        prev.isNull() | (seconds_between(prev, F.col(ts)) > gap_seconds), 1
    ).otherwise(0)
    numbered = rows.withColumn("_new", is_new).withColumn(
        "_sess", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    chunk_sessions = numbered.groupBy(key, "_chunk", "_sess").agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_last"),
        *[combine[how](n).alias(n) for n, (_, how) in aggs.items()],
    )
    w2 = Window.partitionBy(key).orderBy("session_start")
    prev_last = F.lag("session_last").over(w2)
    starts = F.when(
        prev_last.isNull() | (seconds_between(prev_last, F.col("session_start")) > gap_seconds), 1
    ).otherwise(0)
    stitched = chunk_sessions.withColumn("_new", starts).withColumn(
        "_shift", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0))
    )
    return stitched.groupBy(key, "_shift").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_last").alias("session_last"),
        *[combine[how](n).alias(n) for n, (_, how) in aggs.items()],
    ).drop("_shift")
