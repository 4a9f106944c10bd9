"""Numbering rows and running totals in key order without funnelling them through one task.

A window with no ``partitionBy`` (``row_number() over (order by key)``) runs in a single task. Here
the table is range-partitioned on the key, each range is summed on its own, and each range's
offset is the total of the ranges before it. Only the per-range totals (one row per range) are
brought together, so the work spreads over the cluster. The results equal the global ones in key
order whatever the partitioning, because ranges are contiguous and ordered.

Sums and maxima work alike, since both combine associatively across ranges.

Range boundaries come from sampling, so the range-partitioned table is checkpointed (to the
session's shared checkpoint folder) before it is read twice: the per-range totals and the
per-row sums then see the very same ranges, and a lost executor does not re-sample them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.session import work_root


def running_total_in_key_order(
    df: DataFrame,
    key: str,
    value: Column,
    out: str,
    ranges: int | None = None,
    how: str = "sum",
) -> DataFrame:
    """Add ``out`` = sum (or max, with ``how='max'``) of ``value`` over all rows with a smaller
    ``key``: an exclusive running aggregate. NULL when no smaller key exists and ``how='max'``;
    0 for sums.

    Keys are expected to be distinct.
    """
    spark = df.sparkSession
    combine = {"sum": F.sum, "max": F.max}[how]
    val = value.cast("bigint") if how == "sum" else value
    work_root(spark)
    # Without an explicit count, adaptive execution merges adjacent small ranges (order is kept),
    # so a small table is not cut into hundreds of pieces.
    by_range = (
        df.withColumn("_val", val).repartitionByRange(ranges, F.col(key))
        if ranges
        else df.withColumn("_val", val).repartitionByRange(F.col(key))
    )
    ranged = by_range.withColumn("_range", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_range").orderBy(F.col(key))
    local = ranged.withColumn(
        "_local", combine("_val").over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    totals = ranged.groupBy("_range").agg(combine("_val").alias("_n"))
    # One row per range: a bounded table, so the running aggregate and broadcast are cheap.
    offsets = totals.select(
        "_range",
        combine("_n")
        .over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_offset"),
    )
    joined = local.join(F.broadcast(offsets), "_range")
    if how == "sum":
        result = (F.coalesce("_offset", F.lit(0)) + F.coalesce("_local", F.lit(0))).cast("bigint")
    else:
        result = F.greatest("_offset", "_local")
    return joined.withColumn(out, result).drop("_range", "_local", "_offset", "_val")


def index_in_key_order(
    df: DataFrame, key: str, index_col: str = "idx", ranges: int | None = None
) -> DataFrame:
    """Add ``index_col`` = 0-based position of each row in ascending ``key`` order."""
    return running_total_in_key_order(df, key, F.lit(1), index_col, ranges)
