"""Choosing one row per key.

Three flavours:

- ``smallest_row_per_key``: the smallest row in ascending column order, NULLs last, optionally
  after leading preference values. It is a ``min`` over a struct, so Spark aggregates partially
  before the shuffle: a key repeated on many rows (even a third of the table) is collapsed on the
  map side instead of landing in one task.
- ``first_row_per_key``: the first row under any mixed ascending/descending order. Spark cuts every
  task's rows to one per key before the shuffle, so a hot key is not sorted in one task.
- ``row_per_key_by_file``: per key, the rows of the latest (or earliest) landed file, and among
  them the smallest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import nulls_last_order


def _ordered_struct(columns: list[str], lead: list[Column] | None = None) -> Column:
    """A struct whose natural ordering is 'lead values, then columns left to right, NULLs last'.

    Each value is preceded by its NULL flag (false sorts first), so a NULL never beats a value.
    """
    fields: list[Column] = []
    for i, c in enumerate(lead or []):
        fields.append(c.isNull().alias(f"_ln{i}"))
        fields.append(c.alias(f"_lv{i}"))
    for i, c in enumerate(columns):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return F.struct(*fields)


def smallest_row_per_key(
    df: DataFrame,
    keys: list[str],
    count_as: str | None = None,
    lead: list[Column] | None = None,
) -> DataFrame:
    """One row per key: the smallest of its rows (all columns left to right, NULLs last).

    ``lead`` expressions are compared before the columns (ascending, NULLs last), which lets a
    caller prefer, say, the latest file and only then the smallest row. Columns keep their order
    and types. With ``count_as``, a column of that name counts the rows that shared the key.
    """
    columns = df.columns
    others = [c for c in columns if c not in keys]
    aggs = [F.min(_ordered_struct(columns, lead)).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    picked = [F.col(k) for k in keys] + [
        F.col(f"_best._v{columns.index(c)}").alias(c) for c in others
    ]
    out = grouped.select(*picked, *([F.col(count_as)] if count_as else []))
    return out.select(*columns, *([count_as] if count_as else []))


def first_row_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (a list of sort expressions)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def row_per_key_by_file(
    df: DataFrame,
    keys: list[str],
    latest: bool = True,
    lead: list[Column] | None = None,
) -> DataFrame:
    """Per key, the smallest row among those of its latest (``latest``) or earliest landed file.

    Files are ordered by ``landed_at``, then ``src_file``; rows without a landing time come last.
    ``lead`` expressions (ascending, NULLs last) are preferred even before the file.
    """
    by_file = [
        F.col(c).desc_nulls_last() if latest else F.col(c).asc_nulls_last()
        for c in ("landed_at", "src_file")
    ]
    order = [*(c.asc_nulls_last() for c in lead or []), *by_file, *nulls_last_order(df.columns)]
    return first_row_per_key(df, keys, order).select(*df.columns)
