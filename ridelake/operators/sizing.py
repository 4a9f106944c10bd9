"""Broadcasting only what has been measured.

A broadcast copies a table to every executor, so its size must be known to be small. Dimension-
like inputs are measured first with one cheap aggregate (rows, and bytes of their text columns)
and broadcast only under both bounds; beyond them the join stays a shuffle join, which adaptive
execution may still turn into a broadcast from the sizes it observes at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Bounds for a table copied to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
# Per-row overhead of Spark's in-memory row format, and bytes per fixed-width field.
ROW_OVERHEAD_BYTES = 16
FIXED_FIELD_BYTES = 8


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows and an upper estimate of in-memory bytes, from one aggregate over ``df``."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, (StringType, BinaryType))]
    fixed = len(df.schema.fields) - len(text)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)).alias(f"b{i}")
             for i, c in enumerate(text)]
    row = df.agg(*aggs).first()
    rows = int(row["rows"])
    text_bytes = sum(int(row[f"b{i}"]) for i in range(len(text)))
    per_row = ROW_OVERHEAD_BYTES + FIXED_FIELD_BYTES * (fixed + len(text))
    return rows, rows * per_row + text_bytes


def broadcast_if_small(
    df: DataFrame,
    rows: int | None = None,
    size: int | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Callers that already measured ``df`` pass ``rows`` and ``size``; a row count alone suffices
    when every column is fixed-width. Otherwise ``df`` is measured here (one aggregate).
    """
    has_text = any(isinstance(f.dataType, (StringType, BinaryType)) for f in df.schema.fields)
    if rows is not None and size is None and not has_text:
        size = rows * (ROW_OVERHEAD_BYTES + FIXED_FIELD_BYTES * len(df.schema.fields))
    if rows is None or size is None:
        rows, size = measured_size(df)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df
