"""Running aggregates along a key's time line that survive a hot key.

As-of joins ("the driver's last finished ride before this pickup") and overlap counts ("rides begun
before this one ended") are aggregates over all of a key's events before or after a moment. A plain
window sorts a key's whole history in one task. Here the window only sees one clock hour of a key;
what lies in the other hours comes from one total per key and hour, which are few. The result equals
that of the plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.sessions import hour_chunk

#: How an aggregate is taken, and how those of two stretches of time are combined.
COMBINE = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


def running_aggregates(
    events: DataFrame,
    key: str,
    at: str,
    order: list[str],
    before: dict[str, tuple[str, Column]] | None = None,
    after: dict[str, tuple[str, Column]] | None = None,
) -> DataFrame:
    """``events`` with further columns: aggregates over the key's events before (``before``) or after
    (``after``) each one, itself not included.

    ``order`` sorts events within a key and starts with ``at``, a zoneless timestamp that is never
    NULL. Each new column is given as ``(how, value)``; ``how`` is ``sum``, ``max`` or ``min``. NULL
    values do not count; where no value is left the result is NULL, and 0 for sums.
    """
    wanted = {n: (*v, True) for n, v in (before or {}).items()}
    wanted |= {n: (*v, False) for n, v in (after or {}).items()}
    rows = events.withColumn("_hour", hour_chunk(at)).withColumns(
        {f"_{name}": value for name, (_, value, _) in wanted.items()}
    )
    hours = rows.groupBy(key, "_hour").agg(
        *(COMBINE[how][0](f"_{name}").alias(f"_{name}") for name, (how, _, _) in wanted.items())
    )

    def over(window, name: str) -> Column:
        how, _, earlier = wanted[name]
        first, last = Window.unboundedPreceding, Window.unboundedFollowing
        frame = window.rowsBetween(first, -1) if earlier else window.rowsBetween(1, last)
        return COMBINE[how][0](f"_{name}").over(frame)

    by_hour = Window.partitionBy(key).orderBy("_hour")
    others = hours.select(key, "_hour", *(over(by_hour, n).alias(f"_other_{n}") for n in wanted))
    inside = Window.partitionBy(key, "_hour").orderBy(*order)
    return (
        rows.select("*", *(over(inside, name).alias(f"_own_{name}") for name in wanted))
        .join(others, [key, "_hour"])
        .select(
            *events.columns,
            *(
                COMBINE[how][1](F.col(f"_own_{name}"), F.col(f"_other_{name}")).alias(name)
                for name, (how, _, _) in wanted.items()
            ),
        )
    )
