"""Every version of each ride, as re-sent files change it, with the time it was valid.

The history is a table that answers two questions without the landed files: what did the rides look
like at any past moment, and which were added or changed between two moments?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators import row_per_key_by_file
from ridelake.plans.rides import _ORDER_ROW
from ridelake.schemas import RIDE_COLUMNS, RIDE_FEED_COLUMNS
from ridelake.session import new_run_dir
from ridelake.sources import feeds

VALUE_COLUMNS = [c for c in RIDE_COLUMNS if c != "id"]


def ride_version_history(feed: DataFrame) -> DataFrame:
    """One row per ride ID and version: ``valid_from``, ``valid_to`` (NULL for the current one),
    ``changed`` (names of the columns that differ from the version before) and the ride's values.

    At any moment a ride is the copy that ``dedup_latest`` would choose among those landed by then.
    Copies that change nothing make no version; values that return make a new one.
    """
    chosen = row_per_key_by_file(feed.select(*RIDE_FEED_COLUMNS), ["id", "landed_at"], latest=True)
    by_time = Window.partitionBy("id").orderBy("landed_at")
    before = F.lag(F.struct(*VALUE_COLUMNS)).over(by_time)
    differing = [
        F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in VALUE_COLUMNS
    ]
    nothing = F.array().cast("array<string>")
    changed = F.when(F.col("before").isNull(), nothing).otherwise(
        F.array_compact(F.array(*differing))
    )
    versions = (
        chosen.withColumn("before", before)
        .withColumn("changed", changed)
        .where("before is null or size(changed) > 0")
    )
    return versions.select(
        "id",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(by_time).alias("valid_to"),
        "changed",
        *VALUE_COLUMNS,
    )


def rides_at(history: DataFrame, moment: str) -> DataFrame:
    """The rides as they were known at ``moment`` ('2025-06-01' or with a time)."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where(
        (F.col("valid_from") <= at) & F.coalesce(F.col("valid_to") > at, F.lit(True))
    ).select(*RIDE_COLUMNS)


def ride_changes(history: DataFrame, since: str, until: str) -> DataFrame:
    """Rides added or changed after ``since`` and up to ``until``: ``id``, ``change`` ('added' or
    'changed'), ``changed`` (names of the columns that differ, empty for added rides).

    A ride that changed and changed back is not listed. Landed files never take a ride away.
    """
    old = rides_at(history, since).select("id", F.struct(*VALUE_COLUMNS).alias("old"))
    new = rides_at(history, until).select("id", F.struct(*VALUE_COLUMNS).alias("new"))
    differing = F.array_compact(
        F.array(
            *(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in VALUE_COLUMNS)
        )
    )
    added = F.col("old").isNull()
    return (
        new.join(old, "id", "left")
        .select(
            "id",
            F.when(added, "added").otherwise("changed").alias("change"),
            F.when(added, F.array().cast("array<string>")).otherwise(differing).alias("changed"),
        )
        .where("change = 'added' or size(changed) > 0")
    )


def ride_version_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the history of all rides and return it."""
    path = new_run_dir(spark, "ride-history")
    ride_version_history(feeds.ride_feed(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


# --- reference SQL (DuckDB) ----------------------------------------------------------------

_CHANGED = ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in VALUE_COLUMNS
)

RIDE_VERSION_HISTORY_SQL = f"""
WITH chosen AS (
  SELECT * FROM ride_feed
  QUALIFY row_number() OVER (PARTITION BY id, landed_at
                             ORDER BY src_file DESC NULLS LAST, {_ORDER_ROW}) = 1),
marked AS (
  SELECT *, row_number() OVER w AS n,
         list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS differing
  FROM chosen WINDOW w AS (PARTITION BY id ORDER BY landed_at)),
versions AS (SELECT * FROM marked WHERE n = 1 OR len(differing) > 0)
SELECT id, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY id ORDER BY landed_at) AS valid_to,
       CASE WHEN n = 1 THEN [] ELSE differing END AS changed, {', '.join(VALUE_COLUMNS)}
FROM versions
"""
