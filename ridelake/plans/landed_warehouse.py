"""The warehouse and its reports, built from everything that landed.

Both ride layouts, the customers and the drivers go through the same steps: rows that cannot be
published are set aside with their reasons, the rest is cut to one row per key and becomes the clean
zone, and the gate decides whether the warehouse takes it. Every source row is counted once, as
quarantined, as a duplicate or as published. The reports read only what was published.

Folders under ``zone_dir``: ``quarantine/<table>``, ``clean/<table>``, ``gate_report``, ``warehouse``.
A later run with the same folder and database replaces them all.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import cents, clean_key
from ridelake.operators import broadcast_if_small, smallest_row_per_key
from ridelake.plans.cleaning import clean_customers, clean_drivers, clean_rides, write_zone
from ridelake.plans.reports import customer_preference, driver_performance, ride_patterns
from ridelake.plans.rides import (
    ALT_LAYOUT_HARMONIZE_SQL,
    harmonize_alt_layout,
    preferred_rides,
    stack_feeds,
)
from ridelake.plans.warehouse import create_warehouse_tables, overwrite_load, publish_staged
from ridelake.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMER_KEY_PREFIX_WIDTHS,
    DRIVER_COLUMNS,
    DRIVER_KEY_PREFIX_WIDTHS,
    RIDE_COLUMNS,
    RIDE_KEY_PREFIX_WIDTHS,
)
from ridelake.session import work_root
from ridelake.sources import feeds

DATABASE = "ridelake"


def unfit_reasons(columns: list[str], widths: dict[str, int]) -> Column:
    """Why a landed row cannot be published: each column without a (clean) value, and a fare below 0.

    Empty for a row that can.
    """
    values = {c: clean_key(c, widths[c]) if c in widths else F.col(c) for c in columns}
    reasons = [F.when(v.isNull(), F.lit(f"missing_{c}")) for c, v in values.items()]
    if "fare" in values:
        reasons.append(F.when(values["fare"] < 0, F.lit("negative_fare")))
    return F.array_compact(F.array(*reasons))


def one_ride_per_key(rides: DataFrame) -> DataFrame:
    """Clean rides, one per clean ID, from fit rows of both feeds."""
    keyed = rides.withColumn("_key", clean_key("id", RIDE_KEY_PREFIX_WIDTHS["id"]))
    return clean_rides(preferred_rides(keyed, ["_key"]))


def one_customer_per_key(customers: DataFrame) -> DataFrame:
    return smallest_row_per_key(clean_customers(customers), ["customer_id"])


def one_driver_per_key(drivers: DataFrame) -> DataFrame:
    return smallest_row_per_key(clean_drivers(drivers), ["driver_id"])


def split_landed_rows(
    landed: DataFrame,
    columns: list[str],
    widths: dict[str, int],
    one_per_key: Callable[[DataFrame], DataFrame],
    quarantine_path: str,
    clean_path: str,
) -> tuple[DataFrame, int, int]:
    """Write unfit rows and clean rows; returns the clean zone, source rows and quarantined rows."""
    judged = landed.withColumn("reasons", unfit_reasons(columns, widths))
    quarantine = write_zone(judged.where(F.size("reasons") > 0), quarantine_path)
    fit = judged.where(F.size("reasons") == 0).drop("reasons")
    return write_zone(one_per_key(fit), clean_path), landed.count(), quarantine.count()


def build_landed_warehouse(
    spark: SparkSession,
    rides: DataFrame,
    alt_rides: DataFrame,
    customers: DataFrame,
    drivers: DataFrame,
    zone_dir: str,
    db: str,
) -> DataFrame:
    """Publish all landed rows that are fit, one per key, to ``db``; one row per table says what
    became of its source rows.

    Rides of unknown customers or drivers are published too. If the gate rejects the clean zone, the
    warehouse stays as it was and ``rows_published`` is 0.
    """
    sources = {
        "customer": (customers, CUSTOMER_COLUMNS, CUSTOMER_KEY_PREFIX_WIDTHS, one_customer_per_key),
        "driver": (drivers, DRIVER_COLUMNS, DRIVER_KEY_PREFIX_WIDTHS, one_driver_per_key),
        "ride": (
            stack_feeds(rides, harmonize_alt_layout(alt_rides)),
            RIDE_COLUMNS,
            RIDE_KEY_PREFIX_WIDTHS,
            one_ride_per_key,
        ),
    }

    def split(name: str) -> tuple[DataFrame, int, int]:
        return split_landed_rows(
            *sources[name], f"{zone_dir}/quarantine/{name}", f"{zone_dir}/clean/{name}"
        )

    with ThreadPoolExecutor(max_workers=len(sources)) as pool:
        zones = dict(zip(sources, pool.map(split, sources)))
    clean = {name: zone for name, (zone, _, _) in zones.items()}
    outcome = publish_staged(spark, clean, db, f"{zone_dir}/warehouse", f"{zone_dir}/gate_report")
    rows = []
    for table, status, published in outcome.collect():
        zone, source_rows, quarantined = zones[table]
        kept = published if status == "published" else zone.count()
        duplicates = source_rows - quarantined - kept
        rows.append((table, source_rows, quarantined, duplicates, status, published))
    return spark.createDataFrame(
        rows,
        "table_name string, source_rows bigint, quarantined_rows bigint, duplicate_rows bigint, "
        "status string, rows_published bigint",
    )


def landed_warehouse_build_job(
    spark: SparkSession, base_dir: str, zone_dir: str | None = None, database: str = DATABASE
) -> DataFrame:
    """Build the warehouse from all landed files and account for every source row.

    The zone folder is ``landed`` under the session's work folder if none is given.
    """
    return build_landed_warehouse(
        spark,
        feeds.ride_feed(spark, base_dir),
        feeds.ride_feed_alt(spark, base_dir),
        feeds.customer_feed(spark, base_dir),
        feeds.driver_feed(spark, base_dir),
        zone_dir or f"{work_root(spark)}/landed",
        database,
    )


def with_unknown_members(
    report: Callable[[DataFrame, DataFrame], DataFrame],
    rides: DataFrame,
    members: DataFrame,
    key: str,
) -> DataFrame:
    """``report(rides, members)`` and one further row, with a NULL key and NULL attributes, for all
    rides whose member is not in ``members``; no such row if every member is known."""
    known = broadcast_if_small(members.select(key))
    strangers = rides.join(known, key, "left_anti").withColumn(key, F.lit(0))
    nobody = members.sparkSession.createDataFrame([(0,)], f"{key} int").select(
        *(F.col(key) if f.name == key else F.lit(None).cast(f.dataType).alias(f.name)
          for f in members.schema.fields)
    )
    unknown = report(strangers, nobody).where("ride_count > 0")
    return report(rides, members).unionByName(
        unknown.withColumn(key, F.lit(None).cast("int"))
    )


def warehouse_reports(spark: SparkSession, db: str) -> dict[str, DataFrame]:
    """The report tables by name, from the published warehouse tables; each counts every ride once."""
    rides, drivers, customers = (
        spark.table(f"`{db}`.`{name}`") for name in ("ride", "driver", "customer")
    )
    return {
        "driver_performance": with_unknown_members(driver_performance, rides, drivers, "driver_id"),
        "customer_preference": with_unknown_members(
            customer_preference, rides, customers, "customer_id"
        ),
        "ride_patterns": ride_patterns(rides),
    }


def publish_reports(spark: SparkSession, db: str, location: str) -> DataFrame:
    """Replace the three report tables in ``db``; one row each with its rows, rides and fares."""
    reports = warehouse_reports(spark, db)
    create_warehouse_tables(spark, db, location, {name: df.schema for name, df in reports.items()})

    def load(name: str) -> tuple[str, int, int, float]:
        table = f"`{db}`.`{name}`"
        overwrite_load(reports[name], table)
        totals = spark.table(table).agg(
            F.count(F.lit(1)),
            F.coalesce(F.sum("ride_count"), F.lit(0)),
            F.coalesce(F.sum(cents("total_fare")), F.lit(0)).cast("double"),
        )
        return (name, *totals.first())

    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        rows = list(pool.map(load, reports))
    return spark.createDataFrame(rows, REPORT_SUMMARY)


REPORT_SUMMARY = "report_table string, table_rows bigint, ride_count bigint, total_fare double"


def warehouse_report_build_job(
    spark: SparkSession, base_dir: str, zone_dir: str | None = None, database: str = DATABASE
) -> DataFrame:
    """Build the warehouse, then its three report tables, which agree on rides and fares.

    If the warehouse is rejected, the report tables stay as they were and no row is returned.
    """
    zone = zone_dir or f"{work_root(spark)}/landed"
    outcome = landed_warehouse_build_job(spark, base_dir, zone, database)
    if outcome.where("status <> 'published'").count():
        return spark.createDataFrame([], REPORT_SUMMARY)
    return publish_reports(spark, database, f"{zone}/warehouse")


# --- reference SQL (DuckDB) ----------------------------------------------------------------


def _complete(columns: list[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in columns)


_ROW_ORDER = ", ".join(f"raw.{c}" for c in RIDE_COLUMNS)

_LANDED = f"""
WITH stacked AS (
  SELECT {', '.join(RIDE_COLUMNS)}, 0 AS src, landed_at, src_file FROM ride_feed
  UNION ALL SELECT *, 1, NULL, NULL FROM ({ALT_LAYOUT_HARMONIZE_SQL})),
landed_ride AS (
  SELECT * REPLACE (TRY_CAST(trim(substr(id, 3)) AS INTEGER) AS id,
                    TRY_CAST(trim(substr(driver_id, 10)) AS INTEGER) AS driver_id,
                    TRY_CAST(trim(substr(customer_id, 7)) AS INTEGER) AS customer_id),
         stacked AS raw
  FROM stacked),
fit_ride AS (SELECT * FROM landed_ride WHERE {_complete(RIDE_COLUMNS)} AND fare >= 0),
ride AS (
  SELECT {', '.join(RIDE_COLUMNS)} FROM fit_ride
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY src, landed_at DESC NULLS LAST,
                             src_file DESC NULLS LAST, {_ROW_ORDER}) = 1),
fit_customer AS (
  SELECT * REPLACE (TRY_CAST(trim(substr(customer_id, 7)) AS INTEGER) AS customer_id)
  FROM customer_feed
  WHERE {_complete(CUSTOMER_COLUMNS)} AND TRY_CAST(trim(substr(customer_id, 7)) AS INTEGER) IS NOT NULL),
fit_driver AS (
  SELECT * REPLACE (TRY_CAST(trim(substr(driver_id, 10)) AS INTEGER) AS driver_id)
  FROM driver_feed
  WHERE {_complete(DRIVER_COLUMNS)} AND TRY_CAST(trim(substr(driver_id, 10)) AS INTEGER) IS NOT NULL)
"""

PUBLISHED_RIDES_SQL = _LANDED + "SELECT * FROM ride"

LANDED_WAREHOUSE_BUILD_SQL = _LANDED + """,
counts AS (
  SELECT 'customer' AS table_name, (SELECT count(*) FROM customer_feed) AS source_rows,
         count(*) AS fit, count(DISTINCT customer_id) AS rows_published FROM fit_customer
  UNION ALL SELECT 'driver', (SELECT count(*) FROM driver_feed), count(*),
         count(DISTINCT driver_id) FROM fit_driver
  UNION ALL SELECT 'ride', (SELECT count(*) FROM stacked), count(*), count(DISTINCT id) FROM fit_ride)
SELECT table_name, source_rows, source_rows - fit AS quarantined_rows,
       fit - rows_published AS duplicate_rows, 'published' AS status, rows_published
FROM counts
"""

WAREHOUSE_REPORT_BUILD_SQL = _LANDED + """,
totals AS (SELECT count(*) AS ride_count, sum(TRY_CAST(fare AS DECIMAL(20,2)))::DOUBLE AS total_fare
           FROM ride),
tables AS (
  SELECT 'driver_performance' AS report_table,
         (SELECT count(DISTINCT driver_id) FROM fit_driver)
         + (SELECT count(*) > 0 FROM ride WHERE driver_id NOT IN (SELECT driver_id FROM fit_driver))::INT
           AS table_rows
  UNION ALL SELECT 'customer_preference',
         (SELECT count(DISTINCT customer_id) FROM ride
          WHERE customer_id IN (SELECT customer_id FROM fit_customer))
         + (SELECT count(*) > 0 FROM ride
            WHERE customer_id NOT IN (SELECT customer_id FROM fit_customer))::INT
  UNION ALL SELECT 'ride_patterns',
         (SELECT count(DISTINCT (isodow(pickup_datetime), hour(pickup_datetime))) FROM ride))
SELECT report_table, table_rows, ride_count, total_fare FROM tables, totals
"""
