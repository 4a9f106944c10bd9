"""Cleaning keys: strip the text prefixes from ride, driver and customer keys and type them as int.

The rule drops a fixed number of leading characters whatever they are (so 'CUS_ID...' cleans like
'cus_id...'), trims surrounding blanks and reads the rest as an int; text that is empty,
non-numeric or out of int range becomes NULL, which the quality gate's NULL checks then count.
All other columns pass through unchanged, and repeated rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import clean_key
from ridelake.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMER_KEY_PREFIX_WIDTHS,
    DRIVER_COLUMNS,
    DRIVER_KEY_PREFIX_WIDTHS,
    RIDE_COLUMNS,
    RIDE_KEY_PREFIX_WIDTHS,
)
from ridelake.session import new_run_dir
from ridelake.sources import feeds


def strip_id_prefix(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Clean each named key column in place (column order kept), in one projection."""
    return df.withColumns({c: clean_key(c, w) for c, w in widths.items()})


def retype_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    """Read already-stripped key text as int ('0012345' gives 12345; '' and out-of-range give
    NULL), leaving every other column's type as it is."""
    return df.withColumns({c: F.trim(F.col(c)).try_cast("int") for c in columns})


def clean_rides(rides: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 14 ride columns with clean int keys (plus any ``keep`` columns after them)."""
    cols = RIDE_COLUMNS + list(keep or [])
    return strip_id_prefix(rides.select(*cols), RIDE_KEY_PREFIX_WIDTHS)


def clean_customers(customers: DataFrame) -> DataFrame:
    return strip_id_prefix(customers.select(*CUSTOMER_COLUMNS), CUSTOMER_KEY_PREFIX_WIDTHS)


def clean_drivers(drivers: DataFrame) -> DataFrame:
    return strip_id_prefix(drivers.select(*DRIVER_COLUMNS), DRIVER_KEY_PREFIX_WIDTHS)


def write_zone(df: DataFrame, path: str) -> DataFrame:
    """Replace the zone at ``path`` with ``df`` as Parquet and return the zone as read back.

    Reading the written files back cuts the lineage, so later stages start from the zone.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_zone(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and let the view ``name`` show it instead of the previous one.

    The view changes in one step, once all files are written. Earlier folders stay for readers
    that still use them; no file is deleted.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name.replace("_", "-"))
    df.write.parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
    return spark.read.parquet(path)


def clean_ride_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean ride zone from the landed rides (src_file and landed_at dropped)."""
    return publish_zone(clean_rides(feeds.ride_feed(spark, base_dir)), "clean_ride")


def clean_customer_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean customer zone: 'cus_id' prefixes stripped and keys typed as int."""
    return publish_zone(clean_customers(feeds.customer_feed(spark, base_dir)), "clean_customer")


def clean_driver_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean driver zone: 'driver_id' prefixes stripped and keys typed as int."""
    return publish_zone(clean_drivers(feeds.driver_feed(spark, base_dir)), "clean_driver")


def rides_with_clean_keys(spark: SparkSession, base_dir: str, keep: list[str] | None = None):
    """Every landed ride row (repeats kept) with clean keys; the common input of the reports."""
    return clean_rides(feeds.ride_feed(spark, base_dir), keep)


# Reference SQL (DuckDB) for the cleaning rule, over the landed tables as views.
CLEAN_RIDE_SQL = """
SELECT TRY_CAST(trim(substr(id, 3)) AS INTEGER) AS id, vendor_id, pickup_datetime,
       dropoff_datetime, passenger_count, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration,
       TRY_CAST(trim(substr(driver_id, 10)) AS INTEGER) AS driver_id,
       TRY_CAST(trim(substr(customer_id, 7)) AS INTEGER) AS customer_id, fare
FROM ride_feed
"""

CLEAN_CUSTOMER_SQL = """
SELECT TRY_CAST(trim(substr(customer_id, 7)) AS INTEGER) AS customer_id, customer_name,
       customer_age, customer_gender, customer_location
FROM customer_feed
"""

CLEAN_DRIVER_SQL = """
SELECT TRY_CAST(trim(substr(driver_id, 10)) AS INTEGER) AS driver_id, driver_name, driver_age,
       driver_gender, driver_experience_years
FROM driver_feed
"""

# Clean rides that keep their file columns, for reports that name the file.
CLEAN_RIDE_WITH_FILE_SQL = CLEAN_RIDE_SQL.replace(
    "customer_id, fare\nFROM", "customer_id, fare, src_file, landed_at\nFROM"
)

# Dimensions with one row per clean key: the smallest row, NULLs last (DuckDB's default order
# for ASC is NULLS LAST).
DEDUP_CUSTOMER_SQL = f"""
SELECT customer_id, customer_name, customer_age, customer_gender, customer_location
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name ASC NULLS LAST,
        customer_age ASC NULLS LAST, customer_gender ASC NULLS LAST,
        customer_location ASC NULLS LAST) AS rn
      FROM ({CLEAN_CUSTOMER_SQL}) WHERE customer_id IS NOT NULL)
WHERE rn = 1
"""

DEDUP_DRIVER_SQL = f"""
SELECT driver_id, driver_name, driver_age, driver_gender, driver_experience_years
FROM (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY driver_name ASC NULLS LAST,
        driver_age ASC NULLS LAST, driver_gender ASC NULLS LAST,
        driver_experience_years ASC NULLS LAST) AS rn
      FROM ({CLEAN_DRIVER_SQL}) WHERE driver_id IS NOT NULL)
WHERE rn = 1
"""
