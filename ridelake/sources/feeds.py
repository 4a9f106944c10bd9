"""Reading the landed tables.

Every table is one Parquet dataset named ``<base_dir>/<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters down into the Parquet scan of each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.schemas import TRIP_SCHEMA
from ridelake.session import path_exists
from ridelake.sources.csv import csv_scan_schema

FEED_TABLES = (
    "ride_feed",
    "ride_feed_alt",
    "trip_train",
    "trip_test",
    "customer_feed",
    "driver_feed",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def ride_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ride_feed")


def ride_feed_alt(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ride_feed_alt")


def trip_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw trips: ``trip_train.parquet``, or ``trip_train.csv`` with a header if that is what the
    folder has."""
    csv = f"{base_dir.rstrip('/')}/trip_train.csv"
    if path_exists(spark, csv):
        return csv_scan_schema(spark, csv, TRIP_SCHEMA)
    return read_table(spark, base_dir, "trip_train")


def trip_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trip_test")


def customer_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_feed")


def driver_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "driver_feed")
