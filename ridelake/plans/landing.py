"""Landing folders: rides written as CSV and read back three ways.

- as declared types (the round trip must give the same rows),
- with types inferred from every value (what an untyped reader would see),
- by position into the warehouse's column types (text kept as written, floats narrowed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from ridelake.plans.quality import type_name
from ridelake.schemas import RIDE_COLUMNS, RIDE_SCHEMA, WAREHOUSE_RIDE_SCHEMA
from ridelake.session import new_run_dir
from ridelake.sources import csv_scan_infer, csv_scan_schema, csv_sink_overwrite, feeds


def land_rides(rides: DataFrame, path: str) -> None:
    """Replace the landing folder with the 14 ride columns as header-bearing CSV."""
    csv_sink_overwrite(rides.select(*RIDE_COLUMNS), path)


def read_landed_rides(spark: SparkSession, path: str) -> DataFrame:
    """Landed ride CSV read back with the ride columns' declared types."""
    return csv_scan_schema(spark, path, RIDE_SCHEMA)


def inferred_schema_report(df: DataFrame) -> DataFrame:
    """One row per column of an inferred read: position, name and type name."""
    rows = [(i, f.name, type_name(f.dataType)) for i, f in enumerate(df.schema.fields, start=1)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, inferred_type string"
    )


def warehouse_typed_read(spark: SparkSession, path: str) -> DataFrame:
    """Landed ride text by position into the warehouse types; unparsable values become NULL.

    Float columns are parsed as double and then narrowed, so each float is the double value
    rounded once to single precision.
    """
    wide = StructType(
        [
            StructField(f.name, DoubleType(), True) if isinstance(f.dataType, FloatType) else f
            for f in WAREHOUSE_RIDE_SCHEMA.fields
        ]
    )
    raw = csv_scan_schema(spark, path, wide)
    return raw.select(
        *[
            F.col(f.name).cast("float").alias(f.name)
            if isinstance(f.dataType, FloatType)
            else F.col(f.name)
            for f in WAREHOUSE_RIDE_SCHEMA.fields
        ]
    )


def landing_csv_write_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the rides twice into one folder and read it back: the second write replaces."""
    path = f"{new_run_dir(spark, 'landing')}/ride_data"
    rides = feeds.ride_feed(spark, base_dir)
    land_rides(rides, path)
    land_rides(rides, path)
    return read_landed_rides(spark, path)


def landing_csv_infer_read_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column types a reader infers from landed ride CSV."""
    path = f"{new_run_dir(spark, 'landing')}/ride_data"
    land_rides(feeds.ride_feed(spark, base_dir), path)
    return inferred_schema_report(csv_scan_infer(spark, path))


def warehouse_typed_read_job(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'landing')}/ride_data"
    land_rides(feeds.ride_feed(spark, base_dir), path)
    return warehouse_typed_read(spark, path)


# --- reference SQL (DuckDB) ----------------------------------------------------------------

LANDING_CSV_WRITE_SQL = f"SELECT {', '.join(RIDE_COLUMNS)} FROM ride_feed"

WAREHOUSE_TYPED_READ_SQL = """
SELECT id, vendor_id::VARCHAR AS vendor_id,
       strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
       passenger_count, pickup_longitude::FLOAT AS pickup_longitude,
       pickup_latitude::FLOAT AS pickup_latitude, dropoff_longitude::FLOAT AS dropoff_longitude,
       dropoff_latitude::FLOAT AS dropoff_latitude, store_and_fwd_flag, trip_duration,
       driver_id, customer_id, fare::FLOAT AS fare
FROM ride_feed
"""
