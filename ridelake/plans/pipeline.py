"""The daily run as one Spark job: enrich, land, ingest, clean, check and publish.

1. Raw trips are checked; those that break a rule go to quarantine with their reasons.
2. Stand-in customers and drivers are generated, and each valid trip draws one of each and a fare.
3. The three tables land as header-bearing CSV folders (times yyyy-MM-dd HH:mm:ss).
4. Each landing folder is ingested once into the raw zone by a file stream with a checkpoint.
5. Keys are cleaned and the clean zone is written.
6. The gate checks the clean tables; the warehouse is published only if every check passes.

All zones lie under one folder. The clean zone, the quarantine and the warehouse tables have fixed
names there, and a new run replaces them. Landing and raw zone belong to the input: their folder is
named after its content, so a restarted run goes on where it stopped and another day's trips never
mix with them. A rejected run leaves earlier warehouse tables as they were. No scheduling or mail
is involved: the returned rows state the outcome.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.cleaning import clean_customers, clean_drivers, clean_rides, write_zone
from ridelake.plans.generation import (
    DEFAULT_SEED,
    enrich_trips_uniform,
    generate_customers,
    generate_drivers,
)
from ridelake.plans.quality import split_valid_trips, validate_trips
from ridelake.plans.warehouse import gated_publish
from ridelake.schemas import CUSTOMER_SCHEMA, DRIVER_SCHEMA, RIDE_SCHEMA
from ridelake.session import path_exists, work_root
from ridelake.sources import csv_sink_overwrite, feeds
from ridelake.streaming.ingest import ingest_landed_files, read_raw_zone


def content_name(*tables: DataFrame, seed: int) -> str:
    """A name for the rows of ``tables`` and the seed: the same for the same rows in any order."""
    parts = [str(seed)]
    for df in tables:
        total = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
        parts += map(str, df.agg(F.count(F.lit(1)), total).first())
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]


def land_once(df: DataFrame, path: str) -> None:
    """Land a table as CSV unless it was already landed completely."""
    if not path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        csv_sink_overwrite(df, path)


def publish_rides(
    spark: SparkSession,
    trips: DataFrame,
    drivers: DataFrame,
    customers: DataFrame,
    zone_dir: str,
    db: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Make rides of ``trips``, move all three tables through the zones in ``zone_dir`` and publish
    them to database ``db`` if the gate passes."""
    run_dir = f"{zone_dir}/runs/{content_name(trips, drivers, customers, seed=seed)}"
    rides = enrich_trips_uniform(trips, drivers, customers, seed)
    landed = {
        "ride": (rides, RIDE_SCHEMA),
        "customer": (customers.select(*CUSTOMER_SCHEMA.fieldNames()), CUSTOMER_SCHEMA),
        "driver": (drivers.select(*DRIVER_SCHEMA.fieldNames()), DRIVER_SCHEMA),
    }
    cleaners = {"customer": clean_customers, "driver": clean_drivers, "ride": clean_rides}

    def land_ingest_clean(name: str) -> DataFrame:
        df, schema = landed[name]
        land_once(df, f"{run_dir}/landing/{name}_data")
        ingest_landed_files(
            spark,
            f"{run_dir}/landing/{name}_data",
            f"{run_dir}/raw/{name}_data",
            f"{run_dir}/checkpoints/{name}_data",
            schema,
        )
        raw = read_raw_zone(spark, f"{run_dir}/raw/{name}_data")
        return write_zone(cleaners[name](raw), f"{zone_dir}/clean/{name}")

    # The three tables are independent until the gate: run their chains as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(landed)) as pool:
        clean = dict(zip(landed, pool.map(land_ingest_clean, landed)))
    return gated_publish(spark, clean, db, f"{zone_dir}/warehouse", f"{zone_dir}/staging")


def daily_warehouse_refresh(
    spark: SparkSession,
    trips: DataFrame,
    driver_names: DataFrame,
    customer_names: DataFrame,
    zone_dir: str,
    db: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """The whole day: valid trips with generated drivers and customers, published to ``db``.

    Names and cities are drawn from ``driver_names`` and ``customer_names``.
    """
    split_valid_trips(validate_trips(trips), f"{zone_dir}/clean_trip", f"{zone_dir}/quarantine")
    return publish_rides(
        spark,
        spark.read.parquet(f"{zone_dir}/clean_trip"),
        generate_drivers(spark, driver_names, seed=seed),
        generate_customers(spark, customer_names, seed=seed),
        zone_dir,
        db,
        seed,
    )


def daily_warehouse_refresh_job(
    spark: SparkSession,
    base_dir: str,
    zone_dir: str | None = None,
    database: str = "ridelake_daily",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """The daily run over raw trips, published to the warehouse database.

    The zone folder is ``daily`` under the session's work folder if none is given.
    """
    return daily_warehouse_refresh(
        spark,
        feeds.trip_train(spark, base_dir),
        feeds.driver_feed(spark, base_dir),
        feeds.customer_feed(spark, base_dir),
        zone_dir or f"{work_root(spark)}/daily",
        database,
        seed,
    )
