"""The warehouse: catalog tables for customers, drivers and rides, loaded only through the gate.

Tables are Parquet tables in the session catalog under a database whose location the caller
chooses (a shared folder on a cluster). Loads replace all rows (``INSERT OVERWRITE``), so a
repeated load never doubles them, and the source files are left in place.

Publishing stages the three clean tables first, runs every gate check on what was staged, and
only then loads all three; a failed gate creates and changes nothing. Spark's catalog has no
multi-table transaction, so a crash between loads can leave a mix; the staged data survives and a
rerun repairs it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.plans.cleaning import clean_customers, clean_drivers, clean_rides
from ridelake.plans.quality import gate_reports, verdict
from ridelake.session import new_database_name, new_run_dir, work_root
from ridelake.sources import feeds

WAREHOUSE_TABLES = ("customer", "driver", "ride")


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def clean_schemas(spark: SparkSession, base_dir: str) -> dict[str, StructType]:
    """The clean layout's schemas, derived from the landed files' schemas (no rows read)."""
    return {
        "customer": clean_customers(feeds.customer_feed(spark, base_dir)).schema,
        "driver": clean_drivers(feeds.driver_feed(spark, base_dir)).schema,
        "ride": clean_rides(feeds.ride_feed(spark, base_dir)).schema,
    }


def create_warehouse_tables(
    spark: SparkSession, db: str, location: str, schemas: dict[str, StructType]
) -> None:
    """Create the database and the tables if missing; existing tables keep definition and rows.

    Tables lie in ``location``, so a session with a new catalog finds the data of earlier ones.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    for table, schema in schemas.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{db}`.`{table}` ({_ddl(schema)}) USING parquet "
            f"LOCATION '{location}/{table}'"
        )


def describe_tables(spark: SparkSession, db: str, tables=WAREHOUSE_TABLES) -> DataFrame:
    """The catalog's description: one row per table column, with its type name."""
    rows = []
    for table in tables:
        for pos, field in enumerate(spark.table(f"`{db}`.`{table}`").schema.fields, start=1):
            rows.append((table, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )


def warehouse_create_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the warehouse tables if missing and describe their columns."""
    db = new_database_name()
    location = new_run_dir(spark, "warehouse")
    schemas = clean_schemas(spark, base_dir)
    create_warehouse_tables(spark, db, location, schemas)
    create_warehouse_tables(spark, db, location, schemas)
    return describe_tables(spark, db)


def overwrite_load(df: DataFrame, table: str) -> None:
    """Replace all rows of ``table`` with ``df``, matching columns by name."""
    columns = df.sparkSession.table(table).columns
    df.select(*columns).write.insertInto(table, overwrite=True)


def warehouse_overwrite_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the clean rides twice into the warehouse ride table; the second load replaces."""
    db = new_database_name()
    run = new_run_dir(spark, "warehouse")
    create_warehouse_tables(spark, db, run, clean_schemas(spark, base_dir))
    clean_path = f"{run}/clean_ride"
    clean_rides(feeds.ride_feed(spark, base_dir)).write.mode("overwrite").parquet(clean_path)
    source = spark.read.parquet(clean_path)
    overwrite_load(source, f"`{db}`.`ride`")
    overwrite_load(source, f"`{db}`.`ride`")
    return spark.table(f"`{db}`.`ride`")


def gated_publish(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    db: str,
    location: str,
    staging_dir: str,
) -> DataFrame:
    """Load all three clean tables if every gate check passes, else change nothing.

    Returns one row per table: ``table_name``, ``status`` ('published' or 'rejected') and
    ``rows_published`` (the staged row count when published, 0 when rejected). The per-check
    report is kept under ``staging_dir/report``.
    """
    def stage(item: tuple[str, DataFrame]) -> DataFrame:
        name, df = item
        df.write.mode("overwrite").parquet(f"{staging_dir}/{name}")
        return spark.read.parquet(f"{staging_dir}/{name}")

    # The three tables are independent: stage them, and later load them, by concurrent jobs.
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        staged = dict(zip(tables, pool.map(stage, tables.items())))
    return publish_staged(spark, staged, db, location, f"{staging_dir}/report")


def publish_staged(
    spark: SparkSession, staged: dict[str, DataFrame], db: str, location: str, report_dir: str
) -> DataFrame:
    """``gated_publish`` for clean tables that are already written; the per-check report goes to
    ``report_dir``."""
    reports = gate_reports(staged)
    reports.write.mode("overwrite").parquet(report_dir)
    passed = verdict(spark.read.parquet(report_dir)).first()["passed"]
    counts = {}
    if passed:
        create_warehouse_tables(spark, db, location, {n: d.schema for n, d in staged.items()})
        with ThreadPoolExecutor(max_workers=max(1, len(staged))) as pool:
            counts = dict(zip(staged, pool.map(lambda d: d.count(), staged.values())))
            list(pool.map(lambda kv: overwrite_load(kv[1], f"`{db}`.`{kv[0]}`"), staged.items()))
    status = "published" if passed else "rejected"
    rows = [(name, status, counts.get(name, 0)) for name in staged]
    return spark.createDataFrame(
        rows, "table_name string, status string, rows_published bigint"
    )


def gated_warehouse_publish_job(
    spark: SparkSession, base_dir: str, zone_dir: str | None = None, database: str = "ridelake_feeds"
) -> DataFrame:
    """Publish the clean tables to the warehouse database only if the gate passes.

    A later run with the same names replaces the tables' rows. The zone folder is ``feeds`` under the
    session's work folder if none is given.
    """
    zone = zone_dir or f"{work_root(spark)}/feeds"
    tables = {
        "customer": clean_customers(feeds.customer_feed(spark, base_dir)),
        "driver": clean_drivers(feeds.driver_feed(spark, base_dir)),
        "ride": clean_rides(feeds.ride_feed(spark, base_dir)),
    }
    return gated_publish(spark, tables, database, f"{zone}/warehouse", f"{zone}/staging")


def publish_by_pickup_date(rides: DataFrame, path: str) -> None:
    """Write clean rides partitioned by pickup date, replacing only the dates present.

    Dynamic partition overwrite is set on the writer, not the session, so other writes keep
    their own mode. Rows with a NULL pickup go to the NULL partition. The ``rebalance`` hint
    clusters rows by date so each date gets few files, while adaptive execution splits a large
    date over several tasks of the advisory size instead of sending a whole day to one task.
    """
    (
        rides.withColumn("pickup_date", F.to_date("pickup_datetime"))
        .hint("rebalance", "pickup_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pickup_date")
        .parquet(path)
    )


def partition_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per partition of a table partitioned by pickup date."""
    return (
        spark.read.parquet(path)
        .groupBy(F.col("pickup_date").cast("date").alias("pickup_date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def ride_partitioned_publish_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rides published partitioned by pickup date; rows per partition."""
    path = f"{new_run_dir(spark, 'ride-by-date')}/ride"
    publish_by_pickup_date(clean_rides(feeds.ride_feed(spark, base_dir)), path)
    return partition_counts(spark, path)


RIDE_PARTITIONED_PUBLISH_SQL = """
SELECT pickup_datetime::DATE AS pickup_date, count(*)::BIGINT AS rows FROM ride_feed GROUP BY 1
"""
