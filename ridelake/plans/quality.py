"""Quality checks: the publishing gate and the row-level audits of the landed feeds.

A check report is a DataFrame ``(table_name, check_name, column_name, violations, passed)``.
The gate's checks share scans: all NULL counts of a table and its fare check come from one
aggregate over that table, instead of one job per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from ridelake.functions import derive_fare, seconds_between
from ridelake.operators import broadcast_if_small
from ridelake.plans.cleaning import (
    CLEAN_CUSTOMER_SQL,
    CLEAN_DRIVER_SQL,
    CLEAN_RIDE_SQL,
    CLEAN_RIDE_WITH_FILE_SQL,
    clean_customers,
    clean_drivers,
    clean_rides,
)
from ridelake.schemas import EXPECTED_SCHEMAS, RIDE_COLUMNS, TRIP_COLUMNS
from ridelake.session import new_run_dir
from ridelake.sources import csv_scan_infer, csv_sink_overwrite, feeds

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "violations", "passed"]


def _report(df: DataFrame) -> DataFrame:
    return df.select(
        "table_name",
        "check_name",
        "column_name",
        F.col("violations").cast("bigint"),
        (F.col("violations") == 0).alias("passed"),
    )


def _unpivot_counts(counts: DataFrame, table: str, check: str, columns: list[str]) -> DataFrame:
    """Turn a one-row table of per-column counts into one report row per column."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return _report(
        counts.selectExpr(
            f"'{table}' AS table_name",
            f"'{check}' AS check_name",
            f"stack({len(columns)}, {pairs}) AS (column_name, violations)",
        )
    )


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """NULLs in every column of a table, from one aggregate over it. NaN is not NULL."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return _unpivot_counts(counts, table, "not_null", df.columns)


def null_count_report(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts for every column of every table, one report row per column."""
    return reduce(DataFrame.unionByName, [null_counts(df, t) for t, df in tables.items()])


def min_value_report(
    df: DataFrame, table: str = "ride", column: str = "fare", minimum: float = 0.0
) -> DataFrame:
    """Rows whose value is strictly below ``minimum``; NULL, NaN, 0.0 and -0.0 pass."""
    counts = df.agg(F.count_if(F.col(column) < F.lit(minimum)).alias("violations"))
    return _report(
        counts.select(
            F.lit(table).alias("table_name"),
            F.lit("min_value").alias("check_name"),
            F.lit(column).alias("column_name"),
            "violations",
        )
    )


def type_name(dtype: DataType) -> str:
    """Expected-schema name of a Spark type; zoned and zoneless timestamps are both 'timestamp'."""
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return "timestamp"
    if isinstance(dtype, IntegerType):
        return "int"
    if isinstance(dtype, LongType):
        return "bigint"
    if isinstance(dtype, DoubleType):
        return "double"
    if isinstance(dtype, StringType):
        return "string"
    return dtype.simpleString()


def schema_match(spark: SparkSession, actual: DataFrame, table: str) -> DataFrame:
    """Compare a table's schema with its expected schema position by position.

    Names are case-sensitive.

    Only the schema is compared, so nothing is scanned here; the types being judged are the ones
    inferred when the table was read.
    """
    got = [f"{f.name}:{type_name(f.dataType)}" for f in actual.schema.fields]
    want = [f"{n}:{t}" for n, t in EXPECTED_SCHEMAS[table]]
    rows = []
    for i in range(max(len(got), len(want))):
        a = got[i] if i < len(got) else None
        e = want[i] if i < len(want) else None
        rows.append((table, i + 1, a, e, a is not None and a == e))
    return spark.createDataFrame(
        rows, "table_name string, position int, actual string, expected string, passed boolean"
    )


def write_and_infer(df: DataFrame, path: str) -> DataFrame:
    """Write a table as header-bearing CSV and read it back with types inferred from all values.

    The gate judges these inferred types, so a key that is not numeric, or a value out of int
    range, shows up as a type change.
    """
    csv_sink_overwrite(df, path)
    return csv_scan_infer(df.sparkSession, path)


def schema_match_report(spark: SparkSession, inferred: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName, [schema_match(spark, df, t) for t, df in inferred.items()]
    )


def clean_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The three clean tables, named as the gate knows them."""
    return {
        "customer": clean_customers(feeds.customer_feed(spark, base_dir)),
        "driver": clean_drivers(feeds.driver_feed(spark, base_dir)),
        "ride": clean_rides(feeds.ride_feed(spark, base_dir)),
    }


def null_count_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return null_count_report(clean_tables(spark, base_dir))


def negative_fare_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides with a fare below zero, as a gate check."""
    return min_value_report(clean_rides(feeds.ride_feed(spark, base_dir)))


def schema_match_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean tables' inferred CSV schemas against the expected ones, by position."""
    run = new_run_dir(spark, "schema-check")
    inferred = {
        t: write_and_infer(df, f"{run}/{t}") for t, df in clean_tables(spark, base_dir).items()
    }
    return schema_match_report(spark, inferred)


def table_checks(
    staged: DataFrame, table: str, min_checks: dict[str, float] | None = None
) -> DataFrame:
    """NULL counts of every column and minimum-value counts, from one aggregate over a table."""
    min_checks = {c: m for c, m in (min_checks or {}).items() if c in staged.columns}
    counts = staged.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null|{c}") for c in staged.columns],
        *[F.count_if(F.col(c) < F.lit(m)).alias(f"min|{c}") for c, m in min_checks.items()],
    )
    pairs = [("not_null", c, f"null|{c}") for c in staged.columns] + [
        ("min_value", c, f"min|{c}") for c in min_checks
    ]
    stack = ", ".join(f"'{check}', '{col}', `{alias}`" for check, col, alias in pairs)
    return _report(
        counts.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(pairs)}, {stack}) AS (check_name, column_name, violations)",
        )
    )


def gate_reports(tables: dict[str, DataFrame], fare_minimum: float = 0.0) -> DataFrame:
    """Every check of the gate as report rows; no check stops the others.

    Each table is read once: its NULL and fare checks and its number of rows are one aggregate. The
    schema check compares column names and types as they are; a table without rows fails it.
    """
    parts = []
    for table, df in tables.items():
        if df.columns:
            parts.append(table_checks(df, table, {"fare": fare_minimum} if table == "ride" else {}))
        differing = schema_match(df.sparkSession, df, table).where(~F.col("passed")).count()
        violations = F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)) + differing
        parts.append(
            df.agg(violations.cast("bigint").alias("violations"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit("schema").alias("check_name"),
                F.lit("").alias("column_name"),
                "violations",
            )
            .transform(_report)
        )
    return reduce(DataFrame.unionByName, parts)


def verdict(reports: DataFrame) -> DataFrame:
    """One row: passed only if every check passed; the failed checks sorted ascending."""
    failed_name = F.concat_ws(".", "table_name", "check_name", "column_name")
    return reports.agg(
        F.bool_and("passed").alias("passed"),
        F.count_if(~F.col("passed")).cast("int").alias("failed_checks"),
        F.sort_array(
            F.collect_list(F.when(~F.col("passed"), failed_name))
        ).alias("failed"),
    )


def quality_gate_verdict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict over the clean tables, with the per-check report kept beside it."""
    run = new_run_dir(spark, "quality-gate")
    reports = gate_reports(clean_tables(spark, base_dir))
    reports.write.mode("overwrite").parquet(f"{run}/report")
    return verdict(spark.read.parquet(f"{run}/report"))


# --- relationships -------------------------------------------------------------------------


def key_cardinality(rides: DataFrame, dim: DataFrame, key: str, name: str) -> DataFrame:
    """Whether rides relate many-to-one to a dimension on ``key``.

    Ride keys and dimension keys are both reduced to counts per key before they meet, so the
    join works on distinct keys only and a hot key is one row, not millions.
    """
    ride_keys = rides.groupBy(key).agg(F.count(F.lit(1)).alias("_rides"))
    dim_keys = dim.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_dims")
    )
    joined = ride_keys.join(dim_keys, key, "full_outer")
    return joined.agg(
        F.count_if(F.col("_dims") > 1).alias("duplicate_keys"),
        F.coalesce(
            F.sum(F.when(F.col("_rides").isNotNull() & (F.col("_dims") > 0),
                         F.col("_rides") * (F.col("_dims") - 1))),
            F.lit(0),
        ).alias("extra_join_rows"),
        F.coalesce(
            F.sum(F.when(F.col(key).isNotNull() & F.col("_dims").isNull(), F.col("_rides"))),
            F.lit(0),
        ).alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rides"))), F.lit(0)).alias(
            "null_key_rows"
        ),
    ).select(
        F.lit(name).alias("relationship_name"),
        F.col("duplicate_keys").cast("bigint"),
        F.col("extra_join_rows").cast("bigint"),
        F.col("orphan_rows").cast("bigint"),
        F.col("null_key_rows").cast("bigint"),
        F.when(F.col("duplicate_keys") == 0, F.lit("many_to_one"))
        .otherwise(F.lit("many_to_many"))
        .alias("relationship"),
    )


def key_cardinality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether rides relate many-to-one to drivers and customers."""
    rides = clean_rides(feeds.ride_feed(spark, base_dir))
    return key_cardinality(
        rides, clean_drivers(feeds.driver_feed(spark, base_dir)), "driver_id", "ride_driver"
    ).unionByName(
        key_cardinality(
            rides,
            clean_customers(feeds.customer_feed(spark, base_dir)),
            "customer_id",
            "ride_customer",
        )
    )


def orphan_ride_keys(rides: DataFrame, drivers: DataFrame, customers: DataFrame) -> DataFrame:
    """Rides whose non-NULL driver or customer key is unknown to its dimension.

    Rides are read once and joined to the known keys, which are broadcast if they measure small.
    NULL keys are never orphans.
    """

    def known(key: str, dim: DataFrame, flag: str) -> DataFrame:
        keys = dim.where(F.col(key).isNotNull()).select(key).distinct()
        return broadcast_if_small(keys.withColumn(flag, F.lit(True)))

    flagged = (
        rides.select("id", "src_file", "driver_id", "customer_id")
        .join(known("driver_id", drivers, "_d"), "driver_id", "left")
        .join(known("customer_id", customers, "_c"), "customer_id", "left")
    )
    is_d = F.col("driver_id").isNotNull() & F.col("_d").isNull()
    is_c = F.col("customer_id").isNotNull() & F.col("_c").isNull()
    return flagged.where(is_d | is_c).select(
        "id",
        "src_file",
        "driver_id",
        "customer_id",
        F.when(is_d & is_c, F.lit("both"))
        .when(is_d, F.lit("driver"))
        .otherwise(F.lit("customer"))
        .alias("missing"),
    )


def orphan_ride_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_ride_keys(
        clean_rides(feeds.ride_feed(spark, base_dir), keep=["src_file"]),
        clean_drivers(feeds.driver_feed(spark, base_dir)),
        clean_customers(feeds.customer_feed(spark, base_dir)),
    )


# --- row audits ----------------------------------------------------------------------------


def ride_duplicate_report(rides: DataFrame) -> DataFrame:
    """Raw ride IDs landed more than once: copies, files, agreement and landing span.

    Copies agree when the smallest and the largest of their 14 ride columns (as one struct) are
    equal; the per-ID state is two rows, never a list, so a heavily repeated ID costs no memory.
    """
    exact = F.struct(*[F.col(c) for c in RIDE_COLUMNS])
    agg = rides.groupBy("id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("src_file").alias("files"),
        F.min(exact).alias("_rmin"),
        F.max(exact).alias("_rmax"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    identical = F.col("_rmin").eqNullSafe(F.col("_rmax"))
    return agg.where(F.col("occurrences") > 1).select(
        "id",
        F.col("occurrences").cast("bigint"),
        F.col("files").cast("bigint"),
        identical.alias("identical"),
        "first_landed_at",
        "last_landed_at",
    )


def ride_duplicate_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ride_duplicate_report(feeds.ride_feed(spark, base_dir))


def fare_recompute_check(rides: DataFrame) -> DataFrame:
    """Rides whose fare is NULL, negative, or not a tenth of the duration (to half a cent)."""
    expected = derive_fare("trip_duration")
    issue = (
        F.when(F.col("fare").isNull(), F.lit("null"))
        .when(F.col("fare") < 0, F.lit("negative"))
        .when(
            F.col("trip_duration").isNull()
            | (F.abs(F.col("fare") - expected) > F.lit(0.005)),
            F.lit("mismatch"),
        )
    )
    return rides.select(
        "id", "trip_duration", "fare", expected.alias("expected_fare"), issue.alias("issue")
    ).where(F.col("issue").isNotNull())


def fare_recompute_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fare_recompute_check(feeds.ride_feed(spark, base_dir))


def late_arrivals(rides: DataFrame, days: int = 1) -> DataFrame:
    """Rides whose file landed more than ``days`` after the pickup date."""
    late = F.datediff(F.to_date("landed_at"), F.to_date("pickup_datetime"))
    return rides.select(
        "id", "src_file", "pickup_datetime", "landed_at", late.cast("int").alias("days_late")
    ).where(F.col("days_late") > days)


def late_arrival_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides whose file landed more than a day after the pickup date."""
    return late_arrivals(feeds.ride_feed(spark, base_dir))


def trip_time_consistency(trips: DataFrame) -> DataFrame:
    """Trips whose duration disagrees with pickup and dropoff, or whose dropoff is missing."""
    recorded = seconds_between("pickup_datetime", "dropoff_datetime")
    issue = (
        F.when(F.col("dropoff_datetime").isNull(), F.lit("missing_dropoff"))
        .when(F.col("dropoff_datetime") < F.col("pickup_datetime"), F.lit("negative_interval"))
        .when(
            F.col("trip_duration").isNull()
            | (recorded != F.col("trip_duration").cast("bigint")),
            F.lit("mismatch"),
        )
    )
    return trips.select(
        "id",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_duration",
        recorded.alias("recorded_seconds"),
        issue.alias("issue"),
    ).where(F.col("issue").isNotNull())


def trip_time_consistency_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw trips whose duration disagrees with their pickup and dropoff times."""
    return trip_time_consistency(feeds.trip_train(spark, base_dir))


def validation_reasons(trips: DataFrame) -> F.Column:
    """The sorted list of rules a raw trip breaks (a NULL value breaks only 'missing')."""

    def lat_ok(c: str) -> F.Column:
        return F.col(c).between(-90, 90)

    def lon_ok(c: str) -> F.Column:
        return F.col(c).between(-180, 180)

    coords_bad = (
        ~lat_ok("pickup_latitude")
        | ~lat_ok("dropoff_latitude")
        | ~lon_ok("pickup_longitude")
        | ~lon_ok("dropoff_longitude")
        | ((F.col("pickup_latitude") == 0) & (F.col("pickup_longitude") == 0))
        | ((F.col("dropoff_latitude") == 0) & (F.col("dropoff_longitude") == 0))
    )
    rules = [
        ("coordinates", coords_bad),
        ("duration", ~F.col("trip_duration").between(1, 86399)),
        ("flag", ~F.col("store_and_fwd_flag").isin("Y", "N")),
        ("missing", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in TRIP_COLUMNS])),
        ("passengers", ~F.col("passenger_count").between(1, 9)),
        ("time_order", F.col("dropoff_datetime") < F.col("pickup_datetime")),
    ]
    # A comparison with NULL is NULL, which ``when`` treats as false: NULLs only break 'missing'.
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )


def validate_trips(trips: DataFrame) -> DataFrame:
    """Every trip with its broken rules and a valid flag."""
    return trips.select(*TRIP_COLUMNS, validation_reasons(trips).alias("reasons")).withColumn(
        "valid", F.size("reasons") == 0
    )


def split_valid_trips(checked: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid trips to the clean trip zone and the rest, with reasons, to quarantine."""
    checked.where("valid").select(*TRIP_COLUMNS).write.mode("overwrite").parquet(clean_path)
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(quarantine_path)


def trip_validation_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw trips with the rules they break; valid and quarantined rows written apart."""
    run = new_run_dir(spark, "trip-validation")
    checked = validate_trips(feeds.trip_train(spark, base_dir))
    checked.write.mode("overwrite").parquet(f"{run}/checked")
    checked = spark.read.parquet(f"{run}/checked")
    split_valid_trips(checked, f"{run}/clean_trip", f"{run}/quarantine")
    return checked


# --- reference SQL (DuckDB) ----------------------------------------------------------------

NULL_COUNT_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'not_null' AS check_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS violations, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM ({sql})"
    for t, sql in [
        ("customer", CLEAN_CUSTOMER_SQL),
        ("driver", CLEAN_DRIVER_SQL),
        ("ride", CLEAN_RIDE_SQL),
    ]
    for c, _ in EXPECTED_SCHEMAS[t]
)

NEGATIVE_FARE_REPORT_SQL = f"""
SELECT 'ride' AS table_name, 'min_value' AS check_name, 'fare' AS column_name,
       count(*) FILTER (WHERE fare < 0.0)::BIGINT AS violations,
       count(*) FILTER (WHERE fare < 0.0) = 0 AS passed
FROM ({CLEAN_RIDE_SQL})
"""

KEY_CARDINALITY_REPORT_SQL = f"""
WITH r AS ({CLEAN_RIDE_SQL}), d AS ({CLEAN_DRIVER_SQL}), c AS ({CLEAN_CUSTOMER_SQL}),
rel AS (
  SELECT 'ride_driver' AS relationship_name,
    (SELECT count(*) FROM (SELECT driver_id FROM d WHERE driver_id IS NOT NULL
                           GROUP BY driver_id HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT count(*) FROM r JOIN d ON r.driver_id = d.driver_id)
      - (SELECT count(*) FROM r WHERE driver_id IN (SELECT driver_id FROM d)) AS extra_join_rows,
    (SELECT count(*) FROM r WHERE driver_id IS NOT NULL
       AND driver_id NOT IN (SELECT driver_id FROM d WHERE driver_id IS NOT NULL)) AS orphan_rows,
    (SELECT count(*) FROM r WHERE driver_id IS NULL) AS null_key_rows
  UNION ALL
  SELECT 'ride_customer',
    (SELECT count(*) FROM (SELECT customer_id FROM c WHERE customer_id IS NOT NULL
                           GROUP BY customer_id HAVING count(*) > 1)),
    (SELECT count(*) FROM r JOIN c ON r.customer_id = c.customer_id)
      - (SELECT count(*) FROM r WHERE customer_id IN (SELECT customer_id FROM c)),
    (SELECT count(*) FROM r WHERE customer_id IS NOT NULL
       AND customer_id NOT IN (SELECT customer_id FROM c WHERE customer_id IS NOT NULL)),
    (SELECT count(*) FROM r WHERE customer_id IS NULL)
)
SELECT relationship_name, duplicate_keys::BIGINT AS duplicate_keys,
       extra_join_rows::BIGINT AS extra_join_rows, orphan_rows::BIGINT AS orphan_rows,
       null_key_rows::BIGINT AS null_key_rows,
       CASE WHEN duplicate_keys = 0 THEN 'many_to_one' ELSE 'many_to_many' END AS relationship
FROM rel
"""

ORPHAN_RIDE_KEYS_SQL = f"""
WITH r AS ({CLEAN_RIDE_WITH_FILE_SQL}), d AS ({CLEAN_DRIVER_SQL}), c AS ({CLEAN_CUSTOMER_SQL}),
f AS (SELECT r.id, r.src_file, r.driver_id, r.customer_id,
             r.driver_id IS NOT NULL AND r.driver_id NOT IN
               (SELECT driver_id FROM d WHERE driver_id IS NOT NULL) AS bd,
             r.customer_id IS NOT NULL AND r.customer_id NOT IN
               (SELECT customer_id FROM c WHERE customer_id IS NOT NULL) AS bc
      FROM r)
SELECT id, src_file, driver_id, customer_id,
       CASE WHEN bd AND bc THEN 'both' WHEN bd THEN 'driver' ELSE 'customer' END AS missing
FROM f WHERE bd OR bc
"""

RIDE_DUPLICATE_REPORT_SQL = f"""
SELECT id, count(*)::BIGINT AS occurrences, count(DISTINCT src_file)::BIGINT AS files,
       count(DISTINCT ({', '.join(RIDE_COLUMNS)})) = 1 AS identical,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM ride_feed GROUP BY id HAVING count(*) > 1
"""

FARE_RECOMPUTE_CHECK_SQL = """
WITH f AS (
  SELECT id, trip_duration, fare, trip_duration::DOUBLE / 10.0 AS expected_fare,
         CASE WHEN fare IS NULL THEN 'null' WHEN fare < 0 THEN 'negative'
              WHEN trip_duration IS NULL OR abs(fare - trip_duration::DOUBLE / 10.0) > 0.005
              THEN 'mismatch' END AS issue
  FROM ride_feed)
SELECT * FROM f WHERE issue IS NOT NULL
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT id, src_file, pickup_datetime, landed_at,
       date_diff('day', pickup_datetime::DATE, landed_at::DATE)::INTEGER AS days_late
FROM ride_feed WHERE date_diff('day', pickup_datetime::DATE, landed_at::DATE) > 1
"""

TRIP_TIME_CONSISTENCY_CHECK_SQL = """
WITH t AS (
  SELECT id, pickup_datetime, dropoff_datetime, trip_duration,
         date_diff('second', pickup_datetime, dropoff_datetime)::BIGINT AS recorded_seconds
  FROM trip_train),
i AS (
  SELECT *, CASE WHEN dropoff_datetime IS NULL THEN 'missing_dropoff'
                 WHEN dropoff_datetime < pickup_datetime THEN 'negative_interval'
                 WHEN trip_duration IS NULL OR recorded_seconds <> trip_duration
                 THEN 'mismatch' END AS issue
  FROM t)
SELECT * FROM i WHERE issue IS NOT NULL
"""

_MISSING = " OR ".join(f"{c} IS NULL" for c in TRIP_COLUMNS)

TRIP_VALIDATION_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT *, list_filter([
      CASE WHEN NOT (pickup_latitude BETWEEN -90 AND 90)
             OR NOT (dropoff_latitude BETWEEN -90 AND 90)
             OR NOT (pickup_longitude BETWEEN -180 AND 180)
             OR NOT (dropoff_longitude BETWEEN -180 AND 180)
             OR (pickup_latitude = 0 AND pickup_longitude = 0)
             OR (dropoff_latitude = 0 AND dropoff_longitude = 0) THEN 'coordinates' END,
      CASE WHEN NOT (trip_duration BETWEEN 1 AND 86399) THEN 'duration' END,
      CASE WHEN store_and_fwd_flag NOT IN ('Y', 'N') THEN 'flag' END,
      CASE WHEN {_MISSING} THEN 'missing' END,
      CASE WHEN NOT (passenger_count BETWEEN 1 AND 9) THEN 'passengers' END,
      CASE WHEN dropoff_datetime < pickup_datetime THEN 'time_order' END], lambda x: x IS NOT NULL)
    AS reasons
  FROM trip_train)
SELECT {', '.join(TRIP_COLUMNS)}, reasons, len(reasons) = 0 AS valid FROM r
"""
