"""Customer and driver dimensions: one row per key, duplicate keys and out-of-domain values.

The landed dimension files repeat some keys (sometimes with conflicting attributes) and carry
misspelled genders and impossible ages. Reports join rides to a dimension with exactly one row per
clean key, chosen by a fixed rule (the smallest row, NULLs last), so that the join is many-to-one
and the result does not depend on file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import smallest_row_per_key
from ridelake.plans.cleaning import (
    CLEAN_CUSTOMER_SQL,
    CLEAN_DRIVER_SQL,
    clean_customers,
    clean_drivers,
)
from ridelake.sources import feeds


def dedup_dimension(clean_dim: DataFrame, count_as: str | None = None) -> DataFrame:
    """Rows with a non-NULL key (the first column), one per key: the smallest row."""
    key = clean_dim.columns[0]
    return smallest_row_per_key(clean_dim.where(F.col(key).isNotNull()), [key], count_as)


def customer_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer dimension used by the reports: one row per clean customer key."""
    return dedup_dimension(clean_customers(feeds.customer_feed(spark, base_dir)))


def driver_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The driver dimension used by the reports: one row per clean driver key."""
    return dedup_dimension(clean_drivers(feeds.driver_feed(spark, base_dir)))


def customer_dimension_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One customer row per clean key (the smallest row) with its source row count."""
    return dedup_dimension(clean_customers(feeds.customer_feed(spark, base_dir)), "source_rows")


def driver_dimension_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One driver row per clean key (the smallest row) with its source row count."""
    return dedup_dimension(clean_drivers(feeds.driver_feed(spark, base_dir)), "source_rows")


def duplicate_keys(clean_dim: DataFrame, table_name: str) -> DataFrame:
    """Clean keys on more than one row, with the number of distinct full rows among them.

    Both counts come from one aggregation per (key, full row) and one per key; identical rows
    collapse on the map side first.
    """
    key = clean_dim.columns[0]
    per_row = (
        clean_dim.where(F.col(key).isNotNull())
        .groupBy(*clean_dim.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_row.groupBy(key)
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).alias("key_id"),
            F.col("row_count").cast("bigint"),
            F.col("distinct_rows").cast("bigint"),
            (F.col("distinct_rows") > 1).alias("conflicting"),
        )
    )


def dimension_duplicate_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer and driver keys on more than one row, and whether those rows conflict."""
    return duplicate_keys(
        clean_customers(feeds.customer_feed(spark, base_dir)), "customer"
    ).unionByName(duplicate_keys(clean_drivers(feeds.driver_feed(spark, base_dir)), "driver"))


def _domain_rules(table: str, rules: list[tuple[str, str, F.Column]]) -> list[F.Column]:
    return [F.count_if(bad).alias(f"{col}|{name}") for col, name, bad in rules]


def domain_checks(customers: DataFrame, drivers: DataFrame) -> DataFrame:
    """Out-of-domain counts; one scan of each file computes all of its rules.

    NULL is never a violation; ranges are inclusive; gender must be exactly 'Male' or 'Female'.
    """

    def out_of(c: str, lo: int, hi: int) -> F.Column:
        return F.col(c).isNotNull() & ~F.col(c).between(lo, hi)

    def bad_gender(c: str) -> F.Column:
        return F.col(c).isNotNull() & ~F.col(c).isin("Male", "Female")

    specs = {
        "customer": (
            customers,
            [
                ("customer_age", "range_18_80", out_of("customer_age", 18, 80)),
                ("customer_gender", "in_male_female", bad_gender("customer_gender")),
            ],
        ),
        "driver": (
            drivers,
            [
                ("driver_age", "range_18_80", out_of("driver_age", 18, 80)),
                ("driver_gender", "in_male_female", bad_gender("driver_gender")),
                (
                    "driver_experience_years",
                    "range_1_20",
                    out_of("driver_experience_years", 1, 20),
                ),
            ],
        ),
    }
    parts = []
    for table, (df, rules) in specs.items():
        counts = df.agg(*_domain_rules(table, rules))
        stack = ", ".join(
            f"'{c}', '{n}', `{c}|{n}`" for c, n, _ in rules
        )
        parts.append(
            counts.selectExpr(
                f"'{table}' AS table_name",
                f"stack({len(rules)}, {stack}) AS (column_name, check_name, violations)",
            )
        )
    out = parts[0].unionByName(parts[1])
    return out.select(
        "table_name",
        "column_name",
        "check_name",
        F.col("violations").cast("bigint"),
        (F.col("violations") == 0).alias("passed"),
    )


def dimension_domain_checks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-domain ages, experience and gender spellings in the dimension files."""
    return domain_checks(feeds.customer_feed(spark, base_dir), feeds.driver_feed(spark, base_dir))


CUSTOMER_DIMENSION_DEDUP_SQL = f"""
SELECT customer_id, customer_name, customer_age, customer_gender, customer_location,
       source_rows
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name ASC NULLS LAST,
        customer_age ASC NULLS LAST, customer_gender ASC NULLS LAST,
        customer_location ASC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY customer_id) AS source_rows
      FROM ({CLEAN_CUSTOMER_SQL}) WHERE customer_id IS NOT NULL)
WHERE rn = 1
"""

DRIVER_DIMENSION_DEDUP_SQL = f"""
SELECT driver_id, driver_name, driver_age, driver_gender, driver_experience_years, source_rows
FROM (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY driver_name ASC NULLS LAST,
        driver_age ASC NULLS LAST, driver_gender ASC NULLS LAST,
        driver_experience_years ASC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY driver_id) AS source_rows
      FROM ({CLEAN_DRIVER_SQL}) WHERE driver_id IS NOT NULL)
WHERE rn = 1
"""

DIMENSION_DUPLICATE_KEYS_SQL = f"""
SELECT 'customer' AS table_name, customer_id AS key_id, count(*) AS row_count,
       count(DISTINCT (customer_id, customer_name, customer_age, customer_gender,
                       customer_location)) AS distinct_rows,
       count(DISTINCT (customer_id, customer_name, customer_age, customer_gender,
                       customer_location)) > 1 AS conflicting
FROM ({CLEAN_CUSTOMER_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(*) > 1
UNION ALL
SELECT 'driver', driver_id, count(*),
       count(DISTINCT (driver_id, driver_name, driver_age, driver_gender,
                       driver_experience_years)),
       count(DISTINCT (driver_id, driver_name, driver_age, driver_gender,
                       driver_experience_years)) > 1
FROM ({CLEAN_DRIVER_SQL}) WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) > 1
"""

DIMENSION_DOMAIN_CHECKS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE customer_age NOT BETWEEN 18 AND 80) AS age_bad,
         count(*) FILTER (WHERE customer_gender NOT IN ('Male', 'Female')) AS gender_bad
  FROM customer_feed
), d AS (
  SELECT count(*) FILTER (WHERE driver_age NOT BETWEEN 18 AND 80) AS age_bad,
         count(*) FILTER (WHERE driver_gender NOT IN ('Male', 'Female')) AS gender_bad,
         count(*) FILTER (WHERE driver_experience_years NOT BETWEEN 1 AND 20) AS exp_bad
  FROM driver_feed
), r AS (
  SELECT 'customer' AS table_name, 'customer_age' AS column_name, 'range_18_80' AS check_name,
         age_bad AS violations FROM c
  UNION ALL SELECT 'customer', 'customer_gender', 'in_male_female', gender_bad FROM c
  UNION ALL SELECT 'driver', 'driver_age', 'range_18_80', age_bad FROM d
  UNION ALL SELECT 'driver', 'driver_gender', 'in_male_female', gender_bad FROM d
  UNION ALL SELECT 'driver', 'driver_experience_years', 'range_1_20', exp_bad FROM d
)
SELECT table_name, column_name, check_name, violations, violations = 0 AS passed FROM r
"""
