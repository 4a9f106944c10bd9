"""Stand-in dimensions and trip enrichment.

Customer and driver tables are generated as column expressions over ``spark.range(n)`` with
seeded hashes, so the same seed gives the same rows on any cluster and partitioning. Trips become
rides by drawing a driver and a customer for each row, uniformly or in proportion to per-member
weights, and a fare of a tenth of the duration.

Draws are equi-joins: a uniform draw picks a member number ``h % n`` and joins the dimension
numbered 0..n-1 in key order; a weighted draw picks a point ``h % W`` on the line of cumulative
integer weights and joins the member whose interval holds it through a bucket key (each interval is
listed under the few buckets it touches), so no range join or nested loop is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import derive_fare, seeded_hash
from ridelake.operators import broadcast_if_small, index_in_key_order, measured_size
from ridelake.operators.numbering import running_total_in_key_order
from ridelake.schemas import (
    ALT_RIDE_TYPED_SCHEMA,
    CUSTOMER_SCHEMA,
    DRIVER_SCHEMA,
    RIDE_COLUMNS,
    RIDE_SCHEMA,
    TRIP_COLUMNS,
)
from ridelake.session import new_run_dir
from ridelake.sources import csv_scan_schema, csv_sink_overwrite, feeds

# Generated keys are a prefix and a 7-digit number in 1000000..9999999.
KEY_LOW = 1_000_000
KEY_SPAN = 9_000_000
# A multiplier coprime with 9,000,000 (= 2^6 * 3^2 * 5^6), and with every 9 * 10^k, makes
# i -> (a*i + b) mod span a permutation, so the first n numbers are distinct without shared state.
KEY_MULTIPLIER = 5_562_307
DEFAULT_SEED = 42
# Raw member weights are integers 1..WEIGHT_LEVELS drawn uniformly.
WEIGHT_LEVELS = 1_000_000


def unique_prefixed_ids(
    spark: SparkSession, n: int, prefix: str, seed: int, digits: int = 7
) -> DataFrame:
    """``n`` distinct IDs ``prefix`` + a ``digits``-digit number (no leading zero), with the row
    number ``i`` they belong to. Keys stay within int range up to 9 digits."""
    if not 2 <= digits <= 9:
        raise ValueError("digits must lie in 2..9 so that keys read back as int")
    low = 10 ** (digits - 1)
    span = 9 * low
    if n > span:
        raise ValueError(f"at most {span} distinct {digits}-digit keys exist; asked for {n}")
    if n < 0:
        raise ValueError("n must not be negative")
    # The multiplier must be coprime with the span (= 2^a * 3^2 * 5^b): not divisible by 2, 3, 5.
    offset = (seed * 7_919 + 104_729) % span
    number = F.lit(low) + (F.col("id") * KEY_MULTIPLIER + offset) % span
    return spark.range(n).select(
        F.col("id").alias("i"), F.concat(F.lit(prefix), number.cast("string")).alias("key")
    )


def value_pool(values: DataFrame, column: str) -> tuple[DataFrame, int, int]:
    """Distinct trimmed non-empty values numbered 0..m-1 in value order, m, and its bytes."""
    pool = (
        values.select(F.trim(F.col(column)).alias("value"))
        .where(F.col("value").isNotNull() & (F.length("value") > 0))
        .distinct()
    )
    indexed = index_in_key_order(pool, "value", "pos")
    m, size = measured_size(indexed)
    if m == 0:
        raise ValueError(f"no usable {column} values to draw from")
    return indexed, m, size


def _pick(rows: DataFrame, pool: tuple[DataFrame, int, int], draw: Column, name: str):
    indexed, m, size = pool
    picked = rows.withColumn("_pos", draw % F.lit(m))
    p = broadcast_if_small(
        indexed.select(F.col("pos").alias("_pos"), F.col("value").alias(name)), m, size
    )
    return picked.join(p, "_pos").drop("_pos")


def generate_customers(
    spark: SparkSession, names_from: DataFrame, n: int = 50_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``n`` customers: unique 'cus_id' keys, a name and a city drawn from ``names_from``
    (customer_name and customer_location values), age 18..80 and gender."""
    names = value_pool(names_from, "customer_name")
    cities = value_pool(names_from, "customer_location")
    ids = unique_prefixed_ids(spark, n, "cus_id", seed)
    rows = ids.select(
        "i",
        F.col("key").alias("customer_id"),
        (F.lit(18) + seeded_hash(seed, "age", "i") % 63).cast("int").alias("customer_age"),
        F.when(seeded_hash(seed, "gender", "i") % 2 == 0, F.lit("Male"))
        .otherwise(F.lit("Female"))
        .alias("customer_gender"),
    )
    rows = _pick(rows, names, seeded_hash(seed, "name", "i"), "customer_name")
    rows = _pick(rows, cities, seeded_hash(seed, "city", "i"), "customer_location")
    return rows.select(*CUSTOMER_SCHEMA.fieldNames())


def generate_drivers(
    spark: SparkSession,
    names_from: DataFrame,
    n: int = 7_000,
    seed: int = DEFAULT_SEED,
    ages: tuple[int, int] = (18, 80),
) -> DataFrame:
    """``n`` drivers: unique 'driver_id' keys, a name drawn from ``names_from`` (driver_name),
    age in ``ages`` (inclusive), gender and 1..20 years of experience independent of age."""
    lo, hi = ages
    if hi < lo:
        raise ValueError("age range is empty")
    names = value_pool(names_from, "driver_name")
    ids = unique_prefixed_ids(spark, n, "driver_id", seed)
    rows = ids.select(
        "i",
        F.col("key").alias("driver_id"),
        (F.lit(lo) + seeded_hash(seed, "age", "i") % (hi - lo + 1)).cast("int").alias(
            "driver_age"
        ),
        F.when(seeded_hash(seed, "gender", "i") % 2 == 0, F.lit("Male"))
        .otherwise(F.lit("Female"))
        .alias("driver_gender"),
        (F.lit(1) + seeded_hash(seed, "experience", "i") % 20).cast("int").alias(
            "driver_experience_years"
        ),
    )
    rows = _pick(rows, names, seeded_hash(seed, "name", "i"), "driver_name")
    return rows.select(*DRIVER_SCHEMA.fieldNames())


def land_table(df: DataFrame, path: str, schema) -> DataFrame:
    """Replace a landing folder with ``df`` as header-bearing CSV and read it back typed."""
    csv_sink_overwrite(df, path)
    return csv_scan_schema(df.sparkSession, path, schema)


def generate_customers_job(
    spark: SparkSession, base_dir: str, zone_dir: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    path = f"{zone_dir or new_run_dir(spark, 'landing')}/customer_data"
    df = generate_customers(spark, feeds.customer_feed(spark, base_dir), seed=seed)
    return land_table(df, path, CUSTOMER_SCHEMA)


def generate_drivers_job(
    spark: SparkSession, base_dir: str, zone_dir: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    path = f"{zone_dir or new_run_dir(spark, 'landing')}/driver_data"
    df = generate_drivers(spark, feeds.driver_feed(spark, base_dir), seed=seed)
    return land_table(df, path, DRIVER_SCHEMA)


# --- weights -------------------------------------------------------------------------------


def member_keys(dim: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys of a dimension, as they are."""
    return dim.where(F.col(key).isNotNull()).select(F.col(key).alias("member_id")).distinct()


def raw_weights(members: DataFrame, dimension: str, seed: int) -> DataFrame:
    """A uniform integer weight 1..WEIGHT_LEVELS per member, from the seeded hash."""
    w = F.lit(1) + seeded_hash(seed, f"weight:{dimension}", "member_id") % WEIGHT_LEVELS
    return members.withColumn("raw_weight", w.cast("bigint"))


def normalize_weights(members: DataFrame, dimension: str, seed: int) -> DataFrame:
    """``(dimension, member_id, weight)`` with weights > 0 summing to 1 per dimension."""
    weighted = raw_weights(members, dimension, seed)
    total = weighted.agg(F.sum("raw_weight").alias("_total"))
    # The total is one row: a proven-small broadcast.
    return weighted.crossJoin(F.broadcast(total)).select(
        F.lit(dimension).alias("dimension"),
        "member_id",
        (F.col("raw_weight") / F.col("_total")).alias("weight"),
    )


def normalize_key_weights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded random weight per driver and customer, summing to one per dimension."""
    drivers = member_keys(feeds.driver_feed(spark, base_dir), "driver_id")
    customers = member_keys(feeds.customer_feed(spark, base_dir), "customer_id")
    return normalize_weights(drivers, "driver", DEFAULT_SEED).unionByName(
        normalize_weights(customers, "customer", DEFAULT_SEED)
    )


# --- enrichment ----------------------------------------------------------------------------


def with_occurrence(trips: DataFrame, columns: list[str]) -> DataFrame:
    """Number identical rows 1..k so that each repeat draws on its own, deterministically.

    Identical rows are counted with a hash aggregate and expanded again, which numbers the
    copies without sorting; the output is the same multiset of rows. Grouping compares doubles
    by value, which would fold -0.0 into 0.0, so a negative-zero flag joins the key and the
    sign is put back.
    """
    doubles = [
        f.name for f in trips.schema.fields
        if f.name in columns and f.dataType.typeName() in ("double", "float")
    ]
    flags = {c: f"_negzero_{i}" for i, c in enumerate(doubles)}
    keyed = trips.select(
        *columns, *[(F.col(c).cast("string") == F.lit("-0.0")).alias(f) for c, f in flags.items()]
    )
    counted = keyed.groupBy(*columns, *flags.values()).agg(F.count(F.lit(1)).alias("_copies"))
    restored = [
        F.when(F.col(flags[c]), F.lit(-0.0)).otherwise(F.col(c)).alias(c) if c in flags else c
        for c in columns
    ]
    return counted.select(
        *restored, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_occ")
    )


def assign_uniform(
    rows: DataFrame, draw_keys: list[str], members: DataFrame, out: str, seed: int, salt: str
) -> DataFrame:
    """Give each row a member drawn uniformly with replacement (``out`` = member_id)."""
    indexed = index_in_key_order(members, "member_id", "_m")
    n, size = measured_size(indexed)
    if n == 0:
        raise ValueError(f"cannot draw {out}: the dimension is empty")
    dim = broadcast_if_small(indexed.select("_m", F.col("member_id").alias(out)), n, size)
    drawn = rows.withColumn("_m", seeded_hash(seed, salt, *draw_keys) % F.lit(n))
    return drawn.join(dim, "_m").drop("_m")


def weight_intervals(members: DataFrame, weight: str) -> tuple[DataFrame, int, int]:
    """Each member's ``[lo, hi)`` on the line of cumulative weights, the total and a bucket width.

    Zero weights are dropped (never drawn); negative ones are an error.
    """
    positive = members.where(F.col(weight) > 0)
    stats = members.agg(
        F.count_if(F.col(weight) < 0).alias("neg"),
        F.count_if(F.col(weight) > 0).alias("n"),
        F.sum(F.when(F.col(weight) > 0, F.col(weight))).alias("total"),
    ).first()
    if stats["neg"]:
        raise ValueError("weights must not be negative")
    if not stats["n"]:
        raise ValueError("cannot draw from an empty dimension")
    total, n = int(stats["total"]), int(stats["n"])
    width = max(1, -(-total // n))
    with_lo = running_total_in_key_order(positive, "member_id", F.col(weight), "_lo")
    return with_lo.withColumn("_hi", F.col("_lo") + F.col(weight)), total, width


def assign_weighted(
    rows: DataFrame,
    draw_keys: list[str],
    members: DataFrame,
    weight: str,
    out: str,
    seed: int,
    salt: str,
) -> DataFrame:
    """Give each row a member drawn with probability proportional to ``weight``.

    The bucket width is the mean weight, so an interval touches only a few buckets and each
    bucket holds only a few intervals: the join is an equi-join on the bucket plus a filter.
    """
    intervals, total, width = weight_intervals(members, weight)
    buckets = intervals.select(
        F.col("member_id").alias(out),
        "_lo",
        "_hi",
        F.explode(
            F.sequence(F.floor(F.col("_lo") / width), F.floor((F.col("_hi") - 1) / width))
        ).alias("_b"),
    )
    dim = broadcast_if_small(buckets)
    drawn = rows.withColumn("_u", seeded_hash(seed, salt, *draw_keys) % F.lit(total)).withColumn(
        "_b", F.floor(F.col("_u") / width)
    )
    inside = (F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi"))
    joined = drawn.join(dim, "_b").where(inside)
    return joined.drop("_b", "_u", "_lo", "_hi")


def enrich_trips_uniform(
    trips: DataFrame, drivers: DataFrame, customers: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rides from trips: a uniformly drawn driver and customer, fare = duration / 10."""
    t = with_occurrence(trips.select(*TRIP_COLUMNS), TRIP_COLUMNS)
    keys = TRIP_COLUMNS + ["_occ"]
    t = assign_uniform(t, keys, member_keys(drivers, "driver_id"), "driver_id", seed, "driver")
    t = assign_uniform(
        t, keys, member_keys(customers, "customer_id"), "customer_id", seed, "customer"
    )
    return t.withColumn("fare", derive_fare("trip_duration")).select(*RIDE_COLUMNS)


def enrich_trips_weighted(
    trips: DataFrame, drivers: DataFrame, customers: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rides in the alternate layout, drivers and customers drawn by their random weights."""
    t = with_occurrence(trips.select(*TRIP_COLUMNS), TRIP_COLUMNS)
    keys = TRIP_COLUMNS + ["_occ"]
    dw = raw_weights(member_keys(drivers, "driver_id"), "driver", seed)
    cw = raw_weights(member_keys(customers, "customer_id"), "customer", seed)
    t = assign_weighted(t, keys, dw, "raw_weight", "driver_id", seed, "draw:driver")
    t = assign_weighted(t, keys, cw, "raw_weight", "cus_id", seed, "draw:customer")
    return t.select(
        F.col("id").alias("ride_id"),
        "cus_id",
        "driver_id",
        *TRIP_COLUMNS[1:],
        derive_fare("trip_duration").alias("fare"),
    )


def build_rides(
    trips: DataFrame,
    drivers: DataFrame,
    customers: DataFrame,
    seed: int = DEFAULT_SEED,
    layout: str = "standard",
) -> DataFrame:
    """Rides from trips in either layout.

    ``standard``: the trip columns, then uniformly drawn driver and customer keys and the fare.
    ``alternate``: ride_id, cus_id and driver_id first, keys drawn by their random weights.
    """
    if layout == "standard":
        return enrich_trips_uniform(trips, drivers, customers, seed)
    if layout == "alternate":
        return enrich_trips_weighted(trips, drivers, customers, seed)
    raise ValueError(f"unknown ride layout {layout!r}")


def enrich_trips_uniform_job(
    spark: SparkSession, base_dir: str, zone_dir: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    path = f"{zone_dir or new_run_dir(spark, 'landing')}/ride_data"
    rides = enrich_trips_uniform(
        feeds.trip_train(spark, base_dir),
        feeds.driver_feed(spark, base_dir),
        feeds.customer_feed(spark, base_dir),
        seed,
    )
    return land_table(rides, path, RIDE_SCHEMA)


def enrich_trips_weighted_job(
    spark: SparkSession, base_dir: str, zone_dir: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    path = f"{zone_dir or new_run_dir(spark, 'landing')}/ride_data_alt"
    rides = enrich_trips_weighted(
        feeds.trip_train(spark, base_dir),
        feeds.driver_feed(spark, base_dir),
        feeds.customer_feed(spark, base_dir),
        seed,
    )
    return land_table(rides, path, ALT_RIDE_TYPED_SCHEMA)
