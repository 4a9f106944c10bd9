"""Table layouts: the landed feeds, the clean layout and the warehouse's typed view."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The eleven trip columns, as a trip file carries them.
TRIP_FIELDS = [
    ("id", StringType()),
    ("vendor_id", IntegerType()),
    ("pickup_datetime", TimestampNTZType()),
    ("dropoff_datetime", TimestampNTZType()),
    ("passenger_count", IntegerType()),
    ("pickup_longitude", DoubleType()),
    ("pickup_latitude", DoubleType()),
    ("dropoff_longitude", DoubleType()),
    ("dropoff_latitude", DoubleType()),
    ("store_and_fwd_flag", StringType()),
    ("trip_duration", IntegerType()),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]
TRIP_SCHEMA = _struct(TRIP_FIELDS)

# A ride is a trip plus its driver, customer and fare (prefixed text keys as landed).
RIDE_FIELDS = TRIP_FIELDS + [
    ("driver_id", StringType()),
    ("customer_id", StringType()),
    ("fare", DoubleType()),
]
RIDE_COLUMNS = [name for name, _ in RIDE_FIELDS]
RIDE_SCHEMA = _struct(RIDE_FIELDS)

# A landed ride file row also says which file it came in and when that file landed.
RIDE_FEED_FIELDS = RIDE_FIELDS + [("src_file", StringType()), ("landed_at", TimestampNTZType())]
RIDE_FEED_COLUMNS = [name for name, _ in RIDE_FEED_FIELDS]
RIDE_FEED_SCHEMA = _struct(RIDE_FEED_FIELDS)

# The second writer's layout: keys first, times as text.
ALT_RIDE_FIELDS = [
    ("ride_id", StringType()),
    ("cus_id", StringType()),
    ("driver_id", StringType()),
    ("vendor_id", IntegerType()),
    ("pickup_datetime", StringType()),
    ("dropoff_datetime", StringType()),
    ("passenger_count", IntegerType()),
    ("pickup_longitude", DoubleType()),
    ("pickup_latitude", DoubleType()),
    ("dropoff_longitude", DoubleType()),
    ("dropoff_latitude", DoubleType()),
    ("store_and_fwd_flag", StringType()),
    ("trip_duration", IntegerType()),
    ("fare", DoubleType()),
]
ALT_RIDE_SCHEMA = _struct(ALT_RIDE_FIELDS)

# Enriched rides in the alternate layout, with typed times (as the weighted enrichment emits).
ALT_RIDE_TYPED_FIELDS = [
    ("ride_id", StringType()),
    ("cus_id", StringType()),
    ("driver_id", StringType()),
] + TRIP_FIELDS[1:] + [("fare", DoubleType())]
ALT_RIDE_TYPED_SCHEMA = _struct(ALT_RIDE_TYPED_FIELDS)

CUSTOMER_FIELDS = [
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("customer_age", IntegerType()),
    ("customer_gender", StringType()),
    ("customer_location", StringType()),
]
CUSTOMER_COLUMNS = [name for name, _ in CUSTOMER_FIELDS]
CUSTOMER_SCHEMA = _struct(CUSTOMER_FIELDS)

DRIVER_FIELDS = [
    ("driver_id", StringType()),
    ("driver_name", StringType()),
    ("driver_age", IntegerType()),
    ("driver_gender", StringType()),
    ("driver_experience_years", IntegerType()),
]
DRIVER_COLUMNS = [name for name, _ in DRIVER_FIELDS]
DRIVER_SCHEMA = _struct(DRIVER_FIELDS)


def _with_int_keys(fields: list[tuple[str, object]], keys: set[str]) -> StructType:
    return _struct([(n, IntegerType() if n in keys else t) for n, t in fields])


# The clean layout: keys stripped of their prefixes and typed as int.
CLEAN_RIDE_SCHEMA = _with_int_keys(RIDE_FIELDS, {"id", "driver_id", "customer_id"})
CLEAN_CUSTOMER_SCHEMA = _with_int_keys(CUSTOMER_FIELDS, {"customer_id"})
CLEAN_DRIVER_SCHEMA = _with_int_keys(DRIVER_FIELDS, {"driver_id"})

# The schema gate's expected schemas, as 'name:type' with the type names CSV inference reports.
EXPECTED_SCHEMAS = {
    "customer": [
        ("customer_id", "int"),
        ("customer_name", "string"),
        ("customer_age", "int"),
        ("customer_gender", "string"),
        ("customer_location", "string"),
    ],
    "driver": [
        ("driver_id", "int"),
        ("driver_name", "string"),
        ("driver_age", "int"),
        ("driver_gender", "string"),
        ("driver_experience_years", "int"),
    ],
    "ride": [
        ("id", "int"),
        ("vendor_id", "int"),
        ("pickup_datetime", "timestamp"),
        ("dropoff_datetime", "timestamp"),
        ("passenger_count", "int"),
        ("pickup_longitude", "double"),
        ("pickup_latitude", "double"),
        ("dropoff_longitude", "double"),
        ("dropoff_latitude", "double"),
        ("store_and_fwd_flag", "string"),
        ("trip_duration", "int"),
        ("driver_id", "int"),
        ("customer_id", "int"),
        ("fare", "double"),
    ],
}

# The warehouse reads landed ride text by position into these types.
WAREHOUSE_RIDE_SCHEMA = _struct(
    [
        ("id", StringType()),
        ("vendor_id", StringType()),
        ("pickup_datetime", StringType()),
        ("dropoff_datetime", StringType()),
        ("passenger_count", IntegerType()),
        ("pickup_longitude", FloatType()),
        ("pickup_latitude", FloatType()),
        ("dropoff_longitude", FloatType()),
        ("dropoff_latitude", FloatType()),
        ("store_and_fwd_flag", StringType()),
        ("trip_duration", IntegerType()),
        ("driver_id", StringType()),
        ("customer_id", StringType()),
        ("fare", FloatType()),
    ]
)

# Prefix widths stripped from the text keys: 'id', 'driver_id' and 'cus_id'.
RIDE_KEY_PREFIX_WIDTHS = {"id": 2, "driver_id": 9, "customer_id": 6}
CUSTOMER_KEY_PREFIX_WIDTHS = {"customer_id": 6}
DRIVER_KEY_PREFIX_WIDTHS = {"driver_id": 9}
