"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs),
so they stay inside whole-stage code generation."""

from ridelake.functions.expressions import (
    age_band,
    cents,
    clean_key,
    derive_fare,
    epoch_micros_ntz,
    fare_total,
    grid_cell,
    haversine_km,
    iso_weekday,
    nulls_last_order,
    normalized_gender,
    pickup_month,
    seconds_between,
    strip_prefix,
)
from ridelake.functions.hashing import seeded_hash, seeded_unit

__all__ = [
    "age_band",
    "cents",
    "clean_key",
    "derive_fare",
    "epoch_micros_ntz",
    "fare_total",
    "grid_cell",
    "haversine_km",
    "iso_weekday",
    "normalized_gender",
    "nulls_last_order",
    "pickup_month",
    "seeded_hash",
    "seeded_unit",
    "seconds_between",
    "strip_prefix",
]
