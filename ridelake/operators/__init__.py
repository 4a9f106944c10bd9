"""Reusable operators built from DataFrame primitives."""

from ridelake.operators.numbering import index_in_key_order
from ridelake.operators.rows import first_row_per_key, row_per_key_by_file, smallest_row_per_key
from ridelake.operators.sizing import broadcast_if_small, measured_size

__all__ = [
    "broadcast_if_small",
    "first_row_per_key",
    "index_in_key_order",
    "measured_size",
    "row_per_key_by_file",
    "smallest_row_per_key",
]
