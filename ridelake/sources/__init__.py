"""Sources and sinks: the landed Parquet tables and CSV landing folders."""

from ridelake.sources.csv import (
    csv_scan_infer,
    csv_scan_schema,
    csv_sink_append,
    csv_sink_overwrite,
    csv_sink_timestamp_format,
    delimited_scan_typed,
)
from ridelake.sources.feeds import read_table, table_path

__all__ = [
    "csv_scan_infer",
    "csv_scan_schema",
    "csv_sink_append",
    "csv_sink_overwrite",
    "csv_sink_timestamp_format",
    "delimited_scan_typed",
    "read_table",
    "table_path",
]
