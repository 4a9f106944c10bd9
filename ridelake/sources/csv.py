"""CSV at the edges: landing folders are header-bearing CSV; inside, tables are Parquet.

Writer and reader agree on one dialect so that text round-trips exactly: fields are quoted with
``"`` and a quote inside a field is doubled; blanks around values are kept (Spark's CSV writer
trims them unless told not to); NULL is an empty field and an empty string is ``""``. Times are
written as ``yyyy-MM-dd HH:mm:ss`` for both zoned and zoneless timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
}

_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIME_FORMAT,
    "timestampNTZFormat": TIME_FORMAT,
    # Text may hold line breaks, so a file cannot be split on reading. Small files share out evenly: a
    # task that infers types takes whole files until it has enough, and the last one comes on top.
    "maxRecordsPerFile": "100000",
}

# On read, Spark turns any value equal to ``nullValue`` into NULL after quoted empty strings
# became ``emptyValue``; a sentinel that never occurs in text keeps "" apart from an empty field
# (which the parser still reads as NULL).
READ_OPTIONS = {
    **_DIALECT,
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIME_FORMAT,
    "timestampNTZFormat": TIME_FORMAT,
}


def csv_sink_overwrite(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with CSV files, a header line in each.

    Times are written as ``yyyy-MM-dd HH:mm:ss`` with no zone and no fraction of a second.
    """
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def csv_sink_timestamp_format(df: DataFrame, path: str, fmt: str = TIME_FORMAT) -> None:
    """As ``csv_sink_overwrite``, with zoned and zoneless times written in ``fmt``."""
    options = {**_WRITE_OPTIONS, "timestampFormat": fmt, "timestampNTZFormat": fmt}
    df.write.mode("overwrite").options(**options).csv(path)


def csv_sink_append(df: DataFrame, path: str) -> None:
    """Add CSV files (a header line in each) to the folder at ``path``, keeping what it holds.

    This is how new files land beside earlier ones in a landing folder that a stream watches.
    """
    df.write.mode("append").options(**_WRITE_OPTIONS).csv(path)


def csv_scan_infer(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with names from the header and types inferred from every value.

    Inference is a full pass over the data, so it belongs at the edge only: int, then bigint,
    double, timestamp (``yyyy-MM-dd HH:mm:ss``), else string; an all-empty column is string.
    Numbers beyond bigint are double, and ``true`` and ``false`` are text.
    """
    inferred = (
        spark.read.options(**READ_OPTIONS)
        .option("inferSchema", "true")
        .option("samplingRatio", "1.0")
        .option("preferDate", "false")
        .csv(path)
    )
    other = {"decimal": DoubleType(), "boolean": StringType()}
    kinds = [
        StructField(f.name, other.get(f.dataType.typeName(), f.dataType)) for f in inferred.schema
    ]
    wanted = StructType(kinds)
    return inferred if wanted == inferred.schema else csv_scan_schema(spark, path, wanted)


def csv_scan_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with a declared schema; values that do not parse become NULL."""
    return (
        spark.read.options(**READ_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .schema(schema)
        .csv(path)
    )


def delimited_scan_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read delimited text by position into ``schema``, skipping one header line per file.

    Columns are taken by position, not by header name; an empty field or text that does not
    parse as the column's type is NULL.
    """
    return csv_scan_schema(spark, path, schema)
