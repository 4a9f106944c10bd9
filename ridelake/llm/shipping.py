"""Make the library importable in the Python workers of any cluster."""

from __future__ import annotations

import io
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Hand this package to Spark once per application, so that Python functions run on executors
    that do not have it installed."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parent.parent
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for path in sorted(package.rglob("*.py")):
            archive.write(path, path.relative_to(package.parent))
    archive_path = Path(tempfile.mkdtemp(prefix="ridelake-library-"), "ridelake-library.zip")
    archive_path.write_bytes(packed.getvalue())
    context.addPyFile(str(archive_path))
    _shipped.add(context.applicationId)
