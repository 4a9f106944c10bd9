"""Where jobs keep the files they write.

Staged tables, zones and streaming progress must live in storage every executor can reach. The
cluster names that folder in ``spark.checkpoint.dir``; jobs read it from the session and, on a
cluster, never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Only a local-mode session, whose one machine is all the storage there is, gets a folder of
    its own when none is set; on a cluster an unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for staged tables and zones"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared work root that no other run uses."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_database_name(prefix: str = "ridelake") -> str:
    """A database name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
