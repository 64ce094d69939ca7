"""Session settings and scratch locations shared by the jobs.

Jobs write intermediate and output tables below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never below a machine-local
temporary folder.  Only a local session without that setting gets a private
folder of its own, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All lake timestamps are UTC; make day and hour boundaries follow UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs may write to, read from the session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="saleslake-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs need a shared folder for their tables"
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of one job."""
    return f"{shared_root(spark)}/saleslake/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system that serves ``path`` and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def fresh_database(spark: SparkSession, prefix: str, location: str) -> str:
    """Create a uniquely named database stored at ``location`` and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
