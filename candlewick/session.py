"""Session settings the jobs rely on, the shared folder they write to, and concurrent steps."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Feed times are UTC; every parse, date and hour is taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output: the session's
    checkpoint directory. When the session names none, a local run gets a fresh local
    folder as its checkpoint directory, and a cluster run stops with an error, since a
    machine-local folder is not shared."""
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not current:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
            current = tempfile.mkdtemp(prefix="candlewick-")
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for one run of a stored job."""
    return f"{shared_dir(spark)}/candlewick-{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def run_together(*steps: Callable[[], object]) -> list:
    """Runs steps that don't read each other at the same time, each as its own Spark jobs,
    and returns their results. The first error is raised once all have ended."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        return [future.result() for future in [pool.submit(step) for step in steps]]
