"""Session settings the jobs rely on, and where they keep stored tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Candle days, UTC hours, trading sessions and the text form of times are
    all defined in UTC; a session in another zone would shift them.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Stored tables and checkpoints of the jobs live below it.  When the
    setting is absent on a local-mode session (a laptop or a test) a fresh
    scratch folder is made and recorded in the session; on a cluster the
    setting is required, because a machine-local folder would not be seen
    by the executors.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster"
            )
        path = tempfile.mkdtemp(prefix="candleworks-")
        spark.conf.set(CHECKPOINT_DIR_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
        remove_at_end(spark, spark.sparkContext.getCheckpointDir())  # Spark makes a new folder below path
    return path


def remove_at_end(spark: SparkSession, path: str) -> None:
    """Let a folder that this run has made disappear when Spark's driver ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return os.path.join(shared_dir(spark), "candleworks", job, uuid.uuid4().hex)
