"""Session helpers shared by jobs, queries and tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: timestamps in logs are read "as written",
# which only holds when the session zone is UTC.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Stream state (visitor and user sets, running counts) grows with the
    # number of distinct keys; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "logloom", master: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    pin_utc(spark)
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Interpret and render timestamps in UTC for this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without one gets a fresh private folder; on a cluster
    an unset setting is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logloom-ckpt-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work root for one run of ``name``."""
    root = work_root(spark).rstrip("/")
    return f"{root}/logloom/{name}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Save a table in the shared work folder, so that what follows doesn't compute it again."""
    work_root(df.sparkSession)
    return df.checkpoint()
