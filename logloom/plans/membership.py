"""Cluster membership queries over the heartbeat log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import membership as M
from logloom.session import pin_utc
from logloom.sources.tables import read_table

# The instant at which node liveness is judged.
LIVENESS_AS_OF = dt.datetime(2024, 5, 13, 12, 0, 0, tzinfo=dt.timezone.utc)


def heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, "heartbeats").select("node_id", "kind", "ts", "memory", "cores")


def heartbeat_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered nodes at 2024-05-13 12:00 UTC and whether each is alive."""
    return M.liveness(heartbeats(spark, data_dir), LIVENESS_AS_OF, 15)


def cluster_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered and alive nodes and the resources of the alive ones."""
    return M.capacity(heartbeat_liveness(spark, data_dir))


def heartbeat_eviction_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership periods from replaying the 15-second timeout checks."""
    return M.eviction_replay(heartbeats(spark, data_dir))
