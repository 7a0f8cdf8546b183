"""Live cluster membership: silent nodes are removed while heartbeats arrive, in whatever order.

The table ``nodes`` has one row per node: its membership periods, each with its
latest beat and the check that will end it if nothing more comes, and the time
of its newest row.  A batch replays only what it can change:

* where a node's new rows come after all earlier ones, the replay goes on from
  the node's last period, of which no row is read again;
* where some come late, it begins anew with the period in which the first late
  row falls, from the stored rows of that node.

The clock is the newest time in the table, so a removal shows as soon as any
node's row has passed the check it was due at.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import membership as M
from logloom.streaming import sinks

_ROW = ("node_id", "kind", "ts", "memory", "cores")
_PERIODS = "array<struct<joined_at: timestamp, memory: int, cores: int, beats: bigint, last_beat: timestamp, leaves_at: timestamp>>"
_NODES = f"node_id string, seen timestamp, periods {_PERIODS}"


class EvictionSink:
    """``foreachBatch`` target that keeps the membership periods of all nodes under ``path``.

    A batch that is run again replaces what it wrote before.
    """

    def __init__(self, path: str, snapshot_every: int = 20) -> None:
        self.rows = os.path.join(path, "rows")
        self.nodes = sinks.BatchUpsertSink(nodes_table(path), keys=["node_id"], snapshot_every=snapshot_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = os.path.join(self.rows, f"{sinks.BATCH_COLUMN}={batch_id}")
        batch.where(F.col("kind").isin("register", "beat")).select(*_ROW).write.mode("overwrite").parquet(own)
        rows = spark.read.schema(batch.select(*_ROW).schema).parquet(own)
        stored = spark.read.parquet(self.rows).where(F.col(sinks.BATCH_COLUMN) <= batch_id).select(*_ROW)
        nodes = touched_nodes(rows, known_nodes(spark, self.nodes.path, batch_id)).persist()
        try:
            self.nodes(replayed_nodes(nodes, rows, stored), batch_id)
        finally:
            nodes.unpersist()


def nodes_table(path: str) -> str:
    return os.path.join(path, "nodes")


def known_nodes(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The node table, as it was before a batch, if given."""
    if sinks.read_if_present(spark, os.path.join(table, sinks.UPDATES)) is None:
        return spark.createDataFrame([], _NODES)
    return sinks.read_latest(spark, table, ["node_id"], before)


def touched_nodes(rows: DataFrame, known: DataFrame) -> DataFrame:
    """For each node in ``rows``: whether some of them are late, and which of its periods they can change."""
    arrived = rows.groupBy("node_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    nodes = arrived.join(known, "node_id", "left").withColumn("late", F.coalesce(F.col("first") <= F.col("seen"), F.lit(False)))
    # Periods that begin before the new rows; the last of them is replayed, the others stay.
    begun = F.filter(F.coalesce("periods", F.array().cast(_PERIODS)), lambda p: p.joined_at < F.col("first"))
    return nodes.select(
        "node_id",
        "late",
        F.greatest("last", "seen").alias("seen"),
        F.slice(begun, F.lit(1), F.greatest(F.size(begun) - 1, F.lit(0))).alias("kept"),
        F.try_element_at(begun, F.lit(-1)).alias("open"),
    )


def replayed_nodes(nodes: DataFrame, rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The node table's new rows for touched nodes; ``stored`` has the new ``rows`` and all earlier ones."""
    late = nodes.where("late").select("node_id", F.col("open.joined_at").alias("since"))
    again = stored.join(late, "node_id").where(F.col("since").isNull() | (F.col("ts") >= F.col("since"))).select(*_ROW)
    timely = nodes.where("not late")
    # A period goes on from its latest beat as if the node had just registered.
    resumed = F.coalesce("open.last_beat", "open.joined_at")
    marks = F.array(
        F.struct(F.lit("register").alias("kind"), resumed.alias("ts")),
        F.struct(F.lit("beat").alias("kind"), F.col("open.last_beat").alias("ts")),
    )
    begin = timely.select("node_id", F.inline(marks), F.col("open.memory").alias("memory"), F.col("open.cores").alias("cores"))
    events = rows.join(timely, "node_id", "left_semi").select(*_ROW)
    events = events.unionByName(begin.where(F.col("ts").isNotNull())).unionByName(again)

    periods = M.membership_periods(events).join(nodes.select("node_id", "late", "open"), "node_id")
    goes_on = ~F.col("late") & F.coalesce(F.col("joined_at") == resumed, F.lit(False))
    counted = F.col("open.beats") - F.col("open.last_beat").isNotNull().cast("long")
    period = F.struct(
        F.when(goes_on, F.col("open.joined_at")).otherwise(F.col("joined_at")).alias("joined_at"),
        "memory",
        "cores",
        (F.col("beats") + F.when(goes_on, counted).otherwise(0)).alias("beats"),
        "last_beat",
        "leaves_at",
    )
    new = periods.groupBy("node_id").agg(F.sort_array(F.collect_list(period)).alias("new"))
    return nodes.join(new, "node_id", "left").select(
        "node_id", "seen", F.concat("kept", F.coalesce("new", F.array().cast(_PERIODS))).cast(_PERIODS).alias("periods")
    )


def current_periods(spark: SparkSession, path: str) -> DataFrame:
    """All membership periods; ``left_at`` is null while the node is a member."""
    nodes = known_nodes(spark, nodes_table(path))
    clock = nodes.agg(F.max("seen").alias("clock"))
    periods = nodes.select("node_id", F.inline("periods")).crossJoin(F.broadcast(clock))
    return periods.select(*M.PERIOD, M.removal(F.col("leaves_at"), F.col("clock")).alias("left_at"))
