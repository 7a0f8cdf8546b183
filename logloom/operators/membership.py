"""Cluster membership from heartbeat logs.

Nodes send a ``register`` message with their memory and cores, then a
``beat`` about every 10 seconds.  A master checks every 15 seconds and drops
nodes whose last beat is missing or older than the timeout.

Replay without recursion
------------------------
The replay looks sequential - a register only counts when the node is not
a member - but it reduces to window functions per node:

* a beat at ``b`` keeps a node until the first check strictly after
  ``b + timeout``; beats whose successor comes no later than that form an
  *island*, which ends at the deadline of its last beat;
* a register at ``J`` (hypothetically accepted) holds the node until the
  first check at or after ``J`` unless a beat arrives by then, in which
  case until the end of that beat's island: call this ``end(J)``;
* a member's actual deadline is never earlier than that of a register it
  ignores, so ``J`` starts a membership exactly when every earlier
  register's ``end`` lies before ``J`` - a running maximum.

The period started at ``J`` then leaves at ``end(J)`` (when such a check
exists) and accepts the beats between ``J`` and ``end(J)``.  Islands are
runs (:mod:`logloom.operators.runs`), so beats are spread over tasks by
``(node, time bucket)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.runs import ordered_runs

TIMEOUT_SECONDS = 15
CHECK_SECONDS = 15
BUCKET_SECONDS = 900
_US = 1_000_000


def _registration(events: DataFrame) -> DataFrame:
    """Earliest registration per node; ties by greater memory, then cores."""
    regs = events.where(F.col("kind") == "register")
    rank_key = F.struct(
        F.col("ts"),
        F.coalesce(-F.col("memory").cast("long"), F.lit(1 << 40)),
        F.coalesce(-F.col("cores").cast("long"), F.lit(1 << 40)),
    )
    return regs.groupBy("node_id").agg(F.min_by(F.struct("ts", "memory", "cores"), rank_key).alias("_r")).select(
        "node_id",
        F.col("_r.ts").alias("registered_at"),
        F.col("_r.memory").alias("memory"),
        F.col("_r.cores").alias("cores"),
    )


def liveness(events: DataFrame, as_of: dt.datetime | Column, timeout_seconds: int = TIMEOUT_SECONDS) -> DataFrame:
    """Registered nodes at ``as_of`` with their last beat and whether they are alive.

    Beats are reduced to the latest per node before they meet the
    registrations, so no raw beat is joined: the latest beat at or after
    registration is the node's latest beat if that is not before
    registration, and none otherwise.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    seen = events.where(F.col("ts") <= as_of_col)
    regs = _registration(seen)
    beats = seen.where(F.col("kind") == "beat").groupBy("node_id").agg(F.max("ts").alias("_last"))
    joined = regs.join(beats, "node_id", "left")
    last_beat = F.when(F.col("_last") >= F.col("registered_at"), F.col("_last"))
    out = joined.select("node_id", "registered_at", "memory", "cores", last_beat.alias("last_beat"))
    alive = F.coalesce(
        F.col("last_beat") >= as_of_col - F.make_dt_interval(secs=F.lit(timeout_seconds)), F.lit(False)
    )
    return out.withColumn("alive", alive)


def capacity(status: DataFrame) -> DataFrame:
    """Registered and alive nodes, with the memory and cores of the alive ones."""
    alive = F.col("alive")
    return status.agg(
        F.count(F.lit(1)).alias("registered_nodes"),
        F.count(F.when(alive, F.lit(1))).alias("alive_nodes"),
        F.coalesce(F.sum(F.when(alive, F.col("memory"))), F.lit(0)).cast("bigint").alias("memory"),
        F.coalesce(F.sum(F.when(alive, F.col("cores"))), F.lit(0)).cast("bigint").alias("cores"),
    )


def eviction_replay(
    events: DataFrame,
    check_seconds: int = CHECK_SECONDS,
    timeout_seconds: int = TIMEOUT_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Membership periods from replaying the master's periodic checks over the log, up to its last row."""
    last = events.where(F.col("kind").isin("register", "beat")).agg(F.max("ts").alias("_clock"))
    periods = membership_periods(events, check_seconds, timeout_seconds, bucket_seconds).crossJoin(F.broadcast(last))
    return periods.select(*PERIOD, removal(F.col("leaves_at"), F.col("_clock"), check_seconds).alias("left_at"))


PERIOD = ("node_id", "joined_at", "memory", "cores", "beats")


def removal(leaves_at: Column, clock: Column, check_seconds: int = CHECK_SECONDS) -> Column:
    """When a node was removed: null until the check that removes it is due."""
    step = check_seconds * _US
    return F.when(F.unix_micros(leaves_at) <= F.floor(F.unix_micros(clock) / step) * step, leaves_at)


def membership_periods(
    events: DataFrame,
    check_seconds: int = CHECK_SECONDS,
    timeout_seconds: int = TIMEOUT_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Membership periods with their ``last_beat`` and ``leaves_at``, the check that ends them if no more rows come.

    Beats are spread over tasks by ``(node, time bucket)`` (see
    :mod:`logloom.operators.runs`), so a node that sends a large share of
    the log is not gathered in one task; only register rows, a handful per
    node, are windowed per node.
    """
    step = check_seconds * _US
    timeout = timeout_seconds * _US
    width = bucket_seconds * _US
    rows = events.where(F.col("kind").isin("register", "beat")).select(
        "node_id", "kind", "memory", "cores", "ts", F.coalesce(F.unix_micros("ts"), F.lit(0)).alias("_us")
    )

    def deadline(pos: Column) -> Column:
        # the first check strictly more than the timeout after ``pos``
        return (F.floor((pos + F.lit(timeout)) / step) + 1) * step

    # Islands of beats: a beat continues its predecessor's island when it
    # comes no later than the predecessor's deadline.
    beats = rows.where(F.col("kind") == "beat").select("node_id", "_us")
    runs = ordered_runs(beats, "node_id", "_us", [], lambda prev, cur: cur > deadline(prev), width)
    islands = runs.groupBy("node_id", F.col("_run").alias("_island")).agg(
        F.max("_us").alias("_island_last"), F.max("_index").alias("_island_beats")
    )

    # The first beat at or after each register (beats come after registers
    # at equal times): inside the register's bucket by a backwards running
    # frame, else the first beat of the nearest later bucket that has one.
    regs = rows.where(F.col("kind") == "register").select(
        "node_id", "ts", "memory", "cores", "_us", F.floor(F.col("_us") / F.lit(width)).alias("_bucket")
    )
    beat = F.struct(F.col("_us").alias("us"), F.col("_index").alias("index"), F.col("_run").alias("island"))
    local = regs.select(
        "node_id", "_bucket", "_us", F.lit(0).alias("_kind"), "ts", "memory", "cores",
        F.lit(None).cast(beat_type()).alias("_beat"),
    ).unionByName(
        runs.select(
            "node_id", "_bucket", "_us", F.lit(1).alias("_kind"), F.lit(None).cast("timestamp").alias("ts"),
            F.lit(None).cast("int").alias("memory"), F.lit(None).cast("int").alias("cores"), beat.alias("_beat"),
        )
    )
    # Walking backwards, beats at one instant are met highest index first, so
    # the beat a register sees is the lowest-numbered of the earliest ones.
    back = Window.partitionBy("node_id", "_bucket").orderBy(
        F.col("_us").desc(),
        F.col("_kind").desc(),
        F.col("_beat.index").desc_nulls_last(),
        F.col("memory").asc_nulls_first(),
        F.col("cores").asc_nulls_first(),
    )
    local = local.withColumn(
        "_next", F.last("_beat", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).where(F.col("_kind") == 0)

    firsts = runs.groupBy("node_id", "_bucket").agg(F.min(beat).alias("_beat"))
    later = local.select("node_id", "_bucket", "_us", F.lit(0).alias("_kind"), F.lit(None).cast(beat_type()).alias("_beat")).unionByName(
        firsts.select("node_id", "_bucket", F.lit(None).cast("long").alias("_us"), F.lit(1).alias("_kind"), "_beat")
    )
    # Same bucket: the register comes first, so its own bucket's first beat
    # (all earlier than the register) is not seen.
    back_buckets = Window.partitionBy("node_id").orderBy(F.col("_bucket").desc(), F.col("_kind").asc())
    later = later.withColumn(
        "_later", F.last("_beat", ignorenulls=True).over(back_buckets.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).where(F.col("_kind") == 0).select("node_id", "_bucket", "_us", "_later").dropDuplicates(["node_id", "_bucket", "_us"])

    reg = local.join(later, ["node_id", "_bucket", "_us"], "left").withColumn("_next", F.coalesce("_next", "_later"))
    isl = islands.withColumnRenamed("node_id", "_island_node")
    reg = reg.join(isl, (F.col("node_id") == F.col("_island_node")) & (F.col("_next.island") == F.col("_island")), "left")

    first_check = F.ceil(F.col("_us") / step) * step
    chained = F.col("_next").isNotNull() & (F.col("_next.us") <= first_check)
    reg = reg.select(
        "node_id",
        "ts",
        "memory",
        "cores",
        "_us",
        F.when(chained, F.col("_island_last")).alias("_last"),
        F.when(chained, deadline(F.col("_island_last"))).otherwise(first_check).alias("_end"),
        F.when(chained, F.col("_island_beats") - F.col("_next.index") + 1).otherwise(F.lit(0)).alias("_accepted"),
    )
    order = [F.col("_us").asc(), F.col("memory").desc_nulls_last(), F.col("cores").desc_nulls_last()]
    earlier = Window.partitionBy("node_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    reg = reg.withColumn("_held_until", F.max("_end").over(earlier))
    joins = reg.where(F.col("_held_until").isNull() | (F.col("_held_until") < F.col("_us")))

    return joins.select(
        "node_id",
        F.col("ts").alias("joined_at"),
        "memory",
        "cores",
        F.col("_accepted").cast("long").alias("beats"),
        F.timestamp_micros("_last").alias("last_beat"),
        F.timestamp_micros("_end").alias("leaves_at"),
    )


def beat_type() -> str:
    return "struct<us:bigint,index:bigint,island:bigint>"
