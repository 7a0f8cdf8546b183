"""A stored table of visits that takes in log lines which arrive late.

A late line can lengthen a visit, join two, or begin a new one, but it never
splits any.  So a load needs no log lines of earlier ones: its own requests are
cut into visits, and these are merged with the stored visits less than a
session gap away.  Only merged visits are written, as the changes of that load;
readers take the newest row of each visit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.operators.sessions import GAP_SECONDS, TIEBREAK, session_views
from logloom.session import checkpointed
from logloom.streaming import sinks

KEYS = ("remote_addr", "in_time")
_DAY = 86_400
_VIEW = "struct<ts: timestamp, request: string, remote_user: string, referer: string, user_agent: string, bytes_sent: bigint, status: int>"
_VISITS = f"remote_addr string, in_time timestamp, entry {_VIEW}, exit {_VIEW}, pages bigint, before: struct<entry: {_VIEW}, exit: {_VIEW}, pages: bigint>"


def visit_ends(valid: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Visits of valid requests with all of their first and last view."""
    views = session_views(valid, gap_seconds).where((F.col("step") == 1) | F.col("is_last"))
    view = F.struct("ts", *TIEBREAK)
    ends = views.groupBy("session_id", "remote_addr").agg(F.min(view).alias("entry"), F.max(view).alias("exit"), F.max("step").alias("pages"))
    return ends.select("remote_addr", F.col("entry.ts").alias("in_time"), "entry", "exit", "pages")


def _days(visits: DataFrame, gap_seconds: int) -> DataFrame:
    """Each visit once for every day that it or its surroundings touch."""
    day = lambda end, wait: F.floor((F.unix_seconds(f"{end}.ts") + wait) / _DAY)
    return visits.withColumn("day", F.explode(F.sequence(day("entry", 0), day("exit", gap_seconds))))


def merge_visits(stored: DataFrame, new: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The visits that change when those of a load are added, each with what was stored for it ``before``.

    ``pages`` is null for visits that now begin at another time.
    """
    gap = F.lit(gap_seconds)
    seconds = lambda column: F.unix_seconds(column)
    near = _days(new, gap_seconds).select("remote_addr", "day", F.col("entry").alias("new_entry"), F.col("exit").alias("new_exit"))
    close = (seconds("new_entry.ts") - seconds("exit.ts") < gap) & (seconds("entry.ts") - seconds("new_exit.ts") < gap)
    touched = _days(stored, gap_seconds).join(near, ["remote_addr", "day"]).where(close)
    touched = checkpointed(touched.select(*KEYS, "entry", "exit", "pages").dropDuplicates(KEYS))

    order = Window.partitionBy("remote_addr").orderBy("in_time", "exit")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(seconds("in_time") - seconds(F.max("exit.ts").over(earlier)) >= gap, F.lit(True))
    rows = new.select(*KEYS, "entry", "exit", "pages").unionByName(touched).withColumn("begins", begins.cast("int"))
    merged = rows.withColumn("visit", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    after = merged.groupBy("remote_addr", "visit").agg(F.min("entry").alias("entry"), F.max("exit").alias("exit"), F.sum("pages").alias("pages"))
    after = after.select("remote_addr", F.col("entry.ts").alias("in_time"), "entry", "exit", "pages")
    return after.join(touched.select(*KEYS, F.struct("entry", "exit", "pages").alias("before")), list(KEYS), "full")


def load_requests(spark: SparkSession, path: str, valid: DataFrame, load: int) -> None:
    """Add the valid requests of a load to the visits stored at ``path``.

    Loads are numbered upwards from 0.  The last one may be run again, and changes nothing then.
    """
    table = sinks.BatchUpsertSink(path, keys=KEYS, snapshot_every=100)
    table(merge_visits(_stored(spark, path, load), visit_ends(valid)), load)


def _stored(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    if sinks.read_if_present(spark, os.path.join(path, sinks.UPDATES)) is None:
        return spark.createDataFrame([], _VISITS)
    return sinks.read_latest(spark, path, KEYS, before).where(F.col("pages").isNotNull())


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """All stored visits."""
    return _stored(spark, path).select(
        *KEYS,
        F.col("exit.ts").alias("out_time"),
        F.col("entry.request").alias("in_page"),
        F.col("exit.request").alias("out_page"),
        F.col("entry.referer").alias("referer"),
        F.col("pages").alias("page_visits"),
    )


def visit_changes(spark: SparkSession, path: str, load: int) -> DataFrame:
    """What a load changed: visits ``added``, ``removed`` (they now begin earlier) and ``changed``."""
    rows = spark.read.parquet(os.path.join(path, sinks.UPDATES)).where(F.col(sinks.BATCH_COLUMN) == load)
    change = F.when(F.col("before").isNull(), "added").when(F.col("pages").isNull(), "removed").otherwise("changed")
    return rows.select(
        *KEYS,
        change.alias("change"),
        F.col("exit.ts").alias("out_time"),
        F.col("entry.request").alias("in_page"),
        F.col("exit.request").alias("out_page"),
        F.col("entry.referer").alias("referer"),
        F.col("before.pages").alias("pages_before"),
        F.col("pages").alias("pages_after"),
    )
