"""Searches of a shop and the purchases that follow them, matched while messages arrive.

Messages are read in the order of their arrival, and those sent more than an
hour before or after it are set aside.  So once the clock, the latest arrival,
is an hour past a moment, nothing more comes from before it.  A batch works on
its own messages and on those that earlier ones left open: it writes each search
that can't change any more, and passes on only what a later message may need.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.operators.products import EPOCH_SECONDS, PURCHASE
from logloom.streaming.sinks import BATCH_COLUMN, read_if_present

SEARCH = "3"
WITHIN_SECONDS = 1800
LATE_SECONDS = 3600
_FOUND = "search_id long, user_name string, searched_at timestamp, purchase_id long, purchased_at timestamp"
_OPEN = "msg_id long, user_name string, at long, search boolean"


def timely_messages(clicks: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Searches and purchases of users, sent at most ``late_seconds`` from their arrival."""
    rows = clicks.where((F.col("user_name") != "") & F.col("req_time").rlike(EPOCH_SECONDS) & F.col("log_type").isin(SEARCH, PURCHASE))
    rows = rows.select("msg_id", "user_name", F.col("req_time").cast("long").alias("at"), (F.col("log_type") == SEARCH).alias("search"), "received_at")
    # In whole seconds first: times of 18 digits have no microseconds in a long.
    near = F.abs(F.col("at") - F.unix_seconds("received_at")) <= late_seconds + 1
    exact = F.abs(F.when(near, F.col("at")) * 1_000_000 - F.unix_micros("received_at")) <= late_seconds * 1_000_000
    return rows.where(near & exact).select("msg_id", "user_name", "at", "search")


def match_searches(messages: DataFrame, within_seconds: int = WITHIN_SECONDS) -> DataFrame:
    """Each search with the user's first purchase from then on, if it comes in time.

    A user's messages meet in time slots of that length; a purchase counts for
    the slot before its own too.
    """
    slot = F.floor(F.col("at") / within_seconds)
    slots = F.when(F.col("search"), F.array(slot)).otherwise(F.array(slot, slot - 1))
    rows = messages.dropDuplicates(["msg_id"]).withColumn("slot", F.explode(slots))
    later = Window.partitionBy("user_name", "slot").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    purchase = F.min(F.when(~F.col("search"), F.struct("at", "msg_id"))).over(later)
    found = rows.withColumn("next", purchase).where("search")
    return found.withColumn("next", F.when(F.col("next.at") <= F.col("at") + within_seconds, F.col("next")))


def conversions(matched: DataFrame) -> DataFrame:
    return matched.select(
        F.col("msg_id").alias("search_id"),
        "user_name",
        F.timestamp_seconds("at").alias("searched_at"),
        F.col("next.msg_id").alias("purchase_id"),
        F.timestamp_seconds("next.at").alias("purchased_at"),
    )


class ConversionSink:
    """``foreachBatch`` target that keeps finished searches and open messages under ``path``.

    A batch of click messages that is run again replaces what it wrote before.
    """

    def __init__(self, path: str, within_seconds: int = WITHIN_SECONDS, late_seconds: int = LATE_SECONDS) -> None:
        self.path, self.within, self.late = path, within_seconds, late_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        left = _left_open(spark, self.path, batch_id)
        times = batch.select(F.unix_seconds("received_at").alias("at")).unionByName(left.where("msg_id IS NULL").select("at"))
        clock = times.agg(F.max("at").alias("at"))
        messages = timely_messages(batch, self.late).unionByName(left.where("msg_id IS NOT NULL")).persist()
        # Nothing that still comes was sent before this.
        settled = F.lit(clock.first()["at"]).cast("long") - self.late
        matched = match_searches(messages, self.within).withColumn("done", self._is_done(settled)).persist()
        try:
            self._write(conversions(matched.where("done")), "found", batch_id)
            searches = matched.where("not done").select("msg_id", "user_name", "at", "search")
            needed = F.coalesce(F.col("at") >= settled - self.within, F.lit(True))
            purchases = messages.where(~F.col("search") & needed).dropDuplicates(["msg_id"])
            mark = clock.selectExpr("null AS msg_id", "null AS user_name", "at", "null AS search")
            self._write(searches.unionByName(purchases).unionByName(mark), "open", batch_id)
        finally:
            matched.unpersist()
            messages.unpersist()

    def _is_done(self, settled: Column) -> Column:
        last = F.coalesce(F.col("next.at"), F.col("at") + self.within)
        return F.coalesce(last < settled, F.lit(False))

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.path, name, f"{BATCH_COLUMN}={batch_id}"))


def _left_open(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """What the last batch (before another, if given) left: open messages, and the clock in a row without a message."""
    rows = read_if_present(spark, os.path.join(path, "open"))
    if before is not None and rows is not None:
        rows = rows.where(F.col(BATCH_COLUMN) < before)
    last = None if rows is None else rows.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return spark.createDataFrame([], _OPEN)
    return rows.where(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN)


def open_messages(spark: SparkSession, path: str) -> DataFrame:
    """Searches that may still change, and purchases that may still matter."""
    return _left_open(spark, path).where("msg_id IS NOT NULL")


def all_conversions(spark: SparkSession, path: str) -> DataFrame:
    """Finished searches, and those still open as they stand."""
    found = read_if_present(spark, os.path.join(path, "found"))
    done = spark.createDataFrame([], _FOUND) if found is None else found.drop(BATCH_COLUMN)
    return done.unionByName(conversions(match_searches(open_messages(spark, path))))
