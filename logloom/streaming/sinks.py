"""Streaming sinks that survive restarts and replays.

``BatchUpsertSink`` writes the rows an update-mode query changed in a
micro-batch into its own folder ``updates/_after=<snapshot>/_batch=<id>``,
overwriting that folder if the batch is replayed after a failure - so each
batch is idempotent.  The current table is the newest row per key
(:func:`read_latest`); values are absolute, never increments.

Every ``snapshot_every`` batches the sink also writes the whole current
table to ``snapshots/_upto=<id>``.  The batches after a snapshot have a folder
of their own, so readers open the newest complete snapshot and that folder
only, however long the stream has run.  Nothing is deleted.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.operators.text import top_words_per_window

BATCH_COLUMN = "_batch"
UPDATES = "updates"
SNAPSHOTS = "snapshots"
SNAPSHOT_PREFIX = "_upto="
SNAPSHOTS_DONE = "snapshots_done"  # a row for each snapshot, added when it is complete
NO_SNAPSHOT = -1


class BatchUpsertSink:
    """``foreachBatch`` target writing absolute values per batch id."""

    def __init__(
        self,
        path: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        preview_rows: int = 0,
        keys: Sequence[str] | None = None,
        snapshot_every: int = 0,
    ):
        if snapshot_every and not keys:
            raise ValueError("snapshots need the table's key columns")
        self.path = path
        self.transform = transform
        self.preview_rows = preview_rows
        self.keys = list(keys or [])
        self.snapshot_every = snapshot_every
        self._snapshot: int | None = None  # the newest one, once it is known

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is backed by the micro-batch's own execution: a transform
        # reading it more than once (or a preview) would run the stateful
        # step again, so it is persisted for the duration of the call.
        spark = batch.sparkSession
        if self._snapshot is None:
            self._snapshot = newest_snapshot(spark, self.path)
        # A batch may be replayed after its own snapshot; it belongs to the one before, and that one is done.
        replayed = self._snapshot >= batch_id
        after = newest_snapshot(spark, self.path, batch_id) if replayed else self._snapshot
        reuse = self.transform is not None or self.preview_rows > 0
        if reuse:
            batch = batch.persist()
        try:
            out = self.transform(batch) if self.transform else batch
            out.write.mode("overwrite").parquet(os.path.join(updates_after(self.path, after), f"{BATCH_COLUMN}={batch_id}"))
            if self.preview_rows:
                out.show(self.preview_rows, truncate=False)
        finally:
            if reuse:
                batch.unpersist()
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0 and not replayed:
            current = read_latest(spark, self.path, self.keys)
            current.write.mode("overwrite").parquet(os.path.join(self.path, SNAPSHOTS, f"{SNAPSHOT_PREFIX}{batch_id}"))
            done = spark.range(1).select(F.lit(batch_id).alias("upto"))
            done.write.mode("append").parquet(os.path.join(self.path, SNAPSHOTS_DONE))
            self._snapshot = batch_id


class TopWordsSink:
    """``foreachBatch`` target for changed word counts per window that keeps each window's most frequent words.

    A batch ranks and writes only the windows that it touches.
    """

    KEYS = ("window_start", "word")

    def __init__(self, path: str, k: int = 3, preview_rows: int = 0, snapshot_every: int = 100) -> None:
        self.k = k
        self.counts = BatchUpsertSink(os.path.join(path, "counts"), keys=self.KEYS, snapshot_every=snapshot_every)
        self.top = BatchUpsertSink(path, None, preview_rows, ["window_start", "rank"], snapshot_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            self.counts(batch, batch_id)
            windows = batch.select("window_start").distinct()
            first, last = windows.agg(F.min("window_start"), F.max("window_start")).first()
            # The range reaches the files; the join then leaves the very windows.
            near = read_latest(spark, self.counts.path, self.KEYS).where(F.col("window_start").between(F.lit(first), F.lit(last)))
            self.top(top_words_per_window(near.join(windows, "window_start", "left_semi"), self.k), batch_id)
        finally:
            batch.unpersist()


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def newest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> int:
    """Batch id of the newest complete snapshot under ``path`` (before a batch, if given), or NO_SNAPSHOT."""
    done = read_if_present(spark, os.path.join(path, SNAPSHOTS_DONE))
    if done is None:
        return NO_SNAPSHOT
    if before is not None:
        done = done.where(F.col("upto") < before)
    return done.agg(F.coalesce(F.max("upto"), F.lit(NO_SNAPSHOT))).first()[0]


def updates_after(path: str, snapshot: int) -> str:
    """The folder of the batches between a snapshot and the next one."""
    return os.path.join(path, UPDATES, f"_after={snapshot}")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """Newest row per key (as it was before a batch, if given): the newest snapshot, then the batches after it."""
    upto = newest_snapshot(spark, path, before)
    updates = read_if_present(spark, updates_after(path, upto))
    if updates is not None and before is not None:
        updates = updates.where(F.col(BATCH_COLUMN) < before)
    if upto != NO_SNAPSHOT:
        snap = spark.read.parquet(os.path.join(path, SNAPSHOTS, f"{SNAPSHOT_PREFIX}{upto}"))
        if updates is None:
            return snap
        updates = snap.withColumn(BATCH_COLUMN, F.lit(upto)).unionByName(updates)
    cols = [c for c in updates.columns if c != BATCH_COLUMN]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(BATCH_COLUMN).desc())
    return updates.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).select(*cols)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time in which a stream is started, which copies them."""
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _state_settings(state_partitions: int | None) -> dict[str, str]:
    return {} if state_partitions is None else {"spark.sql.shuffle.partitions": str(state_partitions)}


def start_upserts(
    df: DataFrame,
    sink: BatchUpsertSink,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "update",
    name: str | None = None,
    state_partitions: int | None = None,
):
    """Start ``df`` into ``sink`` with offsets and state in ``checkpoint``.

    ``state_partitions`` fixes the number of state-store partitions of a new
    checkpoint (a restarted query keeps the number it was created with);
    by default the session's shuffle partition setting applies.
    """
    writer = df.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    with settings(df.sparkSession, _state_settings(state_partitions)):
        return writer.start()


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
    state_partitions: int | None = None,
):
    """Append rows to a file table; the file sink's log makes each batch land exactly once.

    Sessions are merged before their shuffle too, so that a busy key sends few rows.
    """
    writer = (
        df.writeStream.outputMode("append")
        .format(fmt)
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .trigger(**(trigger or {"availableNow": True}))
    )
    merging = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}
    with settings(df.sparkSession, merging | _state_settings(state_partitions)):
        return writer.start()


def start_console(df: DataFrame, rows: int = 10, output_mode: str = "update", trigger: dict | None = None):
    """Show the first ``rows`` rows of each batch's result."""
    writer = df.writeStream.outputMode(output_mode).format("console").option("numRows", rows).option("truncate", False)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def preview(df: DataFrame, n: int = 10, output_mode: str = "update", trigger: dict | None = None):
    """Show the first ``n`` rows of a table, or of each batch's result for a stream."""
    if df.isStreaming:
        return start_console(df, n, output_mode, trigger)
    df.show(n, truncate=False)
    return None
