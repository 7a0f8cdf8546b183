"""Runs of consecutive rows per key, computed without gathering a key in one task.

Rows of each key are ordered by a numeric position (seconds or
microseconds) and tie-breaking columns; a row *starts a run* when it is
the key's first or when ``starts_run(previous_position, position)`` holds.
Sessions (a gap of 30 minutes or more) and heartbeat islands (a beat later
than its predecessor's deadline) are both such runs.

A window partitioned by the key alone would put every row of a busy key -
a crawler address, a chatty node - into one task.  Here rows are
partitioned by ``(key, bucket)`` with ``bucket = floor(position / width)``,
and a small per-bucket summary carries what a bucket needs from the ones
before and after it:

1. one window pass per ``(key, bucket)`` finds the in-bucket neighbours,
   row numbers and local run starts;
2. the summary (row count, first and last position, run starts) is
   aggregated on the same partitioning and turned into running totals by
   a window over each key's buckets - one row per bucket;
3. the summary is joined back on ``(key, bucket)`` and each row's run
   number, global index and next position are plain arithmetic.

The width only changes how finely a busy key is spread; the result is the
same for every width.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_runs(
    df: DataFrame,
    key: str,
    position: str,
    tiebreak: Sequence[Column],
    starts_run: Callable[[Column, Column], Column],
    bucket_width: int,
) -> DataFrame:
    """Add ``_run`` (run number from 1), ``_index`` (row index from 1), ``_run_start``
    (index of the run's first row) and ``_next_pos`` (position of the key's next row) per key.
    """
    base = df.withColumn("_bucket", F.coalesce(F.floor(F.col(position) / F.lit(bucket_width)), F.lit(0)))
    order = [F.col(position).asc(), *tiebreak]
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    prev = F.lag(position).over(in_bucket)
    local_start = prev.isNotNull() & starts_run(prev, F.col(position))
    rows = base.select(
        "*",
        F.row_number().over(in_bucket).alias("_rn"),
        F.lead(position).over(in_bucket).alias("_next_local"),
        local_start.alias("_local_start"),
    )
    rows = rows.select(
        "*",
        F.sum(F.col("_local_start").cast("long")).over(running).alias("_starts_upto"),
        F.max(F.when(F.col("_local_start"), F.col("_rn"))).over(running).alias("_last_start_rn"),
    )

    buckets = rows.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(position).alias("_first_pos"),
        F.max(position).alias("_last_pos"),
        F.sum(F.col("_local_start").cast("long")).alias("_local_starts"),
        F.max(F.when(F.col("_local_start"), F.col("_rn"))).alias("_bucket_last_start_rn"),
    )
    by_key = Window.partitionBy(key).orderBy("_bucket")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last_pos").over(by_key)
    buckets = buckets.select(
        key,
        "_bucket",
        F.lead("_first_pos").over(by_key).alias("_next_bucket_pos"),
        (prev_last.isNull() | starts_run(prev_last, F.col("_first_pos"))).alias("_first_starts"),
        "_n",
        "_local_starts",
        "_bucket_last_start_rn",
    )
    buckets = buckets.select(
        key,
        "_bucket",
        "_next_bucket_pos",
        "_first_starts",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum(F.col("_local_starts") + F.col("_first_starts").cast("long")).over(before), F.lit(0)).alias(
            "_starts_before"
        ),
        F.coalesce(F.col("_bucket_last_start_rn"), F.when(F.col("_first_starts"), F.lit(1))).alias("_bucket_start_rn"),
    )
    buckets = buckets.select(
        key,
        "_bucket",
        "_next_bucket_pos",
        "_first_starts",
        "_rows_before",
        "_starts_before",
        # global index of the last run start in the buckets before
        F.max(F.col("_rows_before") + F.col("_bucket_start_rn")).over(before).alias("_start_before"),
    )

    j = rows.join(buckets, [key, "_bucket"], "inner")
    run = F.col("_starts_before") + F.col("_starts_upto") + F.col("_first_starts").cast("long")
    index = F.col("_rows_before") + F.col("_rn")
    run_start = F.coalesce(
        F.col("_rows_before") + F.col("_last_start_rn"),
        F.when(F.col("_first_starts"), F.col("_rows_before") + F.lit(1)),
        F.col("_start_before"),
    )
    out = j.select(
        *df.columns,
        "_bucket",
        run.alias("_run"),
        index.cast("long").alias("_index"),
        run_start.cast("long").alias("_run_start"),
        F.coalesce(F.col("_next_local"), F.col("_next_bucket_pos")).alias("_next_pos"),
    )
    return out


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, bucket_width: int, name: str) -> DataFrame:
    """Add ``value`` of the next row with the same keys in ``order``, null for the last.

    The first column of ``order`` is a number, and rows spread over tasks by
    it: only the first row of each bucket is carried to the bucket before.
    """
    keys = list(keys)
    base = df.withColumn("_bucket", F.floor(F.col(order[0]) / F.lit(bucket_width))).withColumn("_value", F.struct(value.alias("v")))
    rows = base.withColumn("_in_bucket", F.lead("_value").over(Window.partitionBy(*keys, "_bucket").orderBy(*order)))
    firsts = base.groupBy(*keys, "_bucket").agg(F.min_by("_value", F.struct(*order)).alias("_first"))
    later = firsts.select(*keys, "_bucket", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_later"))
    return rows.join(later, [*keys, "_bucket"]).select(*df.columns, F.coalesce("_in_bucket", "_later")["v"].alias(name))
