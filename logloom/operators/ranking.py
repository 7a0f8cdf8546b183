"""Global ranking without funnelling rows through one task.

``row_number()`` over a window with no partition key moves every row into a
single partition.  :func:`global_rank` instead range-partitions the rows on
the sort key and sorts inside each partition; ``monotonically_increasing_id``
then encodes each row's partition and its position in it.  Adding the number
of rows in all earlier partitions - a table with one row per partition,
bounded by the partition count and therefore safe to broadcast - gives the
rank, with a single shuffle of the data.  The numbered rows are saved in the
shared work folder first: planned twice, Spark could cut the ranges for the
rows and for their counts in different places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import work_root

_POSITION_BITS = 33  # monotonically_increasing_id: partition index above bit 33


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (ties broken down to a unique key), so
    that the position of a row does not depend on how its partition's rows
    arrived - a recomputed task then numbers its rows the same way.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ids = ordered.withColumn("_id", F.monotonically_increasing_id())
    ids = ids.withColumn("_pid", F.shiftright("_id", _POSITION_BITS)).withColumn(
        "_local", F.col("_id") - F.shiftleft(F.col("_pid"), _POSITION_BITS) + 1
    )
    work_root(df.sparkSession)
    ids = ids.checkpoint()
    sizes = ids.groupBy("_pid").agg(F.max("_local").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = ids.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_id", "_pid", "_local", "_offset"
    )


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Spark plans the ``rank <= k`` filter as a group limit that also runs
    before the shuffle, so a very large group sends at most ``k`` rows per
    input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k).withColumn(
        name, F.col(name).cast("int")
    )
