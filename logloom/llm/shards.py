"""Shuffling a corpus into shards in two passes, for corpora larger than memory.

The first pass scatters the records by a seeded hash into buckets that fit in
memory; the second shuffles each bucket with Fisher-Yates.  Laid end to end,
the buckets are one random order of all records, and that is cut into shards
whose numbers of records differ by at most one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logloom.llm.common import column, packed, pinned, with_library

RESULT = ("size", "shard", "slot")

ROW_BYTES = 8  # what a record takes besides its text


def shuffle_bucket(bucket: pa.Table, seed: int) -> pa.Table:
    """Add ``place``: each record's position after a Fisher-Yates shuffle of the bucket.

    Records are first put in the order of their hashes, so the shuffle doesn't
    depend on the order in which they arrived.
    """
    bucket = bucket.take(pc.sort_indices(bucket["lot"]))
    random = np.random.default_rng([seed, bucket["bucket"][0].as_py()])
    bucket = bucket.take(pa.array(random.permutation(bucket.num_rows)))
    return bucket.append_column("place", pa.array(np.arange(bucket.num_rows)))


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    text: str = "text",
    key: str = "doc_id",
    seed: int = 42,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``, its position in the shard.

    ``size`` is the text's length in UTF-8 plus 8 bytes; null texts count as
    empty.  Slots have no gaps.  The same rows, seed and shard number give the
    same result.  An empty table gives an empty result.
    """
    with_library(docs.sparkSession)
    size = F.coalesce(F.octet_length(column(text)), F.lit(0)).cast("long") + ROW_BYTES
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    lot = F.xxhash64(F.lit(seed), column(key), column(text))
    rows = docs.select(
        packed(docs, set(RESULT) - {text, key}), size.alias("size"), lot.alias("lot"), F.pmod(lot, F.lit(buckets)).alias("bucket")
    )
    counts = pinned(rows.groupBy("bucket").agg(F.count("*").alias("n")))
    n = counts.agg(F.sum("n")).first()[0] or 0
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))

    dealt = rows.join(offsets, "bucket")
    schema = StructType([*dealt.schema.fields, StructField("place", LongType())])
    shuffled = dealt.groupBy("bucket").applyInArrow(lambda bucket: shuffle_bucket(bucket, seed), schema)
    place = shuffled.withColumn("position", F.col("offset") + F.col("place")).withColumn(
        "shard", F.expr(f"position * {shards} div {max(n, 1)}")
    )
    made = {
        "size": F.col("size"),
        "shard": F.col("shard").cast("int"),
        "slot": F.expr(f"position - (shard * {n} + {shards - 1}) div {shards}"),
    }
    return place.select("doc.*", *(made[name].alias(name) for name in RESULT))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`shuffle_into_shards` as one folder for each shard, in slot order within files."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
