"""Mines hard negatives: vectors of another label that are nearly as close to an anchor as its own kind.

Scores are exact inner products, worked out by the method of Four Russians.  A
vector of whole numbers is stored as bit planes, eight dimensions to a byte.
For each eight dimensions of an anchor a table holds the sum of every subset of
them; a vector's byte picks the subset that its bit plane needs.  So a score is
a few additions of table entries, doubled from plane to plane, and the packed
vectors are a small part of the original ones when they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.common import pinned, with_library

SHARD_VECTORS = 1 << 14
BLOCK_ANCHORS = 1 << 8
PIECE = 1 << 11
_LONG = 2**63 - 1
_PACKED = "row long, vec_id long, label long, size int, planes binary"
_FOUND = "anchor long, positive long, row long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of equally many whole numbers as a matrix; of Python integers where they exceed 62 bits."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    if np.abs(values).max(initial=0) < 2.0**62:
        return values.astype(np.int64)
    return np.array([[int(x) for x in row] for row in values], dtype=object).reshape(values.shape)


def pack_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of two's complement numbers, lowest first: bytes by vector, plane and eight dimensions."""
    bits = np.stack([((vectors >> plane) & 1).astype(np.uint8) for plane in range(planes)], axis=1)
    return np.packbits(bits, axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight dimensions and each subset of them, the sum of every anchor's components in it."""
    padded = np.zeros((len(anchors), -(-anchors.shape[1] // 8) * 8), anchors.dtype)
    padded[:, : anchors.shape[1]] = anchors
    eights = padded.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(eights), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + eights[:, bit, None]
    return sums


def inner_products(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Scores of packed vectors with the anchors of the tables, by vector and anchor."""
    scores = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    top = planes.shape[1] - 1
    for plane in range(top, -1, -1):
        scores += scores
        for eight in range(planes.shape[2]):
            picked = sums[eight].take(planes[:, plane, eight], axis=0)
            if plane == top:  # the sign's plane
                scores -= picked
            else:
                scores += picked
    return scores


def _best(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties going to smaller ids."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.lexsort((rows[at], ids[at], -scores[at]))[:k]]


class _Shard:
    """Packed vectors of one shard, and their scores with a block of anchors."""

    def __init__(self, vectors: pa.Table, anchors: pa.Table) -> None:
        self.rows, self.ids, self.labels = (vectors[c].to_numpy() for c in ("row", "vec_id", "label"))
        self.anchors = _matrix(anchors["vector"])
        size = self.anchors.shape[1]
        self.planes = np.frombuffer(b"".join(vectors["planes"].to_pylist()), np.uint8).reshape(len(vectors), -1, -(-size // 8))
        largest = int(np.abs(self.anchors).max(initial=1)) << self.planes.shape[1]
        if largest * max(size, 1) > _LONG:
            self.anchors = self.anchors.astype(object)
        elif largest * max(size, 1) < 2**31:
            self.anchors = self.anchors.astype(np.int32)

    def scores(self, anchors: np.ndarray, places: np.ndarray) -> np.ndarray:
        """By anchor and place; scores beyond a long are cut to it."""
        sums = subset_sums(self.anchors[anchors])
        found = np.empty((len(anchors), len(places)), np.int64)
        for start in range(0, len(places), PIECE):
            part = inner_products(self.planes[places[start : start + PIECE]], sums)
            found[:, start : start + PIECE] = np.clip(part, -_LONG, _LONG).T
        return found


def _table(found: list[tuple[int, int, np.ndarray, np.ndarray]], shard: _Shard) -> pa.Table:
    """Hits as (anchor, positive, places, scores)."""
    count = [len(f[2]) for f in found]
    places = np.concatenate([np.zeros(0, np.int64), *(f[2] for f in found)])
    return pa.table(
        {
            "anchor": np.repeat(np.array([f[0] for f in found], np.int64), count),
            "positive": np.repeat(np.array([f[1] for f in found], np.int64), count),
            "row": shard.rows[places],
            "vec_id": shard.ids[places],
            "score": np.concatenate([np.zeros(0, np.int64), *(f[3] for f in found)]),
        }
    )


def _nothing() -> pa.Table:
    return pa.table({c: pa.array([], pa.int64()) for c in ("anchor", "positive", "row", "vec_id", "score")})


def find_positives(vectors: pa.Table, anchors: pa.Table, k: int) -> pa.Table:
    """The shard's best vectors of each anchor's own label."""
    if not (vectors.num_rows and anchors.num_rows):
        return _nothing()
    shard, found = _Shard(vectors, anchors), []
    rows, labels = anchors["row"].to_numpy(), anchors["label"].to_numpy()
    for label in np.unique(labels):
        block, places = np.flatnonzero(labels == label), np.flatnonzero(shard.labels == label)
        for anchor, scores in zip(rows[block].tolist(), shard.scores(block, places)):
            others = np.flatnonzero(shard.rows[places] != anchor)
            best = others[_best(scores[others], shard.ids[places[others]], shard.rows[places[others]], k)]
            found.append((anchor, 0, places[best], scores[best]))
    return _table(found, shard)


def find_negatives(vectors: pa.Table, anchors: pa.Table, k: int, least: int, most: int) -> pa.Table:
    """For each positive of an anchor, the shard's best vectors of other labels in its band of scores."""
    if not (vectors.num_rows and anchors.num_rows):
        return _nothing()
    shard, found = _Shard(vectors, anchors), []
    labels = anchors["label"].to_numpy()
    scored = shard.scores(np.arange(len(anchors)), np.arange(len(vectors)))
    for i, (anchor, positives) in enumerate(zip(anchors["row"].to_pylist(), anchors["positives"].to_pylist())):
        others = np.flatnonzero(shard.labels != labels[i])
        scores = scored[i, others]
        for positive in positives:
            low, high = -(-least * positive["score"] // 100), most * positive["score"] // 100
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            places = others[inside]
            best = _best(scores[inside], shard.ids[places], shard.rows[places], k)
            found.append((anchor, positive["row"], places[best], scores[inside][best]))
    return _table(found, shard)


def _packed(vectors: DataFrame) -> DataFrame:
    """The vectors as bit planes, as many as the largest component needs."""
    largest = vectors.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0
    planes = int(largest).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                packed = [p.tobytes() for p in pack_planes(_matrix(part["vector"]), planes)]
                columns = [part[c] for c in ("row", "vec_id", "label", "size")]
                yield pa.record_batch([*columns, pa.array(packed, pa.binary())], ["row", "vec_id", "label", "size", "planes"])

    return vectors.select("row", "vec_id", "label", F.size("vector").alias("size"), "vector").mapInArrow(pack, _PACKED)


def mine_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """Hard negatives of each anchor: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Both tables have ``row`` (a unique long), ``vec_id`` and ``label`` (longs)
    and ``vector`` (whole numbers as doubles), none of them null; anchors are
    rows of ``vectors``.  An anchor's positives are the other rows of its label
    with the highest inner products.  For each, the highest-scoring rows of
    other labels are returned whose score is ``least`` to ``most`` percent of
    the positive's.  Ties go to the smaller ``vec_id``.  Vectors meet those of
    their own length.  Scores beyond a long are cut to it.

    Every anchor is scored with every vector, in shards and blocks of bounded
    sizes, so a common label makes no task larger.
    """
    with_library(vectors.sparkSession)
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = pinned(_packed(vectors).withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")))
    placed = placed.withColumn("block", every(blocks))
    # Aliases make new columns, as both tables may come from one.
    wanted = anchors.select(*(F.col(c).alias(c) for c in ("row", "vec_id", "label", "vector"))).select(
        "*", F.size("vector").alias("size"), F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)).cast("int").alias("block")
    )
    keys = ("size", "shard", "block")
    meet = lambda a, find: placed.groupBy(*keys).cogroup(a.withColumn("shard", every(shards)).groupBy(*keys)).applyInArrow(find, _FOUND)

    own = _first(meet(wanted, lambda v, a: find_positives(v, a, positives)), positives, "anchor")
    found = pinned(own.groupBy("anchor").agg(F.collect_list(F.struct("row", "vec_id", "score")).alias("positives")))
    asked = wanted.join(found.withColumnRenamed("anchor", "row"), "row")
    hits = _first(meet(asked, lambda v, a: find_negatives(v, a, negatives, least, most)), negatives, "anchor", "positive")
    pairs = asked.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"), F.inline("positives")).select(
        "anchor", "anchor_id", F.col("row").alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return hits.join(pairs, ["anchor", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _first(hits: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id", "row")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
