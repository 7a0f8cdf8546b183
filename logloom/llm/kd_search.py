"""Exact search for the vectors with the largest inner products, by KD-trees.

The vectors are dealt to shards, and each shard has a KD-tree: median splits
along the widest side, and for every node the tight box around its vectors.
A query visits nodes best first, by the largest inner product that a vector in
the node's box can have, and stops when no box can beat its k-th hit.  Each
query first searches one shard; what it finds there bounds its search of the
others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.common import pinned, with_library

LEAF = 128
SHARD_VECTORS = 1 << 14
BLOCK_QUERIES = 1 << 14
_HITS = "query long, query_id long, row long, vec_id long, score long"
_LONG = 2**63 - 1
_EXACT = 2.0**53  # up to here sums of whole numbers are exact in double precision


class KdTree:
    """Vectors in leaf order, and for each node its range, box, smallest id and children."""

    def __init__(self, points: np.ndarray, ids: np.ndarray) -> None:
        order = np.arange(len(points))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, ...]] = []
        low, high, least = [], [], []
        open_nodes = [(0, len(points), -1)]
        while open_nodes:
            start, end, parent = open_nodes.pop()
            inside = points[order[start:end]]
            low.append(inside.min(axis=0))
            high.append(inside.max(axis=0))
            least.append(ids[order[start:end]].min())
            node = len(self.spans)
            self.spans.append((start, end))
            self.children.append(())
            if parent >= 0:
                self.children[parent] += (node,)
            widths = high[-1] - low[-1]
            if end - start > LEAF and widths.size and widths.max() > 0:
                middle = (end - start) // 2
                halves = np.argpartition(inside[:, widths.argmax()], middle)
                order[start:end] = order[start:end][halves]
                open_nodes += [(start, start + middle, node), (start + middle, end, node)]
        self.low, self.high, self.least = np.array(low), np.array(high), least
        self.order, self.points, self.ids = order, points[order], ids[order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each query can have in each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(
        self, query: np.ndarray, bounds: np.ndarray, k: int, own: int | None, beat: tuple | None
    ) -> list[tuple[int, int, int]]:
        """(score, -id, position) of the k best vectors; ``own`` is left out, and all beat (score, -id) ``beat``."""
        best: list[tuple[int, int, int]] = []
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            limit = best[0][:2] if len(best) == k else beat
            if limit and (-bound, -self.least[node]) < limit:
                if -bound < limit[0]:
                    break
                continue  # the box may hold ties, but none with a smaller id
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            start, end = self.spans[node]
            scores = self.points[start:end] @ query
            at = np.flatnonzero(scores >= limit[0]) if limit else np.arange(end - start)
            if len(at) > k + 1:  # ties go to smaller ids; one more for the query's own vector
                at = at[np.lexsort((self.ids[start:end][at], -scores[at]))[: k + 1]]
            for i in at:
                hit = (int(scores[i]), -int(self.ids[start + i]), int(self.order[start + i]))
                if hit[2] != own and (not beat or hit[:2] > beat):
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, hit)
        return best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search_shard(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Hits of a block of queries in one shard."""
    hits = []
    if vectors.num_rows and queries.num_rows:
        points, wanted = _matrix(vectors["vector"]), _matrix(queries["vector"])
        if np.abs(points).max(initial=0) * np.abs(wanted).max(initial=0) * points.shape[1] >= _EXACT:
            points, wanted = (np.array([[int(x) for x in v] for v in m], dtype=object) for m in (points, wanted))
        rows, ids = vectors["row"].to_numpy(), vectors["vec_id"].to_numpy()
        tree, at = KdTree(points, ids), {row: i for i, row in enumerate(rows.tolist())}
        bounds = tree.bounds(wanted)
        for i, (query, query_id, score, vec_id) in enumerate(
            zip(*(queries[c].to_pylist() for c in ("row", "vec_id", "beat_score", "beat_id")))
        ):
            beat = None if score is None else (score, -vec_id)
            for score, minus_id, place in tree.search(wanted[i], bounds[i], k, at.get(query), beat):
                hits.append((query, query_id, int(rows[place]), -minus_id, max(-_LONG, min(score, _LONG))))
    names = ("query", "query_id", "row", "vec_id", "score")
    return pa.table({n: pa.array([h[i] for h in hits], pa.int64()) for i, n in enumerate(names)})


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    keys = ("size", "shard", "block")
    return (
        vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(lambda v, q: search_shard(v, q, k), _HITS)
    )


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the k best vectors of each query.

    Both tables have ``row`` (a unique long), ``vec_id`` (long) and ``vector``
    (whole numbers as doubles).  A query's own row, if among the vectors, is
    not a hit.  Ties go to the smaller ``vec_id``.  Queries meet vectors of
    their own length; those that meet none have no rows.

    Shards and blocks of queries have bounded sizes, so a task's memory does
    not grow with either table.
    """
    with_library(vectors.sparkSession)
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    size = F.size("vector").alias("size")
    placed = vectors.select(
        "row",
        "vec_id",
        "vector",
        size,
        F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    # Aliases make new columns, as queries and vectors may come from one table.
    wanted = queries.select(
        *(F.col(c).alias(c) for c in ("row", "vec_id", "vector")),
        size,
        F.pmod(F.xxhash64("row"), F.lit(shards)).alias("home"),
        F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
    )
    nothing = F.lit(None).cast("long")
    first = _search(
        placed, wanted.select("*", F.col("home").alias("shard"), nothing.alias("beat_score"), nothing.alias("beat_id")), k
    )
    if shards == 1:
        return _ranked(first, k)
    first = pinned(first)
    kth = _ranked(first, k, "query").where(F.col("rank") == k).select(
        F.col("query").alias("row"), F.col("score").alias("beat_score"), F.col("vec_id").alias("beat_id")
    )
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != F.col("home"))
    rest = _search(placed, wanted.join(kth, "row", "left").withColumn("shard", F.explode(others)), k)
    return _ranked(first.union(rest), k)


def _ranked(hits: DataFrame, k: int, *more: str) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*more, "query_id", "rank", "vec_id", "score")
