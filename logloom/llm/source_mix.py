"""Mixing the sources of a corpus to target weights, by Sainte-Laguë apportionment.

The mix is made of blocks with equal numbers of words.  Blocks go to the
source with the highest quotient of its target and 1, 3, 5, ..., one after
the other, and are dealt to the shards in that order; so every shard has nearly
whole numbers of blocks from each source, close to the target weights.  What a
source's blocks lack of its target, or have beyond it, is then added or taken
back as part of a block, so that a source of any size meets its target.  A
source's documents are laid out in a seeded random order, and its blocks are
read from there in turn, from the start again when the end is reached.  A run
of blocks is therefore a random sample of the source.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.common import column, packed, pinned, word_count

RESULT = ("size", "source_size", "target", "taken", "copies")

BLOCKS = 1 << 17  # blocks in the whole mix
LOTS = 4096  # least number of parts in which a source's documents are ordered
LOT_DOCS = 1 << 15  # documents in a part, if one source has them all and that makes more parts


def share_out(total: float, weights: Sequence[float], limits: Sequence[float]) -> list[float]:
    """Split ``total`` by weight; nobody gets more than their limit, and the excess is split again."""
    shares = [0.0] * len(weights)
    left, weight_left = total, float(sum(weights))
    # Whoever reaches their limit first, per weight, is served first.
    for i in sorted(range(len(weights)), key=lambda i: limits[i] / weights[i]):
        shares[i] = min(float(limits[i]), left * weights[i] / weight_left)
        left -= shares[i]
        weight_left -= weights[i]
    return shares


def allocate_blocks(targets: Sequence[float], limits: Sequence[int], blocks: int, shards: int) -> list[list[int]]:
    """Blocks of each source in each shard, by highest quotients; a source gets at most its limit."""
    quotas = [[0] * shards for _ in targets]
    given = [0] * len(targets)
    queue = [(-t, i) for i, t in enumerate(targets) if t > 0 and limits[i] > 0]
    heapq.heapify(queue)
    for n in range(blocks):
        if not queue:
            break
        _, i = queue[0]
        quotas[i][n * shards // blocks] += 1
        given[i] += 1
        if given[i] < limits[i]:
            heapq.heapreplace(queue, (-targets[i] / (2 * given[i] + 1), i))
        else:
            heapq.heappop(queue)
    return quotas


def settle(words: list[int], target: int, block: int, filled: list[int]) -> None:
    """Bring a source's words per shard to its target, by parts of a block.

    They go to the emptiest shards and leave the fullest; ``filled`` has the words of all sources in each shard.
    """
    while missing := target - sum(words):
        if missing > 0:
            shard, change = filled.index(min(filled)), min(missing, block)
        else:
            shard = max((k for k, n in enumerate(words) if n), key=filled.__getitem__)
            change = max(missing, -block, -words[shard])
        words[shard] += change
        filled[shard] += change


def plan_mix(
    sizes: Sequence[tuple[str | None, int]],
    weights: Sequence[float] | Mapping[str | None, float],
    share: float,
    least_copies: int,
    most_copies: int,
    shards: int,
) -> list[tuple]:
    """(source, its words, target, words to read, where each shard's words end) for each source."""
    sizes = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    words = [n for _, n in sizes]
    if isinstance(weights, Mapping):
        factors = [float(weights[source]) for source, _ in sizes]
    else:
        factors = [float(weights[i % len(weights)]) for i in range(len(sizes))]
    spare = share_out(
        (share - least_copies) * sum(words), factors, [(most_copies - least_copies) * n for n in words]
    )
    targets = [least_copies * n + s for n, s in zip(words, spare)]
    block = max(1, -(-round(sum(targets)) // BLOCKS))
    quotas = allocate_blocks(
        targets, [-(-most_copies * n // block) for n in words], round(sum(targets) / block), shards
    )
    filled = [sum(quota[k] for quota in quotas) * block for k in range(shards)]
    plan = []
    for (source, size), target, quota in zip(sizes, targets, quotas):
        dealt = [n * block for n in quota]
        settle(dealt, round(target), block, filled)
        plan.append((source, size, target, sum(dealt), list(accumulate(dealt))))
    return plan


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
    weights: Sequence[float] | Mapping[str | None, float] = (3, 1, 2),
    share: float = 1.5,
    least_copies: int = 0,
    most_copies: int = 2,
    shards: int = 16,
    seed: int = 42,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    The mix holds ``share`` times all words.  Each source gets
    ``least_copies`` times its words, and what is left is split by weight up
    to ``most_copies`` times them.  ``weights`` are positive and belong to
    source names, or repeat over the sources in code-point order with null last.

    ``taken`` is the number of a document's words in the mix, repeats counted.
    Only the document at which a source's last word is read is cut.  ``copies``
    lists the shards that hold the document when none is cut: one entry for
    each time at least half of it is taken.  Documents without words take
    part in whole passes over their source.

    One small row per source goes through the driver, as each has a weight.
    """
    spark = docs.sparkSession
    lot = F.xxhash64(F.lit(seed), column(key), column(text))
    lots = max(LOTS, docs.count() // LOT_DOCS)
    rows = docs.select(
        packed(docs, set(RESULT) - {text, key, source}),
        # A source name that is never null, so that joins and windows share one shuffle.
        F.coalesce(F.concat(F.lit("="), column(source)), F.lit("")).alias("origin"),
        word_count(column(text)).alias("size"),
        lot.alias("lot"),
        F.pmod(lot, F.lit(lots)).alias("part"),
    )
    parts = pinned(rows.groupBy("origin", "part").agg(F.sum("size").alias("words")))
    sizes = [
        (r.origin[1:] if r.origin else None, r.words) for r in parts.groupBy("origin").agg(F.sum("words").alias("words")).collect()
    ]
    plan = spark.createDataFrame(
        [(("" if s is None else "=" + s), *rest) for s, *rest in plan_mix(sizes, weights, share, least_copies, most_copies, shards)],
        "origin string, source_size long, target double, reads long, ends array<long>",
    )
    earlier = Window.partitionBy("origin").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("origin", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))

    order = Window.partitionBy("origin", "part").orderBy("lot", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = (
        rows.join(offsets, ["origin", "part"])
        .withColumn("start", F.col("offset") + before)
        .join(F.broadcast(plan), "origin")
    )
    # The source is read `passes` times in full and then up to the word `rest`.
    passes = F.expr("if(source_size = 0, {0}, reads div greatest(source_size, 1))".format(least_copies))
    rest = F.expr("if(source_size = 0, 0, reads % greatest(source_size, 1))")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("start")))
    placed = placed.withColumn("passes", passes).withColumn("rest", rest).withColumn("part_taken", part)
    times = F.col("passes") + F.expr("int(part_taken > 0 and 2 * part_taken >= size)")
    shard_of = lambda n: F.size(F.filter("ends", lambda end: end <= n * F.col("source_size") + F.col("start")))
    made = {
        "size": F.col("size"),
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "taken": F.col("passes") * F.col("size") + F.col("part_taken"),
        "copies": F.transform(
            F.expr("slice(sequence(0, {0}), 1, int(times))".format(most_copies)),
            lambda n: F.least(shard_of(n), F.lit(shards - 1)),
        ),
    }
    return placed.withColumn("times", times).select("doc.*", *(made[name].alias(name) for name in RESULT))


def mixed_documents(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row, with the given columns, for each copy of a document in the mix."""
    rows = mixed.select(F.struct(*(column(c) for c in columns)).alias("doc"), F.explode("copies").alias("shard"))
    return rows.select("doc.*")
