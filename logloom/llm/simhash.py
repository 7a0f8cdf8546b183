"""Near duplicates by SimHash fingerprints, with candidates pruned around a ring of segments.

Two fingerprints that differ in at most d bits are cut into d + 1 segments,
read as a ring.  Some segment then starts a chain in which the first l
segments together differ in at most l * d / (d + 1) bits, for every l: the
first is equal, the first two differ in one bit at most, and so on.  A
fingerprint goes on only if another one meets it on such a chain, which is
seen by counting shared keys; no pairs are formed, so a dense group of near
copies costs no more than other rows.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.common import column, packed, pinned, saved, with_library
from logloom.llm.components import component_roots

BITS = 64
SEED = 42
_COUNTED_AT_ONCE = 1 << 16
SPREAD = 1 << 17  # fingerprints in a task that looks at up to 65 variants of each


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text, as a signed 64-bit number; 0 without words.

    Words are separated by ASCII white space and A-Z count as a-z.  A bit is
    set if more than half of the shingles' XXH64 hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    last = ends[min(shingle_words, len(words)) - 1 :]
    hashes = [xxhash.xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip([0, *ends], last)]
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), _COUNTED_AT_ONCE):
        block = np.array(hashes[i : i + _COUNTED_AT_ONCE], dtype="<u8")
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a long."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return of(text.cast("binary"))


def _flips(word: Column, low: int, high: int) -> Column:
    """``word`` and its variants with one of the bits ``low`` to ``high - 1`` changed."""
    masks = [(1 << i) - (1 << BITS if i == BITS - 1 else 0) for i in range(low, high)]
    return F.array(word, *(word.bitwiseXOR(F.lit(m).cast("long")) for m in masks))


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between the distinct longs of column ``fp`` that differ in at most ``max_bits`` bits.

    The links connect exactly the fingerprints that pairwise links would,
    but each one is linked to the smallest of a neighbourhood instead of to
    all of it.  ``max_bits`` is 1 or 2: up to there, two fingerprints within
    the limit have a common neighbour at most one bit away from both.
    ``prints`` is read more than once, so it should be saved or checkpointed.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    parts = max_bits + 1
    widths = [BITS // parts + (i < BITS % parts) for i in range(parts)]
    starts = [0, *accumulate(widths)][:parts]

    # Fingerprints are small, so few partitions hold them all; their variants need more.
    tasks = max(prints.sparkSession.sparkContext.defaultParallelism, prints.count() // SPREAD)
    prints = prints.repartition(tasks, "fp")

    # The fingerprint turned so that the chain's first segment has the highest bits.
    turned = [
        F.col("fp") if s == 0 else F.shiftleft("fp", s).bitwiseOR(F.shiftrightunsigned("fp", BITS - s)) for s in starts
    ]
    chains = prints.select(
        "fp",
        F.explode(
            F.array(
                *(
                    F.struct(F.lit(i).alias("start"), t.alias("ring"))
                    for i, t in enumerate(turned)
                )
            )
        ).alias("chain"),
    ).select("fp", "chain.*")

    # All segments of a chain but the ring's last differ in max_bits - 1 bits at most, and the first in none.
    below = BITS - min(sum((widths * 2)[i : i + max_bits]) for i in range(parts))
    chains = chains.select("fp", "start", F.shiftleft(F.shiftright("ring", below), below).alias("chain"))
    keys = F.array("chain") if max_bits == 1 else _flips(F.col("chain"), below, BITS - min(widths))
    met = (
        chains.select("start", F.explode(keys).alias("chain"))
        .groupBy("start", "chain")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
    )
    chains = chains.join(met, ["start", "chain"], "leftsemi")

    # At most 65 fingerprints lie within a bit of any word, so these groups are small.
    variants = chains.select("fp").repartition(tasks, "fp").distinct().select("fp", F.explode(_flips(F.col("fp"), 0, BITS)).alias("word"))
    around = Window.partitionBy("word")
    hubs = variants.select(
        "fp", F.min("fp").over(around).alias("hub"), F.max(F.expr("fp = word")).over(around).alias("centred")
    )
    # Two words one bit away from a third are two bits apart, unless the third is a fingerprint that links them.
    near = F.lit(True) if max_bits == 2 else F.col("centred")
    return hubs.where(near & F.expr("fp != hub")).select("fp", "hub").distinct()


def group_near_copies(marks: DataFrame, max_bits: int = 2) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` that links lead to, to a table of ``id`` and ``fp``.

    Rows with the same fingerprint belong together.  A null id never names a
    group that has others; rows are kept as they are, repeated ones too.
    """
    prints = pinned(marks.groupBy("fp").agg(F.min("id").alias("least")))
    roots = pinned(component_roots(link_fingerprints(prints.select("fp"), max_bits)))
    rooted = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fp", "component_id")
    return marks.join(named, "fp")


def near_copies(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``id``, ``fp`` and ``component_id`` of every row of ``docs``.

    Null and empty texts have fingerprint 0 and are near copies of each other.
    """
    with_library(docs.sparkSession)
    marks = docs.select(column(key).alias("id"), simhash(column(text), shingle_words).alias("fp"))
    return group_near_copies(pinned(marks), max_bits)


def drop_near_copies(docs: DataFrame, text: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near copies.

    Rows are told apart by a number of their own, so missing and repeated
    keys do no harm.
    """
    with_library(docs.sparkSession)
    row = F.monotonically_increasing_id().alias("id")
    numbered = saved(docs.select(packed(docs), row, simhash(column(text), shingle_words).alias("fp")), "near-copies")
    groups = group_near_copies(numbered.select("id", "fp"), max_bits)
    return numbered.join(groups.where("id = component_id").select("id"), "id", "leftsemi").select("doc.*")
