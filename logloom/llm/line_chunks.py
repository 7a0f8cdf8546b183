"""Removing passages of several lines that repeat across a corpus.

Where to look is decided by content: a rolling hash over the lines' hashes is
taken from each line on, and a text is cut where it is smallest among its
neighbours.  Text put in further up shifts no cut.  The shortest run of lines
with 50 words from each line on, and up to each line, has a cut of its own, so
a passage of 50 words or more is cut alike wherever it stands.

Only runs whose cut occurs elsewhere too are compared, first by a rolling hash
of 128 bits, then byte by byte.  Those of a repeated passage cover it from its
first line to its last.  Of equal runs the first stays.

A single line of 50 words or more is a passage as well: with other line breaks
it would be several lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.common import column, pinned, saved, with_library, word_count

RESULT = ("clean_text", "lines", "removed")

LEAST_WORDS = 50  # repeated passages that have fewer words stay: common phrases and short notices
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd, so that their powers can be divided by

CUT_WORDS = LEAST_WORDS // 2  # how much text decides about a cut

CHUNK = {
    **{name: pa.int32() for name in ("start", "end", "cut")},
    **{name: pa.int64() for name in ("before", "after", "seed", "hash", "hash2")},
}
CHUNKS = "array<struct<start int, end int, cut int, before bigint, after bigint, seed bigint, hash bigint, hash2 bigint>>"


def _rolled(hashes: np.ndarray, base: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs of lines from ``start`` to before ``end``: polynomials of the lines' hashes, modulo 2**64."""
    powers = lambda x: np.cumprod(np.append(np.uint64(1), np.full(len(hashes), x, np.uint64)), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(hashes.view(np.uint64) * powers(base)[:-1], dtype=np.uint64))
    return ((sums[end] - sums[start]) * powers(pow(base, -1, 1 << 64))[start]).view(np.int64)


def _smallest(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The place of the smallest value from each ``first`` to before its ``last``; ranges are short."""
    best = first.copy()
    for step in range(1, int((last - first).max(initial=0))):
        next_one = np.minimum(first + step, last - 1)
        best = np.where(values[next_one] < values[best], next_one, best)
    return best


def chunks(hashes: pa.Array, hashes2: pa.Array, words: pa.Array) -> pa.Array:
    """The chunks of each text, from two hashes and the number of words of each of its lines.

    ``start`` and ``end`` count lines, ``before`` and ``after`` the words up to
    there.  ``cut`` is the line in the chunk from which on the rolling hash of
    CUT_WORDS words, ``seed``, is smallest.
    """
    first = np.append(0, np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))).astype(np.int64)
    counts = words.flatten().to_numpy(zero_copy_only=False)
    total = np.append(0, np.cumsum(counts)).astype(np.int64)
    worded = np.flatnonzero(counts)
    start = np.append(worded, np.searchsorted(total, total[worded + 1] - LEAST_WORDS, "right") - 1)
    end = np.append(np.searchsorted(total, total[worded] + LEAST_WORDS), worded + 1)
    # All texts are searched at once, so some of the runs leave theirs.
    text = np.searchsorted(first, np.append(worded, worded), "right") - 1
    whole = (start >= first[text]) & (end <= first[text + 1])
    start, end = np.divmod(np.unique(start[whole] * (len(total) + 1) + end[whole]), len(total) + 1)
    base = first[np.searchsorted(first, start, "right") - 1]
    codes = [h.flatten().to_numpy(zero_copy_only=False) for h in (hashes, hashes2)]
    rolled = (_rolled(h, b, start, end) for h, b in zip(codes, BASES))
    # Lines with words whose next CUT_WORDS words lie in the chunk; there is one at least.
    until = np.searchsorted(total, total[worded] + CUT_WORDS)
    worded, until = worded[until < len(total)], until[until < len(total)]
    seeds = _rolled(codes[0], BASES[0], worded, until)
    cut = _smallest(seeds, np.searchsorted(worded, start), np.searchsorted(until, end, "right"))
    values = (start - base, end - base, worded[cut] - base, total[start] - total[base], total[end] - total[base], seeds[cut], *rolled)
    made = pa.StructArray.from_arrays([pa.array(v, kind) for v, kind in zip(values, CHUNK.values())], names=list(CHUNK))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first), pa.int32()), made)


def _cut(rows: DataFrame, text: Column) -> DataFrame:
    """The ``chunks`` of each text that isn't null, with the columns of ``rows`` but ``doc``."""
    kept = [c for c in rows.columns if c != "doc"]
    of_lines = lambda f: F.transform("all_lines", f)

    @F.arrow_udf(CHUNKS)
    def cut(hashes: pa.Array, hashes2: pa.Array, words: pa.Array) -> pa.Array:
        return chunks(hashes, hashes2, words)

    with_library(rows.sparkSession)
    return (
        rows.where(text.isNotNull())
        .select(*kept, F.split(text, "\n", -1).alias("all_lines"))
        .select(*kept, of_lines(lambda x: F.xxhash64(x)).alias("a"), of_lines(lambda x: F.xxhash64(F.lit(1), x)).alias("b"), of_lines(word_count).alias("n"))
        .select(*kept, cut("a", "b", "n").alias("chunks"))
    )


BOTH = ["hash", "hash2"]


def _removals(suspects: DataFrame) -> DataFrame:
    """For each document: the lines that go, where it is met ``once`` and where ``again``, and its repeated ``runs``."""
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "mark", "start", "end")
    # Saved, so that the join below can split a chunk that very many documents have.
    firsts = saved(suspects.groupBy(*BOTH).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-chunks")
    # A chunk that overlaps the first one isn't a second one.
    is_first = (F.col("mark") == F.col("first.mark")) & (F.col("start") < F.col("first.end"))
    # A repeated row of a document loses what its first row keeps, so each document has two lists.
    in_order = Window.partitionBy("mark", "again").orderBy("start", "end")
    reached = F.max("after").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        suspects.join(firsts, BOTH)
        .select("mark", "start", "end", "before", "after", *BOTH, is_first.alias("is_first"))
        .distinct()
        .withColumn("again", F.explode(F.array(F.lit(False), F.lit(True))))
        .where("again or not is_first")
        .withColumn("opens", F.coalesce((F.col("before") > reached).cast("int"), F.lit(1)))
        .withColumn("passage", F.sum("opens").over(in_order))
        .groupBy("mark", "again", "passage")
        .agg(
            F.struct((F.min("start") + 1).alias("first"), F.max("end").alias("last")).alias("span"),
            F.collect_list(F.when(F.col("again"), F.struct("start", "end", *BOTH))).alias("runs"),
        )
        .groupBy("mark")
        .agg(
            F.sort_array(F.collect_list(F.when(~F.col("again"), F.col("span")))).alias("once"),
            F.sort_array(F.collect_list(F.when(F.col("again"), F.col("span")))).alias("again"),
            F.flatten(F.collect_list("runs")).alias("runs"),
        )
    )


def remove_repeated(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``clean_text``, ``lines`` and ``removed``.

    ``clean_text`` lacks the passages of 50 words or more that an earlier place
    of the corpus has: one with a smaller ``key`` (null last), or further up in
    the document.  Blank lines between removed ones go as well.  ``removed``
    lists the ``first`` and ``last`` line of what is gone, counted from 1.
    Null texts stay null and have no lines.  Of rows repeated in full, one
    counts as the first.

    Until their rows are marked, texts don't move: what is shuffled are hashes and line numbers.
    """
    taken = {name.lower() for name in RESULT} - {text.lower(), key.lower()}
    kept = [c for c in docs.columns if c.lower() not in taken]
    names = {c: f"c{i}" for i, c in enumerate(kept)}
    body, id = F.col("doc")[names[text]], F.col("doc")[names[key]]
    # Rows with the same mark are the same document.
    mark = F.md5(F.concat_ws("\0", id.isNull().cast("string"), id.cast("string"), body).cast("binary"))
    rows = docs.select(F.struct(*(column(c).alias(n) for c, n in names.items())).alias("doc")).select("doc", F.unhex(mark).alias("mark"))

    cuts = F.array_distinct(F.transform("chunks", lambda c: F.struct(c.cut, c.seed)))
    seeds = _cut(rows.select("doc"), body).select(F.inline(cuts)).groupBy("seed")
    shared = seeds.agg(F.count("*").alias("n")).where("n > 1").select("seed")
    suspects = _cut(rows.withColumn("id", id), body).select("mark", "id", F.inline("chunks")).join(shared, "seed", "leftsemi")
    suspects = saved(suspects.drop("seed", "cut"), "repeated-chunks")

    nth = F.row_number().over(Window.partitionBy("mark").orderBy("mark"))
    removed = F.coalesce(F.when(nth == 1, F.col("once")).otherwise(F.col("again")), F.array())
    while True:
        marked = rows.join(_removals(suspects), "mark", "left").select("doc", removed.alias("removed"), "runs")
        marked = saved(marked, "marked-documents").withColumn("all_lines", F.split(body, "\n", -1))
        different = pinned(_different(marked))
        if different.isEmpty():
            break
        suspects = suspects.join(different, BOTH, "leftanti")

    numbers = F.flatten(F.transform("removed", lambda c: F.sequence(c.first, c.last)))
    kept_lines = F.array_except(F.sequence(F.lit(1), F.size("all_lines")), numbers)
    clean = F.array_join(F.transform(kept_lines, lambda i: F.get(F.col("all_lines"), i - 1)), "\n")
    made = {
        "clean_text": F.when(F.size("removed") == 0, body).otherwise(clean),
        "lines": F.when(body.isNull(), 0).otherwise(F.size("all_lines")),
        "removed": F.col("removed"),
    }
    return marked.select(*(F.col("doc")[n].alias(c) for c, n in names.items()), *(made[name].alias(name) for name in RESULT))


def _different(marked: DataFrame) -> DataFrame:
    """Hashes of repeated runs whose texts aren't equal byte by byte.

    Texts are keys here, so each is compared where it is read, and moves once for each task.
    """
    text = lambda run: F.array_join(F.slice("all_lines", run.start + 1, run.end - run.start), "\n")
    runs = F.transform("runs", lambda run: F.struct(run.hash.alias("hash"), run.hash2.alias("hash2"), text(run).alias("text")))
    texts = marked.select(F.inline(runs)).distinct()
    return texts.groupBy(*BOTH).agg(F.count("*").alias("n")).where("n > 1").select(*BOTH)
