"""Groups words with their likely misspellings: words that differ by one inserted, deleted or replaced character.

Near words are found by scanning a sorted vocabulary.  Neighbours in it share
prefixes, so a row of the edit matrix between a prefix and a word is worked out
once for all words with that prefix, in a band of three cells, and a range of
the vocabulary is skipped once its shared prefix is more than one edit away.

To spread the scan, words meet in small groups.  Two words one edit apart agree
on all characters before the edit and all after it, so they share their first
half or their last one.  Groups that are still large are divided again in the
same way, so a common beginning doesn't fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.common import column, pinned, with_library

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

GROUP_WORDS = 1 << 14
SHARD_WORDS = 1 << 17
BLOCK_WORDS = 1 << 13
_NEAR = "word string, n_near long, form_n long, form string"


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters in a text, with A-Z in lower case; none for null."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(LETTERS), F.lit(0))


def count_words(words: DataFrame, word: str = "word", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word``, ``n``: how often each word of some length occurs, rare ones left out."""
    rows = words.select(column(word).alias("word")).where(F.length("word") >= least_length)
    return rows.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


class SortedWords:
    """Words in the order of their groups and characters, and how much each shares with the one before it."""

    def __init__(self, words: pa.Array, groups: np.ndarray) -> None:
        self.sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.at = np.cumsum(self.sizes) - self.sizes
        self.codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.starts = np.searchsorted(groups, groups, "left")
        self.ends = np.searchsorted(groups, groups, "right")
        self.shared = self.common(np.arange(len(words)) - 1, np.arange(len(words)), self.starts < np.arange(len(words)))

    def code(self, words: np.ndarray, place: int) -> np.ndarray:
        """The character of each word at ``place``, -1 outside of it."""
        inside = (self.sizes[words] > place) & (place >= 0)
        found = np.full(len(words), -1)
        found[inside] = self.codes[self.at[words[inside]] + place]
        return found

    def common(self, first: np.ndarray, second: np.ndarray, ask: np.ndarray) -> np.ndarray:
        """Length of the common prefix of pairs of words; -1 where it is not asked for."""
        length = np.where(ask, 0, -1)
        pairs, place = np.flatnonzero(ask), 0
        while len(pairs):
            codes = self.code(first[pairs], place)
            pairs = pairs[(codes >= 0) & (codes == self.code(second[pairs], place))]
            place += 1
            length[pairs] = place
        return length

    def near(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of these words and others of their groups that are one edit away."""
        # A range low..high of words shares its first ``depth`` characters.  These are
        # ``before``, ``same`` and ``after`` edits from the first depth - 1, depth and
        # depth + 1 characters of the word that is looked for.
        low, high = self.starts[words], self.ends[words]
        before, same, after = np.full(len(words), 2), np.zeros(len(words), int), np.ones(len(words), int)
        longer, depth = np.arange(len(self.sizes)), 0
        while len(words):
            rest = self.sizes[words] - depth
            edits = np.select([rest == -1, rest == 0, rest == 1], [before, same, after], 2)
            ends = (self.sizes[low] == depth) & (edits == 1)
            yield words[ends], low[ends]
            longer = longer[self.sizes[longer] > depth]
            starts = longer[self.shared[longer] <= depth]
            first, last = np.searchsorted(starts, low), np.searchsorted(starts, high)
            parent = np.repeat(np.arange(len(words)), last - first)
            child = np.arange(len(parent)) - np.repeat(np.cumsum(last - first) - last, last - first)
            low = starts[child]
            high = np.where(child + 1 < last[parent], np.append(starts, 0)[child + 1], high[parent])
            words, before, same, after = (x[parent] for x in (words, before, same, after))
            code = self.code(low, depth)
            before = np.minimum(before + (code != self.code(words, depth - 1)), same + 1)
            same = np.minimum(np.minimum(same + (code != self.code(words, depth)), after + 1), before + 1)
            after = np.minimum(after + (code != self.code(words, depth + 1)), same + 1)
            close = np.minimum(np.minimum(before, same), after) <= 1
            words, low, high, before, same, after = (x[close] for x in (words, low, high, before, same, after))
            depth += 1


def near_words(shard: pa.Table) -> pa.Table:
    """For each word of the shard's groups: how many near words it meets there, and the most frequent of them."""
    shard = shard.sort_by([("key", "ascending"), ("middle", "ascending")]).combine_chunks()
    if not shard.num_rows:
        return pa.table({"word": pa.array([], pa.string()), **{c: pa.array([], pa.int64()) for c in ("n_near", "form_n")}, "form": pa.array([], pa.string())})
    key, middle, word = (shard[c].combine_chunks() for c in ("key", "middle", "word"))
    n, agreed, head, tail = (shard[c].to_numpy() for c in ("n", "agreed", "head", "tail"))
    scan = SortedWords(middle, pc.rank(key, "ascending", tiebreaker="dense").to_numpy())
    whole = SortedWords(word, np.arange(len(word)))
    order = pc.rank(word, "ascending", tiebreaker="dense").to_numpy()
    found: list[pa.Table] = []
    for start in range(0, len(word), BLOCK_WORDS):
        pairs = list(scan.near(np.arange(start, min(start + BLOCK_WORDS, len(word)))))
        a, b = (np.concatenate([p[i] for p in pairs]) for i in (0, 1))
        # Each pair counts in one group only: by the longer word, and by the place of the edit.
        here = np.maximum(whole.sizes[a], whole.sizes[b]) == agreed[a] + 1
        a, b = a[here], b[here]
        edit = whole.common(a, b, np.ones(len(a), bool))
        here = (head[a] <= edit) & (edit <= agreed[a] - tail[a])
        a, b = a[here], b[here]
        best = np.lexsort((order[b], -n[b], a))
        a, b = a[best], b[best]
        _, first, count = np.unique(a, return_index=True, return_counts=True)
        found.append(pa.table({"word": word.take(pa.array(a[first])), "n_near": count, "form_n": n[b[first]], "form": word.take(pa.array(b[first]))}))
    return pa.concat_tables(found)


def _halved(words: DataFrame) -> DataFrame:
    """Every word once with more of its beginning agreed on, and once with more of its end.

    Words agree on ``agreed`` characters, the first ``head`` and the last ``tail`` among them.
    """
    more = F.ceil((F.col("agreed") - F.col("head") - F.col("tail")) / 2).cast("int")
    ways = F.array(
        F.struct((F.col("head") + more).alias("head"), F.col("tail").alias("tail")),
        F.struct(F.col("head").alias("head"), (F.col("agreed") - F.col("head") - more + 1).alias("tail")),
    )
    return words.select("word", "n", "agreed", F.inline(ways))


def _grouped(words: DataFrame) -> DataFrame:
    length = F.length("word")
    begin, end = F.substring("word", F.lit(1), F.col("head")), F.substring("word", length - F.col("tail") + 1, F.col("tail"))
    # Lengths make the key unambiguous.
    return words.withColumn("key", F.concat_ws(" ", "agreed", "head", "tail", begin, end)).withColumn(
        "middle", F.substring("word", F.col("head") + 1, length - F.col("head") - F.col("tail"))
    )


def _groups(counts: DataFrame) -> DataFrame:
    """Every word in each group where it may meet near words."""
    # The longer word of a pair has one character more than both agree on.
    length = F.length("word")
    none = F.lit(0)
    words = counts.select("word", "n", F.explode(F.array(length - 1, length)).alias("agreed"), none.alias("head"), none.alias("tail"))
    done = _grouped(words.where("agreed = 0"))
    open_groups = _grouped(_halved(words.where("agreed > 0")))
    while True:
        large = pinned(open_groups.groupBy("key").agg(F.count("*").alias("words")).where(F.col("words") > GROUP_WORDS).select("key"))
        if large.isEmpty():
            return done.union(open_groups)
        done = done.union(open_groups.join(large, "key", "left_anti").select(open_groups.columns))
        # Where all agreed characters are in the key, a group has no more words than the alphabet.
        again = open_groups.join(large, "key", "left_semi")
        whole = F.col("head") + F.col("tail") >= F.col("agreed")
        done = done.union(again.where(whole).select(open_groups.columns))
        open_groups = _grouped(_halved(again.where(~whole)))


def _roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: where the forms lead to.  Each step doubles the distance."""
    roots = pinned(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = pinned(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_variants(counts: DataFrame, ratio: float = 2) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n`` for each word of ``counts`` (``word``, ``n``).

    Words are near if one inserted, deleted or replaced code point makes them
    equal.  ``form`` is the most frequent near word, ties going to the first in
    code-point order, if it occurs at least ``ratio`` (above 1) times as often
    as the word; else null, like ``form_n``.  ``root`` is where the forms lead
    to, the word itself if it has none.  Null words are left out, and words
    given several times count together.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    with_library(counts.sparkSession)
    counts = pinned(counts.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").cast("long").alias("n")))
    groups = _groups(counts)
    shards = max(1, -(-4 * counts.count() // SHARD_WORDS))
    near = (
        groups.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(near_words, _NEAR)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
    )
    enough = -F.col("best.n") >= F.lit(ratio) * F.col("n")
    found = pinned(
        counts.join(near, "word", "left").select(
            "word",
            F.when(enough, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(enough, -F.col("best.n")).alias("form_n"),
        )
    )
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
