"""Token counts that follow edits, without encoding whole texts again.

A text is cut into segments where the vocabulary's pattern ends a piece
whatever stands around it: before white space, and between letters, digits and
other signs.  No token lies across such a place, so segments can be encoded one
by one.  A segment tree over a document holds the characters and tokens below
each node.  An edit finds its segments through the tree, encodes them again
with the characters next to the cuts as context, and updates the sums above
them.  What an edit inserts is cut into segments too; leaves around it move
closer to make room for them.
"""

from __future__ import annotations

import base64
from functools import cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.common import packed, with_library

RESULT = ("tree", "encoded_chars")

SEGMENT_CHARS = 128
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Places where that pattern always ends a piece.  An apostrophe can belong to the letters after it.
CUT = regex.compile(
    r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\s\p{L}])|(?<=\p{N})(?=[^\s\p{N}])|(?<=[^\s\p{L}\p{N}])(?=\p{N})|(?<=[^\s\p{L}\p{N}'])(?=\p{L})"
)
TREE = "struct<chars array<bigint>, tokens array<bigint>>"


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def segments(text: str) -> list[str]:
    """Pieces of at least SEGMENT_CHARS characters, each ending at the first possible cut; a shorter text is one piece."""
    found, start, end = [], 0, max(0, len(text) - SEGMENT_CHARS)
    while cut := CUT.search(text, start + SEGMENT_CHARS, end):
        found.append(text[start : cut.start()])
        start = cut.start()
    return [*found, text[start:]]


class CountTree:
    """Sums of characters and tokens; node n has the children 2n and 2n + 1, and the root is node 1."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def over(cls, pieces: list[str], path: str) -> CountTree:
        width = 1 << (len(pieces) - 1).bit_length()
        tree = cls([0] * 2 * width, [0] * 2 * width)
        tree._write(0, width, _counts(pieces, path))
        return tree

    def _write(self, start: int, end: int, counts: list[tuple[int, int]]) -> None:
        """Spread (characters, tokens) evenly over the leaves from ``start`` to before ``end``, and add up above them."""
        low, high = start + self.leaves, end + self.leaves
        for sums in (self.chars, self.tokens):
            sums[low:high] = [0] * (high - low)
        for i, (chars, tokens) in enumerate(counts):
            leaf = low + i * (high - low) // len(counts)
            self.chars[leaf], self.tokens[leaf] = chars, tokens
        low, high = low // 2, (high - 1) // 2
        while low:
            for node in range(low, high + 1):
                for sums in (self.chars, self.tokens):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]
            low, high = low // 2, high // 2

    def _used(self, start: int, end: int) -> list[tuple[int, int]]:
        low, high = start + self.leaves, end + self.leaves
        return [pair for pair in zip(self.chars[low:high], self.tokens[low:high]) if pair[0]]

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf begins; the last one for the end of the text."""
        node, start = 1, 0
        place = min(place, self.chars[1] - 1)
        while node < self.leaves:
            node *= 2
            if place - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.leaves, start

    def replace(self, first: int, last: int, counts: list[tuple[int, int]]) -> None:
        """Put new leaves in place of ``first`` to ``last``.

        If they don't fit, the smallest subtree around them that stays a
        quarter empty is laid out anew; the tree grows if there is none.
        """
        start, end, width = first, last + 1, 1
        while len(counts) > end - start or (width > 1 and 4 * len(counts) > 3 * width):
            width *= 2
            if width > self.leaves:
                counts = self._used(0, start) + counts + self._used(end, self.leaves)
                self.leaves = 2 << len(counts).bit_length()
                self.chars, self.tokens = [0] * 2 * self.leaves, [0] * 2 * self.leaves
                start, end = 0, self.leaves
                break
            low = first // width * width
            if low + width > last:
                counts = self._used(low, start) + counts + self._used(end, low + width)
                start, end = low, low + width
        self._write(start, end, counts)


def _counts(pieces: list[str], path: str) -> list[tuple[int, int]]:
    return [(len(piece), len(_encoding(path).encode_ordinary(piece))) for piece in pieces]


def edit_text(text: str, tree: CountTree, edits: list[dict], path: str) -> tuple[str, int]:
    """Apply edits to a text and its tree; returns the new text and how many characters were encoded."""
    encoded = 0
    for edit in sorted(edits, key=lambda e: (e["start"], e["end"]), reverse=True):
        start, end, new = edit["start"], edit["end"], edit["text"] or ""
        first, low = tree.find(start)
        last, high = tree.find(max(start, end - 1))
        high += tree.chars[tree.leaves + last]
        text = text[:start] + new + text[end:]
        high += len(new) - (end - start)
        # Where the edit has spoilt a cut, the neighbour is encoded with it.
        while first > 0 and not CUT.match(text, low):
            first -= 1
            low -= tree.chars[tree.leaves + first]
        while last < tree.leaves - 1 and high < len(text) and not CUT.match(text, high):
            last += 1
            high += tree.chars[tree.leaves + last]
        tree.replace(first, last, _counts(segments(text[low:high]), path))
        encoded += high - low
    return text, encoded


def _trees(trees: list[CountTree]) -> pa.Array:
    numbers = pa.list_(pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array([t.chars for t in trees], numbers), pa.array([t.tokens for t in trees], numbers)], ["chars", "tokens"]
    )


def total(tree: Column) -> Column:
    """Tokens of the whole text."""
    return F.get(tree["tokens"], F.lit(1))


def build_trees(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """``docs`` with ``tree``, the counts of each whole text; null counts as empty.

    ``ranks`` is the path of a byte-level vocabulary's rank file on every machine.
    """

    @F.arrow_udf(TREE)
    def built(texts: pa.Array) -> pa.Array:
        return _trees([CountTree.over(segments(t.as_py() or ""), ranks) for t in texts])

    with_library(docs.sparkSession)
    rows = docs.select(packed(docs, {"tree"} - {text}))
    return rows.withColumn("tree", built(F.col("doc")[text])).select("doc.*", "tree")


def apply_edits(docs: DataFrame, ranks: str, text: str = "text", edits: str = "edits") -> DataFrame:
    """``docs`` after their edits: the new text, the new ``tree``, and ``encoded_chars``.

    ``docs`` come from :func:`build_trees` and have an array ``edits`` of
    ``start``, ``end`` and ``text``: characters of the old text from ``start``
    to before ``end`` give way to ``text``.  Edits of a document don't
    overlap and lie within its text.  Null edits change nothing, and the
    result has no ``edits``.
    """
    kind = f"struct<text string, tree {TREE}, encoded_chars bigint>"

    @F.arrow_udf(kind)
    def edited(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        new, kept, encoded = [], [], []
        for t, tree, change in zip(texts, trees, changes):
            counts = CountTree(tree["chars"].as_py(), tree["tokens"].as_py())
            result, chars = edit_text(t.as_py() or "", counts, change.as_py() or [], ranks)
            new.append(result)
            kept.append(counts)
            encoded.append(chars)
        return pa.StructArray.from_arrays(
            [pa.array(new, pa.string()), _trees(kept), pa.array(encoded, pa.int64())], ["text", "tree", "encoded_chars"]
        )

    with_library(docs.sparkSession)
    found = edited(F.col("doc")[text], F.col("doc.tree"), F.col("doc")[edits])
    rows = docs.select(packed(docs, {"encoded_chars"})).withColumn("found", found)
    others = [c for c in docs.columns if c not in (text, edits) and c.lower() not in RESULT]
    return rows.select(
        *(F.col("doc")[c].alias(c) for c in others), F.col("found.text").alias(text), "found.tree", "found.encoded_chars"
    )
