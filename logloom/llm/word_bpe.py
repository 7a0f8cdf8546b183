"""BPE encoding and decoding through tables of distinct words.

Spark splits the texts into words.  A task keeps a table of the distinct words
that it has met, encodes each of them once, and joins the ids back to the
texts by position.  Decoding joins ids with the vocabulary's pieces.

Made for word-level vocabularies in the format of the ``tokenizers`` library:
NFC, lower case, a split by a pattern, and BPE over bytes within words.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm.common import packed, with_library

RESULT = ("ids",)

# Characters that Java and the tokenizers library treat alike: ASCII, Latin letters in composed form, common punctuation.
PLAIN = r"\x00-\x7F¡-įı-ňŊ-ſ–—‘-”•…€"

KEPT_WORDS = 1 << 18  # distinct words that a task remembers
TEXTS_AT_ONCE = 250


def _config(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


@cache
def _splitter(path: str) -> tuple[Tokenizer, dict[str, int]]:
    """A tokenizer that only normalises and splits, and the special tokens."""
    config = _config(path)
    special = {t["content"]: t["id"] for t in config["added_tokens"]}
    config["model"] |= {"vocab": {}, "merges": []}
    config |= {"added_tokens": [], "pre_tokenizer": config["pre_tokenizer"]["pretokenizers"][0]}
    return Tokenizer.from_str(json.dumps(config)), special


def _word_encoder(path: str) -> Tokenizer:
    """A tokenizer for single words that are already normalised."""
    config = _config(path)
    config |= {"added_tokens": [], "normalizer": None, "pre_tokenizer": config["pre_tokenizer"]["pretokenizers"][1]}
    return Tokenizer.from_str(json.dumps(config))


@cache
def _pieces(path: str) -> np.ndarray:
    """The vocabulary's pieces by id."""
    config = _config(path)
    ids = config["model"]["vocab"] | {t["content"]: t["id"] for t in config["added_tokens"]}
    pieces = np.full(max(ids.values()) + 1, "", dtype=object)
    pieces[list(ids.values())] = list(ids)
    return pieces


def _split_pattern(path: str) -> str:
    return _config(path)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]


def split_by_library(text: str, path: str) -> list[str]:
    """The words of a text with any characters; special tokens are words of their own."""
    splitter, special = _splitter(path)
    found, start = [], 0
    while start < len(text):
        hits = [(at, -len(token), token) for token in special if (at := text.find(token, start)) >= 0]
        end, _, token = min(hits, default=(len(text), 0, ""))
        normal = splitter.normalizer.normalize_str(text[start:end])
        found += [word for word, _ in splitter.pre_tokenizer.pre_tokenize_str(normal)]
        found += [token] * bool(token)
        start = end + len(token)
    return found


def is_plain(text: Column) -> Column:
    """Whether Spark's functions split a text as the tokenizers library does."""
    return text.rlike(f"\\A[{PLAIN}]*+\\z") & ~text.contains("<|")


class WordTable:
    """The packed ids of distinct words, each encoded when it is first met."""

    def __init__(self, path: str) -> None:
        self.path, self.encoder, self.special = path, _word_encoder(path), _splitter(path)[1]
        self.known: dict[str, bytes] = {}

    def ids(self, words: list[str]) -> list[bytes]:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known, new = {}, words
        for word in new:
            found = [self.special[word]] if word in self.special else self.encoder.encode(word, add_special_tokens=False).ids
            self.known[word] = np.array(found, dtype="<u4").tobytes()
        return [self.known[w] for w in words]


def encode_words(words: pa.ListArray, others: pa.Array, table: WordTable) -> pa.Array:
    """Ids of each row, packed as little-endian 32-bit numbers, from its words or else from its text.

    Some rows are done at a time, to save memory.
    """
    parts = [pa.array([], pa.binary())]
    for i in range(0, len(words), TEXTS_AT_ONCE):
        some, texts = words.slice(i, TEXTS_AT_ONCE), others.slice(i, TEXTS_AT_ONCE)
        if texts.null_count < len(texts):
            split = [split_by_library(t, table.path) if t is not None else w for w, t in zip(some.to_pylist(), texts.to_pylist())]
            some = pa.array(split, some.type)
        parts.append(_encode_rows(some, table))
    return pa.concat_arrays(parts)


def _encode_rows(words: pa.ListArray, table: WordTable) -> pa.Array:
    flat = words.flatten().dictionary_encode()
    ids = table.ids(flat.dictionary.to_pylist())
    lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
    by_word = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
        pa.array(np.frombuffer(b"".join(ids), dtype="<u4")),
    )
    places = flat.indices.to_numpy()
    ends = np.concatenate([[0], np.cumsum(lengths[places])])[np.asarray(words.offsets) - words.offsets[0].as_py()]
    packed_ids = by_word.take(flat.indices).flatten().to_numpy().astype("<u4", copy=False)
    return pa.array([packed_ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())


def encode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``: each whole text's token ids as little-endian unsigned 32-bit numbers.

    ``vocabulary`` is the path of the vocabulary file on every machine.  Null
    and empty texts have no ids.  Special tokens written out in a text get
    their own ids; none are added.
    """

    tables: list[WordTable] = []  # one for each task, gone with it

    @F.arrow_udf("binary")
    def ids(words: pa.Array, others: pa.Array) -> pa.Array:
        if not tables:
            tables.append(WordTable(vocabulary))
        found = encode_words(words, others, tables[0])
        pa.default_memory_pool().release_unused()
        return found

    with_library(docs.sparkSession)
    rows = docs.select(packed(docs, set(RESULT) - {text}))
    body = F.coalesce(F.col("doc")[text], F.lit(""))
    plain = is_plain(body)
    words = F.regexp_extract_all(F.lower(F.when(plain, body).otherwise("")), F.lit(_split_pattern(vocabulary)), F.lit(0))
    return rows.withColumn("ids", ids(words, F.when(~plain, body))).select("doc.*", "ids")


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of a column of packed ids: their pieces, joined by spaces."""

    @F.arrow_udf("string")
    def text(packed_ids: pa.Array) -> pa.Array:
        pieces = _pieces(vocabulary)
        rows = (x.as_py() for x in packed_ids)
        return pa.array((None if x is None else " ".join(pieces[np.frombuffer(x, "<u4")]) for x in rows), pa.string())

    return text(ids)
