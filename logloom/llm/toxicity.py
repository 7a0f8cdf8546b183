"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Labels say whether a document is toxic, not where.  Each sentence has a
probability from its words, and a document is toxic if any of its sentences
is: 1 - prod(1 - p), the noisy-or.  Training that formula on document labels
puts the weight on the words that toxic documents share, and the sentence
probabilities then point at the passages.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.common import column, packed, with_library

RESULT = ("score", "sentences")

SENTENCE = re.compile(r"[^.!?\n]+")
PREFIXES = (3, 4, 5, 6)  # a word's first letters stand for its other forms
KEPT_WORDS = 1 << 17

# Training: at most so many documents of each class, and so many characters for each on average.
TOXIC_DOCS = 2000
CLEAN_DOCS = 4000
TRAINING_CHARS = 20_000
LEAST_DOCS = 6  # documents of the sample that a feature occurs in
ROUNDS = 120
STEP = 0.5
SPARSITY = 0.5  # pull of every weight towards zero
START_BIAS = -9.0  # few sentences are toxic, and long texts have many


class Model(NamedTuple):
    bias: float
    weights: dict[str, float]


def features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


def sentences(text: str) -> Iterator[tuple[int, int, set[str]]]:
    """Start, end and distinct lower-case words of each sentence that has words."""
    for found in SENTENCE.finditer(text):
        if words := set(found.group().lower().split()):
            yield found.start(), found.end(), words


def train(texts: list[str], toxic: list[int]) -> Model:
    """Fit word weights to document labels by gradient steps on the noisy-or likelihood.

    With documents of one class only, no word has a weight.
    """
    numbers: dict[str, int] = {}
    word, sentence, doc = array("i"), array("i"), array("i")
    found_in: Counter[str] = Counter()
    for i, text in enumerate(texts):
        seen: set[str] = set()
        for _, _, words in sentences(text):
            word.extend(numbers.setdefault(w, len(numbers)) for w in words)
            sentence.extend([len(doc)] * len(words))
            doc.append(i)
            seen |= words
        found_in.update({f for w in seen for f in features(w)})
    kept = {f: i for i, f in enumerate(f for f, n in found_in.items() if n >= LEAST_DOCS)}
    if not kept or len(set(toxic)) < 2:
        return Model(START_BIAS, {})
    pairs = np.array([(i, kept[f]) for w, i in numbers.items() for f in features(w) if f in kept])
    of_word, feature = pairs[:, 0], pairs[:, 1]
    word, sentence, doc = (np.asarray(x, dtype=np.intp) for x in (word, sentence, doc))
    label = np.asarray(toxic, dtype=bool)

    weights, bias = np.zeros(len(kept)), START_BIAS
    past, bias_past = np.full(len(kept), 1e-8), 1e-8
    for _ in range(ROUNDS):
        by_word = np.bincount(of_word, weights[feature], len(numbers))
        p = 1 / (1 + np.exp(-bias - np.bincount(sentence, by_word[word], len(doc))))
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts)))
        # Slope of the log likelihood by each sentence's logit.
        slope = np.where(label, clean / np.maximum(1 - clean, 1e-9), -1.0)[doc] * p
        rise = np.bincount(feature, np.bincount(word, slope[sentence], len(numbers))[of_word], len(kept))
        past += rise**2
        bias_past += slope.sum() ** 2
        step = STEP / np.sqrt(past)
        weights += step * rise
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * SPARSITY, 0)
        bias += STEP * slope.sum() / np.sqrt(bias_past)
    return Model(float(bias), {f: float(weights[i]) for f, i in kept.items() if weights[i]})


class Scorer:
    """Applies a model, remembering the weights of words that it has met."""

    def __init__(self, model: Model, located: float) -> None:
        self.model, self.located = model, located
        self.known: dict[str, float] = {}

    def weight(self, word: str) -> float:
        if (known := self.known.get(word)) is None:
            if len(self.known) >= KEPT_WORDS:
                self.known.clear()
            weights = self.model.weights
            known = self.known[word] = sum(weights.get(f, 0.0) for f in features(word))
        return known

    def score(self, text: str) -> tuple[float, list[dict]]:
        """The document's probability, and its sentences whose own probability is at least ``located``."""
        logits, spans = [], []
        for start, end, words in sentences(text):
            logits.append(self.model.bias + sum(map(self.weight, words)))
            spans.append((start, end))
        if not logits:
            return 0.0, []
        p = 1 / (1 + np.exp(-np.clip(logits, -50, 30)))
        found = [
            {"start": spans[i][0], "end": spans[i][1], "score": float(p[i])} for i in np.flatnonzero(p >= self.located)
        ]
        return float(-np.expm1(np.log1p(-p).sum())), found


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> Model:
    """Train on a sample of the labelled documents: up to 2,000 toxic and 4,000 clean ones.

    Those of 20,000 characters at most come first, in an order that follows
    from the keys.  Places that they leave free go to longer ones, the shortest
    first, as long as the class has no more than 20,000 characters a place; a
    class always has one document.  Rows without key, text or label are left
    out, and a document with both labels counts as toxic.
    """
    known = (
        labels.select(column(key).alias("key"), column(label).cast("int").alias("label"))
        .where("key is not null and label is not null")
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(column(key).alias("key"), column(text).alias("text")).where("text is not null")
    labelled = texts.groupBy("key").agg(F.sum(F.length("text")).alias("chars")).join(known, "key")
    order = (F.greatest("chars", F.lit(TRAINING_CHARS)), F.xxhash64("key"), "key")
    chosen = []
    for value, most in ((1, TOXIC_DOCS), (0, CLEAN_DOCS)):
        places = labelled.where(F.col("label") == value).orderBy(*order).limit(most).collect()
        reached = accumulate(r.chars for r in places)
        chosen += [(r.key, r.label) for i, (r, chars) in enumerate(zip(places, reached)) if i == 0 or chars <= most * TRAINING_CHARS]
    sample = docs.sparkSession.createDataFrame(chosen, labelled.select("key", "label").schema)
    rows = texts.join(F.broadcast(sample), "key").orderBy("key", "text").limit(TOXIC_DOCS + CLEAN_DOCS).collect()
    return train([r.text for r in rows], [r.label for r in rows])


def score_documents(docs: DataFrame, model: Model, text: str = "text", located: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` and ``sentences``.

    ``score`` is the probability that the document is toxic; null, empty and
    wordless texts have 0.  ``sentences`` lists ``start``, ``end`` (in
    characters) and ``score`` of those with a probability of ``located`` or more.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    kind = "struct<score double, sentences array<struct<start bigint, end bigint, score double>>>"

    scorer = Scorer(model, located)

    @F.arrow_udf(kind)
    def scored(texts: pa.Array) -> pa.Array:
        results = [scorer.score(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in results], pa.float64()), pa.array([r[1] for r in results], pa.list_(span))],
            names=list(RESULT),
        )

    with_library(docs.sparkSession)
    rows = docs.select(packed(docs, set(RESULT) - {text}))
    return rows.withColumn("found", scored(F.col("doc")[text])).select("doc.*", "found.*")
