"""Spelling variants against a comparison of all pairs of made-up words."""

import random

import pytest
from pyspark.sql import functions as F

from logloom.llm import spelling


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    same = 0
    while same < len(a) and a[same] == b[same]:
        same += 1
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(counts):
    found = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit_apart(word, w))
        best = near[0] if near and -near[0][0] >= 2 * n else None
        found[word] = (best[1] if best else None, n, len(near), -best[0] if best else None)
    for word, (form, *rest) in list(found.items()):
        root = word
        while found[root][0]:
            root = found[root][0]
        yield (word, form, root, *rest)


@pytest.mark.parametrize("group_words", [1 << 14, 3])
def test_variants_equal_all_pairs(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    monkeypatch.setattr(spelling, "SHARD_WORDS", 500)
    pick = random.Random(4)
    counts = {"".join(pick.choices("abé日", k=pick.randint(0, 8))): pick.choice([1, 2, 3, 3, 6, 12, 50]) for _ in range(500)}
    counts |= {"x" * 900: 3, "x" * 901: 9, "x" * 450 + "y" + "x" * 450: 30}
    rows = [*counts.items(), (None, 5)]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(counts), key=str)


def test_words_of_texts(spark):
    texts = [(1, "Étude ÉTUDE étude_Étude"), (2, None), (3, ""), (4, "abcd abcd abcd ×÷ß Abcde abcdE")]
    docs = spark.createDataFrame(texts, "n long, text string")
    words = docs.select("n", F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    assert {tuple(r) for r in spelling.count_words(words, least_count=2).collect()} == {("Étude", 3), ("abcde", 2)}
    assert spelling.group_variants(spelling.count_words(words.limit(0))).count() == 0
