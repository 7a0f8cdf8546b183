"""Removal of repeated passages against a plain search of all runs of lines, on made-up texts."""

import random

import pytest

from logloom.llm import line_chunks


def plain_search(texts, least=50):
    """For each text, the lines in runs with ``least`` words that stand at an earlier place, overlaps aside."""
    first, gone = {}, {}
    for key, text in enumerate(texts):
        lines = text.split("\n")
        counts = [len(line.split()) for line in lines]
        runs = set()
        for i in range(len(lines)):
            for ends in (range(i + 1, len(lines) + 1), range(i, -1, -1)):
                # The shortest run from a line with words on, and the shortest up to it.
                for j in ends:
                    start, end = (i, j) if j > i else (j, i + 1)
                    if counts[i] and sum(counts[start:end]) >= least:
                        runs.add((start, end))
                        break
        gone[key] = set()
        for start, end in sorted(runs):
            place = first.setdefault("\n".join(lines[start:end]), (key, start, end))
            if place[0] != key or start >= place[2]:
                gone[key] |= {n + 1 for n in range(start, end) }
    return gone


def removed(rows):
    return {r.doc_id: {n for c in r.removed for n in range(c["first"], c["last"] + 1)} for r in rows}


@pytest.mark.parametrize("most_words", [4, 30, 70])
def test_equals_a_plain_search(spark, most_words):
    pick = random.Random(most_words)
    line = lambda: " ".join(pick.choices("abcdefgh", k=pick.randint(1, most_words)))
    common = [line() for _ in range(3)]
    passages = [[pick.choice([line(), *common]) for _ in range(pick.randint(2, 200 // most_words))] for _ in range(5)]
    texts = []
    for _ in range(30):
        parts = [pick.choice([[line()], pick.choice(passages), [pick.choice(common)]]) for _ in range(pick.randint(1, 6))]
        texts.append("\n".join(x for part in parts for x in part))
    rows = line_chunks.remove_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert removed(rows) == plain_search(texts) and any(r.removed for r in rows)


def test_runs_with_equal_hashes_but_other_texts_stay(spark, monkeypatch):
    # A rolling hash that tells nothing apart: only the comparison of the texts does.
    passage = "\n".join(f"line {i} of a passage that stands in two documents" for i in range(5))
    texts = [passage, passage.replace("two", "2"), "x " * 49 + "y"]
    real = line_chunks._cut

    def same_hashes(rows, text):
        from pyspark.sql import functions as F

        blunt = lambda c: c.withField("hash", F.lit(1).cast("long")).withField("hash2", F.lit(1).cast("long")).withField("seed", F.lit(1).cast("long"))
        return real(rows, text).withColumn("chunks", F.transform("chunks", blunt))

    monkeypatch.setattr(line_chunks, "_cut", same_hashes)
    rows = line_chunks.remove_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert removed(rows) == {0: set(), 1: set(), 2: set()}


def test_columns_with_names_of_results(spark):
    docs = spark.createDataFrame([(1, "a", "x", 2), (None, None, "y", 3)], "doc_id long, text string, Lines string, mark int")
    got = line_chunks.remove_repeated(docs)
    assert got.columns == ["doc_id", "text", "mark", "clean_text", "lines", "removed"]
    assert {tuple(r) for r in got.drop("removed").collect()} == {(1, "a", 2, "a", 1), (None, None, 3, None, 0)}
