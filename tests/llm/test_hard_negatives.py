"""Hard negatives against scores of all pairs of made-up vectors."""

import numpy as np
import pytest

from logloom.llm import hard_negatives

SCHEMA = "row long, vec_id long, label long, vector array<double>"


def expected(rows, positives=5, negatives=10):
    for row, key, label, vector in rows:
        if row % 10:
            continue
        score = {r[0]: sum(int(x) * int(y) for x, y in zip(vector, r[3])) for r in rows if len(r[3]) == len(vector)}
        own = sorted((-score[r], i, r) for r, i, kind, _ in rows if r in score and r != row and kind == label)[:positives]
        for like, positive, _ in own:
            band = [(-score[r], i) for r, i, kind, _ in rows if r in score and kind != label and -30 * like <= 100 * score[r] <= -90 * like]
            for rank, (unlike, negative) in enumerate(sorted(band)[:negatives], 1):
                yield key, positive, rank, negative, -like, -unlike


@pytest.mark.parametrize("scale", [1, 2.0**12 + 1, 2.0**26])
def test_negatives_equal_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "SHARD_VECTORS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    pick = np.random.default_rng(5)
    # Ids repeat, a third of the vectors has one label, and vectors have 9 or 11 dimensions.
    rows = [
        (i, i // 2, int(pick.choice([0, 0, 1, 2, 3])), [float(int(x) * scale) for x in pick.integers(-9, 9, 9 + 2 * (i % 3 == 0))])
        for i in range(400)
    ]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine_negatives(vectors, vectors.where("row % 10 = 0")).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_huge_components_and_small_tables(spark):
    rows = [(0, 0, 1, [1e300, 0.0]), (1, 1, 1, [1e300, 0.0]), (2, 2, 2, [3.0, 0.0]), (3, 3, 2, [5.0, 5.0])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    most = 2**63 - 1
    got = hard_negatives.mine_negatives(vectors, vectors.where("vec_id = 0"), most=100).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, most, most), (0, 1, 2, 3, most, most)]
    assert hard_negatives.mine_negatives(vectors, vectors.limit(0)).count() == 0
    assert hard_negatives.mine_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_subset_sums_give_inner_products():
    pick = np.random.default_rng(6)
    anchors, vectors = pick.integers(-99, 99, (7, 13)), pick.integers(-128, 128, (50, 13))
    sums = hard_negatives.subset_sums(anchors)
    assert (hard_negatives.inner_products(hard_negatives.pack_planes(vectors, 8), sums) == vectors @ anchors.T).all()
