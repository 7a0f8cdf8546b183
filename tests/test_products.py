"""Product queries, conversions, cell history and the text index by hand and against plain versions, on made-up rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.operators import cells, products, text
from logloom.streaming import conversions

MESSAGES = "msg_id long, user_name string, product string, at long, log_type string, ref_url string"
CLICKS = "msg_id long, received_at timestamp, user_name string, req_time string, log_type string"


def messages(spark, rows):
    return spark.createDataFrame([(i, user, product, at, kind, f"r{i}") for i, (user, product, at, kind) in enumerate(rows)], MESSAGES)


@pytest.mark.parametrize("bucket", [3600, 7])
def test_last_click_before_a_purchase(spark, bucket):
    rows = [("u", "p", 10, "2"), ("u", "p", 10, "2"), ("u", "p", 30, "4"), ("u", "p", 30, "2"), ("u", "p", 31, "2"), ("u", "q", 20, "2"),
            ("v", "p", 5, "4"), ("v", "p", 6, "2"), ("u", "p", 9000, "4"), ("u", "q", 10, "4"), ("u", "p", 29, "4")]
    got = {r.purchase_id: (r.click_id, r.ref_url, r.seconds_before) for r in products.purchase_last_click(messages(spark, rows), bucket).collect()}
    assert got == {2: (3, "r3", 0), 6: (None, None, None), 8: (4, "r4", 8969), 9: (None, None, None), 10: (1, "r1", 19)}


def test_importance_equals_the_matrix_version(spark):
    pick = np.random.default_rng(8)
    rows = [(f"u{pick.integers(9)}", f"p{pick.integers(6)}", int(pick.integers(500)), "1") for _ in range(150)] + [("w", "alone", 1, "1"), ("x", "p0", 1, "1"), ("x", "end", 2, "1")]
    names = sorted({r[1] for r in rows})
    steps = np.zeros((len(names), len(names)))
    by_user = {}
    for i, (user, product, at, _) in enumerate(rows):
        by_user.setdefault(user, []).append((at, i, names.index(product)))
    for way in by_user.values():
        way.sort()
        for (_, _, a), (_, _, b) in zip(way, way[1:]):
            steps[b, a] += a != b
    out = steps.sum(axis=0)
    shares = np.where(out > 0, steps / np.maximum(out, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * shares, np.full(len(names), 0.15 / len(names)))
    got = {r["product"]: r for r in products.product_importance(messages(spark, rows), 0.85, 1e-4).collect()}
    assert sorted(got) == names and got["end"].steps_out == got["alone"].steps_in == 0
    for i, name in enumerate(names):
        assert abs(got[name].importance / exact[i] - 1) < 1e-3
        assert (got[name].steps_in, got[name].steps_out) == (steps[i].sum(), out[i])
    assert products.product_importance(messages(spark, rows).limit(0)).count() == 0


def test_funnel_and_related_products_by_hand(spark):
    rows = [("a", "p", "1", "10"), ("a", "p", "2", "20"), ("a", "p", "4", "20"), ("b", "p", "2", "5"), ("b", "p", "1", "6"), ("b", "q", "1", "6"), ("c", "p", "1", "1"), ("c", "p", "2", "2"), ("c", "p", "4", "1")]
    clicks = spark.createDataFrame(rows, "user_name string, product string, log_type string, req_time string")
    assert {tuple(r) for r in products.purchase_funnel(clicks).collect()} == {("p", 3, 2, 1), ("q", 1, 0, 0)}
    assert [tuple(r) for r in products.related_products(clicks).collect()] == [("p", "q", 3, 1, 1, 1 / 3)]


def test_searches_close_once_and_leave_no_old_messages(spark, scratch):
    start = dt.datetime(2024, 5, 6, 12, tzinfo=dt.timezone.utc)
    # (user, seconds after noon, seconds until arrival, type); the fourth purchase arrives a moment too late.
    rows = [("u", 0, 1, "3"), ("u", 1800, 1, "4"), ("u", 1801, 1, "4"), ("v", 0, 0, "3"), ("v", 10, 3600.000001, "4"), ("v", 1000, 3600, "4"), ("w", 9000, 0, "3"), ("w", 8000, 3600, "4"), ("w", 20_000, 0, "3")]
    sent = sorted((at + wait, i, user, at, kind) for i, (user, at, wait, kind) in enumerate(rows))
    made = [(i, start + dt.timedelta(seconds=arrives), user, str(int(start.timestamp()) + at), kind) for arrives, i, user, at, kind in sent]
    want = {0: 1, 3: 5, 6: None, 8: None}
    for size in (2, 20):
        path = f"{scratch}/{size}"
        for number in range(-(-len(made) // size)):
            for _ in range(1 + number % 2):
                conversions.ConversionSink(path)(spark.createDataFrame(made[number * size : (number + 1) * size], CLICKS), number)
        found = conversions.all_conversions(spark, path).collect()
        assert len(found) == 4 and {r.search_id: r.purchase_id for r in found} == want
        assert [r.msg_id for r in conversions.open_messages(spark, path).collect()] == [8]


def test_cells_as_of_any_version(spark):
    puts = [("r", "f", "q", v, n) for v, n in ((b"a", 1), (b"b", 1), (None, 5), (b"", 5), (b"b", 9), (b"b", 9_000_000_000))] + [("r", "f", "x", None, 3)]
    table = spark.createDataFrame(puts, cells.CELL_SCHEMA)
    history = cells.cell_history(table)
    for version in (0, 1, 4, 5, 9, 10**10):
        assert sorted(map(tuple, cells.cells_as_of(history, version).collect())) == sorted(map(tuple, cells.current_cells(table.where(F.col("version") <= version)).collect()))


def test_index_finds_words(spark, scratch):
    lines = [("f", 1, "a b a"), ("f", 2, "a"), ("g", 1, " a  c"), ("h", 1, "")]
    text.write_index(text.text_index(spark.createDataFrame(lines, "path string, line_no long, value string")), f"{scratch}/index")
    assert [(r.path, r.occurrences, r.lines) for r in text.look_up(spark, f"{scratch}/index", "a").collect()] == [("f", 3, [1, 2]), ("g", 1, [1])]
    (only,) = text.look_up(spark, f"{scratch}/index", "c").collect()
    assert only.weight == pytest.approx(np.log(3))
    assert text.look_up(spark, f"{scratch}/index", "").count() == 0
