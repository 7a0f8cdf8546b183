"""Payments, click rules and cell tables on hand-made rows."""

import json
import os

import pytest
from pyspark.sql import functions as F

from logloom.operators import cells as C
from logloom.operators import orders as O
from logloom.operators import rules as R
from logloom.plans import orders as order_plans


def _messages(spark, values):
    rows = [("payments", 0, i, None if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    recs = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    return O.payment_json(recs)


# Invented payment messages covering the shapes the parser must accept or set aside.
PAYMENTS = [
    json.dumps({"orderId": "o1", "createOrderTime": "May 6, 2024 1:05:09 PM", "payPrice": 100, "num": 2,
                "shopId": "s1", "productId": "p1", "catagorys": "1,12,123"}),
    json.dumps({"orderId": "o2", "paymentTime": "2024-05-06T13:05:09", "payPrice": "250", "productPrice": "7",
                "shopId": "s1", "catagorys": "1, 13,131,1311", "coupon": {"id": 5}}),
    json.dumps({"orderId": "o3", "shopId": None, "productId": "p1", "catagorys": ""}),
    json.dumps({"orderId": "o4", "payPrice": 5, "productId": "p2"}),
    '{"orderId": "o5", "payPrice": 1',  # truncated
    "[1, 2]",
    None,
]


def test_parse_payments_accepts_and_sets_aside(spark):
    msgs = _messages(spark, PAYMENTS)
    p = {r["order_id"]: r for r in O.parse_payments(msgs).collect()}
    assert set(p) == {"o1", "o2", "o3", "o4"}
    assert p["o1"]["create_order_time"].hour == 13 and p["o1"]["num"] == 2 and p["o1"]["product_price"] == 0
    assert p["o2"]["pay_price"] == 250 and p["o2"]["product_price"] == 7 and p["o2"]["payment_time"].hour == 13
    assert p["o3"]["shop_id"] is None and p["o3"]["pay_price"] == 0
    assert O.rejected_payments(msgs).count() == 3


def test_dashboard_groups_and_laws(spark):
    pays = O.parse_payments(_messages(spark, PAYMENTS))
    dash = {(r["dimension"], r["level"], r["member"]): (r["amount"], r["order_count"]) for r in O.order_dashboard(pays).collect()}
    assert dash[("total", None, None)] == (355, 4)
    assert dash[("category", 1, "1")] == (350, 2)
    assert dash[("category", 2, " 13")] == (250, 1)
    assert dash[("category", 4, "1311")] == (250, 1)
    assert dash[("category", 1, "")] == (0, 1)
    assert dash[("shop", None, None)] == (5, 2)
    assert dash[("product", None, None)] == (250, 1)
    for dim in ("shop", "product"):
        assert sum(v[0] for k, v in dash.items() if k[0] == dim) == 355


def test_republished_messages_parse_back(spark, data_dir):
    parsed = order_plans.parse_payments(spark, data_dir)
    again = O.parse_payments(order_plans.republish_payments(spark, data_dir).withColumnRenamed("value", "json"))
    assert sorted(map(tuple, parsed.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def _rules(spark, rules, conds):
    r = spark.createDataFrame(rules, "job_id int, job_name string, job_type int, status int")
    c = spark.createDataFrame(conds, "id int, job_id int, field string, value string, compare int")
    return R.rule_table(r, c)


def _clicks(spark, rows):
    cols = ", ".join(f"{c} string" for c in R.CLICK_FIELDS)
    df = spark.createDataFrame(rows, cols)
    return df.withColumn("msg_id", F.monotonically_increasing_id()).withColumn("received_at", F.current_timestamp())


# Made-up click messages and rules.
def _click(ref="http://a/", url="http://shop/p?id=1000", typ="1", user="u1", os_="Android"):
    return (ref, url, "1714953838", typ, "5", "1.1.1.1", "sid", user, "tag", os_, "chrome", "1*1", "0*0")


def test_rule_matching(spark):
    rules = _rules(
        spark,
        [(1, "all", 1, 1), (2, "none", 1, 1), (3, "off", 1, 0), (4, "alias", 1, 1), (5, "unknown", 1, 1), (6, "case", 1, 1), (7, "t2", 2, 1)],
        [
            (1, 1, "requestUrl", "id=1000", 1),
            (2, 1, "user", "u1", 2),
            (3, 3, "os", "Android", 2),
            (4, 4, "referrerUrl", "http://a/", 2),
            (5, 5, "pageUrl", "x", 1),
            (6, 6, "os", "android", 2),
            (7, 7, "os", "Android", 3),
            (8, 99, "os", "Android", 2),
        ],
    )
    clicks = _clicks(spark, [_click(), _click(url="http://shop/p?id=10000"), _click(user="u2"), _click(typ="2")])
    got = sorted((r["request_url"], r["user_name"], r["log_type"], r["job_id"]) for r in R.match_rules(clicks, rules).collect())
    assert got == [
        ("http://shop/p?id=1000", "u1", "1", 1),
        ("http://shop/p?id=1000", "u1", "1", 4),
        ("http://shop/p?id=1000", "u2", "1", 4),
        ("http://shop/p?id=10000", "u1", "1", 1),
        ("http://shop/p?id=10000", "u1", "1", 4),
    ]


def test_click_width(spark):
    msgs = spark.createDataFrame(
        [(1, "\t".join(["x"] * 13)), (2, "\t".join(["x"] * 12) + "\t"), (3, "\t".join(["x"] * 14))], "msg_id long, value string"
    )
    assert [r["msg_id"] for r in R.parse_click_log(msgs).collect()] == [1]
    assert sorted(r["msg_id"] for r in R.rejected_clicks(msgs).collect()) == [2, 3]


def _puts(spark, rows):
    return spark.createDataFrame(rows, C.CELL_SCHEMA)


def test_cells_store_resolve_and_scan(spark, scratch):
    # Made-up puts to a user table.
    rows = [
        ("uid_00_10", "base_info", "name", b"a", 1),
        ("uid_00_10", "base_info", "name", b"b", 2),
        ("uid_00_10", "base_info", "name", b"c", 2),  # same version: greater value wins
        ("uid_00_100", "base_info", "name", None, 5),
        ("uid_00_19", "extra_info", "tags", b'{"k": 69}', 1),
        ("uid_00_2", "base_info", "name", b"z", 1),
        ("uid_00_1", "base_info", "name", b"", 1),
        ("uid_00_1", "tmp", "x", b"q", 1),  # undeclared family
        ("uid_00_1", "base_info", "name", b"", 1),  # exact repeat
    ]
    table = os.path.join(scratch, "users")
    rejected = C.store_cells(spark, _puts(spark, rows), table)
    assert rejected.count() == 1
    stored = C.read_cells(spark, table)
    assert stored.count() == 7
    C.store_cells(spark, _puts(spark, rows), table)  # the same puts again
    assert C.read_cells(spark, table).count() == 7
    assert sorted(d for d in os.listdir(os.path.join(table, "cells")) if d.startswith("family=")) == [
        "family=base_info",
        "family=extra_info",
    ]
    C.store_cells(spark, _puts(spark, [("uid_00_2", "base_info", "name", b"y", 9)]), table)  # appends to the existing table
    current = C.current_cells(C.read_cells(spark, table))
    cur = {(r["row_key"], r["qualifier"]): (r["value"], r["version"]) for r in current.collect()}
    assert cur[("uid_00_10", "name")] == (bytearray(b"c"), 2) and cur[("uid_00_2", "name")] == (bytearray(b"y"), 9)
    scan = [(r["pos"], r["row_key"]) for r in C.scan_cells(current, "uid_00_10", "uid_00_2").orderBy("pos").collect()]
    assert scan == [(1, "uid_00_10"), (2, "uid_00_100"), (3, "uid_00_19")]
    assert C.scan_cells(current, "uid_00_10", None).count() == current.count()
    assert [r["row_key"] for r in C.filter_cells_by_value(current, b'{"k": 69}').collect()] == ["uid_00_19"]
    assert C.filter_cells_by_value(current, b'{"k": 6').count() == 0
    got = C.get_cells(current, ["uid_00_1", "missing"], "base_info", "name").collect()
    assert [(r["row_key"], bytes(r["value"])) for r in got] == [("uid_00_1", b"")]
    with pytest.raises(ValueError):
        C.get_cells(current, ["uid_00_1"], None, "name")
    rows_ = {r["row_key"]: [c["qualifier"] for c in r["cells"]] for r in C.assemble_rows(current).collect()}
    assert rows_["uid_00_10"] == ["name"]


def test_upsert_replaces_only_the_put_cells(spark):
    cells = _puts(spark, [("r1", "base_info", "a", b"1", 1), ("r1", "base_info", "b", b"2", 1)])
    puts = _puts(spark, [("r1", "base_info", "a", b"9", 2), ("r1", "base_info", "b", b"0", 0)])
    got = {r["qualifier"]: bytes(r["value"]) for r in C.upsert_cells(cells, puts).collect()}
    assert got == {"a": b"9", "b": b"2"}


def test_minute_report_job_appends(spark, small_dir, scratch):
    from logloom import jobs

    out = os.path.join(scratch, "report")
    args = type("A", (), {"input": small_dir, "output": out})
    jobs.JOBS["rule-minute-report"][0](spark, args)
    first = spark.read.parquet(out).count()
    jobs.JOBS["rule-minute-report"][0](spark, args)
    assert spark.read.parquet(out).count() == 2 * first > 0


def test_minute_report_matches_brute_force(spark, data_dir):
    import collections

    from logloom.plans import rules as rule_plans

    matches = rule_plans.rule_matches_full(spark, data_dir).select("job_name", "received_at", "user_name").collect()
    pv, users = collections.Counter(), collections.defaultdict(set)
    for r in matches:
        minute = r["received_at"].replace(second=0, microsecond=0)
        pv[(r["job_name"], minute)] += 1
        users[(r["job_name"], minute)].add(r["user_name"])
    report = rule_plans.rule_minute_report(spark, data_dir).collect()
    got = {(r["index_name"], r["execute_time"]): (r["pv"], r["uv"]) for r in report}
    assert got == {k: (pv[k], len(users[k])) for k in pv}
    assert all(r["create_time"] is not None for r in report)


def test_dashboard_worked_example(spark):
    # Three made-up payments with a quoted price and missing fields.
    msgs = _messages(
        spark,
        [
            '{"orderId":"o1","createOrderTime":"Jan 1, 2024 10:00:00 AM","productId":"p1","shopId":"s1","payPrice":100,"catagorys":"1,2,3"}',
            '{"orderId":"o2","shopId":"s1","payPrice":"50","catagorys":"2,2"}',
            '{"orderId":"o3","productId":"p1","shopId":"s2"}',
        ],
    )
    dash = {(r["dimension"], r["level"], r["member"]): (r["amount"], r["order_count"]) for r in O.order_dashboard(O.parse_payments(msgs)).collect()}
    assert dash == {
        ("total", None, None): (150, 3),
        ("category", 1, "1"): (100, 1),
        ("category", 1, "2"): (50, 1),
        ("category", 2, "2"): (150, 2),
        ("category", 3, "3"): (100, 1),
        ("shop", None, "s1"): (150, 2),
        ("shop", None, "s2"): (0, 1),
        ("product", None, "p1"): (100, 2),
        ("product", None, None): (50, 1),
    }


def test_each_message_is_a_payment_or_set_aside(spark):
    # Made-up messages: only single whole JSON objects are payments.
    good = ['{"orderId":"a","payPrice":5}', "{}", ' {"orderId":"b"} ', '{"orderId":"c","orderId":"d"}', '{"coupon":{"ids":[1]}}']
    bad = ['{"payPrice":5} trailing', "{'orderId':'c'}", '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}}', "[1]", "1", "", "null", '{"a":', None]
    # Texts that close what they are put into.
    bad += ['{"a":1}],"b":[2', '{"a":1}],"b":[]}', '{"a":1}],"payment":[{}', '{"a":1},', "{} {}", '[{"a":1}]']
    messages = spark.createDataFrame([(i, m) for i, m in enumerate(good + bad)], "offset long, json string")
    kept = {r["offset"] for r in O.parse_payments(messages).collect()}
    assert kept == set(range(len(good)))
    assert {r["offset"] for r in O.rejected_payments(messages).collect()} == set(range(len(good), len(good + bad)))
