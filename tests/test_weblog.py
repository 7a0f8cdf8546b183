"""Access-log parsing, validity, sessions and visits on hand-made lines."""

import datetime as dt

from pyspark.sql import functions as F

from logloom.operators import sessions as S
from logloom.operators import weblog as W


def _lines(spark, values):
    return spark.createDataFrame([(f"/log/{i}", i + 1, v) for i, v in enumerate(values)], "path string, line_no long, value string")


# A made-up access-log line in combined format.
LINE = (
    '192.0.2.1 - - [01/Jan/2024:10:00:00 +0000] "GET /about HTTP/1.1" 200 512 '
    '"http://ref1.example.com/" "Agent/1.0 (X11; Linux)"'
)


def test_parse_example_line(spark):
    row = W.clean_access_log(_lines(spark, [LINE])).first()
    assert row["remote_addr"] == "192.0.2.1" and row["remote_user"] == "-"
    assert row["ts"].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert row["request"] == "/about" and row["status"] == 200 and row["bytes_sent"] == 512
    assert row["referer"] == '"http://ref1.example.com/"'
    assert row["user_agent"] == '"Agent/1.0(X11;Linux)"'
    assert row["valid"] is True


def test_validity_rules(spark):
    base = '1.1.1.1 - - [01/Jan/2024:10:00:00 +0000] "GET {path} HTTP/1.1" {status} 5 "-" "A"'
    lines = [
        base.format(path="/about", status=399),
        base.format(path="/about", status=400),
        base.format(path="/about?x=1", status=200),
        base.format(path="/About", status=200),
        base.format(path="/about", status="abc"),
        base.replace("01/Jan", "31/Feb").format(path="/about", status=200),
        "1.1.1.1 - - [01/Jan/2024:10:00:00 +0000] \"GET /about HTTP/1.1\" 200 5 \"-\"",  # 11 tokens
        "",
    ]
    rows = W.clean_access_log(_lines(spark, lines)).orderBy("line_no").collect()
    assert [r["valid"] for r in rows] == [True, False, False, False, False, False]
    assert rows[4]["status"] is None and rows[5]["ts"] is None
    report = W.quality_report(_lines(spark, lines)).first().asDict()
    assert report == {"lines": 8, "short_lines": 2, "parsed": 6, "bad_time": 1, "error_status": 2, "not_page": 2, "valid": 1}


def _valid(spark, rows):
    data = [
        ("10.0.0.1", "-", dt.datetime(2024, 1, 1, h, m, s), req, "-", "A", 1, 200)
        for (h, m, s, req) in rows
    ]
    return spark.createDataFrame(
        data,
        "remote_addr string, remote_user string, ts timestamp, request string, referer string, user_agent string, bytes_sent long, status int",
    )


def test_session_gap_and_dwell(spark):
    views = _valid(spark, [(10, 0, 0, "/a"), (10, 0, 10, "/b"), (10, 30, 9, "/c"), (11, 0, 9, "/d")])
    got = [(r["session_id"], r["step"], r["stay_seconds"]) for r in S.page_views(views).orderBy("ts").collect()]
    assert got == [("10.0.0.1#1", 1, 10), ("10.0.0.1#1", 2, 1799), ("10.0.0.1#1", 3, 60), ("10.0.0.1#2", 1, 60)]


def test_gap_of_exactly_1800_seconds_splits(spark):
    views = _valid(spark, [(10, 0, 0, "/a"), (10, 30, 0, "/b"), (10, 30, 0, "/a")])
    got = [(r["session_id"], r["step"], r["stay_seconds"], r["request"]) for r in S.page_views(views).orderBy("ts", "request").collect()]
    assert got == [("10.0.0.1#1", 1, 60, "/a"), ("10.0.0.1#2", 1, 0, "/a"), ("10.0.0.1#2", 2, 60, "/b")]


def test_sessions_do_not_depend_on_bucket_width(spark):
    # A busy address with sessions crossing many buckets, and a quiet one.
    rows = []
    for i in range(400):
        rows.append(("9.9.9.9", dt.datetime(2024, 1, 1) + dt.timedelta(seconds=37 * i + (2000 if i % 97 == 0 else 0) * (i // 97))))
    rows += [("8.8.8.8", dt.datetime(2024, 1, 1, 5)), ("8.8.8.8", dt.datetime(2024, 1, 1, 5, 29, 59))]
    df = spark.createDataFrame(
        [(a, "-", t, "/p", "-", "A", 1, 200) for a, t in rows],
        "remote_addr string, remote_user string, ts timestamp, request string, referer string, user_agent string, bytes_sent long, status int",
    )
    cols = ["session_id", "ts", "step", "stay_seconds"]
    results = [sorted(map(tuple, S.page_views(df, bucket_seconds=b).select(*cols).collect())) for b in (1, 60, 900, 86400)]
    assert all(r == results[0] for r in results)
    visits = S.visits(S.page_views(df, bucket_seconds=60))
    assert visits.agg(F.sum("page_visits")).first()[0] == len(rows)


def test_referers_and_visitors(spark):
    lines = [LINE, LINE.replace('"http://ref1.example.com/"', '"-"'), "solo", " lead", ""]
    df = _lines(spark, lines)
    assert W.unique_visitor_count(df).first()["uv"] == 3  # 192.0.2.1, solo and '' (twice)
    top = W.top_referrers(df, 5).collect()
    assert [(r["rank"], r["referer"], r["count"]) for r in top] == [(1, '"http://ref1.example.com/"', 1)]


def test_empty_log_has_zero_visitors(spark):
    empty = spark.createDataFrame([], "value string")
    assert W.unique_visitor_count(empty).first()["uv"] == 0
    assert W.page_view_count(empty).first()["pv"] == 0


def test_top_words_per_window_ties_and_all(spark):
    from logloom.operators.text import rank_words, top_words_per_window

    counts = spark.createDataFrame(
        [(1, "b", 2), (1, "a", 2), (1, "c", 5), (1, "d", 1), (2, "z", 1)], "window_start int, word string, count long"
    )
    top = [(r["window_start"], r["rank"], r["word"]) for r in top_words_per_window(counts, 3).orderBy("window_start", "rank").collect()]
    assert top == [(1, 1, "c"), (1, 2, "a"), (1, 3, "b"), (2, 1, "z")]
    assert top_words_per_window(counts, None).count() == 5
    by_word = [r["word"] for r in rank_words(counts.select("word", "count"), by="word").orderBy("rank").collect()]
    assert by_word == ["a", "b", "c", "d", "z"]
