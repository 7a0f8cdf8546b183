"""Writers and readers round-trip, and the command-line jobs chain through their files."""

import os

import pyarrow.parquet as pq
import pytest

from logloom import jobs
from logloom.operators.weblog import clean_access_log
from logloom.plans import text, traffic, weblog
from logloom.sources import jdbc
from logloom.sources.text_files import read_delimited, write_delimited
from logloom.streaming import queries as streams


def _text_folder(data_dir, name, dest):
    """Render a table's lines as a folder of plain text files."""
    os.makedirs(dest)
    values = pq.read_table(os.path.join(data_dir, f"{name}.parquet"), columns=["value"]).column("value").to_pylist()
    with open(os.path.join(dest, "part-0.txt"), "w", encoding="utf-8") as fh:
        for v in values:
            fh.write(v + "\n")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_delimited_round_trip_and_refusal(spark, scratch):
    df = spark.createDataFrame([("a", 1, None), ("", None, "x\ty")], "s string, n long, t string")
    out = os.path.join(scratch, "out")
    write_delimited(df, out, "\u0001")
    back = read_delimited(spark, out, "\u0001", df.schema)
    assert _rows(back) == sorted([("", None, "x\ty"), ("a", 1, None)], key=repr)
    with pytest.raises(Exception):
        write_delimited(df, out, "\u0001")


def test_access_log_job_chain(spark, small_dir, scratch):
    raw = os.path.join(scratch, "raw")
    _text_folder(small_dir, "access_log", raw)
    clean, pv, visits = (os.path.join(scratch, d) for d in ("clean", "pv", "visits"))
    for argv in (
        ["clean-access-log", "--input", raw, "--output", clean],
        ["access-pageviews", "--input", clean, "--output", pv],
        ["access-visits", "--input", pv, "--output", visits],
    ):
        name = argv[0]
        args = type("A", (), {"input": argv[2], "output": argv[4]})
        jobs.JOBS[name][0](spark, args)
    lines = spark.read.text(clean)
    assert lines.count() == weblog.clean_access_log(spark, small_dir).count()
    assert all(len(r["value"].split("\u0001")) == 9 for r in lines.collect())
    visit_lines = spark.read.text(visits).collect()
    assert len(visit_lines) == weblog.access_visits(spark, small_dir).count()
    total_views = sum(int(r["value"].split("\u0001")[7]) for r in visit_lines)
    valid = weblog.clean_access_log(spark, small_dir).where("valid").count()
    assert total_views == valid


def test_traffic_jobs(spark, small_dir, scratch):
    raw = os.path.join(scratch, "raw")
    _text_folder(small_dir, "traffic_records", raw)
    args = type("A", (), {"input": raw, "output": os.path.join(scratch, "totals")})
    jobs.JOBS["phone-traffic-totals"][0](spark, args)
    ranked_args = type("A", (), {"input": args.output, "output": os.path.join(scratch, "ranked")})
    jobs.JOBS["phone-traffic-ranking"][0](spark, ranked_args)
    lines = [r["value"].split("\t") for r in spark.read.text(ranked_args.output).collect()]
    expected = traffic.phone_traffic_ranking(spark, small_dir).orderBy("rank").collect()
    assert [l[0] for l in lines] == [r["phone"] for r in expected]
    prov_args = type("A", (), {"input": raw, "output": os.path.join(scratch, "prov")})
    jobs.JOBS["province-traffic-files"][0](spark, prov_args)
    dirs = sorted(d for d in os.listdir(prov_args.output) if d.startswith("province="))
    present = sorted({f"province={r['province']}" for r in traffic.province_traffic_files(spark, small_dir).collect()})
    assert dirs == present


def test_word_count_jobs(spark, small_dir, scratch):
    raw = os.path.join(scratch, "raw")
    _text_folder(small_dir, "text_lines", raw)
    args = type("A", (), {"input": raw, "output": os.path.join(scratch, "wc")})
    jobs.JOBS["word-count-files"][0](spark, args)
    got = [tuple(r["value"].rsplit("\t", 1)) for r in spark.read.text(args.output).collect()]
    expected = {(r["word"], str(r["count"])) for r in text.word_count_files(spark, small_dir).collect()}
    assert set(got) == expected


def test_jdbc_round_trip(spark, scratch):
    url = f"jdbc:derby:{os.path.join(scratch, 'db')};create=true"
    df = spark.createDataFrame([("100.5", "20.25", 3), ("1", "2", 4)], "longitude string, latitude string, total_count long")
    jdbc.write_jdbc(df, url, "location_counts", column_types="longitude VARCHAR(64), latitude VARCHAR(64)")
    jdbc.write_jdbc(df.limit(1), url, "location_counts")
    back = jdbc.read_jdbc(spark, url, "location_counts")
    got = sorted(tuple(r) for r in back.select("longitude", "latitude", "total_count").collect())
    assert got == [("1", "2", 4), ("100.5", "20.25", 3), ("100.5", "20.25", 3)]


def test_command_line_stream_job_resumes(spark, small_dir, scratch):
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    table = pq.read_table(os.path.join(small_dir, "flume_events.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "flume_events-0.parquet"))
    argv = ["event-word-count", "--input", landing, "--output", out, "--checkpoint", ckpt]
    jobs.main(argv)
    pq.write_table(table.slice(half), os.path.join(landing, "flume_events-1.parquet"))
    jobs.main(argv)
    from logloom.streaming.sinks import read_latest
    from logloom.operators.text import word_count
    from logloom.sources.tables import read_table
    from logloom.streaming.sources import event_bodies

    got = read_latest(spark, out, ["word"])
    expected = word_count(event_bodies(read_table(spark, small_dir, "flume_events")))
    assert _rows(got) == _rows(expected)


def _derby(scratch):
    return f"jdbc:derby:{os.path.join(scratch, 'db')};create=true"


def test_rule_counter_job_loads_rules_from_the_relational_store(spark, small_dir, scratch):
    from logloom.plans import rules
    from logloom.streaming import transforms as TR
    from logloom.streaming.sinks import read_latest

    url = _derby(scratch)
    text_cols = "job_name VARCHAR(128), create_user VARCHAR(64), update_user VARCHAR(64)"
    jdbc.write_jdbc(spark.read.parquet(os.path.join(small_dir, "log_rules.parquet")), url, "rules", column_types=text_cols)
    cond_cols = "field VARCHAR(64), value VARCHAR(256), create_user VARCHAR(64)"
    jdbc.write_jdbc(spark.read.parquet(os.path.join(small_dir, "rule_conditions.parquet")), url, "conds", column_types=cond_cols)
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    table = pq.read_table(os.path.join(small_dir, "click_log.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "click_log-0.parquet"))
    argv = ["stream-rule-pv-uv", "--input", landing, "--output", out, "--checkpoint", ckpt, "--jdbc-url", url,
            "--rules-table", "rules", "--conditions-table", "conds"]
    jobs.main(argv)
    pq.write_table(table.slice(half), os.path.join(landing, "click_log-1.parquet"))
    jobs.main(argv)
    got = read_latest(spark, out, ["counter"])
    expected = TR.rule_counters(rules.rule_pv_uv(spark, small_dir))
    assert _rows(got) == _rows(expected)


def test_location_count_job_appends_to_a_table(spark, small_dir, scratch):
    from logloom.plans import geo

    ranges, requests = os.path.join(scratch, "ranges"), os.path.join(scratch, "requests")
    _text_folder(small_dir, "ip_ranges", ranges)
    _text_folder(small_dir, "ip_requests", requests)
    url = _derby(scratch)
    jobs.main(["ip-location-counts", "--ranges", ranges, "--requests", requests, "--jdbc-url", url, "--table", "counts"])
    got = jdbc.read_jdbc(spark, url, "counts").select("longitude", "latitude", "total_count")
    assert _rows(got) == _rows(geo.ip_location_counts(spark, small_dir))


def test_read_delimited_by_position(spark, scratch):
    from pyspark.sql import types as T

    src = os.path.join(scratch, "pipes")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("t0|10.0.0.1|host|/p|200\n|x\nshort\n")
    schema = T.StructType([T.StructField("ip", T.StringType()), T.StructField("status", T.IntegerType())])
    got = read_delimited(spark, src, "|", schema, min_fields=2, positions=[1, 4]).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([("10.0.0.1", 200), ("x", None)], key=repr)


def test_liveness_and_cell_jobs(spark, small_dir, scratch, capsys):
    from logloom.operators import cells as C
    from logloom.plans import cells, membership

    out = os.path.join(scratch, "status")
    jobs.main(["heartbeat-liveness", "--input", os.path.join(small_dir, "heartbeats.parquet"), "--output", out,
               "--as-of", "2024-05-13T12:00:00+00:00"])
    assert _rows(spark.read.parquet(out)) == _rows(membership.heartbeat_liveness(spark, small_dir))
    table = os.path.join(scratch, "users")
    jobs.main(["load-cells", "--input", os.path.join(small_dir, "cell_puts.parquet"), "--table", table])
    assert "set aside" in capsys.readouterr().out
    assert _rows(C.read_cells(spark, table)) == _rows(cells.load_cells(spark, small_dir))


def _file_topic(spark, small_dir):
    """A replay of the recorded topic in place of a broker subscription."""
    from logloom.streaming import sources as src

    def stream(spark_, servers, topic, starting_offsets="earliest", receivers=1):
        records = src.table_stream(spark, small_dir, "topic_records")
        return records

    return stream


def _file_socket(spark, small_dir):
    """A replay of recorded socket lines in place of a listening socket."""
    from logloom.streaming import sources as src

    return lambda spark_, host, port: src.table_stream(spark, small_dir, "text_lines").select("value", "received_at")


def test_dashboard_reads_a_topic_or_its_files(spark, small_dir, scratch, monkeypatch):
    from logloom.streaming import queries as Q
    from logloom.streaming import sources as src
    from logloom.streaming.sinks import read_latest

    monkeypatch.setattr(src, "topic_stream", _file_topic(spark, small_dir))
    expected = _rows(Q.stream_order_dashboard(spark, small_dir))
    for name, source in (("topic", ["--servers", "unused:9092"]), ("files", ["--input", small_dir])):
        out, ckpt = os.path.join(scratch, name, "out"), os.path.join(scratch, name, "ckpt")
        jobs.main(["stream-order-dashboard", *source, "--output", out, "--checkpoint", ckpt])
        assert _rows(read_latest(spark, out, ["counter"])) == expected


def test_visits_and_the_requests_set_aside_add_up(spark, small_dir, scratch):
    out, late, ckpt = (os.path.join(scratch, d) for d in ("out", "late", "ckpt"))
    jobs.main(["stream-visits", "--input", small_dir, "--output", out, "--checkpoint", ckpt, "--set-aside", late])
    visits = spark.read.parquet(out).unionByName(streams.open_visits(spark, f"{ckpt}/visits"))
    feed = spark.read.parquet(os.path.join(small_dir, "access_feed.parquet"))
    valid = clean_access_log(feed).where("valid").count()
    assert sum(r["page_visits"] for r in visits.collect()) + spark.read.parquet(late).count() == valid


def test_payment_ledger_job(spark, small_dir, scratch):
    from logloom.streaming.sinks import read_latest

    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    jobs.main(["payment-ledger", "--input", small_dir, "--output", out, "--checkpoint", ckpt])
    assert _rows(read_latest(spark, out, ["payment_id"])) == _rows(streams.payment_ledger(spark, small_dir))


def test_topic_jobs_wiring(spark, small_dir, scratch, monkeypatch):
    from logloom.streaming import queries as Q
    from logloom.streaming import sources as src
    from logloom.streaming.sinks import read_latest

    monkeypatch.setattr(src, "topic_stream", _file_topic(spark, small_dir))
    for job, extra, keys, query in (
        ("kafka-word-count", ["--seconds", "5"], ["window", "word"], Q.kafka_direct_word_count),
        ("kafka-receiver-word-count", ["--seconds", "5", "--receivers", "4"], ["window", "word"], Q.kafka_receiver_word_count),
        ("kafka-token-count", ["--seconds", "3"], ["window"], Q.kafka_batch_token_count),
    ):
        out, ckpt = os.path.join(scratch, job, "out"), os.path.join(scratch, job, "ckpt")
        jobs.main([job, "--servers", "unused:9092", "--output", out, "--checkpoint", ckpt, "--trigger", "available-now", *extra])
        got = read_latest(spark, out, keys)
        got = got.select(got["window"]["start"].alias("batch_start"), *[c for c in got.columns if c != "window"])
        assert _rows(got) == _rows(query(spark, small_dir))


def test_socket_jobs_wiring(spark, small_dir, scratch, monkeypatch):
    from logloom.streaming import queries as Q
    from logloom.streaming import sources as src
    from logloom.streaming.sinks import read_latest

    monkeypatch.setattr(src, "read_socket", _file_socket(spark, small_dir))
    base = ["--port", "9999", "--trigger", "available-now"]
    for job, keys, query, cols in (
        ("stream-running-word-count", ["word"], Q.stream_running_word_count, None),
        ("stream-window-word-count", ["window_start", "word"], Q.stream_window_word_count, None),
        ("stream-hot-words", ["window_start", "rank"], Q.stream_hot_words, ["window_start", "rank", "word", "count"]),
    ):
        out, ckpt = os.path.join(scratch, job, "out"), os.path.join(scratch, job, "ckpt")
        jobs.main([job, *base, "--output", out, "--checkpoint", ckpt])
        got = read_latest(spark, out, keys)
        if cols:
            got = got.select(*cols)
        assert _rows(got) == _rows(query(spark, small_dir))


def test_per_batch_socket_job_adds_up(spark, small_dir, scratch, monkeypatch):
    from pyspark.sql import functions as F

    from logloom.streaming import sources as src

    monkeypatch.setattr(src, "read_socket", _file_socket(spark, small_dir))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    jobs.main(["stream-batch-word-count", "--port", "9999", "--trigger", "available-now", "--output", out, "--checkpoint", ckpt])
    per_batch = spark.read.parquet(os.path.join(out, "updates"))
    summed = per_batch.groupBy("word").agg(F.sum("count").alias("count"))
    assert _rows(summed) == _rows(text.word_count_files(spark, small_dir))


def test_partitioned_output_is_sorted_within_each_value(spark, scratch):
    from pyspark.sql import functions as F

    from logloom.sources.text_files import write_partitioned

    df = spark.range(0, 5000).select(
        (F.col("id") % 3).cast("int").alias("province"), F.format_string("p%05d", (F.col("id") * 7919) % 5000).alias("phone")
    )
    out = os.path.join(scratch, "prov")
    write_partitioned(df.repartition(5), out, "province", ["phone"])
    for folder in sorted(d for d in os.listdir(out) if d.startswith("province=")):
        lines = []
        for name in sorted(f for f in os.listdir(os.path.join(out, folder)) if f.startswith("part-")):
            with open(os.path.join(out, folder, name), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
        assert lines == sorted(lines) and len(lines) > 0
    assert sorted(d for d in os.listdir(out) if d.startswith("province=")) == ["province=0", "province=1", "province=2"]
