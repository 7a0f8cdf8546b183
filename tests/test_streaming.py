"""Stream jobs: final tables equal the batch results, across a stop and restart."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logloom.plans import cells, orders, text, weblog
from logloom.streaming import queries as Q
from logloom.streaming import transforms as TR


def _land(src_dir, name, dest, parts, part):
    """Write part ``part`` of ``parts`` of table ``name`` into the landing folder ``dest``."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    n = table.num_rows
    lo, hi = n * part // parts, n * (part + 1) // parts
    pq.write_table(table.slice(lo, hi - lo), os.path.join(dest, f"{name}-{part}.parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _restart(spark, small_dir, scratch, name, query):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    work = os.path.join(scratch, "work")
    _land(small_dir, name, landing, 2, 0)
    query(spark, landing, work)
    _land(small_dir, name, landing, 2, 1)
    return query(spark, landing, work)


def test_clean_log_stream_restarts_without_loss_or_repeat(spark, small_dir, scratch):
    got = _restart(spark, small_dir, scratch, "access_log", Q.stream_clean_access_log)
    assert _rows(got) == _rows(weblog.clean_access_log(spark, small_dir))


def test_pv_uv_stream_restarts(spark, small_dir, scratch):
    got = _restart(spark, small_dir, scratch, "access_log", Q.stream_pv_uv)
    expected = weblog.page_view_total(spark, small_dir).crossJoin(weblog.unique_visitor_total(spark, small_dir))
    assert _rows(got) == _rows(expected)


def test_running_word_count_restarts(spark, small_dir, scratch):
    got = _restart(spark, small_dir, scratch, "text_lines", Q.stream_running_word_count)
    assert _rows(got) == _rows(text.word_count_files(spark, small_dir))


def test_dashboard_counters_restart(spark, small_dir, scratch):
    got = _restart(spark, small_dir, scratch, "topic_records", Q.stream_order_dashboard)
    assert _rows(got) == _rows(TR.dashboard_counters(orders.order_dashboard(spark, small_dir)))
    total = {r["counter"]: r["value"] for r in got.collect()}
    assert total["price"] == sum(v for k, v in total.items() if k.startswith("price:shop:"))


def test_visits_and_ledger_restart(spark, small_dir, scratch):
    for name, query in (("access_feed", Q.stream_visits), ("topic_records", Q.payment_ledger)):
        folder = os.path.join(scratch, name)
        os.makedirs(folder)
        assert _rows(_restart(spark, small_dir, folder, name, query)) == _rows(query(spark, small_dir))


def test_visits_close_once_and_take_in_late_lines(spark, scratch):
    # Made-up lines: (seconds after noon, seconds until arrival).
    views = [(0, 1), (1799, 1), (3599, 2), (3700, 3601), (3800, -3600), (5000, 3600), (9000, 0), (9001, 3600), (10801, 0), (20000, 0)]
    noon = dt.datetime(2024, 5, 6, 12, tzinfo=dt.timezone.utc)
    moment = lambda s: noon + dt.timedelta(seconds=s)
    line = '1.2.3.4 - - [{:%d/%b/%Y:%H:%M:%S} +0000] "GET /about HTTP/1.1" 200 9 "-" "agent"'
    rows = sorted((moment(at + wait), line.format(moment(at))) for at, wait in views)
    schema = pa.schema([("line_id", pa.int64()), ("received_at", pa.timestamp("us", "UTC")), ("value", pa.string())])
    for size in (3, len(rows)):
        landing, work = os.path.join(scratch, f"in{size}"), os.path.join(scratch, f"work{size}")
        os.makedirs(landing)
        for i in range(0, len(rows), size):
            part = [{"line_id": i, "received_at": at, "value": text} for at, text in rows[i : i + size]]
            pq.write_table(pa.Table.from_pylist(part, schema), os.path.join(landing, f"access_feed-{i}.parquet"))
            got = Q.stream_visits(spark, landing, work).collect()
        spans = sorted((int(r.in_time.timestamp()), int(r.out_time.timestamp()), r.page_visits) for r in got)
        start = int(noon.timestamp())
        assert [(a - start, b - start, n) for a, b, n in spans] == [(0, 1799, 2), (3599, 5000, 3), (9000, 9001, 2), (10801, 10801, 1), (20000, 20000, 1)]


def test_replayed_batches_after_a_snapshot_change_nothing(spark, scratch):
    from logloom.streaming import sinks

    table = os.path.join(scratch, "table")
    batches = [spark.createDataFrame([("a", i), (f"k{i}", i)], "key string, n long") for i in range(5)]
    sink = sinks.BatchUpsertSink(table, keys=["key"], snapshot_every=2)
    for i in (0, 1, 2, 3):
        sink(batches[i], i)
    sinks.BatchUpsertSink(table, keys=["key"], snapshot_every=2)(batches[3], 3)
    opened = sinks.read_latest(spark, table, ["key"])
    assert _rows(opened) == [("a", 3), ("k0", 0), ("k1", 1), ("k2", 2), ("k3", 3)]
    sink(batches[4], 4)
    after = sinks.read_latest(spark, table, ["key"])
    assert _rows(after) == [("a", 4), ("k0", 0), ("k1", 1), ("k2", 2), ("k3", 3), ("k4", 4)]
    # Only the snapshot and the batches after it are opened.
    assert all("_upto=3" in f or "_after=3" in f for f in after.inputFiles())


def test_cell_upserts_do_not_depend_on_order(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table = pq.read_table(os.path.join(small_dir, "cell_puts.parquet"))
    rev = table.take(list(range(table.num_rows - 1, -1, -1)))
    half = rev.num_rows // 2
    work = os.path.join(scratch, "work")
    pq.write_table(rev.slice(0, half), os.path.join(landing, "cell_puts-0.parquet"))
    Q.stream_cell_upserts(spark, landing, work)
    pq.write_table(rev.slice(half), os.path.join(landing, "cell_puts-1.parquet"))
    got = Q.stream_cell_upserts(spark, landing, work)
    assert _rows(got) == _rows(cells.current_cells(spark, small_dir))


def test_batch_word_counts_add_up_to_totals(spark, small_dir):
    per_batch = Q.stream_batch_word_count(spark, small_dir)
    summed = per_batch.groupBy("word").agg(F.sum("count").alias("count"))
    assert _rows(summed) == _rows(text.word_count_files(spark, small_dir))


def test_token_counts_match_word_counts(spark, small_dir):
    tokens = Q.kafka_batch_token_count(spark, small_dir)
    words = Q.kafka_short_batch_word_count(spark, small_dir).groupBy("batch_start").agg(F.sum("count").alias("tokens"))
    assert _rows(tokens) == _rows(words.select("batch_start", F.col("tokens").cast("bigint")))


def test_receivers_count_each_record_once(spark, small_dir):
    assert _rows(Q.kafka_receiver_word_count(spark, small_dir)) == _rows(Q.kafka_direct_word_count(spark, small_dir))


@pytest.mark.parametrize("fn", [Q.flume_running_word_count, Q.flume_push_word_count])
def test_event_word_counts(spark, small_dir, fn):
    from logloom.operators.text import word_count
    from logloom.sources.tables import read_table
    from logloom.streaming.sources import event_bodies

    expected = word_count(event_bodies(read_table(spark, small_dir, "flume_events")))
    assert _rows(fn(spark, small_dir)) == _rows(expected)


def test_event_bodies_with_invalid_bytes(spark, scratch):
    import collections

    import pyarrow as pa

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up collector events; some bodies carry malformed UTF-8 on purpose.
    bodies = [b"a b a", b"caf\xc3\xa9 x", b"bad\xff byte", b"\xe2\x82 cut", b"", b"  ", b"tab\there x"]
    headers = [[("host", "h1")], None, [], [("timestamp", "1")], None, None, [("host", "h2")]]
    table = pa.table(
        {"headers": pa.array(headers, type=pa.map_(pa.string(), pa.string())), "body": pa.array(bodies, type=pa.binary())}
    )
    pq.write_table(table, os.path.join(landing, "flume_events-0.parquet"))
    got = {r["word"]: r["count"] for r in Q.flume_running_word_count(spark, landing).collect()}
    expected = collections.Counter()
    for b in bodies:
        line = b.decode("utf-8", "replace")
        parts = [""] if line == "" else line.rstrip(" ").split(" ") if line.rstrip(" ") else []
        expected.update(parts)
    assert got == dict(expected)


def test_upsert_sink_snapshots_and_reads_through_them(spark, small_dir, scratch):
    from logloom.operators.text import word_count
    from logloom.streaming import sinks
    from logloom.streaming import sources as src
    from logloom.streaming import transforms as TRS

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for part in range(5):
        _land(small_dir, "text_lines", landing, 5, part)
    lines = src.table_stream(spark, landing, "text_lines", max_files_per_trigger=1).select("value")
    table = os.path.join(scratch, "table")
    sink = sinks.BatchUpsertSink(table, keys=["word"], snapshot_every=2)
    query = sinks.start_upserts(TRS.running_word_count(lines), sink, os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    assert sinks.newest_snapshot(spark, table) == 3
    got = sinks.read_latest(spark, table, ["word"])
    assert _rows(got) == _rows(word_count(spark.read.parquet(os.path.join(small_dir, "text_lines.parquet"))))


def test_state_partitions_leave_the_session_setting_alone(spark, small_dir):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    Q.stream_pv_uv(spark, small_dir)
    assert spark.conf.get(key) == before


def test_batch_interval_counts_equal_the_stream(spark, small_dir):
    from logloom.operators import text as X

    lines = text.text_lines(spark, small_dir)
    batch = X.counts_per_interval(lines, "received_at", 5)
    assert _rows(batch) == _rows(Q.stream_batch_word_count(spark, small_dir))
    total = X.token_count(lines).first()["tokens"]
    assert total == text.word_count_files(spark, small_dir).agg(F.sum("count")).first()[0]
    per_interval = X.tokens_per_interval(lines, "received_at", 5).agg(F.sum("tokens")).first()[0]
    assert per_interval == total


def test_bus_records_decode_to_text(spark):
    from logloom.sources.bus import decode_records, keyless_messages

    # Made-up bus records, one with a malformed value.
    recs = spark.createDataFrame([(b"k", b"v\xff"), (None, b"plain")], "key binary, value binary")
    got = sorted(map(tuple, decode_records(recs).collect()), key=repr)
    assert got == sorted([("k", "v\ufffd"), (None, "plain")], key=repr)
    out = keyless_messages(spark.createDataFrame([("x",)], "value string")).first()
    assert out["key"] is None and out["value"] == "x"


def test_tables_in_folders_of_part_files_are_streamed(spark, small_dir, scratch):
    source = spark.read.parquet(os.path.join(small_dir, "text_lines.parquet"))
    source.repartition(3).write.parquet(os.path.join(scratch, "text_lines.parquet"))
    assert _rows(Q.stream_running_word_count(spark, scratch)) == _rows(Q.stream_running_word_count(spark, small_dir))
