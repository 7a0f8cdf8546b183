"""Command-line entry points: each job reads its input location and writes its output.

    python -m logloom <job> [options]

Batch jobs read text folders (a leading byte-order mark is removed) or
Parquet tables and refuse to write into an existing output folder.  Stream
jobs take a checkpoint folder; restarting one with the same checkpoint
resumes where it stopped.  ``python -m logloom --help`` lists the jobs.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.operators import cells as C
from logloom.operators import geo as G
from logloom.operators import membership as M
from logloom.operators import orders as O
from logloom.operators import rules as R
from logloom.operators import sessions as SS
from logloom.operators import text as X
from logloom.operators import traffic as TF
from logloom.operators import weblog as W
from logloom.schemas import TABLES
from logloom.session import build_session
from logloom.sources import bus, jdbc
from logloom.sources.text_files import FIELD_SEP, read_delimited, read_lines, write_delimited, write_partitioned, write_tuples
from logloom.streaming import sinks
from logloom.streaming import sources as src
from logloom.streaming import transforms as TR

ACCESS_SCHEMA = T.StructType(
    [
        T.StructField("valid", T.BooleanType()),
        T.StructField("remote_addr", T.StringType()),
        T.StructField("remote_user", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("request", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("bytes_sent", T.LongType()),
        T.StructField("referer", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)
PAGEVIEW_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("remote_addr", T.StringType()),
        T.StructField("remote_user", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("request", T.StringType()),
        T.StructField("step", T.LongType()),
        T.StructField("stay_seconds", T.LongType()),
        T.StructField("referer", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("bytes_sent", T.LongType()),
        T.StructField("status", T.IntegerType()),
    ]
)
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("phone", T.StringType()),
        T.StructField("up_flow", T.LongType()),
        T.StructField("down_flow", T.LongType()),
        T.StructField("total_flow", T.LongType()),
    ]
)

JOBS: dict[str, tuple[Callable, Callable]] = {}

# Micro-batches between snapshots of a running table (see BatchUpsertSink).
SNAPSHOT_EVERY = 100


def job(name: str, configure: Callable[[argparse.ArgumentParser], None]):
    def register(fn):
        JOBS[name] = (fn, configure)
        return fn

    return register


def _io(p):
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)


def _input(p):
    p.add_argument("--input", required=True)


def _stream(p):
    p.add_argument("--input", required=True, help="landing folder of table files")
    _sink_args(p)


def _sink_args(p):
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default="available-now", help="'available-now' or an interval such as '5 seconds'")


def _trigger(args, default: str | None = None) -> dict:
    trigger = getattr(args, "trigger", None) or default
    return {"availableNow": True} if trigger == "available-now" else {"processingTime": trigger}


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# --- access log --------------------------------------------------------------


@job("clean-access-log", _io)
def clean_access_log_job(spark: SparkSession, args) -> None:
    """Parse and flag raw log files; write the nine log fields as \\001-separated text."""
    clean = W.clean_access_log(read_lines(spark, args.input))
    write_delimited(clean, args.output, FIELD_SEP, W.ACCESS_COLUMNS)


@job("access-pageviews", _io)
def access_pageviews_job(spark: SparkSession, args) -> None:
    """Sessionise the cleaned log's valid rows; write 11-field page views."""
    clean = read_delimited(spark, args.input, FIELD_SEP, ACCESS_SCHEMA, min_fields=9)
    pv = SS.page_views(W.valid_requests(clean))
    write_delimited(pv, args.output, FIELD_SEP, SS.PAGEVIEW_COLUMNS)


@job("access-visits", _io)
def access_visits_job(spark: SparkSession, args) -> None:
    """Summarise page views into 8-field visits."""
    pv = read_delimited(spark, args.input, FIELD_SEP, PAGEVIEW_SCHEMA, min_fields=11)
    write_delimited(SS.visits(pv), args.output, FIELD_SEP, SS.VISIT_COLUMNS)


@job("page-view-total", _input)
def page_view_total_job(spark: SparkSession, args) -> None:
    W.page_view_count(read_lines(spark, args.input)).show()


@job("unique-visitor-total", _input)
def unique_visitor_total_job(spark: SparkSession, args) -> None:
    W.unique_visitor_count(read_lines(spark, args.input)).show()


@job("top-referrers", _input)
def top_referrers_job(spark: SparkSession, args) -> None:
    W.top_referrers(read_lines(spark, args.input), 5).show(truncate=False)


# --- traffic -----------------------------------------------------------------


@job("phone-traffic-totals", _io)
def phone_traffic_totals_job(spark: SparkSession, args) -> None:
    """Per-phone totals of capture files, written as phone, up, down, total (tab-separated)."""
    totals = TF.traffic_totals(TF.parse_flow_records(read_lines(spark, args.input)))
    write_delimited(totals, args.output, "\t", ["phone", "up_flow", "down_flow", "total_flow"])


@job("phone-traffic-ranking", _io)
def phone_traffic_ranking_job(spark: SparkSession, args) -> None:
    """Read written totals back and write them in rank order."""
    totals = read_delimited(spark, args.input, "\t", TOTALS_SCHEMA, min_fields=4)
    ranked = TF.rank_traffic(totals).orderBy("rank")
    write_delimited(ranked, args.output, "\t", ["phone", "up_flow", "down_flow", "total_flow"])


@job("province-traffic-files", _io)
def province_traffic_files_job(spark: SparkSession, args) -> None:
    """One output folder per province present, rows sorted by phone."""
    totals = TF.assign_province(TF.traffic_totals(TF.parse_flow_records(read_lines(spark, args.input))))
    write_partitioned(
        totals.select("province", "phone", "up_flow", "down_flow", "total_flow"), args.output, "province", ["phone"]
    )


# --- geolocation -------------------------------------------------------------


def _geo_args(p):
    p.add_argument("--ranges", required=True, help="folder of pipe-separated range files")
    p.add_argument("--requests", required=True, help="folder of pipe-separated request logs")
    p.add_argument("--jdbc-url", required=True)
    p.add_argument("--table", default="location_counts")


@job("ip-location-counts", _geo_args)
def ip_location_counts_job(spark: SparkSession, args) -> None:
    """Count located requests per coordinate pair and append them to a relational table."""
    ranges = G.parse_ip_ranges(read_lines(spark, args.ranges))
    reqs = G.extract_ip_numbers(read_lines(spark, args.requests))
    counts = G.hits_by_location(G.geolocate(reqs.select("ip_num"), ranges, how="inner"))
    jdbc.write_jdbc(counts, args.jdbc_url, args.table, column_types="longitude VARCHAR(64), latitude VARCHAR(64)")


# --- words -------------------------------------------------------------------


@job("word-count-files", _io)
def word_count_files_job(spark: SparkSession, args) -> None:
    """word<TAB>count lines sorted by word."""
    counts = X.word_count(read_lines(spark, args.input)).orderBy("word")
    write_delimited(counts, args.output, "\t", ["word", "count"])


@job("word-count-ranked", _io)
def word_count_ranked_job(spark: SparkSession, args) -> None:
    """(word,count) tuples in rank order."""
    ranked = X.rank_words(X.word_count(read_lines(spark, args.input))).orderBy("rank")
    write_tuples(ranked, args.output, "word", "count")


# --- membership and cells ----------------------------------------------------


def _liveness_args(p):
    _io(p)
    p.add_argument("--as-of", required=True, help="ISO instant, e.g. 2024-05-13T12:00:00+00:00")
    p.add_argument("--timeout", type=int, default=M.TIMEOUT_SECONDS)


@job("heartbeat-liveness", _liveness_args)
def heartbeat_liveness_job(spark: SparkSession, args) -> None:
    """Node status at an instant; live nodes listed by memory, largest first."""
    events = spark.read.schema(TABLES["heartbeats"]).parquet(args.input)
    status = M.liveness(events, dt.datetime.fromisoformat(args.as_of), args.timeout)
    status.write.mode("errorifexists").parquet(args.output)
    for node in status.where("alive").orderBy(F.desc("memory"), "node_id").toLocalIterator():
        print(*node, sep="\t")


def _cells_args(p):
    p.add_argument("--input", required=True, help="Parquet puts")
    p.add_argument("--table", required=True, help="folder of the user table")


@job("load-cells", _cells_args)
def load_cells_job(spark: SparkSession, args) -> None:
    """Create the user table if absent and store the puts; report the puts set aside."""
    puts = spark.read.schema(TABLES["cell_puts"]).parquet(args.input)
    rejected = C.store_cells(spark, puts, args.table)
    print(f"set aside {rejected.count()} puts to undeclared families")


# --- message bus -------------------------------------------------------------


def _publish_args(p):
    p.add_argument("--input", required=True, help="Parquet message-bus records")
    p.add_argument("--servers", required=True)
    p.add_argument("--topic", required=True)


@job("republish-payments", _publish_args)
def republish_payments_job(spark: SparkSession, args) -> None:
    """Publish parsed payments as keyless JSON messages."""
    records = spark.read.schema(TABLES["topic_records"]).parquet(args.input)
    messages = O.payment_messages(O.parse_payments(O.payment_json(records)))
    bus.write_topic(messages, args.servers, args.topic)


# --- streams -----------------------------------------------------------------


def _dashboard_args(p):
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="landing folder of message-bus record files")
    source.add_argument("--servers", help="message-bus servers to subscribe at instead")
    p.add_argument("--topic", default=O.PAYMENT_TOPIC, help="topic of the payment messages, with --servers")
    _sink_args(p)


@job("stream-order-dashboard", _dashboard_args)
def stream_order_dashboard_job(spark: SparkSession, args) -> None:
    """Running dashboard counters from payment messages, landing as record files or read from a topic."""
    if args.servers:
        records = src.topic_stream(spark, args.servers, args.topic)
    else:
        records = src.table_stream(spark, args.input, "topic_records")
    payments = O.parse_payments(O.payment_json(records, args.topic))
    sink = sinks.BatchUpsertSink(args.output, TR.dashboard_counters, 10, ["counter"], SNAPSHOT_EVERY)
    _run(sinks.start_upserts(TR.dashboard_state(payments), sink, args.checkpoint, _trigger(args)))


def _rules_stream(p):
    _stream(p)
    p.add_argument("--jdbc-url", required=True, help="relational store holding the rules")
    p.add_argument("--rules-table", default="log_rules")
    p.add_argument("--conditions-table", default="rule_conditions")


@job("payment-ledger", _dashboard_args)
def payment_ledger_job(spark: SparkSession, args) -> None:
    """A ledger in which each payment stands once, from messages landing as record files or read from a topic."""
    if args.servers:
        records = src.topic_stream(spark, args.servers, args.topic)
    else:
        records = src.table_stream(spark, args.input, "topic_records")
    sink = sinks.BatchUpsertSink(args.output, keys=["payment_id"], snapshot_every=SNAPSHOT_EVERY)
    _run(sinks.start_upserts(O.payment_ledger(records, args.topic), sink, args.checkpoint, _trigger(args)))


def _visits_args(p):
    _stream(p)
    p.add_argument("--set-aside", help="folder for valid requests that arrived too late or too early")


@job("stream-visits", _visits_args)
def stream_visits_job(spark: SparkSession, args) -> None:
    """Visits of access-log lines landing in a folder, each written once it has closed."""
    lines = src.table_stream(spark, args.input, "access_feed")
    tables = {"visits": (TR.visit_rows(TR.closed_visits(lines)), args.output)}
    if args.set_aside:
        tables["set-aside"] = (TR.untimely_requests(lines), args.set_aside)
    started = [
        sinks.start_append(rows, path, f"{args.checkpoint}/{name}", _trigger(args)) for name, (rows, path) in tables.items()
    ]
    for query in started:
        _run(query)


@job("stream-rule-pv-uv", _rules_stream)
def stream_rule_pv_uv_job(spark: SparkSession, args) -> None:
    """Running rule counters; rules are loaded once from the relational store at start."""
    rules_df = jdbc.read_jdbc(spark, args.jdbc_url, args.rules_table)
    conds = jdbc.read_jdbc(spark, args.jdbc_url, args.conditions_table)
    rule_table = R.rule_table(rules_df, conds).cache()
    rule_table.count()  # loads the rules, so that Spark knows their size
    clicks = R.parse_click_log(src.table_stream(spark, args.input, "click_log"))
    state = TR.rule_pv_uv_state(R.match_rules(clicks, rule_table))
    sink = sinks.BatchUpsertSink(args.output, TR.rule_counters, 10, ["counter"], SNAPSHOT_EVERY)
    _run(sinks.start_upserts(state, sink, args.checkpoint, _trigger(args)))


def _socket_args(p):
    p.add_argument("--host", default="localhost")
    p.add_argument("--port", type=int, required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--trigger", default="5 seconds", help="micro-batch interval, or 'available-now'")


@job("stream-running-word-count", _socket_args)
def stream_running_word_count_job(spark: SparkSession, args) -> None:
    """Running word counts over a text socket; the full table of counts each batch."""
    lines = src.read_socket(spark, args.host, args.port)
    sink = sinks.BatchUpsertSink(args.output, preview_rows=10)
    _run(sinks.start_upserts(TR.running_word_count(lines), sink, args.checkpoint, _trigger(args), "complete"))


@job("stream-hot-words", _socket_args)
def stream_hot_words_job(spark: SparkSession, args) -> None:
    """Per 10-second window of a text socket, the three hottest words (top rows shown each batch)."""
    lines = src.read_socket(spark, args.host, args.port)
    counts = TR.windowed_word_count(lines, "received_at", 10).select(F.col("window.start").alias("window_start"), "word", "count")
    _run(sinks.start_upserts(counts, sinks.TopWordsSink(args.output, preview_rows=10), args.checkpoint, _trigger(args)))


def _kafka_args(p):
    p.add_argument("--servers", required=True)
    p.add_argument("--topic", default="words")
    p.add_argument("--seconds", type=int, default=5)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--trigger", default=None, help="micro-batch interval (default: --seconds), or 'available-now'")


@job("kafka-word-count", _kafka_args)
def kafka_word_count_job(spark: SparkSession, args) -> None:
    """Word counts per batch interval of a topic; offsets tracked in the checkpoint."""
    records = src.topic_stream(spark, args.servers, args.topic)
    lines = src.topic_lines(records, args.topic)
    counts = TR.windowed_word_count(lines, "timestamp", args.seconds)
    sink = sinks.BatchUpsertSink(args.output, None, 10, ["window", "word"], SNAPSHOT_EVERY)
    _run(sinks.start_upserts(counts, sink, args.checkpoint, _trigger(args, f"{args.seconds} seconds")))


def _receiver_args(p):
    _kafka_args(p)
    p.add_argument("--receivers", type=int, default=3, help="least number of tasks that read a batch")


@job("kafka-receiver-word-count", _receiver_args)
def kafka_receiver_word_count_job(spark: SparkSession, args) -> None:
    """Word counts per interval of a topic read by parallel receivers, which share all of its partitions."""
    lines = src.topic_lines(src.topic_stream(spark, args.servers, args.topic, receivers=args.receivers), args.topic)
    counts = TR.windowed_word_count(lines, "timestamp", args.seconds)
    sink = sinks.BatchUpsertSink(args.output, None, 10, ["window", "word"], SNAPSHOT_EVERY)
    _run(sinks.start_upserts(counts, sink, args.checkpoint, _trigger(args, f"{args.seconds} seconds")))


@job("kafka-token-count", _kafka_args)
def kafka_token_count_job(spark: SparkSession, args) -> None:
    """Number of word tokens (not messages) per interval of a topic."""
    records = src.topic_stream(spark, args.servers, args.topic)
    tokens = TR.windowed_token_count(src.topic_lines(records, args.topic), "timestamp", args.seconds)
    sink = sinks.BatchUpsertSink(args.output, None, 10, ["window"], SNAPSHOT_EVERY)
    _run(sinks.start_upserts(tokens, sink, args.checkpoint, _trigger(args, f"{args.seconds} seconds")))


def _events_args(p):
    p.add_argument("--input", required=True, nargs="+", help="landing folders, one for each collector")
    _sink_args(p)


@job("event-word-count", _events_args)
def event_word_count_job(spark: SparkSession, args) -> None:
    """Running word counts over events that collectors land (pushed or pulled) in folders; headers ignored."""
    lines = src.union_sources([src.read_event_bodies(spark, folder) for folder in args.input])
    sink = sinks.BatchUpsertSink(args.output, None, 10, ["word"], SNAPSHOT_EVERY)
    _run(sinks.start_upserts(TR.running_word_count(lines), sink, args.checkpoint, _trigger(args)))


@job("stream-batch-word-count", _socket_args)
def stream_batch_word_count_job(spark: SparkSession, args) -> None:
    """Word counts within each 5-second micro-batch of a text socket, no carry-over."""
    lines = src.read_socket(spark, args.host, args.port)

    def per_batch(batch: DataFrame) -> DataFrame:
        return X.word_count(batch)

    sink = sinks.BatchUpsertSink(args.output, per_batch, preview_rows=10)
    query = (
        lines.writeStream.foreachBatch(sink)
        .option("checkpointLocation", args.checkpoint)
        .trigger(**_trigger(args))
        .start()
    )
    _run(query)


@job("stream-window-word-count", _socket_args)
def stream_window_word_count_job(spark: SparkSession, args) -> None:
    """Word counts per 10-second tumbling window of arrival time on a text socket."""
    lines = src.read_socket(spark, args.host, args.port)
    counts = TR.windowed_word_count(lines, "received_at", 10).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "word", "count"
    )
    sink = sinks.BatchUpsertSink(args.output, preview_rows=10)
    _run(sinks.start_upserts(counts, sink, args.checkpoint, _trigger(args)))


@job("stream-clean-access-log", _stream)
def stream_clean_access_log_job(spark: SparkSession, args) -> None:
    """Clean log files as they land, appending typed and flagged rows to a Parquet table."""
    lines = src.table_stream(spark, args.input, "access_log")
    _run(sinks.start_append(W.clean_access_log(lines), args.output, args.checkpoint, _trigger(args)))


def _report_args(p):
    p.add_argument("--input", required=True, help="landing folder of click_log, log_rules and rule_conditions files")
    p.add_argument("--output", required=True, help="report table, appended to")


@job("rule-minute-report", _report_args)
def rule_minute_report_job(spark: SparkSession, args) -> None:
    """Append per-minute page views and unique users per rule name to the report table."""
    clicks = R.parse_click_log(spark.read.schema(TABLES["click_log"]).parquet(f"{args.input}/click_log*.parquet"))
    rules_df = spark.read.schema(TABLES["log_rules"]).parquet(f"{args.input}/log_rules*.parquet")
    conds = spark.read.schema(TABLES["rule_conditions"]).parquet(f"{args.input}/rule_conditions*.parquet")
    report = R.rule_minute_report(R.match_rules(clicks, R.rule_table(rules_df, conds)))
    report.write.mode("append").parquet(args.output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logloom", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (fn, configure) in JOBS.items():
        p = sub.add_parser(name, help=(fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else None)
        configure(p)
    args = parser.parse_args(argv)
    spark = build_session(f"logloom-{args.job}", args.master)
    JOBS[args.job][0](spark, args)
