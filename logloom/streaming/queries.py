"""Stream queries replayed over landed table files.

Each function streams a table's files from ``data_dir`` through the
streaming form of a job, runs it until all available input is processed
(``availableNow``), and returns the job's final table.  Checkpoints and
output live in a new folder under the session's ``spark.checkpoint.dir``,
so a failed run can be resumed from its checkpoint and no two runs share
state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import cells as C
from logloom.operators import geo as G
from logloom.operators import membership as M
from logloom.operators import orders as O
from logloom.operators import rules as R
from logloom.operators.text import top_words_per_window
from logloom.operators.weblog import clean_access_log
from logloom.session import new_work_dir, pin_utc
from logloom.sources.tables import read_table
from logloom.streaming import conversions, evictions, sinks
from logloom.streaming import sources as src
from logloom.streaming import transforms as TR


# Batches between snapshots of a running table.
SNAPSHOT_EVERY = 20


def run_upserts(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] | None = None,
    work: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Run an update-mode stream to the end of its input; return the newest row per key.

    State is kept in ``state_partitions`` partitions (default: the cluster's
    parallelism), whatever the session's shuffle setting.
    """
    work = work or new_work_dir(spark, name)
    table = f"{work}/table"
    sink = sinks.BatchUpsertSink(table, transform, keys=keys, snapshot_every=SNAPSHOT_EVERY)
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    query = sinks.start_upserts(df, sink, f"{work}/checkpoint", state_partitions=partitions)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    if sinks.read_if_present(spark, f"{table}/{sinks.UPDATES}") is None:
        sink(spark.createDataFrame([], df.schema), 0)
    return sinks.read_latest(spark, table, keys)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    pin_utc(spark)
    return src.table_stream(spark, data_dir, name)


# --- access log --------------------------------------------------------------


def stream_clean_access_log(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Cleaned log appended to a file table as lines arrive."""
    work = work or new_work_dir(spark, "stream_clean_access_log")
    lines = _table(spark, data_dir, "access_log").select("path", "line_no", "value")
    query = sinks.start_append(clean_access_log(lines), f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.parquet(f"{work}/table")


def stream_pv_uv(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running page views and exact unique visitors of the raw log."""
    lines = _table(spark, data_dir, "access_log").select("value")
    state = TR.running_pv_uv(lines).withColumn("_key", F.lit(0))
    return run_upserts(spark, "stream_pv_uv", state, ["_key"], work=work).select(
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("pv", "uv"))
    )


def stream_visits(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Visits of the live access log: those that have closed, each written once, and those still open.

    Open visits are read from the stream's saved state.
    """
    work = work or new_work_dir(spark, "stream_visits")
    visits = TR.closed_visits(_table(spark, data_dir, "access_feed"))
    partitions = spark.sparkContext.defaultParallelism
    query = sinks.start_append(TR.visit_rows(visits), f"{work}/table", f"{work}/checkpoint", state_partitions=partitions)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.parquet(f"{work}/table").unionByName(open_visits(spark, f"{work}/checkpoint"))


def open_visits(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Visits that the stream of :func:`stream_visits` has not closed yet, as of its last finished batch."""
    state = spark.read.format("statestore").load(checkpoint)
    return TR.visit_rows(
        state.select(
            "value.remote_addr",
            F.col("value.min").alias("entry"),
            F.col("value.max").alias("exit"),
            F.col("value.count").alias("page_visits"),
        )
    )


# --- text and words ----------------------------------------------------------


def stream_running_word_count(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running word counts since the start of the feed."""
    lines = _table(spark, data_dir, "text_lines").select("value")
    return run_upserts(spark, "stream_running_word_count", TR.running_word_count(lines), ["word"], work=work)


def stream_window_word_count(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Word counts per 10-second tumbling window of arrival time."""
    lines = _table(spark, data_dir, "text_lines").select("value", "received_at")
    state = TR.windowed_word_count(lines, "received_at", 10).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "word", "count"
    )
    return run_upserts(spark, "stream_window_word_count", state, ["window_start", "word"], work=work)


def stream_hot_words(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The three most frequent words of each 10-second window."""
    counts = stream_window_word_count(spark, data_dir, work)
    return top_words_per_window(counts, 3).select("window_start", "rank", "word", "count")


def _interval_counts(spark, data_dir, name, lines, ts_col, seconds, work):
    state = TR.windowed_word_count(lines, ts_col, seconds).select(
        F.col("window.start").alias("batch_start"), "word", "count"
    )
    return run_upserts(spark, name, state, ["batch_start", "word"], work=work)


def stream_batch_word_count(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Word counts within each 5-second interval of arrival time, no carry-over."""
    lines = _table(spark, data_dir, "text_lines").select("value", "received_at")
    return _interval_counts(spark, data_dir, "stream_batch_word_count", lines, "received_at", 5, work)


def _word_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.topic_lines(_table(spark, data_dir, "topic_records"), "words")


def kafka_direct_word_count(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Word counts per 5-second interval of the words topic."""
    lines = _word_messages(spark, data_dir).select("value", "timestamp")
    return _interval_counts(spark, data_dir, "kafka_direct_word_count", lines, "timestamp", 5, work)


def kafka_receiver_word_count(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """As the direct count.  The receivers of a group share a topic's partitions, as the tasks of one Spark source do."""
    lines = _word_messages(spark, data_dir).select("value", "timestamp")
    return _interval_counts(spark, data_dir, "kafka_receiver_word_count", lines, "timestamp", 5, work)


def kafka_short_batch_word_count(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Word counts per 3-second interval of the words topic."""
    lines = _word_messages(spark, data_dir).select("value", "timestamp")
    return _interval_counts(spark, data_dir, "kafka_short_batch_word_count", lines, "timestamp", 3, work)


def kafka_batch_token_count(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Tokens (not messages) per 3-second interval of the words topic."""
    lines = _word_messages(spark, data_dir).select("value", "timestamp")
    state = TR.windowed_token_count(lines, "timestamp", 3).select(F.col("window.start").alias("batch_start"), "tokens")
    return run_upserts(spark, "kafka_batch_token_count", state, ["batch_start"], work=work)


def flume_running_word_count(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running word counts over collector events, bodies decoded, headers ignored."""
    pin_utc(spark)
    lines = src.read_event_bodies(spark, data_dir)
    return run_upserts(spark, "flume_running_word_count", TR.running_word_count(lines), ["word"], work=work)


def flume_push_word_count(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running word counts over events the collector pushes into the landing folder."""
    pin_utc(spark)
    lines = src.read_event_bodies(spark, data_dir)
    return run_upserts(spark, "flume_push_word_count", TR.running_word_count(lines), ["word"], work=work)


# --- geolocation -------------------------------------------------------------


def stream_ip_location_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running located-request counts per coordinate pair, against the static range table."""
    ranges = G.parse_ip_ranges(read_table(spark, data_dir, "ip_ranges").select("line_no", "value"))
    reqs = G.extract_ip_numbers(_table(spark, data_dir, "ip_requests").select("value"))
    located = G.geolocate(reqs.select("ip_num"), ranges, how="inner")
    state = G.hits_by_location(located)
    return run_upserts(spark, "stream_ip_location_counts", state, ["longitude", "latitude"], work=work)


# --- orders and rules --------------------------------------------------------


def stream_order_dashboard(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running dashboard metrics published as named counters."""
    payments = O.parse_payments(O.payment_json(_table(spark, data_dir, "topic_records")))
    state = TR.dashboard_state(payments)
    return run_upserts(
        spark, "stream_order_dashboard", state, ["counter"], transform=TR.dashboard_counters, work=work
    )


def payment_ledger(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each payment once, as its latest delivery has it, with the number and times of its deliveries."""
    ledger = O.payment_ledger(_table(spark, data_dir, "topic_records"))
    return run_upserts(spark, "payment_ledger", ledger, ["payment_id"], work=work)


def stream_rule_pv_uv(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running rule counters; rules and conditions are loaded once, at start."""
    rules = R.rule_table(read_table(spark, data_dir, "log_rules"), read_table(spark, data_dir, "rule_conditions"))
    clicks = R.parse_click_log(_table(spark, data_dir, "click_log").select("msg_id", "received_at", "value"))
    matches = R.match_rules(clicks, rules)
    state = TR.rule_pv_uv_state(matches)
    return run_upserts(spark, "stream_rule_pv_uv", state, ["counter"], transform=TR.rule_counters, work=work)


def stream_search_conversions(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Searches with the same user's first purchase within 30 minutes, each written once nothing can change it."""
    work = work or new_work_dir(spark, "stream_search_conversions")
    clicks = R.parse_click_log(_table(spark, data_dir, "click_log").select("msg_id", "received_at", "value"))
    query = sinks.start_upserts(clicks, conversions.ConversionSink(f"{work}/table"), f"{work}/checkpoint")
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return conversions.all_conversions(spark, f"{work}/table")


# --- cells and membership ----------------------------------------------------


def stream_cell_upserts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The user table after applying every put as an upsert."""
    state = TR.cell_state(_table(spark, data_dir, "cell_puts")).select(
        "row_key", "family", "qualifier", F.col("cell.value").alias("value"), F.col("cell.version").alias("version")
    )
    return run_upserts(spark, "stream_cell_upserts", state, ["row_key", "family", "qualifier"], work=work).select(
        *C.CELL_COLUMNS
    )


def stream_heartbeat_liveness(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Node membership kept as running state; judged at the latest time seen."""
    state = TR.membership_state(_table(spark, data_dir, "heartbeats"))
    latest = run_upserts(spark, "stream_heartbeat_liveness", state, ["node_id"], work=work)
    return liveness_from_state(latest)


def stream_node_evictions(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Membership periods kept up to date while heartbeats arrive, silent nodes removed when their check is due."""
    work = work or new_work_dir(spark, "stream_node_evictions")
    rows = _table(spark, data_dir, "heartbeats")
    query = sinks.start_upserts(rows, evictions.EvictionSink(f"{work}/table"), f"{work}/checkpoint")
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return evictions.current_periods(spark, f"{work}/table")


def liveness_from_state(state: DataFrame, timeout_seconds: int = M.TIMEOUT_SECONDS) -> DataFrame:
    """Liveness at the latest instant in the state, from per-node running state."""
    as_of = state.agg(F.max("last_seen").alias("_as_of"))
    regs = state.where(F.col("registration").isNotNull()).crossJoin(F.broadcast(as_of))
    last_beat = F.when(F.col("last_any_beat") >= F.col("registration.ts"), F.col("last_any_beat"))
    out = regs.select(
        "node_id",
        F.col("registration.ts").alias("registered_at"),
        F.col("registration.memory").alias("memory"),
        F.col("registration.cores").alias("cores"),
        last_beat.alias("last_beat"),
        "_as_of",
    )
    alive = F.coalesce(
        F.col("last_beat") >= F.col("_as_of") - F.make_dt_interval(secs=F.lit(timeout_seconds)), F.lit(False)
    )
    return out.select("node_id", "registered_at", "memory", "cores", "last_beat", alive.alias("alive"))
