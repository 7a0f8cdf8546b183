"""Streaming aggregations shared by the stream jobs.

Each function takes a streaming DataFrame shaped like the batch input and
returns the stateful query to run in ``update`` mode.  Those set no
watermark: the jobs keep every key, as their results are exact over the
whole stream; state lives in the state store and is checkpointed.  Visits are
the exception: they run in ``append`` mode and leave the state when they end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators import orders as O
from logloom.operators.cells import USER_FAMILIES
from logloom.operators.text import tokens, words
from logloom.operators import weblog as W
from logloom.operators.sessions import GAP_SECONDS, TIEBREAK
from logloom.operators.weblog import first_token

LATE_SECONDS = 3600


def running_pv_uv(lines: DataFrame) -> DataFrame:
    """Running line count and exact distinct first tokens, as one aggregate.

    Distinct counts are not available on streams, so every line contributes
    ``(pv=1, uv=0)`` and the first sighting of each visitor - kept by a
    deduplicating state - contributes ``(pv=0, uv=1)``.
    """
    views = lines.select(F.lit(1).alias("pv"), F.lit(0).alias("uv"))
    visitors = (
        lines.select(first_token().alias("visitor"))
        .dropDuplicates(["visitor"])
        .select(F.lit(0).alias("pv"), F.lit(1).alias("uv"))
    )
    return views.unionByName(visitors).agg(
        F.sum("pv").cast("bigint").alias("pv"), F.sum("uv").cast("bigint").alias("uv")
    )


def _is_timely(late_seconds: int) -> Column:
    return F.abs(F.unix_micros("ts") - F.unix_micros("received_at")) <= late_seconds * 1_000_000


def _valid_feed(lines: DataFrame) -> DataFrame:
    return W.valid_requests(W.flag_valid(W.parse_access_log(lines, keep=("line_id", "received_at"))))


def untimely_requests(lines: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Valid requests that :func:`closed_visits` sets aside: they arrived too long after their time, or before it."""
    return _valid_feed(lines).where(~_is_timely(late_seconds))


def closed_visits(lines: DataFrame, gap_seconds: int = GAP_SECONDS, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Visits of a live access log (``received_at``, ``value``), each emitted once it can't change any more.

    Requests whose time and arrival differ by more than ``late_seconds`` are
    set aside.  The newest request may thus be that much ahead of the clock,
    and the next one that much behind, so the watermark is twice as long.
    Lines have to be read in the order of their arrival.
    """
    requests = _valid_feed(lines).where(_is_timely(late_seconds))
    # Log times are whole seconds: a view after exactly the gap begins a new session.
    session = F.session_window("ts", f"{gap_seconds * 1000 - 500} milliseconds")
    view = F.struct("ts", *TIEBREAK)
    return (
        requests.withWatermark("ts", f"{2 * late_seconds} seconds")
        .groupBy("remote_addr", session)
        .agg(F.min(view).alias("entry"), F.max(view).alias("exit"), F.count("*").alias("page_visits"))
    )


def visit_rows(sessions: DataFrame) -> DataFrame:
    """Visits from the ``entry`` and ``exit`` views of sessions."""
    return sessions.select(
        "remote_addr",
        F.col("entry.ts").alias("in_time"),
        F.col("exit.ts").alias("out_time"),
        F.col("entry.request").alias("in_page"),
        F.col("exit.request").alias("out_page"),
        F.col("entry.referer").alias("referer"),
        "page_visits",
    )


def running_word_count(lines: DataFrame) -> DataFrame:
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def windowed_word_count(lines: DataFrame, ts_col: str, seconds: int, slide_seconds: int | None = None) -> DataFrame:
    """Word counts per epoch-aligned window of ``ts_col``; no line is dropped as late."""
    slide = slide_seconds or seconds
    win = F.window(F.col(ts_col), f"{seconds} seconds", f"{slide} seconds")
    return words(lines, keep=(ts_col,)).groupBy(win.alias("window"), "word").agg(F.count(F.lit(1)).alias("count"))


def windowed_token_count(lines: DataFrame, ts_col: str, seconds: int) -> DataFrame:
    win = F.window(F.col(ts_col), f"{seconds} seconds")
    return lines.groupBy(win.alias("window")).agg(F.sum(F.size(tokens())).cast("bigint").alias("tokens"))


def dashboard_state(payments: DataFrame) -> DataFrame:
    """The dashboard's groups as one streaming aggregate; a missing id counts as the id ``null``, as in counter names."""
    return O.order_dashboard(payments.fillna("null", ["shop_id", "product_id"]))


# Counter names of the dashboard metrics.
DASHBOARD_METRICS = (("price", "amount"), ("orderNum", "order_count"), ("orderUser", "order_users"))


def dashboard_counters(groups: DataFrame) -> DataFrame:
    """Turn dashboard groups into named counters: ``price``, ``price:1:23``, ``price:shop:S1``, ``price:pid:P1``."""
    member = F.coalesce(F.col("member"), F.lit("null"))
    suffix = (
        F.when(F.col("dimension") == "total", F.lit(""))
        .when(F.col("dimension") == "category", F.concat(F.lit(":"), F.col("level").cast("string"), F.lit(":"), member))
        .when(F.col("dimension") == "shop", F.concat(F.lit(":shop:"), member))
        .otherwise(F.concat(F.lit(":pid:"), member))
    )
    counters = [F.struct(F.concat(F.lit(name), suffix).alias("counter"), F.col(metric).cast("bigint").alias("value")) for name, metric in DASHBOARD_METRICS]
    return groups.select(F.inline(F.array(*counters)))


def rule_pv_uv_state(matches: DataFrame) -> DataFrame:
    """Running matches and exact distinct users per rule and day, as one aggregate."""
    day = F.to_date("received_at").alias("day")
    views = matches.select("job_id", day, F.lit(1).alias("pv"), F.lit(0).alias("uv"))
    users = (
        matches.select("job_id", day, "user_name")
        .dropDuplicates(["job_id", "day", "user_name"])
        .select("job_id", "day", F.lit(0).alias("pv"), F.lit(1).alias("uv"))
    )
    return views.unionByName(users).groupBy("job_id", "day").agg(
        F.sum("pv").cast("bigint").alias("pv"), F.sum("uv").cast("bigint").alias("uv")
    )


def rule_counters(state: DataFrame) -> DataFrame:
    """``loganalyzer:<job>:pv:<yyyyMMdd>`` and its ``uv`` twin."""
    day = F.date_format("day", "yyyyMMdd")

    def counter(kind: str) -> Column:
        name = F.concat(F.lit("loganalyzer:"), F.col("job_id").cast("string"), F.lit(f":{kind}:"), day)
        return F.struct(name.alias("counter"), F.col(kind).alias("value"))

    return state.select(F.inline(F.array(counter("pv"), counter("uv"))))


def membership_state(events: DataFrame) -> DataFrame:
    """Per node: earliest registration (ties by more memory, then cores), latest beat, latest row."""
    reg = F.when(
        F.col("kind") == "register",
        F.struct(
            F.col("ts").alias("ts"),
            F.coalesce(-F.col("memory").cast("long"), F.lit(1 << 40)).alias("m"),
            F.coalesce(-F.col("cores").cast("long"), F.lit(1 << 40)).alias("c"),
            F.col("memory").alias("memory"),
            F.col("cores").alias("cores"),
        ),
    )
    return events.groupBy("node_id").agg(
        F.min(reg).alias("registration"),
        F.max(F.when(F.col("kind") == "beat", F.col("ts"))).alias("last_any_beat"),
        F.max("ts").alias("last_seen"),
    )


def cell_state(puts: DataFrame, families=None) -> DataFrame:
    """Newest version per cell over a stream of puts (order-independent)."""
    fams = list(families or USER_FAMILIES)
    return (
        puts.where(F.col("family").isin(fams))
        .groupBy("row_key", "family", "qualifier")
        .agg(F.max(F.struct("version", "value")).alias("cell"))
    )
