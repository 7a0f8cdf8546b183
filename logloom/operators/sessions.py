"""Sessions, page steps and dwell times over valid requests, and visit summaries.

A session is a run of one address's views in which each view follows the
previous one by less than ``gap_seconds``.  Views are ordered by time, then
by request, user, referer, agent, bytes and status (NULLs first).

Sessions are runs (:mod:`logloom.operators.runs`): a view starts one when
the gap to its predecessor is at least ``gap_seconds``.  Views are spread
over tasks by ``(address, time bucket)``, so a crawler sending a large
share of all lines does not land in one task.  A view's dwell is the gap to
its successor when that successor is in the same session, so no view needs
more than its neighbours and the bucket summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.runs import ordered_runs

GAP_SECONDS = 1800
LAST_VIEW_SECONDS = 60
BUCKET_SECONDS = 900

TIEBREAK = ("request", "remote_user", "referer", "user_agent", "bytes_sent", "status")

PAGEVIEW_COLUMNS = (
    "session_id",
    "remote_addr",
    "remote_user",
    "ts",
    "request",
    "step",
    "stay_seconds",
    "referer",
    "user_agent",
    "bytes_sent",
    "status",
)

VISIT_COLUMNS = (
    "session_id",
    "remote_addr",
    "in_time",
    "out_time",
    "in_page",
    "out_page",
    "referer",
    "page_visits",
)


def session_views(
    valid: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    last_view_seconds: int = LAST_VIEW_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Sessionise valid requests into page views with ``session_id``, ``step`` and ``stay_seconds``.

    ``session_id`` is ``<remote_addr>#<n>`` with sessions numbered from 1 per
    address, ``step`` numbers a session's views from 1, and ``stay_seconds``
    is the whole seconds to the session's next view (``last_view_seconds``
    for its last one).  ``bucket_seconds`` only sets how finely a busy
    address is spread over tasks; it does not change the result.  ``is_last``
    marks a session's last view.
    """
    base = valid.select(
        "remote_addr",
        "remote_user",
        "ts",
        "request",
        "referer",
        "user_agent",
        "bytes_sent",
        "status",
        # Non-nullable position: no NULL filter is inferred for the bucket
        # join, so both of its sides keep one plan and share one shuffle.
        F.coalesce(F.unix_seconds("ts"), F.lit(0)).alias("_sec"),
    )
    tiebreak = [F.col("ts").asc()] + [F.col(c).asc_nulls_first() for c in TIEBREAK]
    runs = ordered_runs(
        base,
        "remote_addr",
        "_sec",
        tiebreak,
        lambda prev, cur: (cur - prev) >= gap_seconds,
        bucket_seconds,
    )
    gap = F.col("_next_pos") - F.col("_sec")
    is_last = F.col("_next_pos").isNull() | (gap >= gap_seconds)
    stay = F.when(is_last, F.lit(last_view_seconds)).otherwise(gap)
    return runs.select(
        F.concat_ws("#", F.col("remote_addr"), F.col("_run").cast("string")).alias("session_id"),
        "remote_addr",
        "remote_user",
        "ts",
        "request",
        (F.col("_index") - F.col("_run_start") + 1).cast("long").alias("step"),
        stay.cast("long").alias("stay_seconds"),
        "referer",
        "user_agent",
        "bytes_sent",
        "status",
        is_last.alias("is_last"),
    )


def page_views(valid: DataFrame, **options: int) -> DataFrame:
    """:func:`session_views` with the columns of a page view only."""
    return session_views(valid, **options).select(*PAGEVIEW_COLUMNS)


def page_transitions(pageviews: DataFrame) -> DataFrame:
    """How often each page leads to each other page; null stands for the outside, before and after a session.

    Each view is the end of one step and the start of the next.  These halves
    meet by session and step, so a session of any length spreads over tasks.
    """
    nothing = F.lit(None).cast("string")
    halves = F.array(
        F.struct((F.col("step") - 1).alias("after"), nothing.alias("from_page"), F.col("request").alias("to_page")),
        F.struct(F.col("step").alias("after"), F.col("request").alias("from_page"), nothing.alias("to_page")),
    )
    steps = (
        pageviews.select("session_id", F.inline(halves))
        .groupBy("session_id", "after")
        .agg(F.max("from_page").alias("from_page"), F.max("to_page").alias("to_page"))
    )
    counts = steps.groupBy("from_page", "to_page").agg(F.count("*").alias("transitions"))
    leaving = F.sum("transitions").over(Window.partitionBy("from_page"))
    return counts.withColumn("share", F.col("transitions") / leaving)


def visitor_retention(pageviews: DataFrame) -> DataFrame:
    """Per day of their first visit and days since: how many addresses have a visit on that day."""
    day = F.to_date("ts").alias("day")
    days = pageviews.where("step = 1").select("remote_addr", day).distinct()
    first = F.min("day").over(Window.partitionBy("remote_addr")).alias("cohort_day")
    counts = (
        days.select(first, "day")
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later"))
        .agg(F.count("*").alias("visitors"))
    )
    # Everyone has a visit on their first day.
    size = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_size", size)


def visits(pageviews: DataFrame) -> DataFrame:
    """One row per session: entry and exit time and page, entry referer, views.

    Built from ``min_by``/``max_by`` on the step, which aggregate partially
    before the shuffle, so a long session does not gather in one task.  Where
    last views are marked, only the first and last view of a session are read.
    """
    if "is_last" in pageviews.columns:
        pageviews = pageviews.where((F.col("step") == 1) | F.col("is_last"))
    entry = F.struct("ts", "request", "referer")
    exit_ = F.struct("ts", "request")
    agg = pageviews.groupBy("session_id", "remote_addr").agg(
        F.min_by(entry, F.col("step")).alias("_in"),
        F.max_by(exit_, F.col("step")).alias("_out"),
        F.max("step").alias("page_visits"),
    )
    return agg.select(
        "session_id",
        "remote_addr",
        F.col("_in.ts").alias("in_time"),
        F.col("_out.ts").alias("out_time"),
        F.col("_in.request").alias("in_page"),
        F.col("_out.request").alias("out_page"),
        F.col("_in.referer").alias("referer"),
        "page_visits",
    )
