"""Access-log queries: cleaning, page views, visits and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import paths, sessions, summaries, visit_store
from logloom.operators import weblog as W
from logloom.operators.sessions import page_views, session_views, visits
from logloom.session import new_work_dir, pin_utc
from logloom.sources.tables import read_table


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, "access_log").select("path", "line_no", "value")


def clean_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, flagged requests; invalid rows kept with ``valid`` false."""
    return W.clean_access_log(access_lines(spark, data_dir))


def access_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests sessionised into page views with steps and dwell seconds."""
    return page_views(W.valid_requests(clean_access_log(spark, data_dir)))


def access_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: entry and exit, entry referer and number of pages."""
    return visits(_marked_pageviews(spark, data_dir))


def _marked_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_views(W.valid_requests(clean_access_log(spark, data_dir)))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each page leads to each other page, starts a session or ends it."""
    return sessions.page_transitions(access_pageviews(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors come back, per day of their first visit and days since."""
    return sessions.visitor_retention(access_pageviews(spark, data_dir))


def page_view_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw lines, blank and malformed ones included."""
    return W.page_view_count(access_lines(spark, data_dir).select("value"))


def unique_visitor_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct first tokens of raw lines."""
    return W.unique_visitor_count(access_lines(spark, data_dir).select("value"))


def distinct_visitor_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of first tokens of raw lines."""
    return W.distinct_visitors(access_lines(spark, data_dir).select("value"))


def top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent referers of all lines, quotes kept."""
    return W.top_referrers(access_lines(spark, data_dir).select("value"), 5)


TRACKED_REFERERS = 49_152


def approx_top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent referers with count estimates.

    Memory does not grow with the number of referers: a sketch keeps the most
    frequent ones, with counts that are wrong by at most 0.006% of all lines.
    """
    referers = W.extract_referrers(access_lines(spark, data_dir).select("value"))
    return summaries.top_values(referers, "referer", 5, TRACKED_REFERERS).select(
        "rank", "referer", F.col("count").cast("double").alias("count_estimate")
    )


def access_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of short lines, bad times, error statuses, non-pages and valid rows."""
    return W.quality_report(access_lines(spark, data_dir).select("value"))


def daily_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid views and exact distinct addresses per day."""
    return W.daily_pv_uv(W.valid_requests(clean_access_log(spark, data_dir)))


def approx_unique_visitors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid views and estimated distinct addresses per day."""
    return W.approx_daily_pv_uv(W.valid_requests(clean_access_log(spark, data_dir)))


def hourly_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid views and distinct addresses per hour and page."""
    return W.hourly_page_views(W.valid_requests(clean_access_log(spark, data_dir)))


def visits_by_entry_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, single-page visits (bounces) and page views per entry page."""
    return access_visits(spark, data_dir).groupBy("in_page").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("page_visits") == 1, F.lit(1))).alias("bounces"),
        F.sum("page_visits").alias("page_views"),
    )


def visits_by_referer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and page views per entry referer."""
    return access_visits(spark, data_dir).groupBy("referer").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("page_visits").alias("page_views")
    )


def visit_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of visits per number of pages viewed."""
    return access_visits(spark, data_dir).groupBy("page_visits").agg(F.count(F.lit(1)).alias("visits"))


def page_dwell_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, total dwell and exits (last views of a visit) per requested page."""
    return _marked_pageviews(spark, data_dir).groupBy("request").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum("stay_seconds").alias("total_stay_seconds"),
        F.count_if("is_last").alias("exits"),
    )


def visits_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, page views, first entry and last exit per address."""
    return access_visits(spark, data_dir).groupBy("remote_addr").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("page_visits").alias("page_views"),
        F.min("in_time").alias("first_in_time"),
        F.max("out_time").alias("last_out_time"),
    )


# Scheme and host of a URL; the host is what a referer is grouped by.
URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*)"


def visit_duration_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of entry: visits, single-page visits, and total, mean and longest visit duration.

    A visit's duration runs from its entry to its last view (the last
    view's dwell is not counted).
    """
    v = access_visits(spark, data_dir)
    seconds = F.unix_seconds("out_time") - F.unix_seconds("in_time")
    return v.groupBy(F.to_date("in_time").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("page_visits") == 1, F.lit(1))).alias("single_page_visits"),
        F.sum(seconds).alias("total_duration_seconds"),
        F.avg(seconds).alias("mean_duration_seconds"),
        F.max(seconds).alias("max_duration_seconds"),
    )


def visits_by_referer_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and page views per referer host, lower-cased; referers that are not URLs group under NULL."""
    v = access_visits(spark, data_dir)
    url = F.regexp_replace(F.col("referer"), r'^"|"$', "")
    host = F.lower(F.regexp_extract(url, URL_HOST, 1))
    return (
        v.select(F.when(host != "", host).alias("referer_host"), "page_visits")
        .groupBy("referer_host")
        .agg(F.count(F.lit(1)).alias("visits"), F.sum("page_visits").alias("page_views"))
    )


QUANTILE_ACCURACY = 10_000


def visit_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of entry: visits and the median and 90th-percentile visit duration in seconds.

    ``percentile_approx`` keeps a bounded sketch per day; each value is a
    real duration whose rank is within ``visits / 10000`` of the exact one.
    """
    v = access_visits(spark, data_dir)
    seconds = F.unix_seconds("out_time") - F.unix_seconds("in_time")
    q = F.percentile_approx(seconds, [0.5, 0.9], QUANTILE_ACCURACY)
    agg = v.groupBy(F.to_date("in_time").alias("day")).agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
    return agg.select(
        "day", "visits", F.col("_q")[0].alias("p50_duration_seconds"), F.col("_q")[1].alias("p90_duration_seconds")
    )


def visitors_by_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and estimated distinct visitors of every span of days, from stored daily summaries."""
    path = new_work_dir(spark, "visitors_by_day_range")
    summaries.save_part(summaries.summarise_visitors(W.valid_requests(clean_access_log(spark, data_dir))), path, "log")
    return summaries.visitors_by_span(summaries.read_parts(spark, path))


def heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that send at least a hundredth of a day's requests, found in bounded memory."""
    return summaries.heavy_visitors(summaries.summarise_senders(clean_access_log(spark, data_dir)))


def frequent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paths that at least 0.2% of all sessions, and five or more, take through the site."""
    return paths.frequent_paths(access_pageviews(spark, data_dir))


LATE_FILES = "/data/access/2024-05-13/web-02."


def visit_corrections(spark: SparkSession, data_dir: str, late_files: str = LATE_FILES) -> DataFrame:
    """Which visits some log files add, remove or change that arrive after all others."""
    path = new_work_dir(spark, "visit_corrections")
    valid = W.valid_requests(clean_access_log(spark, data_dir))
    late = F.col("path").startswith(late_files)
    visit_store.load_requests(spark, path, valid.where(~late), 0)
    visit_store.load_requests(spark, path, valid.where(late), 1)
    return visit_store.visit_changes(spark, path, 1)
