"""Web access logs: parsing, validity flags, traffic counts and referers.

Lines are in combined log format, split on single spaces::

    ADDR IDENT USER [dd/MMM/yyyy:HH:mm:ss ZONE] "METHOD REQUEST PROTOCOL" STATUS BYTES "REFERER" "AGENT..."

so token 3 is the time with its ``[``, token 6 the requested path, token 8
the status, 9 the byte count, 10 the quoted referer and 11 onward the agent.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.fields import compute_once, field, split_fields, with_fields
from logloom.functions.numbers import digits_to_int, digits_to_long
from logloom.functions.times import parse_log_time

# Pages of the site whose requests count as page views (exact, case-sensitive).
SITE_PAGES = (
    "/about",
    "/notes/stream-joins/",
    "/notes/log-sessions/",
    "/notes/range-lookup/",
    "/notes/state-stores/",
    "/notes/word-counts/",
    "/notes/cell-tables/",
    "/notes/order-boards/",
)

MIN_TOKENS = 12
ERROR_FROM = 400
NO_REFERER = '"-"'

ACCESS_COLUMNS = (
    "valid",
    "remote_addr",
    "remote_user",
    "ts",
    "request",
    "status",
    "bytes_sent",
    "referer",
    "user_agent",
)


def access_tokens(value: str = "value"):
    return split_fields(F.col(value), " ")


def parse_access_log(lines: DataFrame, keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """Typed requests from raw lines; lines of under 12 tokens are dropped.

    ``ts`` is NULL when the time does not parse strictly; ``status`` and
    ``bytes_sent`` are NULL unless they are ASCII digits.  The zone token is
    ignored and the agent tokens are joined without separators.
    """
    keep = [c for c in keep if c in lines.columns]
    tok = with_fields(lines, access_tokens(), keep=keep).where(F.size("_f") >= MIN_TOKENS)
    f = F.col("_f")
    return compute_once(
        tok,
        keep,
        remote_addr=field(f, 0),
        remote_user=field(f, 1),
        ts=parse_log_time(F.substring(field(f, 3), 2, 1 << 30)),
        request=field(f, 6),
        status=digits_to_int(field(f, 8)),
        bytes_sent=digits_to_long(field(f, 9)),
        referer=field(f, 10),
        user_agent=F.array_join(F.slice(f, MIN_TOKENS, F.size(f) - (MIN_TOKENS - 1)), ""),
    )


def flag_invalid_requests(access: DataFrame, error_from: int = ERROR_FROM) -> DataFrame:
    """Set ``valid``: the time parsed and the status is below ``error_from``.

    The row is kept either way; the flag is never NULL.
    """
    ok = F.col("ts").isNotNull() & F.col("status").isNotNull() & (F.col("status") < error_from)
    return access.withColumn("valid", F.coalesce(ok, F.lit(False)))


def flag_non_pages(access: DataFrame, pages: Iterable[str] = SITE_PAGES) -> DataFrame:
    """Clear ``valid`` unless the request is exactly one of ``pages`` (no suffix or query-string match)."""
    page = F.coalesce(F.col("request").isin(list(pages)), F.lit(False))
    return access.withColumn("valid", F.col("valid") & page)


def flag_valid(
    access: DataFrame,
    pages: Iterable[str] = SITE_PAGES,
    error_from: int = ERROR_FROM,
) -> DataFrame:
    """Add ``valid``: time parsed, status below ``error_from`` and request an allow-listed page."""
    return flag_non_pages(flag_invalid_requests(access, error_from), pages)


def clean_access_log(lines: DataFrame, pages: Iterable[str] = SITE_PAGES) -> DataFrame:
    """Parse and flag: the cleaned log, invalid rows kept and flagged."""
    parsed = flag_valid(parse_access_log(lines), pages)
    keep = [c for c in ("path", "line_no") if c in parsed.columns]
    return parsed.select(*keep, *ACCESS_COLUMNS)


def valid_requests(clean: DataFrame) -> DataFrame:
    """Only the requests that count as page views."""
    return clean.where(F.col("valid"))


def quality_report(lines: DataFrame, pages: Iterable[str] = SITE_PAGES) -> DataFrame:
    """One-row validation report of raw lines, in a single aggregation pass."""
    pages = list(pages)
    f = access_tokens()
    t = with_fields(lines, f)
    parsed = F.size("_f") >= MIN_TOKENS
    ts = parse_log_time(F.substring(field(F.col("_f"), 3), 2, 1 << 30))
    status = digits_to_int(field(F.col("_f"), 8))
    request = field(F.col("_f"), 6)
    bad_time = parsed & ts.isNull()
    error_status = parsed & (status.isNull() | (status >= ERROR_FROM))
    not_page = parsed & ~F.coalesce(request.isin(pages), F.lit(False))
    valid = parsed & ts.isNotNull() & status.isNotNull() & (status < ERROR_FROM) & F.coalesce(
        request.isin(pages), F.lit(False)
    )

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return t.agg(
        F.count(F.lit(1)).alias("lines"),
        n(~parsed).alias("short_lines"),
        n(parsed).alias("parsed"),
        n(bad_time).alias("bad_time"),
        n(error_status).alias("error_status"),
        n(not_page).alias("not_page"),
        n(valid).alias("valid"),
    )


def first_token(value: str = "value"):
    """Text before the first space (the whole line if none); '' for an empty line."""
    return F.substring_index(F.col(value), " ", 1)


def page_view_count(lines: DataFrame) -> DataFrame:
    """Page views as the number of raw lines, blank and malformed ones included."""
    return lines.agg(F.count(F.lit(1)).alias("pv"))


def distinct_visitors(lines: DataFrame) -> DataFrame:
    """The set of visitors: distinct first tokens of raw lines."""
    return lines.select(first_token().alias("remote_addr")).distinct()


def unique_visitor_count(lines: DataFrame) -> DataFrame:
    """Exact number of distinct first tokens; 0 for no lines."""
    return lines.agg(F.count_distinct(first_token()).alias("uv"))


def extract_referrers(lines: DataFrame) -> DataFrame:
    """Token 10 of lines of at least 11 tokens, except the empty referer ``"-"``."""
    t = with_fields(lines, access_tokens()).where(F.size("_f") >= 11)
    return t.select(field(F.col("_f"), 10).alias("referer")).where(F.col("referer") != NO_REFERER)


def top_referrers(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent referers; ties by referer in byte order."""
    counts = extract_referrers(lines).groupBy("referer").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc("referer")).limit(n)
    w = Window.orderBy(F.desc("count"), F.asc("referer"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "referer", "count")


def daily_pv_uv(valid: DataFrame) -> DataFrame:
    """Views and exact distinct addresses per calendar day of ``ts``."""
    return valid.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("remote_addr").alias("uv")
    )


def approx_daily_pv_uv(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`daily_pv_uv` with a HyperLogLog++ visitor estimate.

    Each day keeps a fixed-size sketch instead of its set of addresses, so
    memory per group does not grow with the number of visitors.
    """
    return valid.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct("remote_addr", rsd).cast("double").alias("uv_estimate"),
    )


def hourly_page_views(valid: DataFrame) -> DataFrame:
    """Views and distinct addresses per hour and page."""
    return valid.groupBy(F.date_trunc("hour", "ts").alias("hour"), "request").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("remote_addr").alias("visitors")
    )
