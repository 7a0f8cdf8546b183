"""IPv4 range geolocation.

Ranges are ``[ip_start, ip_end]`` (inclusive) with a location name and a
coordinate pair kept as text, so that grouping by coordinates is exact.
Ranges may be unsorted, have gaps and overlap; every overlapping range
matches.

Range join
----------
Spark plans a bare ``between`` join as a nested loop.  Here each range is
expanded to the fixed-width address buckets (``ip >> bucket_bits``) it
touches, and requests join it on their one bucket, with the ``between``
test as a residual condition: an equi-join, and no duplicate matches, since
an address has exactly one bucket.  Ranges are cut to the address space first,
so one range has at most 65,536 buckets.  Spark broadcasts the ranges if they
are small; otherwise both sides are shuffled on the bucket, and adaptive
execution splits a hot bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.fields import compute_once, field, split_fields, with_fields
from logloom.functions.net import ipv4_number
from logloom.functions.numbers import digits_to_long

RANGE_FIELDS = 15
BUCKET_BITS = 16
LAST_ADDRESS = 2**32 - 1


def parse_ip_ranges(lines: DataFrame) -> DataFrame:
    """Numeric bounds, ``continent-...-district`` location and coordinates of each range line."""
    keep = [c for c in ("line_no",) if c in lines.columns]
    t = with_fields(lines, split_fields(F.col("value"), "|"), keep=keep).where(F.size("_f") >= RANGE_FIELDS)
    f = F.col("_f")
    t = t.select(
        *keep,
        digits_to_long(field(f, 2)).alias("ip_start"),
        digits_to_long(field(f, 3)).alias("ip_end"),
        F.concat_ws("-", *[field(f, i) for i in range(4, 9)]).alias("location"),
        field(f, 13).alias("longitude"),
        field(f, 14).alias("latitude"),
    )
    return t.where(F.col("ip_start").isNotNull() & F.col("ip_end").isNotNull())


def extract_ip_numbers(lines: DataFrame) -> DataFrame:
    """Address (field 1 of a pipe-separated line) and its IPv4 number, NULL when malformed."""
    keep = [c for c in ("path", "line_no") if c in lines.columns]
    ip = field(split_fields(F.col("value"), "|"), 1)
    with_ip = compute_once(lines, keep, ip=ip)
    return compute_once(with_ip, [*keep, "ip"], ip_num=ipv4_number(F.col("ip")))


def expanded_ranges(ranges: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """One row per (range, bucket it touches) within the address space."""
    end = F.least(F.col("ip_end"), F.lit(LAST_ADDRESS))
    first = F.shiftright("ip_start", bucket_bits)
    last = F.shiftright(end, bucket_bits)
    return ranges.where((F.col("ip_start") <= end) & (F.col("ip_start") >= 0)).withColumn(
        "_bucket", F.explode(F.sequence(first, last))
    )


def geolocate(
    df: DataFrame,
    ranges: DataFrame,
    ip_col: str = "ip_num",
    how: str = "left",
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Add ``location``, ``longitude`` and ``latitude`` for every range holding ``ip_col``.

    ``how="left"`` keeps rows without a match (NULL location); ``"inner"``
    drops them.
    """
    dim = expanded_ranges(ranges.select("ip_start", "ip_end", "location", "longitude", "latitude"), bucket_bits)
    probe = df.withColumn("_probe_bucket", F.shiftright(F.col(ip_col), bucket_bits))
    cond = (probe["_probe_bucket"] == dim["_bucket"]) & probe[ip_col].between(dim["ip_start"], dim["ip_end"])
    joined = probe.join(dim, cond, how)
    return joined.select(*df.columns, "location", "longitude", "latitude")


def hits_by_location(located: DataFrame) -> DataFrame:
    """Matched rows per coordinate pair; ranges sharing coordinates merge."""
    return (
        located.where(F.col("location").isNotNull())
        .groupBy("longitude", "latitude")
        .agg(F.count(F.lit(1)).alias("total_count"))
    )
