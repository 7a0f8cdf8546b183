"""Mobile traffic capture records: per-phone totals, provinces and rankings.

A record is a tab-separated line whose phone is field 1 and whose upload
and download byte counts are the third and second fields from the end, so
records of different widths are read alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.fields import field, field_from_end, split_fields, strip_bom, with_fields
from logloom.functions.numbers import digits_to_long
from logloom.operators.ranking import global_rank, top_per_group

MIN_FIELDS = 5

# Province code of a phone by its first three characters; anything else is 5.
PROVINCE_PREFIXES = {"135": 0, "136": 1, "137": 2, "138": 3, "139": 4}
OTHER_PROVINCE = 5


def parse_flow_records(lines: DataFrame) -> DataFrame:
    """Typed flow records; short lines and non-numeric byte counts are dropped."""
    keep = [c for c in ("path", "line_no") if c in lines.columns]
    f = split_fields(strip_bom(F.col("value")), "\t")
    t = with_fields(lines, f, keep=keep).where(F.size("_f") >= MIN_FIELDS)
    t = t.select(
        *keep,
        field(F.col("_f"), 1).alias("phone"),
        digits_to_long(field_from_end(F.col("_f"), 3)).alias("up_flow"),
        digits_to_long(field_from_end(F.col("_f"), 2)).alias("down_flow"),
    ).where(F.col("up_flow").isNotNull() & F.col("down_flow").isNotNull())
    return t.withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))


def traffic_totals(flow: DataFrame) -> DataFrame:
    """Per phone: summed upload, summed download and their total."""
    agg = flow.groupBy("phone").agg(F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow"))
    return agg.withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))


def assign_province(df: DataFrame, prefixes: dict[str, int] | None = None, default: int = OTHER_PROVINCE) -> DataFrame:
    """Add ``province`` from the first three characters of ``phone``."""
    prefixes = PROVINCE_PREFIXES if prefixes is None else prefixes
    lookup = F.create_map(*[x for k, v in prefixes.items() for x in (F.lit(k), F.lit(v))])
    prefix = F.when(F.length("phone") >= 3, F.substring("phone", 1, 3))
    code = F.coalesce(F.try_element_at(lookup, prefix), F.lit(default)).cast("int")
    return df.withColumn("province", code)


def rank_traffic(totals: DataFrame) -> DataFrame:
    """Phones by total traffic, highest first, ties by phone; the total recomputed."""
    t = totals.withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))
    ranked = global_rank(t, [F.desc("total_flow"), F.asc("phone")])
    return ranked.select("rank", "phone", "up_flow", "down_flow", "total_flow")


def traffic_by_province(provinces: DataFrame) -> DataFrame:
    return provinces.groupBy("province").agg(
        F.count(F.lit(1)).alias("phones"),
        F.sum("up_flow").alias("up_flow"),
        F.sum("down_flow").alias("down_flow"),
        F.sum("total_flow").alias("total_flow"),
    )


def top_phones_per_province(provinces: DataFrame, k: int = 3) -> DataFrame:
    top = top_per_group(provinces, ["province"], [F.desc("total_flow"), F.asc("phone")], k)
    return top.select("province", "rank", "phone", "total_flow")
