"""IP geolocation queries over the request log and the address-range table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.fields import compute_once, field, split_fields
from logloom.functions.net import ipv4_number
from logloom.operators import geo as G
from logloom.operators.sessions import page_views, visits
from logloom.operators.weblog import clean_access_log, valid_requests
from logloom.session import pin_utc
from logloom.sources.tables import read_table

REQUEST_TIME_SHAPE = r"^[0-9]{14}$"


def parse_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric bounds, location and coordinates of each well-formed range line."""
    pin_utc(spark)
    return G.parse_ip_ranges(read_table(spark, data_dir, "ip_ranges").select("line_no", "value"))


def extract_ip_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request line's address and its IPv4 number."""
    pin_utc(spark)
    return G.extract_ip_numbers(read_table(spark, data_dir, "ip_requests").select("path", "line_no", "value"))


def geolocate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with each range holding its address; unlocated requests kept with NULLs."""
    return G.geolocate(extract_ip_numbers(spark, data_dir), parse_ip_ranges(spark, data_dir), how="left")


def ip_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located requests per coordinate pair."""
    located = G.geolocate(
        extract_ip_numbers(spark, data_dir).select("ip_num"), parse_ip_ranges(spark, data_dir), how="inner"
    )
    return G.hits_by_location(located)


def requests_by_location_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located requests per day (from the request time) and coordinate pair."""
    pin_utc(spark)
    lines = read_table(spark, data_dir, "ip_requests").select("value")
    f = split_fields(F.col("value"), "|")
    stamp = field(f, 0)
    day = F.to_date(F.when(stamp.rlike(REQUEST_TIME_SHAPE), F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss"))))
    req = compute_once(lines, [], day=day, ip_num=ipv4_number(field(f, 1))).where(F.col("day").isNotNull())
    located = G.geolocate(req, parse_ip_ranges(spark, data_dir), how="inner")
    return located.groupBy("day", "longitude", "latitude").agg(F.count(F.lit(1)).alias("total_count"))


def visits_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and their page views per coordinate pair of the visit's address."""
    pin_utc(spark)
    access = read_table(spark, data_dir, "access_log").select("path", "line_no", "value")
    v = visits(page_views(valid_requests(clean_access_log(access))))
    v = compute_once(v, ["page_visits"], ip_num=ipv4_number(F.col("remote_addr")))
    located = G.geolocate(v, parse_ip_ranges(spark, data_dir), how="inner")
    return located.groupBy("longitude", "latitude").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("page_visits").alias("page_views")
    )
