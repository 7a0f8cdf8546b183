"""Traffic capture queries: flow records, per-phone totals, provinces and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import traffic as T
from logloom.session import pin_utc
from logloom.sources.tables import read_table


def traffic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, "traffic_records").select("path", "line_no", "value")


def parse_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flow records of every parseable capture line."""
    return T.parse_flow_records(traffic_lines(spark, data_dir))


def phone_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload, download and total bytes per phone."""
    return T.traffic_totals(parse_flow_records(spark, data_dir).select("phone", "up_flow", "down_flow"))


def phone_traffic_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones ranked by total traffic, highest first."""
    return T.rank_traffic(phone_traffic_totals(spark, data_dir))


def province_traffic_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-phone totals with the province chosen by the phone's prefix."""
    totals = T.assign_province(phone_traffic_totals(spark, data_dir))
    return totals.select("province", "phone", "up_flow", "down_flow", "total_flow")


def traffic_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones and traffic per province."""
    return T.traffic_by_province(province_traffic_files(spark, data_dir))


def top_phones_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three heaviest phones of each province."""
    return T.top_phones_per_province(province_traffic_files(spark, data_dir), 3)
