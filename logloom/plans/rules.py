"""Click-rule queries: parsing, rule matching and per-rule counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import rules as R
from logloom.session import pin_utc
from logloom.sources.tables import read_table


def click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, "click_log").select("msg_id", "received_at", "value")


def parse_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 fields of every well-formed click message, repeats kept."""
    return R.parse_click_log(click_messages(spark, data_dir))


def active_rule_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active rules with their conditions."""
    pin_utc(spark)
    return R.active_rule_conditions(read_table(spark, data_dir, "log_rules"), read_table(spark, data_dir, "rule_conditions"))


def rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_table(read_table(spark, data_dir, "log_rules"), read_table(spark, data_dir, "rule_conditions"))


def rule_matches_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.match_rules(parse_click_log(spark, data_dir), rule_table(spark, data_dir))


def rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per click and active rule it matches."""
    return rule_matches_full(spark, data_dir).select("msg_id", "received_at", "job_id", "user_name")


def rule_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and exact unique users per rule and day."""
    return R.rule_pv_uv(rule_matches(spark, data_dir))


def approx_rule_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and estimated unique users per rule and day."""
    return R.approx_rule_pv_uv(rule_matches(spark, data_dir))


def rule_minute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute page views and unique users per rule name."""
    return R.rule_minute_report(rule_matches_full(spark, data_dir))


def click_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click messages set aside for not having exactly 13 fields."""
    return R.rejected_clicks(click_messages(spark, data_dir))
