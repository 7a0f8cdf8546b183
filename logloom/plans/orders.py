"""Order dashboard queries over payment messages captured from the message bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import orders as O
from logloom.session import pin_utc
from logloom.sources.tables import read_table


def payment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    records = read_table(spark, data_dir, "topic_records").select("topic", "partition", "offset", "value")
    return O.payment_json(records)


def parse_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payments, one per readable message, repeated deliveries included."""
    return O.parse_payments(payment_records(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_totals(parse_payments(spark, data_dir))


def orders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.orders_by_category(parse_payments(spark, data_dir))


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales along the category tree, each category under its parent."""
    return O.category_tree(parse_payments(spark, data_dir))


def orders_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.orders_by_shop(parse_payments(spark, data_dir))


def orders_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.orders_by_product(parse_payments(spark, data_dir))


def order_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_dashboard(parse_payments(spark, data_dir))


def top_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.top_shops(parse_payments(spark, data_dir), 10)


def orders_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.orders_by_province(parse_payments(spark, data_dir))


def republish_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyless JSON messages that republishing the parsed payments sends."""
    return O.payment_messages(parse_payments(spark, data_dir))


def payment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment messages the parser sets aside: NULL values and text that is not a JSON object."""
    return O.rejected_payments(payment_records(spark, data_dir)).select("partition", "offset", "json")
