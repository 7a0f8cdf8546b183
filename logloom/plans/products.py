"""Product queries over click messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import products as P
from logloom.plans.rules import parse_click_log


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: users who browse it, who go on to click it, and who then buy it."""
    return P.purchase_funnel(P.product_clicks(parse_click_log(spark, data_dir)))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that interest the same users, as the basis for recommendations."""
    return P.related_products(P.product_clicks(parse_click_log(spark, data_dir)))


def purchase_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each purchase, the user's last click on the product before it and the site that it came from."""
    return P.purchase_last_click(P.product_messages(parse_click_log(spark, data_dir)))


def product_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products users' ways through the shop lead to."""
    return P.product_importance(P.product_messages(parse_click_log(spark, data_dir)))
