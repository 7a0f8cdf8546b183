"""Word-count queries over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import text as X
from logloom.session import new_work_dir, pin_utc
from logloom.sources.tables import read_table


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, "text_lines").select("path", "line_no", "value", "received_at")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word token of every line."""
    return X.tokenize(text_lines(spark, data_dir).select("path", "line_no", "value"))


def word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all lines."""
    return X.word_count(text_lines(spark, data_dir).select("value"))


def word_count_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words ranked by count, highest first."""
    return X.rank_words(word_count_files(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words."""
    return X.approx_distinct_words(text_lines(spark, data_dir).select("value"))


def text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which files and lines each word stands, and how telling it is there, as stored for lookups."""
    path = new_work_dir(spark, "text_index")
    X.write_index(X.text_index(text_lines(spark, data_dir)), path)
    return spark.read.parquet(path)
