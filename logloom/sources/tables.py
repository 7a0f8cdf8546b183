"""Access to input tables stored as Parquet, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    Columns are pruned and filters pushed into the Parquet scan by Catalyst,
    so callers select only what they use.
    """
    return spark.read.parquet(table_path(data_dir, name))
