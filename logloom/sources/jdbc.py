"""Relational tables over JDBC: the rule store and the location-count table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Load a table; filters and column selections are pushed into the database's query."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    column_types: str | None = None,
    batch_size: int = 1000,
    properties: dict | None = None,
) -> None:
    """Append rows in batched inserts; a failing write raises.

    ``column_types`` sets the column types used when the table is created
    (``createTableColumnTypes``), e.g. ``"longitude VARCHAR(32)"``.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
