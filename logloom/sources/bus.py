"""Message-bus records: decoding what the bus delivers and encoding what is published.

Records have the bus's columns ``key, value, topic, partition, offset,
timestamp``; keys and values are bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.encoding import utf8_text


def read_topic(spark: SparkSession, servers: str, topics: str) -> DataFrame:
    """A bounded read of topics (everything currently retained)."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
        .load()
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (invalid bytes become U+FFFD)."""
    return records.withColumn("key", utf8_text(F.col("key"))).withColumn("value", utf8_text(F.col("value")))


def keyless_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows shaped for publishing: a NULL key and a text value."""
    return df.select(F.lit(None).cast("string").alias("key"), F.col(value_col).cast("string").alias("value"))


def write_topic(df: DataFrame, servers: str, topic: str, value_col: str = "value") -> None:
    """Publish keyless messages, acknowledged by all in-sync replicas."""
    (
        keyless_messages(df, value_col)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", "all")
        .option("topic", topic)
        .save()
    )
