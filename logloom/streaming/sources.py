"""Streaming sources.

Tables arrive as Parquet files in a landing folder; a stream picks up new
files as they land (``table_stream``).  Message-bus topics, text sockets and
collector events have their own readers; all return the columns the
batch transforms expect.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.encoding import utf8_text
from logloom.schemas import TABLES


def table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``folder``.

    A table is one file ``name.parquet``, several files ``name*.parquet``, or
    a folder of part files with such a name, so one landing folder can hold
    several tables.  The schema is explicit.
    """
    reader = spark.readStream.format("parquet").schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(os.path.join(folder, f"{name}*.parquet"))


def topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    receivers: int = 1,
) -> DataFrame:
    """Subscribe to a message-bus topic; returns the record columns of the bus.

    Offsets are tracked in the query's checkpoint, so a restarted query
    resumes where it stopped.  Partitions added to the topic later are read
    too.  At least ``receivers`` tasks read a batch.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("minPartitions", receivers)
        .option("startingOffsets", starting_offsets)
        .load()
        .select("key", "value", "topic", "partition", "offset", "timestamp")
    )


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket, stamped with their arrival time as ``received_at``."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
        .select("value", F.col("timestamp").alias("received_at"))
    )


def decode_text(binary: str = "value", alias: str = "value"):
    """UTF-8 text of a binary column; invalid bytes become U+FFFD."""
    return utf8_text(F.col(binary)).alias(alias)


def read_event_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines carried by collector events landing in ``folder``."""
    return event_bodies(table_stream(spark, folder, "flume_events"))


def event_bodies(events: DataFrame) -> DataFrame:
    """Lines carried by collector events: the body decoded as UTF-8, headers ignored."""
    return events.select(decode_text("body", "value"))


def topic_lines(records: DataFrame, topic: str) -> DataFrame:
    """Non-null messages of ``topic`` as text lines, with the record time."""
    return records.where((F.col("topic") == topic) & F.col("value").isNotNull()).select(
        decode_text("value", "value"), "timestamp", "partition", "offset"
    )


def union_sources(streams: list[DataFrame]) -> DataFrame:
    """Bag union of streams; duplicates stay."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
