"""Word tokens and counts over lines of text.

Tokens come from splitting a line on single spaces (U+0020): inner and
leading empty tokens are the empty word, trailing ones are dropped, an
empty line is one empty token and a line of spaces has none.  Tabs and
other white space are part of words; case, punctuation and Unicode form
are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.fields import split_fields
from logloom.operators.ranking import global_rank, top_per_group


def tokens(value: str = "value"):
    return split_fields(F.col(value), " ")


def tokenize(lines: DataFrame, keep=("path", "line_no")) -> DataFrame:
    """One row per token: the line's kept columns, ``pos`` (0-based) and ``word``."""
    keep = [c for c in keep if c in lines.columns]
    return lines.select(*keep, F.posexplode(tokens()).alias("pos", "word")).withColumn("pos", F.col("pos").cast("int"))


def words(lines: DataFrame, keep=()) -> DataFrame:
    """One row per token with only the word (and any kept columns)."""
    keep = [c for c in keep if c in lines.columns]
    return lines.select(*keep, F.explode(tokens()).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each word; partial counts are combined before the shuffle."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def rank_words(counts: DataFrame, by: str = "count") -> DataFrame:
    """Words ranked from 1: by count, highest first, ties by word in byte order; or ``by="word"`` in key order."""
    order = [F.desc("count"), F.asc("word")] if by == "count" else [F.asc("word")]
    ranked = global_rank(counts, order)
    return ranked.select("rank", "word", "count")


def top_words_per_window(window_counts: DataFrame, k: int | None = 3, window_col: str = "window_start") -> DataFrame:
    """Each window's words by count, highest first (ties by word), numbered; the first ``k`` or all."""
    order = [F.desc("count"), F.asc("word")]
    if k is None:
        w = Window.partitionBy(window_col).orderBy(*order)
        return window_counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return top_per_group(window_counts, [window_col], order, k)


def token_count(lines: DataFrame) -> DataFrame:
    """Number of tokens (not lines)."""
    return lines.agg(F.coalesce(F.sum(F.size(tokens())), F.lit(0)).cast("bigint").alias("tokens"))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words, in one pass and fixed memory."""
    return words(lines).agg(F.approx_count_distinct("word", rsd).cast("double").alias("words_estimate"))


def interval_start(ts_col: str, seconds: int):
    """Start of the epoch-aligned interval of ``seconds`` holding the timestamp."""
    return F.window(F.col(ts_col), f"{seconds} seconds").start


def counts_per_interval(lines: DataFrame, ts_col: str, seconds: int, name: str = "batch_start") -> DataFrame:
    """Word counts within each epoch-aligned interval of ``ts_col``."""
    return (
        words(lines, keep=(ts_col,))
        .groupBy(interval_start(ts_col, seconds).alias(name), "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def tokens_per_interval(lines: DataFrame, ts_col: str, seconds: int) -> DataFrame:
    """Token totals per epoch-aligned interval holding at least one line."""
    return lines.groupBy(interval_start(ts_col, seconds).alias("batch_start")).agg(
        F.sum(F.size(tokens())).cast("bigint").alias("tokens")
    )


def text_index(lines: DataFrame) -> DataFrame:
    """For each word and file: how often it occurs there, in which lines, and its weight.

    The weight is the number of occurrences times the logarithm of the share of
    files that hold the word, inverted: a word that stands in every file tells
    nothing.  Occurrences are counted per line before they are gathered, so a
    common word sends no more rows than the file has lines.
    """
    found = words(lines, keep=("path", "line_no")).where(F.col("word") != "")
    by_line = found.groupBy("word", "path", "line_no").agg(F.count("*").alias("n"))
    entries = by_line.groupBy("word", "path").agg(
        F.sum("n").alias("occurrences"), F.sort_array(F.collect_list("line_no")).alias("lines")
    )
    files = lines.agg(F.count_distinct("path").alias("files"))
    holders = by_line.select("word", "path").distinct().groupBy("word").agg(F.count("*").alias("holders"))
    weight = F.col("occurrences") * F.ln(F.col("files") / F.col("holders"))
    return entries.join(holders, "word").crossJoin(F.broadcast(files)).select("word", "path", "occurrences", "lines", weight.alias("weight"))


def write_index(index: DataFrame, path: str) -> None:
    """Store an index sorted by word, with filters that tell which parts of a file can hold one."""
    ordered = index.repartitionByRange("word", "path").sortWithinPartitions("word", "path")
    ordered.write.option("parquet.bloom.filter.enabled#word", "true").option("parquet.block.size", INDEX_BLOCK).parquet(path)


INDEX_BLOCK = 8 << 20  # bytes that a lookup reads at least


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """Where a word stands, most telling files first; only blocks that may hold it are read."""
    return spark.read.parquet(path).where(F.col("word") == word).orderBy(F.desc("weight"), "path")
