"""Exact duplicates found by sorting the documents' contents.

Texts are compared without white space.  Sampled splitters divide the rows
into ranges of their normalised text, each range is sorted with spilling to
disk, and a row is compared in full with its neighbour, which is where equal
texts end up.  The splitters use the first characters and a digest of a text,
so what is sampled stays small however long the texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.common import SPACE, packed, renamed, saved

RESULT = ("keep_id", "group_size", "kept", "text_sha256")

# A text that more than one row in HOT_PART has is sorted in slices of about
# that size.  There can be at most HOT_PART such texts, and twice as many slices.
HOT_PART = 1000


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    usual = F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))
    return F.when(text.rlike(r"[\t\x0B\f\r]"), F.regexp_replace(text, SPACE, "")).otherwise(usual)


def mark_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with equal normalised text, the one with the longest original text
    stays, then the one with the smallest ``key`` (null last); exactly one row
    of a group has ``kept``, also where rows are repeated.  Empty and null
    texts form one group.  An empty table gives an empty result.
    """
    body = F.col("doc")[text]
    rows = docs.select(packed(docs, set(RESULT) - {text, key})).select(
        "doc", F.xxhash64(normalised(body)).alias("digest"), F.left(normalised(body), F.lit(32)).alias("head")
    )
    total = docs.count()
    hot = (
        rows.groupBy("digest")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") * HOT_PART > total)
        .select("digest", F.ceil(F.col("n") * HOT_PART / F.lit(max(total, 1))).alias("slices"))
    )
    dealt = rows.join(F.broadcast(hot), "digest", "left").withColumn(
        "slice", F.coalesce(F.pmod(F.xxhash64(F.col("doc")[key]), F.col("slices")), F.lit(0))
    )

    # The ranges keep equal (head, digest, slice) together, so the window below needs no other shuffle.
    near = Window.partitionBy("head", "digest", "slice", "norm").orderBy(
        F.desc("length"), F.asc_nulls_last("id"), F.col("doc")[text]
    )
    whole = near.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.row_number().over(near) == 1
    runs = (
        dealt.repartitionByRange("head", "digest", "slice")
        .withColumn("norm", normalised(body))
        .withColumn("id", F.col("doc")[key])
        .withColumn("length", F.coalesce(F.length(body), F.lit(0)))
        .withColumn("first", first)
        .withColumn("keep", F.first("id").over(whole))
        .withColumn("longest", F.first("length").over(whole))
        .withColumn("n", F.count("*").over(whole))
        .select(
            "doc",
            "slice",
            "first",
            "keep",
            "longest",
            "n",
            F.sha2("norm", 256).alias("sha"),
            F.when(F.col("slices").isNotNull() & F.col("first"), F.col("norm")).alias("hot_text"),
        )
    )
    runs = saved(runs, "content-sort")

    # One row for each slice of a hot text: few rows, compared in full again.
    same = Window.partitionBy("hot_text").orderBy(F.desc("longest"), F.asc_nulls_last("keep"), "slice")
    all_same = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    merged = runs.where(F.col("hot_text").isNotNull()).select(
        "sha",
        "slice",
        (F.row_number().over(same) == 1).alias("leads"),
        F.first("keep").over(all_same).alias("group_keep"),
        F.sum("n").over(all_same).alias("group_n"),
    )
    made = {
        "keep_id": F.when(F.col("leads").isNull(), F.col("keep")).otherwise(F.col("group_keep")),
        "group_size": F.coalesce("group_n", "n"),
        "kept": F.col("first") & F.coalesce("leads", F.lit(True)),
        "text_sha256": F.col("sha"),
    }
    return runs.join(F.broadcast(merged), ["sha", "slice"], "left").select(
        "doc.*", *(made[name].alias(name) for name in RESULT)
    )


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts, and its own columns only."""
    rows, names = renamed(docs)
    kept = mark_copies(rows, names[text], names[key]).where("kept")
    return kept.select(*rows.columns).toDF(*docs.columns)
