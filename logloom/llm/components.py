"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.common import pinned


def _links(df: DataFrame, high, low) -> DataFrame:
    """Distinct links from a larger to a smaller node."""
    return df.select(high.alias("high"), low.alias("low")).where("high != low").distinct()


def _mark(links: DataFrame) -> tuple:
    """Two tables of distinct links are taken as equal when their sizes and sums of hashes are."""
    mixed = F.xxhash64("high", "low")
    return tuple(
        links.agg(
            F.count("*"), F.sum(mixed.cast("decimal(38,0)")), F.sum(F.xxhash64(mixed).cast("decimal(38,0)"))
        ).first()
    )


def component_roots(links: DataFrame) -> DataFrame:
    """``node``, ``root``: every linked node but the smallest of each component, with that smallest node.

    ``links`` has two columns of the same orderable type.  Each round first
    links a node's larger neighbours, then its smaller ones, to the smallest
    of its neighbourhood.  The number of links never grows, chains shorten
    by halves, and every round is saved in the shared work folder.
    """
    a, b = (F.col(c) for c in links.columns)
    links = pinned(_links(links, F.greatest(a, b), F.least(a, b)))
    before = None
    while (now := _mark(links)) != before:
        before = now
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select(F.col("low"), F.col("high"))
        )
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = _links(both.join(least, "node").where("other > node"), F.col("other"), F.col("least"))
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high")
        links = pinned(
            _links(
                smaller.select("low", "least").union(least.select("high", "least")),
                F.col("low"),
                F.col("least"),
            )
        )
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
