"""Sparse wide-column tables held as long-form cells.

A cell is ``(row_key, family, qualifier, value, version)``; the table keeps
every version and reads resolve each ``(row_key, family, qualifier)`` to
its newest version.  Row keys compare in byte order, so ``uid_00_100`` lies
between ``uid_00_10`` and ``uid_00_19``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.operators.ranking import global_rank
from logloom.operators.runs import with_next

USER_FAMILIES = ("base_info", "extra_info")
CELL_COLUMNS = ("row_key", "family", "qualifier", "value", "version")
CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("version", T.LongType()),
    ]
)
FAMILIES_DIR = "_families"
CELLS_DIR = "cells"


def declared_cells(puts: DataFrame, families: Sequence[str] = USER_FAMILIES) -> DataFrame:
    """Puts to declared families, exact repeats stored once; all versions kept."""
    return puts.where(F.col("family").isin(list(families))).select(*CELL_COLUMNS).dropDuplicates()


def undeclared_puts(puts: DataFrame, families: Sequence[str] = USER_FAMILIES) -> DataFrame:
    """Puts set aside because their family is not declared."""
    return puts.where(~F.col("family").isin(list(families)))


def current_cells(cells: DataFrame) -> DataFrame:
    """Newest version of each cell; equal versions resolved by the greater value, NULL lowest.

    ``max(struct(version, value))`` is a partial aggregate, so a row key that
    receives a large share of the puts is reduced before the shuffle.
    """
    agg = cells.groupBy("row_key", "family", "qualifier").agg(F.max(F.struct("version", "value")).alias("_v"))
    return agg.select("row_key", "family", "qualifier", F.col("_v.value").alias("value"), F.col("_v.version").alias("version"))


CELL = ("row_key", "family", "qualifier")
DAY_MS = 86_400_000


def cell_history(cells: DataFrame, bucket_width: int = DAY_MS) -> DataFrame:
    """From which version (``valid_from``) to which (``valid_to``, null for the newest) each cell held each value.

    Of values with one version the greatest counts, as in :func:`current_cells`.
    """
    values = cells.groupBy(*CELL, F.col("version").alias("valid_from")).agg(F.max("value").alias("value"))
    history = with_next(values, CELL, ["valid_from"], F.col("valid_from"), bucket_width, "valid_to")
    return history.select(*CELL, "value", "valid_from", "valid_to")


def cells_as_of(history: DataFrame, version: int) -> DataFrame:
    """The cells as they were at a version, from :func:`cell_history`."""
    held = (F.col("valid_from") <= version) & (F.col("valid_to").isNull() | (F.col("valid_to") > version))
    return history.where(held).select(*CELL, "value", F.col("valid_from").alias("version"))


def upsert_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply puts to a table of cells: each put replaces the cell at its row, family and qualifier."""
    return current_cells(cells.select(*CELL_COLUMNS).unionByName(puts.select(*CELL_COLUMNS)))


def get_cells(
    cells: DataFrame, keys: Sequence[str] | DataFrame, family: str | None = None, qualifier: str | None = None
) -> DataFrame:
    """Cells of the given row keys, optionally narrowed to a family or one column of it.

    ``keys`` is a list of row keys or a one-column DataFrame of them (joined
    as a semi-join).  A qualifier needs a family.
    """
    if qualifier is not None and family is None:
        raise ValueError("a qualifier needs a family")
    if isinstance(keys, DataFrame):
        out = cells.join(keys.select(F.col(keys.columns[0]).alias("row_key")).distinct(), "row_key", "left_semi")
    else:
        out = cells.where(F.col("row_key").isin(list(keys)))
    if family is not None:
        out = out.where(F.col("family") == family)
    if qualifier is not None:
        out = out.where(F.col("qualifier") == qualifier)
    return out.select(*CELL_COLUMNS)


def scan_cells(cells: DataFrame, start: str | None = None, stop: str | None = None, where=None) -> DataFrame:
    """Cells with ``start <= row_key < stop`` in byte order, numbered by ``pos``.

    Both bounds are needed for a range; with either missing every row is
    scanned.  ``where`` is an optional extra filter column.
    """
    out = cells
    if start is not None and stop is not None:
        out = out.where((F.col("row_key") >= start) & (F.col("row_key") < stop))
    if where is not None:
        out = out.where(where)
    ranked = global_rank(out, [F.asc("row_key"), F.asc("family"), F.asc("qualifier")], "pos")
    return ranked.select("pos", *CELL_COLUMNS)


def filter_cells_by_value(cells: DataFrame, value: bytes) -> DataFrame:
    """Cells whose value equals ``value`` byte for byte."""
    return cells.where(F.col("value") == F.lit(bytearray(value))).select(*CELL_COLUMNS)


def assemble_rows(cells: DataFrame) -> DataFrame:
    """One record per row key with its cells sorted by family, then qualifier."""
    cell = F.struct("family", "qualifier", "value", "version")
    return cells.groupBy("row_key").agg(F.sort_array(F.collect_list(cell)).alias("cells"))


# --- the stored table -------------------------------------------------------


def create_cell_table(spark: SparkSession, path: str, families: Sequence[str] = USER_FAMILIES) -> list[str]:
    """Create the table at ``path`` with its families if absent; return the declared families."""
    fam_path = os.path.join(path, FAMILIES_DIR)
    try:
        existing = spark.read.parquet(fam_path)
        return [r["family"] for r in existing.collect()]
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    # The empty cells come first, so that a table with families can always be read.
    spark.createDataFrame([], CELL_SCHEMA).write.mode("append").partitionBy("family").parquet(os.path.join(path, CELLS_DIR))
    spark.createDataFrame([(f,) for f in families], "family string").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(fam_path)
    return list(families)


def store_cells(spark: SparkSession, puts: DataFrame, path: str, families: Sequence[str] = USER_FAMILIES) -> DataFrame:
    """Append puts to the table at ``path`` (created if absent); return the puts set aside.

    Cells are written partitioned by family and range-partitioned and sorted
    by row key, so a key-range scan reads few row groups.  Puts that the table
    already holds are not stored again; only cells in the key range of the puts
    are read to find them.
    """
    declared = create_cell_table(spark, path, families)
    cells = declared_cells(puts, declared)
    first, last = puts.agg(F.min("row_key"), F.max("row_key")).first()
    stored = read_cells(spark, path).where(F.col("row_key").between(first, last) | F.col("row_key").isNull())
    cells = cells.join(stored, [cells[c].eqNullSafe(stored[c]) for c in CELL_COLUMNS], "left_anti")
    (
        cells.repartitionByRange("family", "row_key")
        .sortWithinPartitions("family", "row_key")
        .write.mode("append")
        .partitionBy("family")
        .parquet(os.path.join(path, CELLS_DIR))
    )
    return undeclared_puts(puts, declared)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """All stored versions of the table at ``path``."""
    df = spark.read.schema(CELL_SCHEMA).parquet(os.path.join(path, CELLS_DIR))
    return df.select(*CELL_COLUMNS)
