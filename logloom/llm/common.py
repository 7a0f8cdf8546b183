"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import logloom
from logloom.session import new_work_dir, work_root

# The ASCII white space that separates words, as a character class.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """The column called exactly ``name``, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(df: DataFrame, made: Iterable[str] = ()) -> Column:
    """All columns of ``df`` as one struct ``doc``, leaving out names in ``made``.

    Operators carry their input in this struct, so no column of it can clash
    with a working column; a result column replaces an input column of its name.
    """
    taken = {name.lower() for name in made}
    kept = [column(c) for c in df.columns if c.lower() not in taken]
    return F.struct(*kept).alias("doc")


def renamed(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with columns called c0, c1, ..., and those names by the old ones.

    For results that must keep every input column, whatever its name.
    """
    names = [f"c{i}" for i in range(len(df.columns))]
    return df.toDF(*names), dict(zip(df.columns, names))


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    What follows reads the files, so a lost executor costs no recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pinned(df: DataFrame) -> DataFrame:
    """Checkpoint a small table in the shared work folder; Spark cleans it up when it is no longer used."""
    work_root(df.sparkSession)
    return df.checkpoint()


@cache
def _library_archive() -> str:
    root = os.path.dirname(os.path.dirname(os.path.abspath(logloom.__file__)))
    name = os.path.join(tempfile.mkdtemp(prefix="logloom-code-"), "logloom")
    return shutil.make_archive(name, "zip", root, "logloom")


def with_library(spark: SparkSession) -> SparkSession:
    """Let Python code on the executors import this library, wherever it is installed on the driver."""
    path = _library_archive()
    if os.path.basename(path) not in {os.path.basename(f) for f in spark.sparkContext.listFiles}:
        spark.sparkContext.addPyFile(path)
    return spark
