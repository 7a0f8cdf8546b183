"""Plain-text and delimited-text folders, the interchange format of the jobs.

Delimited files carry no header, quoting or escaping: fields are joined by a
separator (tab, pipe or ``\\001``) and NULL is written as an empty field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.functions.fields import field, split_fields, strip_bom
from logloom.functions.numbers import digits_to_int, digits_to_long
from logloom.functions.times import OUTPUT_TIME_FORMAT, format_log_time

FIELD_SEP = "\u0001"


def read_lines(spark: SparkSession, path: str, with_source: bool = False) -> DataFrame:
    """One row per line of the files under ``path``; a leading BOM is removed.

    Blank lines are kept.  With ``with_source`` the file name is added as
    ``path``.
    """
    df = spark.read.text(path)
    out = df.select(strip_bom(F.col("value")).alias("value"))
    if with_source:
        out = df.select(
            F.col("_metadata.file_path").alias("path"), strip_bom(F.col("value")).alias("value")
        )
    return out


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.LongType):
        return digits_to_long(text)
    if isinstance(data_type, T.IntegerType):
        return digits_to_int(text)
    if isinstance(data_type, T.BooleanType):
        return text == F.lit("true")
    if isinstance(data_type, T.TimestampType):
        return F.try_to_timestamp(text, F.lit(OUTPUT_TIME_FORMAT))
    return text.try_cast(data_type)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str,
    schema: T.StructType,
    min_fields: int | None = None,
    positions: list[int] | None = None,
) -> DataFrame:
    """Read separator-delimited text by position into ``schema``.

    Field ``positions[i]`` (default ``i``) becomes column ``i``.  Empty fields
    stay empty text in text columns and become NULL in others; fields that are
    missing or empty at the end of a line are NULL.  Numbers must be ASCII digits, booleans are true only for ``true``.  Lines with fewer than
    ``min_fields`` fields are dropped.
    """
    lines = read_lines(spark, path)
    f = split_fields(F.col("value"), sep)
    lines = lines.select(f.alias("f"))
    if min_fields is not None:
        lines = lines.where(F.size("f") >= min_fields)
    cols = []
    positions = positions or list(range(len(schema.fields)))
    for pos, fld in zip(positions, schema.fields):
        raw = field(F.col("f"), pos)
        if not isinstance(fld.dataType, T.StringType):
            raw = F.when(raw != F.lit(""), raw)
        cols.append(_typed(raw, fld.dataType).alias(fld.name))
    return lines.select(*cols)


def _as_text(df: DataFrame, name: str) -> Column:
    data_type = df.schema[name].dataType
    c = F.col(name)
    if isinstance(data_type, T.TimestampType):
        c = format_log_time(c)
    elif isinstance(data_type, T.BooleanType):
        c = F.when(c, F.lit("true")).when(~c, F.lit("false"))
    else:
        c = c.cast("string")
    return F.coalesce(c, F.lit(""))


def delimited_text(df: DataFrame, sep: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``value`` line per row: columns joined by ``sep``, NULL as empty."""
    columns = list(columns or df.columns)
    return df.select(F.concat_ws(sep, *[_as_text(df, c) for c in columns]).alias("value"))


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = FIELD_SEP,
    columns: Sequence[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write rows as delimited text; by default refuse an existing output folder."""
    delimited_text(df, sep, columns).write.mode(mode).text(path)


def write_tuples(df: DataFrame, path: str, key: str, value: str, mode: str = "errorifexists") -> None:
    """Write ``(key,value)`` lines, the textual form of pairs."""
    df.select(
        F.format_string("(%s,%s)", F.col(key).cast("string"), F.col(value).cast("string")).alias("value")
    ).write.mode(mode).text(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: str,
    sort_by: Sequence[str],
    sep: str = "\t",
    mode: str = "errorifexists",
) -> None:
    """Write one folder per value of ``by`` (``by=<value>``), rows sorted by ``sort_by``.

    Rows are range-partitioned on ``(by, *sort_by)`` and sorted inside each
    partition, so a large value is spread over several tasks and files whose
    names follow the sort order; a value without rows gets no folder.
    """
    payload = [c for c in df.columns if c != by]
    keys = [F.col(c).alias(f"__s_{c}") for c in sort_by]
    text = df.select(
        F.col(by),
        F.concat_ws(sep, *[_as_text(df, c) for c in payload]).alias("value"),
        *keys,
    )
    order = [by, *[f"__s_{c}" for c in sort_by]]
    (
        text.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(by, "value")
        .write.mode(mode)
        .partitionBy(by)
        .text(path)
    )
