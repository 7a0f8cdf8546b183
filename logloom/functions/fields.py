"""Splitting delimited text the way line-oriented log tools do.

Log and capture formats are split on one literal separator character.
Inner and leading empty fields are kept, trailing empty fields are
dropped, an empty line gives one empty field and a line made only of
separators gives no field at all.  Spark's own ``split`` keeps trailing
empty fields, so ``split_fields`` strips them before splitting.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, sep: str) -> Column:
    """Split ``c`` on the single character ``sep``; trailing empty fields dropped.

    ``"a  b  "`` split on a space gives ``["a", "", "b"]``; ``" a"`` gives
    ``["", "a"]``; ``""`` gives ``[""]``; ``"  "`` gives ``[]``.  A NULL line
    gives NULL.  Trailing separators are removed with ``rtrim`` (no regular
    expression), and a one-character pattern takes the JVM's fast split path.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    c = _col(c)
    stripped = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep)))
    )


def with_fields(df, fields: Column, name: str = "_f", keep=()):
    """Select ``keep`` plus the split ``fields`` as column ``name``, computed once per row.

    The array is produced by a one-row generator, so the optimizer cannot
    push later filters below it by copying the split into each predicate -
    which would split every line once per referenced field.
    """
    return df.select(*keep, F.explode(F.array(fields)).alias(name))


def field(fields: Column, index: int) -> Column:
    """Zero-based field ``index`` of a split array, NULL when absent."""
    return F.get(fields, F.lit(index))


def field_from_end(fields: Column, index_from_end: int) -> Column:
    """Field counted from the end (1 is the last), NULL when absent."""
    return F.get(fields, F.size(fields) - F.lit(index_from_end))


def strip_bom(c: Column | str) -> Column:
    """Remove one leading U+FEFF byte-order mark."""
    c = _col(c)
    return F.when(c.startswith(BOM), F.substring(c, 2, 1 << 30)).otherwise(c)


def compute_once(df, keep, **columns: Column):
    """Select ``keep`` plus expensive ``columns``, each evaluated once per row.

    Joins and filters added later make the optimizer infer predicates such as
    ``isnotnull(col)``; pushed below a projection they would repeat the
    column's whole expression.  Producing the columns with a one-row
    generator keeps them computed once.
    """
    struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(struct)))
