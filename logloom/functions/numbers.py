"""Strict text-to-number conversion: ASCII digits only, else NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_to_long(c: Column) -> Column:
    """BIGINT of ``c`` when it is one or more ASCII digits (and fits), else NULL.

    Signs, spaces, decimals and exponents such as ``1.2e3`` give NULL.
    """
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def digits_to_int(c: Column) -> Column:
    """INT version of :func:`digits_to_long`."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))
