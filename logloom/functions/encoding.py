"""Bytes to text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(binary: Column) -> Column:
    """UTF-8 text of a binary column; each invalid byte sequence becomes U+FFFD.

    ``decode(..., 'UTF-8')`` raises on malformed input, so the bytes are
    taken as a string as they are and then repaired.
    """
    return F.make_valid_utf8(binary.cast("string"))
