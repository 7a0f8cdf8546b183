"""Readers and writers at the edges of the jobs."""

from logloom.sources.tables import read_table
from logloom.sources.text_files import (
    read_lines,
    read_delimited,
    write_delimited,
    write_tuples,
    write_partitioned,
)

__all__ = [
    "read_table",
    "read_lines",
    "read_delimited",
    "write_delimited",
    "write_tuples",
    "write_partitioned",
]
