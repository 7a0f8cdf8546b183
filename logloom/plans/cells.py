"""User-table queries over the puts to a wide-column table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import cells as C
from logloom.session import pin_utc
from logloom.sources.tables import read_table

# Row keys looked up by the lookup query, one of them absent on purpose.
LOOKUP_KEYS = ("uid_shared", "uid_00_1", "uid_00_10", "uid_01_7", "no_such_row")
LOOKUP_FAMILY = "base_info"
SCAN_START = "uid_00_10"
SCAN_STOP = "uid_00_2"
SEARCH_VALUE = b'{"k": 69}'


def stored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return C.declared_cells(read_table(spark, data_dir, "cell_puts"))


def load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells a load stores: puts to declared families, exact repeats once, all versions."""
    return stored_cells(spark, data_dir)


def current_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every cell."""
    return C.current_cells(stored_cells(spark, data_dir))


def get_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current base_info cells of a few row keys."""
    return C.get_cells(current_cells(spark, data_dir), list(LOOKUP_KEYS), LOOKUP_FAMILY, None)


def scan_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells of row keys in [uid_00_10, uid_00_2) in byte order, with scan positions."""
    return C.scan_cells(current_cells(spark, data_dir), SCAN_START, SCAN_STOP)


def filter_cells_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells whose value is exactly the given bytes."""
    return C.filter_cells_by_value(current_cells(spark, data_dir), SEARCH_VALUE)


def assemble_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per row key with its current cells."""
    return C.assemble_rows(current_cells(spark, data_dir))


def undeclared_cell_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts to families the user table does not declare; loading sets them aside."""
    pin_utc(spark)
    return C.undeclared_puts(read_table(spark, data_dir, "cell_puts"))


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which version to which each cell held each value."""
    return C.cell_history(stored_cells(spark, data_dir))
