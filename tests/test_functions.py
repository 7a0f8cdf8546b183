"""Column functions: field splitting, strict numbers, IPv4 numbers and time parsing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logloom.functions import digits_to_long, ipv4_number, parse_log_time, parse_payment_time, split_fields, strip_bom


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "line,sep,expected",
    [
        ("a  b  ", " ", ["a", "", "b"]),
        (" a", " ", ["", "a"]),
        ("", " ", [""]),
        ("  ", " ", []),
        ("a\tb\t\t", "\t", ["a", "b"]),
        ("a||b|", "|", ["a", "", "b"]),
        ("a.b", ".", ["a", "b"]),
        ("x\ty", " ", ["x\ty"]),
    ],
)
def test_split_fields(spark, line, sep, expected):
    assert _one(spark, lambda c: split_fields(c, sep), line) == expected


def test_split_of_null_is_null(spark):
    assert _one(spark, lambda c: split_fields(c, " "), None) is None


@pytest.mark.parametrize(
    "text,expected",
    [("0", 0), ("123", 123), ("0042", 42), ("-1", None), ("1.2e3", None), ("", None), (" 5", None), ("-", None),
     ("99999999999999999999", None)],
)
def test_digits_to_long(spark, text, expected):
    assert _one(spark, digits_to_long, text) == expected


@pytest.mark.parametrize(
    "ip,expected",
    [
        ("1.0.0.0", 16777216),
        ("255.255.255.255", 4294967295),
        ("10.0.0.7", 167772167),
        ("010.000.000.001", 167772161),
        ("10.0.300.1", None),
        ("abc", None),
        ("::1", None),
        ("", None),
        ("1.2.3", None),
        ("1.2.3.4.5", None),
        (" 1.2.3.4", None),
        ("1.2.3.4 ", None),
        ("1.2.3.1234", None),
    ],
)
def test_ipv4_number(spark, ip, expected):
    assert _one(spark, ipv4_number, ip) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("06/May/2024:00:00:30", dt.datetime(2024, 5, 6, 0, 0, 30)),
        ("6/May/2024:00:00:30", None),
        ("31/Feb/2024:00:00:00", None),
        ("06/Mai/2024:10:00:00", None),
        ("06/MAY/2024:10:00:00", None),
        ("06/May/2024:24:00:00", None),
        ("06/May/2024:00:00:30x", None),
        ("", None),
    ],
)
def test_parse_log_time(spark, text, expected):
    got = _one(spark, parse_log_time, text)
    assert (got.replace(tzinfo=None) if got else None) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("May 6, 2024 1:05:09 PM", dt.datetime(2024, 5, 6, 13, 5, 9)),
        ("May 16, 2024 12:05:09 AM", dt.datetime(2024, 5, 16, 0, 5, 9)),
        ("May 6, 2024 1:05:09\u202fPM", dt.datetime(2024, 5, 6, 13, 5, 9)),
        ("2024-05-06T13:05:09", dt.datetime(2024, 5, 6, 13, 5, 9)),
        ("yesterday", None),
        (None, None),
    ],
)
def test_parse_payment_time(spark, text, expected):
    got = _one(spark, parse_payment_time, text)
    assert (got.replace(tzinfo=None) if got else None) == expected


def test_strip_bom_removes_one_leading_mark(spark):
    assert _one(spark, strip_bom, "\ufeff\ufeffx") == "\ufeffx"
    assert _one(spark, strip_bom, "x\ufeff") == "x\ufeff"


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    from logloom.functions import utf8_text

    # Deliberately malformed byte sequences, made up for the test.
    samples = [b"ok", b"\xff\xfe", b"a\xe2\x82", b"\xed\xa0\x80x", b"\xf0\x9f\x98", b"caf\xc3\xa9", None]
    df = spark.createDataFrame([(s,) for s in samples], "b binary")
    got = [r["t"] for r in df.select(utf8_text(F.col("b")).alias("t")).collect()]
    assert got == [None if s is None else s.decode("utf-8", "replace") for s in samples]
