"""Column expressions shared by the operators; all are built-in Spark functions."""

from logloom.functions.encoding import utf8_text
from logloom.functions.fields import field, field_from_end, split_fields, strip_bom
from logloom.functions.numbers import digits_to_long, digits_to_int
from logloom.functions.net import ipv4_number
from logloom.functions.times import parse_log_time, parse_payment_time, format_log_time

__all__ = [
    "field",
    "field_from_end",
    "split_fields",
    "strip_bom",
    "digits_to_long",
    "digits_to_int",
    "ipv4_number",
    "parse_log_time",
    "parse_payment_time",
    "format_log_time",
    "utf8_text",
]
