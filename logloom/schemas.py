"""Explicit schemas of the input tables; readers never infer one."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BinaryType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


LINE_FILES = _schema(("path", S), ("line_no", L), ("value", S))
ACCESS_LOG = LINE_FILES
TRAFFIC_RECORDS = LINE_FILES
IP_REQUESTS = LINE_FILES
ACCESS_FEED = _schema(("line_id", L), ("received_at", TS), ("value", S))
IP_RANGES = _schema(("line_no", L), ("value", S))
CLICK_LOG = _schema(("msg_id", L), ("received_at", TS), ("value", S))
LOG_RULES = _schema(
    ("job_id", I),
    ("job_name", S),
    ("job_type", I),
    ("business_id", I),
    ("status", I),
    ("create_user", S),
    ("update_user", S),
    ("create_date", TS),
    ("update_date", TS),
)
RULE_CONDITIONS = _schema(
    ("id", I), ("job_id", I), ("field", S), ("value", S), ("compare", I), ("create_user", S), ("create_date", TS)
)
TOPIC_RECORDS = _schema(("key", B), ("value", B), ("topic", S), ("partition", I), ("offset", L), ("timestamp", TS))
FLUME_EVENTS = _schema(("headers", T.MapType(S, S)), ("body", B))
TEXT_LINES = _schema(("path", S), ("line_no", L), ("value", S), ("received_at", TS))
CELL_PUTS = _schema(("row_key", S), ("family", S), ("qualifier", S), ("value", B), ("version", L))
HEARTBEATS = _schema(("node_id", S), ("kind", S), ("ts", TS), ("memory", I), ("cores", I))

TABLES = {
    "access_log": ACCESS_LOG,
    "access_feed": ACCESS_FEED,
    "traffic_records": TRAFFIC_RECORDS,
    "ip_requests": IP_REQUESTS,
    "ip_ranges": IP_RANGES,
    "click_log": CLICK_LOG,
    "log_rules": LOG_RULES,
    "rule_conditions": RULE_CONDITIONS,
    "topic_records": TOPIC_RECORDS,
    "flume_events": FLUME_EVENTS,
    "text_lines": TEXT_LINES,
    "cell_puts": CELL_PUTS,
    "heartbeats": HEARTBEATS,
}
