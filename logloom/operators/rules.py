"""Click messages and user-defined counting rules.

A click message is 13 tab-separated fields.  A rule has a log type (1
browse, 2 click, 3 search, 4 purchase) and a list of conditions; each
condition names a click field and tests it by literal, case-sensitive
``contains`` (1) or ``equals`` (2).  A click matches a rule of its log type
when the rule has conditions and all of them hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.fields import field, split_fields, with_fields

CLICK_FIELDS = (
    "ref_url",
    "request_url",
    "req_time",
    "log_type",
    "dwell",
    "ip",
    "sid",
    "user_name",
    "clstag",
    "os",
    "browser",
    "screen",
    "click_pos",
)

# Names a condition may use for each click field: the message's own field
# name, an older alias, and our column name.
FIELD_NAMES = {
    "ref_url": ("refUrl", "referrerUrl", "ref_url"),
    "request_url": ("requestUrl", "request_url"),
    "req_time": ("reqTime", "req_time"),
    "log_type": ("type", "log_type"),
    "dwell": ("time", "dwell"),
    "ip": ("ip",),
    "sid": ("sid",),
    "user_name": ("user", "user_name"),
    "clstag": ("clstag",),
    "os": ("os",),
    "browser": ("br", "browser"),
    "screen": ("cc", "screen"),
    "click_pos": ("wz", "click_pos"),
}

CONTAINS = 1
EQUALS = 2
ACTIVE = 1


def parse_click_log(messages: DataFrame) -> DataFrame:
    """The 13 named text fields of each message of exactly 13 fields; others set aside."""
    keep = [c for c in ("msg_id", "received_at") if c in messages.columns]
    t = with_fields(messages, split_fields(F.col("value"), "\t"), keep=keep).where(F.size("_f") == len(CLICK_FIELDS))
    return t.select(*keep, *[field(F.col("_f"), i).alias(name) for i, name in enumerate(CLICK_FIELDS)])


def rejected_clicks(messages: DataFrame) -> DataFrame:
    """Messages without exactly 13 fields."""
    return messages.where(F.size(split_fields(F.col("value"), "\t")) != len(CLICK_FIELDS))


def active_rule_conditions(rules: DataFrame, conditions: DataFrame) -> DataFrame:
    """Active rules left-joined to their conditions (one row with NULLs for a rule without any)."""
    active = rules.where(F.col("status") == ACTIVE).select("job_id", "job_name", "job_type")
    conds = conditions.select("job_id", F.col("id").alias("cond_id"), "field", "value", "compare")
    return active.join(conds, "job_id", "left").select(
        "job_id", "job_name", "job_type", "cond_id", "field", "value", "compare"
    )


def rule_table(rules: DataFrame, conditions: DataFrame) -> DataFrame:
    """One row per active rule with its conditions as an array (empty when it has none)."""
    rc = active_rule_conditions(rules, conditions)
    cond = F.struct("field", "value", "compare")
    return rc.groupBy("job_id", "job_name", "job_type").agg(
        F.filter(F.collect_list(F.when(F.col("cond_id").isNotNull(), cond)), lambda c: c.isNotNull()).alias("conditions")
    )


def _field_value(click_field: Column) -> Column:
    out = None
    for column, names in FIELD_NAMES.items():
        test = click_field.isin(*names)
        out = F.when(test, F.col(column)) if out is None else out.when(test, F.col(column))
    return out


def _holds(cond: Column) -> Column:
    value = _field_value(cond["field"])
    test = (
        F.when(cond["compare"] == CONTAINS, value.contains(cond["value"]))
        .when(cond["compare"] == EQUALS, value == cond["value"])
        .otherwise(F.lit(False))
    )
    return F.coalesce(test, F.lit(False))


def match_rules(clicks: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (click, matching rule): ``job_id`` and ``job_name`` added to the click.

    ``rules`` is :func:`rule_table`.  Spark broadcasts it if its size in bytes
    allows.  If not, both sides are shuffled on the log type, and adaptive
    execution splits the clicks of a type over tasks.
    """
    r = rules.select(F.col("job_type").cast("string").alias("_type"), "job_id", "job_name", "conditions")
    joined = clicks.join(r, clicks["log_type"] == r["_type"], "inner")
    matched = joined.where((F.size("conditions") > 0) & F.forall("conditions", _holds))
    return matched.drop("_type", "conditions")


def rule_pv_uv(matches: DataFrame) -> DataFrame:
    """Matches and exact distinct users per rule and UTC day of arrival."""
    return matches.groupBy("job_id", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_name").alias("uv")
    )


def approx_rule_pv_uv(matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`rule_pv_uv` with a HyperLogLog++ estimate of distinct users."""
    return matches.groupBy("job_id", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct("user_name", rsd).cast("double").alias("uv_estimate"),
    )


def rule_minute_report(matches: DataFrame) -> DataFrame:
    """Per rule name and minute of arrival: matches and distinct users, stamped with the write time."""
    minute = F.date_trunc("minute", "received_at")
    agg = matches.groupBy(F.col("job_name").alias("index_name"), minute.alias("execute_time")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_name").alias("uv")
    )
    return agg.withColumn("create_time", F.current_timestamp())
