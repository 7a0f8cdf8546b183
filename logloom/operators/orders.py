"""Payment messages and the live order dashboard's metrics.

A payment is a JSON object with 17 fields.  Prices are integer cents and
may arrive as JSON numbers or as quoted integers; times are written either
as ``May 6, 2024 1:05:09 PM`` or in ISO form.  The category path
(``catagorys``) is a comma-separated list of ids, one per level.

Every dashboard metric is a sum of ``pay_price`` and two message counts:
``order_users`` counts payments, not distinct buyers, as the dashboard
always has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.functions.encoding import utf8_text
from logloom.functions.fields import split_fields
from logloom.functions.times import parse_payment_time

# JSON names of a payment, in wire order, with our snake_case names.
PAYMENT_FIELDS = (
    ("orderId", "order_id"),
    ("createOrderTime", "create_order_time"),
    ("paymentId", "payment_id"),
    ("paymentTime", "payment_time"),
    ("productId", "product_id"),
    ("productName", "product_name"),
    ("productPrice", "product_price"),
    ("promotionPrice", "promotion_price"),
    ("shopId", "shop_id"),
    ("shopName", "shop_name"),
    ("shopMobile", "shop_mobile"),
    ("payPrice", "pay_price"),
    ("num", "num"),
    ("province", "province"),
    ("city", "city"),
    ("county", "county"),
    ("catagorys", "categories"),
)
TIME_FIELDS = {"createOrderTime", "paymentTime"}
LONG_FIELDS = {"productPrice", "promotionPrice", "payPrice"}
INT_FIELDS = {"num"}

# Every field is read as text first: a quoted number and a bare one then
# look alike, and conversion below decides what is a number.
PAYMENT_WIRE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name, _ in PAYMENT_FIELDS])

PAYMENT_COLUMNS = tuple(snake for _, snake in PAYMENT_FIELDS)
METRICS = ("amount", "order_count", "order_users")


def _integer(text: Column, data_type: str) -> Column:
    value = F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast(data_type))
    return F.coalesce(value, F.lit(0).cast(data_type))


PAYMENT_TOPIC = "payments"


def payment_json(records: DataFrame, topic: str = PAYMENT_TOPIC, keep=("partition", "offset")) -> DataFrame:
    """Message-bus records of the payments topic, value decoded as UTF-8 text."""
    return records.where(F.col("topic") == topic).select(*keep, utf8_text(F.col("value")).alias("json"))


def is_json_object(text: Column) -> Column:
    """True for exactly one well-formed JSON object, with nothing before or after it."""
    strict = {"allowSingleQuotes": "false"}
    # The parser stops at the end of the first value.  Within brackets and within
    # braces it has to read on, and each finds what would close the other early.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", strict)
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", strict)
    return F.coalesce((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull() & (F.size(held) == 1), F.lit(False))


def parse_payments(messages: DataFrame, text_col: str = "json", keep=("partition", "offset")) -> DataFrame:
    """Typed payments; NULL values and text that is not a JSON object are set aside."""
    keep = [c for c in keep if c in messages.columns]
    ok = messages.where(F.col(text_col).isNotNull() & is_json_object(F.col(text_col)))
    raw = ok.select(*keep, F.from_json(F.col(text_col), PAYMENT_WIRE_SCHEMA).alias("_p"))
    cols = []
    for wire, snake in PAYMENT_FIELDS:
        c = F.col(f"_p.{wire}")
        if wire in TIME_FIELDS:
            c = parse_payment_time(c)
        elif wire in LONG_FIELDS:
            c = _integer(c, "bigint")
        elif wire in INT_FIELDS:
            c = _integer(c, "int")
        cols.append(c.alias(snake))
    return raw.select(*keep, *cols)


def rejected_payments(messages: DataFrame, text_col: str = "json") -> DataFrame:
    """The messages :func:`parse_payments` sets aside."""
    return messages.where(F.col(text_col).isNull() | ~is_json_object(F.col(text_col)))


def _metrics() -> list[Column]:
    return [
        F.coalesce(F.sum("pay_price"), F.lit(0)).cast("bigint").alias("amount"),
        F.count(F.lit(1)).alias("order_count"),
        F.count(F.lit(1)).alias("order_users"),
    ]


def order_totals(payments: DataFrame) -> DataFrame:
    return payments.agg(*_metrics())


def category_levels(payments: DataFrame) -> DataFrame:
    """One row per (payment, level, category id) of the category path."""
    return payments.select(
        "pay_price", F.posexplode(split_fields(F.col("categories"), ",")).alias("_pos", "category")
    ).select((F.col("_pos") + 1).cast("int").alias("level"), "category", "pay_price")


def orders_by_category(payments: DataFrame) -> DataFrame:
    return category_levels(payments).groupBy("level", "category").agg(*_metrics())


def category_tree(payments: DataFrame) -> DataFrame:
    """Sales per node of the category tree: of everything below it, and of the node itself.

    A payment belongs to the root and to each beginning of its category path.
    """
    names = F.coalesce(split_fields(F.col("categories"), ","), F.array().cast("array<string>"))
    levels = payments.select("pay_price", names.alias("names"), F.explode(F.sequence(F.lit(0), F.size(names))).alias("level"))
    path = lambda length: F.when(length > 0, F.array_join(F.slice("names", 1, length), ","))
    own = F.col("level") == F.size("names")
    nodes = levels.select("level", path(F.col("level")).alias("path"), path(F.greatest(F.col("level") - 1, F.lit(0))).alias("parent"), "pay_price", own.alias("own"))
    return nodes.groupBy("level", "path", "parent").agg(
        F.sum("pay_price").alias("amount"),
        F.count("*").alias("order_count"),
        F.coalesce(F.sum(F.when(F.col("own"), F.col("pay_price"))), F.lit(0)).cast("long").alias("own_amount"),
        F.count_if("own").alias("own_count"),
    )


def orders_by_shop(payments: DataFrame) -> DataFrame:
    return payments.groupBy("shop_id").agg(*_metrics())


def orders_by_product(payments: DataFrame) -> DataFrame:
    return payments.groupBy("product_id").agg(*_metrics())


def orders_by_province(payments: DataFrame) -> DataFrame:
    return payments.groupBy("province").agg(
        F.coalesce(F.sum("pay_price"), F.lit(0)).cast("bigint").alias("amount"),
        F.count(F.lit(1)).alias("order_count"),
    )


def dashboard_keys(payments: DataFrame) -> DataFrame:
    """Each payment once per dashboard group it belongs to: total, each category level, shop, product."""
    key = "struct<dimension:string,level:int,member:string>"
    fixed = F.array(
        F.struct(F.lit("total").alias("dimension"), F.lit(None).cast("int").alias("level"), F.lit(None).cast("string").alias("member")),
        F.struct(F.lit("shop").alias("dimension"), F.lit(None).cast("int").alias("level"), F.col("shop_id").alias("member")),
        F.struct(F.lit("product").alias("dimension"), F.lit(None).cast("int").alias("level"), F.col("product_id").alias("member")),
    ).cast(f"array<{key}>")
    cats = F.coalesce(split_fields(F.col("categories"), ","), F.array().cast("array<string>"))
    per_level = F.transform(
        cats,
        lambda c, i: F.struct(F.lit("category").alias("dimension"), (i + 1).cast("int").alias("level"), c.alias("member")),
    ).cast(f"array<{key}>")
    keys = F.concat(fixed, per_level)
    return payments.select("pay_price", F.explode(keys).alias("_k")).select("_k.*", "pay_price")


def order_dashboard(payments: DataFrame) -> DataFrame:
    """All dashboard groups in one aggregation (one shuffle, partial sums before it)."""
    return dashboard_keys(payments).groupBy("dimension", "level", "member").agg(*_metrics())


def top_shops(payments: DataFrame, n: int = 10) -> DataFrame:
    shops = orders_by_shop(payments).where(F.col("shop_id").isNotNull())
    top = shops.orderBy(F.desc("amount"), F.asc("shop_id")).limit(n)
    w = Window.orderBy(F.desc("amount"), F.asc("shop_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "shop_id", "amount", "order_count")


LEDGER_COLUMNS = ("order_id", "payment_time", "shop_id", "product_id", "pay_price", "num")


def payment_ledger(records: DataFrame, topic: str = PAYMENT_TOPIC) -> DataFrame:
    """One row per payment, however often it was delivered: its latest delivery, and how many there were and when.

    The latest delivery has the greatest record time, then partition, then
    offset.  Payments without an id are set aside.  Works on streams, where
    the state is one row per payment.
    """
    place = ("timestamp", "partition", "offset")
    payments = parse_payments(payment_json(records, topic, place), keep=place).where(F.col("payment_id").isNotNull())
    ledger = payments.groupBy("payment_id").agg(
        F.max(F.struct(*place, *LEDGER_COLUMNS)).alias("latest"),
        F.count("*").alias("deliveries"),
        F.min("timestamp").alias("first_received"),
    )
    return ledger.select(
        "payment_id",
        *(f"latest.{c}" for c in LEDGER_COLUMNS),
        "deliveries",
        "first_received",
        F.col("latest.timestamp").alias("last_received"),
    )


def payment_messages(payments: DataFrame) -> DataFrame:
    """Payments encoded back to JSON with their original names; NULL fields are omitted.

    Times are written in ISO form, which :func:`parse_payments` reads back to
    the same instant.
    """
    fields = []
    for wire, snake in PAYMENT_FIELDS:
        c = F.col(snake)
        if wire in TIME_FIELDS:
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        fields.append(c.alias(wire))
    keep = [c for c in ("partition", "offset") if c in payments.columns]
    return payments.select(*keep, F.to_json(F.struct(*fields)).alias("value"))
