"""What users do with the products that their clicks name: the way to a purchase, and shared interests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.runs import with_next
from logloom.session import checkpointed

PRODUCT = r"/product\?id=([^&]*)"

BROWSE, CLICK, PURCHASE = "1", "2", "4"


def product_clicks(clicks: DataFrame) -> DataFrame:
    """``product``, ``user_name``, ``log_type`` and ``req_time`` of clicks with a user and a product in their URL."""
    product = F.regexp_extract("request_url", PRODUCT, 1).alias("product")
    rows = clicks.where(F.col("user_name") != "").select(product, "user_name", "log_type", "req_time")
    return rows.where(F.col("product") != "")


EPOCH_SECONDS = r"\A[0-9]{1,18}\z"
BUCKET_SECONDS = 3600


def product_messages(clicks: DataFrame) -> DataFrame:
    """Each message with a user, a product and a time in epoch seconds ``at`` once, however often it was delivered."""
    product = F.regexp_extract("request_url", PRODUCT, 1).alias("product")
    rows = clicks.where((F.col("user_name") != "") & F.col("req_time").rlike(EPOCH_SECONDS))
    rows = rows.select("msg_id", "user_name", product, F.col("req_time").cast("long").alias("at"), "log_type", "ref_url")
    return rows.where(F.col("product") != "").dropDuplicates(["msg_id"])


def purchase_last_click(messages: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """For each purchase, the user's last click on that product before it or in the same second.

    ``messages`` is :func:`product_messages`.  A user's messages on a product
    spread over tasks by time; only the last click of each time bucket is
    carried on to later ones.
    """
    keys = ("user_name", "product")
    click = F.when(F.col("log_type") == CLICK, F.struct("at", "msg_id", "ref_url"))
    rows = messages.where(F.col("log_type").isin(CLICK, PURCHASE)).withColumn("click", click)
    rows = rows.withColumn("bucket", F.floor(F.col("at") / bucket_seconds))
    # The frame of a range takes in all messages of the same second.
    here = Window.partitionBy(*keys, "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    bought = rows.withColumn("here", F.max("click").over(here)).where(F.col("log_type") == PURCHASE)
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy(*keys, "bucket").agg(F.max("click").alias("last"))
    last = last.select(*keys, "bucket", F.max("last").over(earlier).alias("earlier"))
    found = bought.join(last, [*keys, "bucket"]).withColumn("found", F.coalesce("here", "earlier"))
    return found.select(
        F.col("msg_id").alias("purchase_id"),
        *keys,
        F.col("found.msg_id").alias("click_id"),
        F.col("found.ref_url").alias("ref_url"),
        (F.col("at") - F.col("found.at")).alias("seconds_before"),
    )


def product_steps(messages: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """How often users go from one product straight to another: ``product``, ``next``, ``steps``."""
    rows = messages.select("user_name", "at", "msg_id", "product")
    ways = with_next(rows, ["user_name"], ["at", "msg_id"], F.col("product"), bucket_seconds, "next")
    return ways.where(F.col("product") != F.col("next")).groupBy("product", "next").agg(F.count("*").alias("steps"))


def product_importance(messages: DataFrame, damping: float = 0.85, precision: float = 1e-6, most_rounds: int = 200) -> DataFrame:
    """Products weighted by the importance of those that users come from, and their steps in and out.

    ``messages`` is :func:`product_messages`.  Each round passes every
    product's importance on along its steps and is saved, so that a lost
    executor repeats one round only.  The rounds end when no importance changes
    by more than ``precision`` of itself; errors shrink by ``damping`` each time.
    """
    steps = checkpointed(product_steps(messages))
    ends = F.array(
        F.struct(F.col("next").alias("product"), F.col("steps").alias("steps_in"), F.lit(0).alias("steps_out")),
        F.struct(F.col("product").alias("product"), F.lit(0).alias("steps_in"), F.col("steps").alias("steps_out")),
    )
    alone = messages.select("product", F.lit(0).alias("steps_in"), F.lit(0).alias("steps_out"))
    products = steps.select(F.inline(ends)).unionByName(alone).groupBy("product")
    products = checkpointed(products.agg(*(F.sum(c).cast("long").alias(c) for c in ("steps_in", "steps_out"))))
    count = products.count()
    ranks = products.withColumn("importance", F.lit(1 / max(count, 1)))
    for _ in range(most_rounds if count else 0):
        lost = ranks.where("steps_out = 0").agg(F.sum("importance")).first()[0] or 0.0
        given = steps.join(ranks.select("product", "steps_out", "importance"), "product")
        given = given.groupBy(F.col("next").alias("product")).agg(F.sum(F.col("importance") * F.col("steps") / F.col("steps_out")).alias("given"))
        new = F.lit((1 - damping + damping * lost) / count) + damping * F.coalesce("given", F.lit(0.0))
        ranks = checkpointed(
            ranks.join(given, "product", "left").select(
                *products.columns, new.alias("importance"), (F.abs(new - F.col("importance")) / new).alias("change")
            )
        )
        if ranks.agg(F.max("change")).first()[0] <= precision:
            break
    return ranks.select("product", "steps_in", "steps_out", "importance")


def purchase_funnel(clicks: DataFrame) -> DataFrame:
    """Per product: users who browse it, who then click it, and who then buy it.

    ``clicks`` is :func:`product_clicks`; rows without a time in epoch seconds
    are left out.  What a user does with a product is first reduced to one
    row per second, on all tasks, so a program that sends the same requests
    all day leaves no more rows to its task than the day has seconds.
    """
    kinds = {"browse": BROWSE, "click": CLICK, "purchase": PURCHASE}
    seconds = (
        clicks.where(F.col("req_time").rlike(EPOCH_SECONDS) & F.col("log_type").isin(*kinds.values()))
        .groupBy("product", "user_name", F.col("req_time").cast("long").alias("at"))
        .agg(*(F.max(F.col("log_type") == kind).alias(name) for name, kind in kinds.items()))
    )
    user = Window.partitionBy("product", "user_name")
    users = (
        seconds.withColumn("browsed", F.min(F.when(F.col("browse"), F.col("at"))).over(user))
        .where(F.col("browsed").isNotNull())
        .groupBy("product", "user_name")
        .agg(
            F.min(F.when(F.col("click") & (F.col("at") >= F.col("browsed")), F.col("at"))).alias("clicked"),
            F.max(F.when(F.col("purchase"), F.col("at"))).alias("bought"),
        )
    )
    return users.groupBy("product").agg(
        F.count("*").alias("browsing_users"),
        F.count("clicked").alias("clicking_users"),
        F.count_if(F.col("bought") >= F.col("clicked")).alias("buying_users"),
    )


def related_products(clicks: DataFrame) -> DataFrame:
    """Pairs of products that interest the same users, with the share of their users that they have in common.

    ``clicks`` is :func:`product_clicks`.  The result has every pair that
    shares a user, so it holds all pairs of a user's products; they are
    counted before they are shuffled.
    """
    interests = clicks.select("user_name", "product").distinct()
    users = interests.groupBy("product").agg(F.count("*").alias("users"))
    first = interests.select("user_name", F.col("product").alias("product_a"))
    second = interests.select("user_name", F.col("product").alias("product_b"))
    shared = (
        first.join(second, "user_name")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("shared_users"))
    )
    counted = shared
    for side in ("a", "b"):
        counted = counted.join(users.toDF(f"product_{side}", f"users_{side}"), f"product_{side}")
    either = F.col("users_a") + F.col("users_b") - F.col("shared_users")
    return counted.select(
        "product_a", "product_b", "users_a", "users_b", "shared_users", (F.col("shared_users") / either).alias("similarity")
    )
