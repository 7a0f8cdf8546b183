"""Paths that many sessions take through the site, other views between them or not.

Paths grow page by page.  A session follows a path as early as it can, so one
row holds how far it has come, and the next page is the first one after that.
For each view it is known from which steps on it is the next of its page; these
ranges meet the rows by session and block of steps, so a very long session
spreads over tasks.  A path is followed further only if it is frequent without
its first page too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.runs import with_next
from logloom.session import checkpointed

STEP_BLOCK = 64
RESULT = "path string, length int, sessions long, share double"


def _jumps(views: DataFrame) -> DataFrame:
    """``request`` is next seen at ``to`` by a session whose last step is at least ``after`` and before ``to``."""
    again = with_next(views, ["session_id", "request"], ["step"], F.col("step"), STEP_BLOCK, "to").where(F.col("to").isNotNull())
    first = views.groupBy("session_id", "request").agg(F.min("step").alias("to"))
    jumps = first.select("session_id", "request", F.lit(0).cast("long").alias("after"), "to").unionByName(
        again.select("session_id", "request", F.col("step").alias("after"), "to")
    )
    block = lambda step: F.floor(step / STEP_BLOCK)
    return jumps.withColumn("block", F.explode(F.sequence(block(F.col("after")), block(F.col("to") - 1))))


def frequent_paths(pageviews: DataFrame, least_share: float = 0.002, least_sessions: int = 5) -> DataFrame:
    """Paths of two or more pages that at least a share and a number of all sessions take."""
    spark = pageviews.sparkSession
    views = checkpointed(pageviews.select("session_id", "step", "request"))
    sessions = views.where("step = 1").count()
    enough = F.col("sessions") >= F.greatest(F.lit(least_sessions), F.lit(least_share) * F.lit(sessions))
    pages = views.groupBy("request").agg(F.count_distinct("session_id").alias("sessions")).where(enough)
    jumps = checkpointed(_jumps(views.join(pages, "request", "left_semi")))

    taken = jumps.where("after = 0 and block = 0").select("session_id", F.array("request").alias("path"), F.col("to").alias("at"))
    frequent = checkpointed(pages.select(F.array("request").alias("path"), "sessions"))
    found = spark.createDataFrame([], RESULT)
    while not frequent.isEmpty():
        longer = taken.withColumn("block", F.floor(F.col("at") / STEP_BLOCK)).join(jumps, ["session_id", "block"])
        longer = longer.where((F.col("after") <= F.col("at")) & (F.col("at") < F.col("to")))
        longer = longer.select("session_id", F.concat("path", F.array("request")).alias("path"), F.col("to").alias("at"))
        longer = longer.withColumn("tail", F.slice("path", F.lit(2), F.size("path") - 1))
        longer = checkpointed(longer.join(frequent.select(F.col("path").alias("tail")), "tail", "left_semi").drop("tail"))
        frequent = checkpointed(longer.groupBy("path").agg(F.count("*").alias("sessions")).where(enough))
        taken = longer.join(frequent, "path", "left_semi")
        found = found.unionByName(
            frequent.select(
                F.array_join("path", " ").alias("path"), F.size("path").alias("length"), "sessions", (F.col("sessions") / sessions).alias("share")
            )
        )
    return found
