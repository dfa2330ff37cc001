"""Splitting each author's posting into sessions.

A post belongs to the session of the post before it if at most `gap`
seconds lie between them. Where sessions begin depends only on an author's
distinct moments of posting, so posts are first combined by moment. Moments
are then compared within each UTC day, of which a day holds 86,400 at most,
and days are tied together by one row each. So even an author with a large
share of all posts fills no task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.columns import SECONDS_PER_DAY
from threadscope.operators.activity import DELETED, latest_versions

GAP = 1800


def author_sessions(posts: DataFrame, gap: int = GAP) -> DataFrame:
    """(author, start_utc, end_utc, posts, communities), one row per session.

    Takes the latest version of each post name. Posts without a time, or
    whose author is unknown or deleted, are left out.
    """
    latest = latest_versions(posts.select("name", "author", "community", "created_utc", "retrieved_on"))
    moments = (latest.where(F.col("created_utc").isNotNull() & F.col("author").isNotNull() & (F.col("author") != DELETED))
               .groupBy("author", F.col("created_utc").alias("at"))
               .agg(F.count(F.lit(1)).alias("posts"), F.collect_set("community").alias("names"))
               .withColumn("day", F.floor(F.col("at") / SECONDS_PER_DAY)))
    # Within a day: each moment learns when its session's part of that day began.
    day = Window.partitionBy("author", "day").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(day) > gap, F.lit(True))
    parts = (moments.withColumn("_new", F.when(begins, F.col("at")))
             .withColumn("began", F.last("_new", ignorenulls=True).over(day)))
    # Across days: a day's first part may go on with the last part of the day before it.
    days = (parts.groupBy("author", "day")
            .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("began").alias("last_part")))
    author = Window.partitionBy("author").orderBy("day")
    goes_on = F.coalesce(F.col("first") - F.lag("last").over(author) <= gap, F.lit(False))
    earlier = author.rowsBetween(Window.unboundedPreceding, -1)
    carried = (days.withColumn("_goes_on", goes_on)
               .withColumn("_opened", F.when(~F.col("_goes_on") | (F.col("last_part") > F.col("first")), F.col("last_part")))
               .withColumn("start_utc", F.last("_opened", ignorenulls=True).over(earlier))
               .where("_goes_on").select("author", F.col("first").alias("began"), "start_utc"))
    whole = parts.join(carried, ["author", "began"], "left").withColumn("start_utc", F.coalesce("start_utc", "began"))
    return (whole.withColumn("community", F.explode_outer("names"))
            .withColumn("posts", F.when(F.col("community").eqNullSafe(F.get("names", F.lit(0))), F.col("posts")).otherwise(0))
            .groupBy("author", "start_utc")
            .agg(F.max("at").alias("end_utc"), F.sum("posts").alias("posts"), F.countDistinct("community").alias("communities")))
