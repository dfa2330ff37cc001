"""Crawl-quality reports: removed content, re-crawls and repeated dump lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.functions.columns import safe_ratio
from threadscope.operators.activity import DELETED, latest_versions

REMOVED_BODIES = ("[deleted]", "[removed]")


def removed_content_by_community(comments: DataFrame) -> DataFrame:
    """Per community of the latest versions: deleted authors and removed bodies."""
    latest = latest_versions(comments.select("name", "author", "community", "body", "retrieved_on"))
    return (latest.groupBy("community")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count(F.when(F.col("author") == F.lit(DELETED), 1)).alias("deleted_authors"),
                 F.count(F.when(F.col("body").isin(list(REMOVED_BODIES)), 1)).alias("removed_bodies"))
            .withColumn("removed_share", safe_ratio("removed_bodies", "comments")))


def score_changes_on_recrawl(comments: DataFrame) -> DataFrame:
    """(name, versions, first_score, last_score, change) for names crawled at least twice.

    Rows of one crawl are copies; should copies disagree on a missing
    score, the copy that has one is taken.
    """
    first_key = F.struct(F.col("retrieved_on"), F.col("score").isNull())
    last_key = F.struct(F.col("retrieved_on"), F.col("score").isNotNull())
    per = (comments.groupBy("name")
           .agg(F.countDistinct("retrieved_on").cast("int").alias("versions"),
                F.min_by("score", first_key).alias("first_score"),
                F.max_by("score", last_key).alias("last_score")))
    return (per.where(F.col("versions") >= 2)
            .withColumn("change", F.col("last_score") - F.col("first_score")))


def dump_line_duplicates(lines: DataFrame) -> DataFrame:
    """(line, copies, first_line_no, dumps) for line texts stored more than once.

    Hashes are counted first, so only lines sharing one are grouped by text.
    """
    hashed = lines.withColumn("_hash", F.xxhash64("line"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return (hashed.join(repeated, "_hash", "left_semi").groupBy("line")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"),
                 F.countDistinct("dump").alias("dumps"))
            .where(F.col("copies") >= 2))
