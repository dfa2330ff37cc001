"""When do posts do well, and how much is posted: score and volume aggregates.

The hourly score job asks for the mean score of posts made in each UTC
hour of day. The variants here slice the same mean by community, year,
weekday and post kind. Every aggregate is a plain `groupBy`, so Spark
combines map-side before the one shuffle on the grouping key.
"""

from __future__ import annotations

import calendar
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.columns import (
    post_kind, safe_ratio, utc_hour, utc_month, utc_weekday, utc_year,
)

DELETED = "[deleted]"


def mean_score_by(posts: DataFrame, *keys: Column, with_posts: bool = True) -> DataFrame:
    """Mean score per group of `keys` over posts with both created_utc and score.

    avg_score = sum of score / number of posts; groups without posts are absent.
    """
    scored = posts.where(F.col("created_utc").isNotNull() & F.col("score").isNotNull())
    aggs = [F.count(F.lit(1)).alias("posts"),
            (F.sum("score") / F.count(F.lit(1))).alias("avg_score")]
    out = scored.groupBy(*keys).agg(*aggs)
    if not with_posts:
        out = out.drop("posts")
    return out


def hourly_mean_score(posts: DataFrame, with_posts: bool = False) -> DataFrame:
    """(hour, avg_score) per UTC hour of day: the hourly score job."""
    return mean_score_by(posts, utc_hour("created_utc").alias("hour"), with_posts=with_posts)


def hourly_mean_score_posts(posts: DataFrame) -> DataFrame:
    """(hour, posts, avg_score) per UTC hour of day."""
    return mean_score_by(posts, utc_hour("created_utc").alias("hour"))


def hourly_mean_score_by_community(posts: DataFrame) -> DataFrame:
    """(community, hour, posts, avg_score); a null community is its own group."""
    return mean_score_by(posts, F.col("community"), utc_hour("created_utc").alias("hour"))


def hourly_mean_score_by_year(posts: DataFrame) -> DataFrame:
    """(year, hour, posts, avg_score) per UTC calendar year and hour of day."""
    return mean_score_by(posts, utc_year("created_utc").alias("year"),
                         utc_hour("created_utc").alias("hour"))


def weekday_hour_mean_score(posts: DataFrame) -> DataFrame:
    """(weekday, hour, posts, avg_score); weekday 1 = Monday to 7 = Sunday."""
    return mean_score_by(posts, utc_weekday("created_utc").alias("weekday"),
                         utc_hour("created_utc").alias("hour"))


def hourly_mean_score_by_kind(posts: DataFrame) -> DataFrame:
    """(kind, hour, posts, avg_score); kind comes from the name prefix."""
    return mean_score_by(posts, post_kind("name", "other").alias("kind"),
                         utc_hour("created_utc").alias("hour"))


def best_hour_per_community(posts: DataFrame, min_posts: int = 1) -> DataFrame:
    """For each community, the hour with the highest mean score (ties: smaller hour).

    The per-(community, hour) table has at most 24 rows per community,
    so picking the best hour is a second small aggregate, not a sort.
    """
    hourly = hourly_mean_score_by_community(posts).where(F.col("posts") >= F.lit(min_posts))
    best = F.max(F.struct(F.col("avg_score"), (-F.col("hour")).alias("neg_hour"), F.col("posts")))
    return (hourly.groupBy("community").agg(best.alias("b"))
            .select("community", (-F.col("b.neg_hour")).cast("int").alias("best_hour"),
                    F.col("b.avg_score").alias("avg_score"), F.col("b.posts").alias("posts")))


def yearly_post_counts(posts: DataFrame) -> DataFrame:
    """(year, kind, rows, names): stored rows and distinct names per UTC year and kind."""
    return (posts.groupBy(utc_year("created_utc").alias("year"),
                          post_kind("name", "other").alias("kind"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("name").alias("names")))


def monthly_active_authors(posts: DataFrame) -> DataFrame:
    """(month, authors, posts): distinct real authors and rows per UTC month."""
    real_author = F.when(F.col("author") != F.lit(DELETED), F.col("author"))
    return (posts.where(F.col("created_utc").isNotNull())
            .groupBy(utc_month("created_utc").alias("month"))
            .agg(F.countDistinct(real_author).alias("authors"), F.count(F.lit(1)).alias("posts")))


def latest_versions(rows: DataFrame, key: str = "name", order: str = "retrieved_on") -> DataFrame:
    """One row per key: the row with the greatest `order` value.

    An aggregate with `max_by`, combined before the shuffle, so no window;
    rows equal in key and order are copies, so any of them may win.
    """
    cols = [c for c in rows.columns if c != key]
    packed = F.struct(*[F.col(c) for c in cols])
    return (rows.groupBy(key).agg(F.max_by(packed, F.col(order)).alias("_v"))
            .select(F.col(key), *[F.col(f"_v.{c}").alias(c) for c in cols]))


def author_activity_summary(posts: DataFrame) -> DataFrame:
    """Per author over the latest version of each post: counts, communities, first and last time."""
    latest = latest_versions(posts.select("name", "author", "community", "created_utc", "retrieved_on"))
    return (latest.where(F.col("author").isNotNull())
            .groupBy("author")
            .agg(F.count(F.when(F.col("name").startswith("t1_"), 1)).alias("comments"),
                 F.count(F.when(F.col("name").startswith("t3_"), 1)).alias("submissions"),
                 F.countDistinct("community").alias("communities"),
                 F.min("created_utc").alias("first_utc"),
                 F.max("created_utc").alias("last_utc")))


def top_communities(posts: DataFrame, k: int = 100) -> DataFrame:
    """The k communities with the most distinct real authors, ranked from 1.

    Ties go to more posts, then to the community first in code-point
    order. `orderBy().limit(k)` runs as a top-k in every partition and
    one merge of at most k rows per partition, never a full sort.
    """
    real_author = F.when(F.col("author") != F.lit(DELETED), F.col("author"))
    per = (posts.where(F.col("community").isNotNull())
           .groupBy("community")
           .agg(F.countDistinct(real_author).alias("authors"), F.count(F.lit(1)).alias("posts")))
    order = [F.col("authors").desc(), F.col("posts").desc(), F.col("community").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "community", "authors", "posts")


def year_bounds(year: int) -> tuple[int, int]:
    """First epoch second of a UTC year and of the next one."""
    return calendar.timegm((year, 1, 1, 0, 0, 0)), calendar.timegm((year + 1, 1, 1, 0, 0, 0))


def created_in_years(t: str | Column, years: Iterable[int]) -> Column:
    """Range predicate equal to `utc_year(t) IN years`.

    Written as ranges on the raw epoch column so that Parquet row-group
    statistics can skip data that lies outside every chosen year.
    """
    t = F.col(t) if isinstance(t, str) else t
    conds = [(t >= F.lit(lo)) & (t < F.lit(hi)) for lo, hi in map(year_bounds, sorted(set(years)))]
    if not conds:
        return F.lit(False)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def posts_in_years(posts: DataFrame, years: Iterable[int] = (2006,)) -> DataFrame:
    """The posts created in the chosen UTC years, all columns kept, tagged with `year`."""
    years = [int(y) for y in years]
    return (posts.where(created_in_years("created_utc", years))
            .withColumn("year", utc_year("created_utc")))


def late_arrivals(comments: DataFrame, lag: int = 7_776_000) -> DataFrame:
    """Per UTC year of creation: rows, rows crawled more than `lag` seconds late, and the share."""
    late = (F.col("retrieved_on") - F.col("created_utc")) > F.lit(lag)
    return (comments.groupBy(utc_year("created_utc").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late"))
            .withColumn("late_share", safe_ratio("late", "rows")))


def thread_lifetimes(comments: DataFrame, submissions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long threads stay alive: comment timing per thread, from the latest versions.

    (link_id, submission_utc, comments, first_comment_utc, last_comment_utc,
    median_delay): comments are distinct names; delays are seconds from
    the submission's creation to each comment's, and the median is
    estimated with a bounded-memory quantile summary, so a very large
    thread needs no sort. submission_utc and median_delay are null when
    the submission is not in the crawl.
    """
    latest = latest_versions(comments.select("name", "link_id", "created_utc", "retrieved_on"))
    subs = (latest_versions(submissions.select("name", "created_utc", "retrieved_on"))
            .select(F.col("name").alias("link_id"), F.col("created_utc").alias("submission_utc")))
    # Grouped before the join: then a very large thread is one row there, not a hot key.
    return (latest.groupBy("link_id")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.min("created_utc").alias("first_comment_utc"),
                 F.max("created_utc").alias("last_comment_utc"),
                 F.percentile_approx("created_utc", 0.5, accuracy).alias("_median"))
            .join(subs, "link_id", "left")
            .select("link_id", "submission_utc", "comments", "first_comment_utc", "last_comment_utc",
                    (F.col("_median") - F.col("submission_utc")).alias("median_delay")))
