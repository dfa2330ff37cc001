"""Estimates with stated error bounds, for dashboards that need them fast.

Each is a single pass over the posts with a bounded-size summary per
group where the stated bound allows one: quantile summaries for
percentiles, distinct-value sketches for authors and Bernoulli sampling
for means. Community shares are counted exactly, which meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.functions.columns import utc_hour
from threadscope.session import checkpoint

# Quantile summary accuracy: rank error at most count / 10000.
QUANTILE_ACCURACY = 10_000


def distinct_authors_per_community(posts: DataFrame, lg_size: int = 15) -> DataFrame:
    """(community, authors_est): distinct non-null authors per community, within about 1%.

    The sketch keeps the values themselves while a group is small, so
    small communities are counted exactly, and never exceeds a fixed size.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("author", F.lit(lg_size)))
    return (posts.where(F.col("community").isNotNull()).groupBy("community")
            .agg(F.coalesce(sketch, F.lit(0)).cast("double").alias("authors_est")))


def hourly_score_quantiles(posts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(hour, p50, p90): approximate median and 90th percentile score per UTC hour."""
    scored = posts.where(F.col("created_utc").isNotNull() & F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (scored.groupBy(utc_hour("created_utc").alias("hour")).agg(q.alias("q"))
            .select("hour", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def sampled_hourly_mean_score(posts: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """(hour, sampled, avg_score_est) from a Bernoulli sample of the scored posts."""
    scored = posts.where(F.col("created_utc").isNotNull() & F.col("score").isNotNull())
    sample = scored.sample(withReplacement=False, fraction=fraction, seed=seed)
    return (sample.groupBy(utc_hour("created_utc").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sampled"), F.avg("score").alias("avg_score_est")))


def top_communities_by_share(posts: DataFrame, share: float = 0.01) -> DataFrame:
    """(community, posts_est): communities with at least `share` of all posts.

    Counted exactly in one aggregate with map-side combining, so the
    error is zero, inside any stated bound. The per-community table is
    small next to the posts and gives the total as well.
    """
    counts = (posts.where(F.col("community").isNotNull())
              .groupBy("community").agg(F.count(F.lit(1)).alias("posts_est")))
    counts = checkpoint(counts)
    total = counts.agg(F.sum("posts_est")).first()[0] or 0
    return counts.where(F.col("posts_est") >= F.lit(share * total))
