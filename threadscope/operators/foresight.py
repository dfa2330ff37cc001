"""Does the recommender foresee which communities authors join next?

Posts before a cutoff give the ratings; the communities an author first
posts in afterwards are what a recommendation should have named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.columns import safe_ratio
from threadscope.operators import affinity, recommender
from threadscope.operators.joins import join_spread
from threadscope.session import checkpoint

CUTOFF = 1420070400  # 2015-01-01 00:00:00 UTC


def hit_rate(posts: DataFrame, cutoff: int = CUTOFF, n: int = 10) -> DataFrame:
    """(method, authors, joined, hits, recall) for the factor model and for plain popularity.

    Each author is recommended the `n` best communities they have no
    rating in. Recommendations are not listed: a joined community is among
    them when fewer than `n` unrated ones precede it in the author's order,
    that is its place minus the rated communities before it. An author's
    rows are bounded by the number of communities, not by their posts.
    """
    posts = posts.where(F.col("author").isNotNull() & F.col("community").isNotNull() & F.col("created_utc").isNotNull())
    earlier = posts.where(F.col("created_utc") < cutoff)
    pairs = checkpoint(posts.groupBy("author", "community")
                       .agg(F.bool_or(F.col("created_utc") < cutoff).alias("rated")))
    rated = pairs.where("rated")
    communities = checkpoint(rated.groupBy("community").agg(F.count(F.lit(1)).alias("authors")))
    if communities.isEmpty():
        return _summary(pairs.limit(0).select("author", F.lit(False).alias("model"), F.lit(False).alias("popular")))
    popular = affinity.dense_index(communities, [F.col("authors").desc(), F.col("community").asc()], "popular")
    bundle = recommender.build_recommender(earlier)
    places = checkpoint(recommender.community_order(bundle).join(popular.select("community", "popular"), "community"))
    last = places.count() - 1
    # Authors with a rating have a factor; those who joined nothing new are not asked about.
    joiners = pairs.groupBy("author").agg(F.bool_and("rated").alias("settled")).where(~F.col("settled"))
    factors = recommender.author_factors(bundle).join(joiners, "author").select("author", "u")
    placed = join_spread(pairs, places, "community", "author").join(factors, "author").select(
        "author", "rated", "popular", F.when(F.col("u") >= 0, F.col("pos")).otherwise(last - F.col("pos")).alias("model"))

    def recommended(place: str):
        before = Window.partitionBy("author").orderBy(place).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (F.col(place) - F.sum(F.col("rated").cast("int")).over(before) < n).alias(place)

    return _summary(placed.select("author", "rated", recommended("model"), recommended("popular")).where(~F.col("rated")))


def _summary(joined: DataFrame) -> DataFrame:
    """One row per method from joined pairs flagged with the methods that named them."""
    totals = joined.agg(F.countDistinct("author").alias("authors"), F.count(F.lit(1)).alias("joined"),
                        F.count_if("model").alias("model"), F.count_if("popular").alias("popular"))
    methods = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("hits")) for m in ("model", "popular")]))
    return (totals.withColumn("m", methods)
            .select("m.method", "authors", "joined", "m.hits", safe_ratio("m.hits", "joined").alias("recall")))
