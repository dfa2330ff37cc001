"""Recommendations for authors who turned up after the model was trained.

The communities keep their factors. A new author's factors are those that
fit their own ratings best, by the same regularised least squares that
training solves for every author in turn, so nothing is trained again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.operators import recommender
from threadscope.operators.affinity import merged_ratings
from threadscope.operators.joins import join_spread


def fitted_factors(ratings: DataFrame, communities: DataFrame, rank: int, reg: float = 0.01) -> DataFrame:
    """(author, vector): the factors u that minimise sum((rating - u.v)^2) + reg * m * |u|^2.

    `communities` holds (community, vector); an author's m ratings in other
    communities don't count, and authors without any get no row. Only sums
    of products are grouped, so a very active author is no large group.
    """
    rated = join_spread(ratings.select("author", "community", "rating"), communities, "community", "author")
    v = [F.col("vector")[i].cast("double") for i in range(rank)]
    upper = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = rated.groupBy("author").agg(
        F.count(F.lit(1)).alias("m"), F.array(*[F.sum(v[i] * v[j]) for i, j in upper]).alias("squares"),
        F.array(*[F.sum(F.col("rating") * x) for x in v]).alias("products"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, columns = np.array(upper).T
        for batch in batches:
            n, left = len(batch), np.zeros((len(batch), rank, rank))
            left[:, rows, columns] = batch.column(2).flatten().to_numpy().reshape(n, -1)
            left[:, columns, rows] = left[:, rows, columns]
            left[:, np.arange(rank), np.arange(rank)] += reg * batch.column(1).to_numpy()[:, None]
            found = np.linalg.solve(left, batch.column(3).flatten().to_numpy().reshape(n, rank, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * rank, pa.int32()), pa.array(found.ravel()))],
                ["author", "vector"])

    return sums.mapInArrow(solve, "author string, vector array<double>")


def recommend_to_newcomers(bundle: recommender.RecommenderBundle, posts: DataFrame, n: int = 10,
                           reg: float = 0.01) -> DataFrame:
    """(author, rank, community, score) for the authors of the posts that the model doesn't know.

    Posts in communities that the model doesn't know are left out.
    """
    ratings = merged_ratings(posts.join(bundle.author_ids, "author", "left_anti").where(F.col("author").isNotNull()))
    communities = (bundle.model.itemFactors.select(F.col("id").alias("community_id"), F.col("features").alias("vector"))
                   .join(bundle.community_ids, "community_id").select("community", "vector"))
    factors = fitted_factors(ratings, communities, bundle.model.rank, reg)
    return recommender.best_communities(bundle, factors.withColumn("n", F.lit(n)))
