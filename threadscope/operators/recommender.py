"""Community recommendations from a factor model of author activity.

Ratings (see `affinity`) are encoded with dense ids and fitted with
Spark ML's alternating least squares: explicit ratings, rank 1, 5
iterations, regularisation 0.01 and a fixed seed by default. The model
and both id dictionaries are saved together; a save counts as complete
only once its manifest row is written, last.

Top-n for rank 1: a predicted score is one author number u times one
community number v, so every author with u >= 0 ranks communities by v
descending and every author with u < 0 by v ascending. The two global
orders are numbered once, in parallel, and each request joins the first
n positions of its order. Models of higher rank search their communities in
order of factor length (see `retrieval`). Neither scores every pair.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadscope.operators.affinity import (
    author_ids, community_ids, dense_index, encode_ratings, merged_ratings,
)
from threadscope.operators.joins import join_spread
from threadscope.operators.retrieval import top_products
from threadscope.session import checkpoint
from threadscope.sources.tables import read_written

_LEVEL = StorageLevel.MEMORY_AND_DISK


@dataclass
class RecommenderBundle:
    """A fitted model with the id dictionaries it was trained with."""

    model: ALSModel
    author_ids: DataFrame
    community_ids: DataFrame


def train_recommender(ratings: DataFrame, rank: int = 1, max_iter: int = 5, reg: float = 0.01,
                      seed: int = 42) -> ALSModel:
    """Fit explicit-feedback ALS to (author_id, community_id, rating).

    Ratings are dealt over as many blocks as a shuffle has partitions.
    """
    blocks = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    als = ALS(numUserBlocks=blocks, numItemBlocks=blocks, rank=rank, maxIter=max_iter, regParam=reg,
              implicitPrefs=False, seed=seed, userCol="author_id", itemCol="community_id", ratingCol="rating",
              nonnegative=False, coldStartStrategy="drop")
    data = ratings.select("author_id", "community_id", F.col("rating").cast("float").alias("rating"))
    return als.fit(data)


def build_recommender(posts: DataFrame, rank: int = 1, max_iter: int = 5, reg: float = 0.01,
                      seed: int = 42) -> RecommenderBundle:
    """Ratings from posts, then dictionaries, encoding and training.

    Intermediate tables are persisted, not checkpointed: each is used a
    few times and all are deterministic (the id layout is frozen by a
    checkpoint inside `dense_index`), so a lost block is recomputed
    from a short lineage with the same values.
    """
    ratings = merged_ratings(posts.select("name", "author", "community")).persist(_LEVEL)
    authors = author_ids(ratings).persist(_LEVEL)
    communities = community_ids(ratings).persist(_LEVEL)
    encoded = encode_ratings(ratings, authors, communities).persist(_LEVEL)
    model = train_recommender(encoded, rank, max_iter, reg, seed)
    for table in (encoded, communities, authors, ratings):
        table.unpersist()
    return RecommenderBundle(model, authors, communities)


# --- Saving and loading ------------------------------------------------------------------


def save_recommender(bundle: RecommenderBundle, path: str) -> str:
    """Save under a fresh version folder, then append the manifest row that completes it."""
    spark = bundle.author_ids.sparkSession
    version = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    base = os.path.join(path, "versions", version)
    bundle.model.write().save(os.path.join(base, "model"))
    bundle.author_ids.write.parquet(os.path.join(base, "author_ids"))
    bundle.community_ids.write.parquet(os.path.join(base, "community_ids"))
    manifest = spark.createDataFrame(
        [(version, _dt.datetime.now(_dt.timezone.utc).isoformat(), bundle.model.rank)],
        "version string, saved_at string, rank int")
    manifest.write.mode("append").parquet(os.path.join(path, "manifest"))
    return base


def latest_complete_version(spark: SparkSession, path: str, rank: int | None = None) -> str | None:
    """The newest version with a manifest row (of the given rank), or None when there is none."""
    manifest = read_written(spark, os.path.join(path, "manifest"), "version string, saved_at string, rank int")
    if manifest is None:
        return None
    if rank is not None:
        manifest = manifest.where(F.col("rank") == rank)
    last = manifest.orderBy(F.col("version").desc()).first()
    return last["version"] if last else None


def load_recommender(spark: SparkSession, path: str, version: str | None = None) -> RecommenderBundle:
    """Load the given (default: newest complete) version of a saved recommender."""
    version = version or latest_complete_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete recommender saved under {path}")
    base = os.path.join(path, "versions", version)
    return RecommenderBundle(
        ALSModel.load(os.path.join(base, "model")),
        spark.read.parquet(os.path.join(base, "author_ids")),
        spark.read.parquet(os.path.join(base, "community_ids")),
    )


def load_or_train(posts: DataFrame, path: str, refresh: bool = False, rank: int = 1,
                  max_iter: int = 5, reg: float = 0.01, seed: int = 42) -> tuple[RecommenderBundle, bool]:
    """Reuse the newest complete save of this rank, or build, train and save a new one.

    Returns the bundle and whether it was trained in this call. A save
    that stopped before its manifest row is never loaded.
    """
    spark = posts.sparkSession
    version = None if refresh else latest_complete_version(spark, path, rank)
    if version is not None:
        return load_recommender(spark, path, version), False
    bundle = build_recommender(posts, rank, max_iter, reg, seed)
    save_recommender(bundle, path)
    return bundle, True


# --- Recommending ------------------------------------------------------------------------


def _factor(df: DataFrame, id_col: str, out: str) -> DataFrame:
    return df.select(F.col("id").alias(id_col), F.col("features")[0].cast("double").alias(out))


def _require_rank_one(bundle: RecommenderBundle) -> None:
    if bundle.model.rank != 1:
        raise ValueError(f"this report needs a rank-1 model, not rank {bundle.model.rank}")


def _community_factors(bundle: RecommenderBundle) -> DataFrame:
    return _factor(bundle.model.itemFactors, "community_id", "v").join(bundle.community_ids, "community_id")


def _rank_one_orders(bundle: RecommenderBundle, positions: int) -> DataFrame:
    """(desc, pos, community, v): the first `positions` of both community orders, by name."""
    items = _community_factors(bundle)
    out = None
    for desc in (True, False):
        order = [F.col("v").desc() if desc else F.col("v").asc(), F.col("community_id").asc()]
        ranked = (dense_index(items, order, "pos").where(F.col("pos") < positions)
                  .select(F.lit(desc).alias("desc"), "pos", "community", "v"))
        out = ranked if out is None else out.unionByName(ranked)
    return out


def community_order(bundle: RecommenderBundle) -> DataFrame:
    """(community, pos): the communities numbered from 0 by descending factor of a rank-1 model."""
    _require_rank_one(bundle)
    items = _community_factors(bundle)
    return dense_index(items, [F.col("v").desc(), F.col("community_id").asc()], "pos").select("community", "pos")


def author_factors(bundle: RecommenderBundle) -> DataFrame:
    """(author, u): every rated author's factor of a rank-1 model."""
    _require_rank_one(bundle)
    return _factor(bundle.model.userFactors, "author_id", "u").join(bundle.author_ids, "author_id").select("author", "u")


def recommend(bundle: RecommenderBundle, requests: DataFrame) -> DataFrame:
    """(request keys..., author, rank, community, score) for (…, author, n) requests.

    A request gets min(n, communities) rows when its author has a factor
    and n >= 1, ranked from 0 by descending score; other requests get none.
    The request frame may carry any key columns besides author and n.
    """
    users = bundle.model.userFactors.select(F.col("id").alias("author_id"), F.col("features").alias("vector"))
    valid = (requests.where(F.col("author").isNotNull() & F.col("n").isNotNull() & (F.col("n") >= 1))
             .join(bundle.author_ids, "author").join(users, "author_id").drop("author_id"))
    return best_communities(bundle, valid)


def best_communities(bundle: RecommenderBundle, requests: DataFrame) -> DataFrame:
    """As `recommend`, for requests that bring their author's factors as `vector`."""
    keys = [c for c in requests.columns if c not in ("author", "n", "vector")]
    n_items = bundle.model.itemFactors.count()
    wanted = requests.withColumn("take", F.least(F.col("n").cast("long"), F.lit(n_items)).cast("int")).drop("n")
    if bundle.model.rank != 1:
        askers = wanted.groupBy(F.col("author").alias("asker")).agg(F.first("vector").alias("vector"), F.max("take").alias("take"))
        items = bundle.model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("vector"))
        best = top_products(askers, items).withColumnsRenamed({"asker": "author", "item": "community_id"})
        recs = wanted.drop("vector").join(best, "author").where(F.col("rank") < F.col("take"))
        return decode_communities(recs, bundle.community_ids).select(*keys, "author", "rank", "community", "score")
    wanted = wanted.withColumn("u", F.col("vector")[0].cast("double")).drop("vector")
    max_take = wanted.agg(F.max("take")).first()[0] or 0
    # Places in the ascending order are numbered -1, -2, ... to tell them from the descending one.
    orders = _rank_one_orders(bundle, int(max_take)).select(
        F.when(F.col("desc"), F.col("pos")).otherwise(-1 - F.col("pos")).alias("slot"), "community", "v")
    slots = (wanted.withColumn("pos", F.explode(F.sequence(F.lit(0), F.col("take") - 1)))
             .withColumn("slot", F.when(F.col("u") >= 0, F.col("pos")).otherwise(-1 - F.col("pos")).cast("long")))
    # Every author asks for the first places, so these are spread over tasks.
    return join_spread(slots, orders, "slot", "author").select(
        *keys, "author", F.col("pos").alias("rank"), "community", (F.col("u") * F.col("v")).alias("score"))


def decode_communities(recs: DataFrame, community_ids: DataFrame) -> DataFrame:
    """Replace community ids in recommendation rows by names, keeping rank and score.

    One community may be recommended to a large share of authors, so its rows are spread over tasks.
    """
    return join_spread(recs, community_ids, "community_id", "author")


def recommend_for_all(bundle: RecommenderBundle, n: int = 10) -> DataFrame:
    """(author, rank, community, score): the n best communities for every author with a factor."""
    authors = bundle.author_ids.select("author", F.lit(n).alias("n"))
    return recommend(bundle, authors)


def factor_neighbours(bundle: RecommenderBundle, k: int = 10) -> DataFrame:
    """(community, rank, similar, distance): the k communities with the closest factor.

    For rank 1 each community is one number, so its k nearest neighbours
    are among the k before and k after it in factor order: numbering
    that order once and joining on positions within k avoids comparing
    every pair of communities.
    """
    _require_rank_one(bundle)
    items = _factor(bundle.model.itemFactors, "community_id", "v")
    ordered = dense_index(items, [F.col("v").asc(), F.col("community_id").asc()], "pos")
    named = ordered.join(bundle.community_ids, "community_id").select("pos", "v", "community")
    offsets = [o for o in range(-k, k + 1) if o != 0]
    near = named.select("pos", "v", "community",
                        F.explode(F.array(*[F.lit(o) for o in offsets])).alias("off"))
    other = named.select(F.col("pos").alias("o_pos"), F.col("v").alias("o_v"),
                         F.col("community").alias("similar"))
    pairs = (near.join(other, near["pos"] + near["off"] == other["o_pos"])
             .select("community", "similar", F.abs(F.col("v") - F.col("o_v")).alias("distance")))
    w = Window.partitionBy("community").orderBy(F.col("distance").asc(), F.col("similar").asc())
    return (pairs.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("community", "rank", "similar", "distance"))


def holdout_error(posts: DataFrame, test_fraction: float = 0.2, seed: int = 42, rank: int = 1,
                  max_iter: int = 5, reg: float = 0.01) -> DataFrame:
    """(split, pairs, rmse, mae): rating error on held-out pairs and on the training pairs.

    Pairs are split at random by a hash of (author, community), so the
    split is repeatable and needs no shuffle. Held-out pairs whose author
    or community never occurs in training cannot be scored and are
    counted apart as `unscored`.
    """
    ratings = merged_ratings(posts.select("name", "author", "community")).persist(_LEVEL)
    encoded = encode_ratings(ratings, author_ids(ratings), community_ids(ratings))
    bucket = F.pmod(F.xxhash64("author_id", "community_id", F.lit(seed)), F.lit(10_000))
    tagged = checkpoint(encoded.withColumn(
        "split", F.when(bucket < F.lit(int(test_fraction * 10_000)), "test").otherwise("train")))
    ratings.unpersist()
    model = train_recommender(tagged.where(F.col("split") == "train"), rank, max_iter, reg, seed)
    model.setColdStartStrategy("nan")
    scored = model.transform(tagged.select("author_id", "community_id",
                                           F.col("rating").cast("float").alias("rating"), "split"))
    err = F.col("prediction") - F.col("rating")
    ok = ~F.isnan("prediction")
    return (scored.groupBy("split")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count(F.when(~ok, 1)).alias("unscored"),
                 F.sqrt(F.avg(F.when(ok, err * err))).alias("rmse"),
                 F.avg(F.when(ok, F.abs(err))).alias("mae")))


def factor_table(bundle: RecommenderBundle) -> DataFrame:
    """(kind, id, key, factor) for every author and community factor of a rank-1 model."""
    _require_rank_one(bundle)
    users = _factor(bundle.model.userFactors, "author_id", "factor").join(bundle.author_ids, "author_id")
    items = _factor(bundle.model.itemFactors, "community_id", "factor").join(
        bundle.community_ids, "community_id")
    return (users.select(F.lit("author").alias("kind"), F.col("author_id").alias("id"),
                         F.col("author").alias("key"), "factor")
            .unionByName(items.select(F.lit("community").alias("kind"), F.col("community_id").alias("id"),
                                      F.col("community").alias("key"), "factor")))
