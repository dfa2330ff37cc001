"""Checks on the rank-1 factor model and its recommendations.

ALS has no exact reference, so these test invariants: the closed form
of a rank-1 user factor, top-n against a brute-force ranking, and that a
reloaded model gives the same rows.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from threadscope.operators import recommender
from threadscope.plans import queries
from threadscope.sources import tables


@pytest.fixture(scope="module")
def bundle(spark):
    posts = tables.posts(spark, data_dir("sf0.001"), ("name", "author", "community"))
    return recommender.build_recommender(posts)


def test_rank_one_user_factor_closed_form(spark, bundle):
    posts = tables.posts(spark, data_dir("sf0.001"), ("name", "author", "community"))
    from threadscope.operators import affinity

    ratings = affinity.merged_ratings(posts)
    enc = affinity.encode_ratings(ratings, bundle.author_ids, bundle.community_ids).toPandas()
    users = {r["id"]: r["features"][0] for r in bundle.model.userFactors.collect()}
    items = {r["id"]: r["features"][0] for r in bundle.model.itemFactors.collect()}
    enc["v"] = enc["community_id"].map(items)
    for author_id, g in enc.groupby("author_id"):
        expected = (g["rating"] * g["v"]).sum() / ((g["v"] ** 2).sum() + 0.01 * len(g))
        assert users[author_id] == pytest.approx(expected, rel=1e-4, abs=1e-6)


def test_top_n_matches_brute_force(spark, bundle):
    requests = spark.createDataFrame(
        [(1, a["author"], n) for a, n in zip(bundle.author_ids.limit(5).collect(), [1, 3, 5, 50, 1000])]
        + [(2, "nobody-known", 3), (3, None, 3)],
        "request_id long, author string, n int")
    recs = recommender.recommend(bundle, requests).toPandas()
    items = sorted((r["features"][0] for r in bundle.model.itemFactors.collect()))
    users = {r["id"]: r["features"][0] for r in bundle.model.userFactors.collect()}
    ids = {r["author"]: r["author_id"] for r in bundle.author_ids.collect()}
    assert set(recs["request_id"]) <= {1}
    for (_, author), g in recs.groupby(["request_id", "author"]):
        g = g.sort_values("rank")
        n = {r[1]: r[2] for r in requests.collect() if r[0] == 1}[author]
        u = users[ids[author]]
        expected = sorted((u * v for v in items), reverse=True)[: min(n, len(items))]
        assert list(g["rank"]) == list(range(len(expected)))
        assert g["score"].tolist() == pytest.approx(expected, rel=1e-6)
        assert g["community"].is_unique


def test_saved_model_reloads_to_same_recommendations(spark, bundle, scratch_dir):
    path = os.path.join(scratch_dir, "model")
    recommender.save_recommender(bundle, path)
    loaded = recommender.load_recommender(spark, path)
    authors = bundle.author_ids.select("author", F.lit(4).alias("n"))
    before = sorted(map(tuple, recommender.recommend(bundle, authors).collect()))
    after = sorted(map(tuple, recommender.recommend(loaded, authors).collect()))
    assert before == after


def test_load_or_train_reuses_only_complete_saves(spark, scratch_dir):
    posts = tables.posts(spark, data_dir("sf0.001"), ("name", "author", "community"))
    path = os.path.join(scratch_dir, "model")
    first, trained = recommender.load_or_train(posts, path)
    assert trained
    _, trained_again = recommender.load_or_train(posts, path)
    assert not trained_again
    _, refreshed = recommender.load_or_train(posts, path, refresh=True)
    assert refreshed
    # A save that stopped before its manifest row: model folder only.
    half = os.path.join(scratch_dir, "half")
    first.model.write().save(os.path.join(half, "versions", "x", "model"))
    assert recommender.latest_complete_version(spark, half) is None
    _, trained_half = recommender.load_or_train(posts, half)
    assert trained_half


def test_top_n_rows_follow_request_status_on_odd_tables(spark):
    base = data_dir("odd")
    recs = queries.recommend_top_n(spark, base).toPandas()
    status = queries.lookup_request_authors(spark, base).toPandas()
    requests = tables.recommend_requests(spark, base).toPandas().set_index("request_id")
    communities = tables.posts(spark, base, ("name", "author", "community")).toPandas()
    known = communities.dropna(subset=["author", "community"])["community"].nunique()
    counts = recs.groupby("request_id").size()
    for _, row in status.iterrows():
        got = counts.get(row["request_id"], 0)
        if row["status"] == "ok":
            assert got == min(int(requests.loc[row["request_id"], "n"]), known)
            r = recs[recs["request_id"] == row["request_id"]].sort_values("rank")
            assert list(r["rank"]) == list(range(got)) and r["community"].is_unique
            assert (r["score"].diff().dropna() <= 1e-12).all()
        else:
            assert got == 0


def test_every_author_gets_their_best_communities(bundle):
    recs = recommender.recommend_for_all(bundle, 3).toPandas()
    items = [r["features"][0] for r in bundle.model.itemFactors.collect()]
    users = {r["id"]: r["features"][0] for r in bundle.model.userFactors.collect()}
    ids = {r["author"]: r["author_id"] for r in bundle.author_ids.collect()}
    assert {ids[author] for author in recs["author"]} == set(users)
    for author, g in recs.sort_values("rank").groupby("author"):
        expected = sorted((users[ids[author]] * v for v in items), reverse=True)[:3]
        assert list(g["rank"]) == [0, 1, 2] and g["community"].is_unique
        assert g["score"].tolist() == pytest.approx(expected, rel=1e-6)


def test_a_saved_model_of_another_rank_is_not_reused(spark, bundle, scratch_dir):
    posts = tables.posts(spark, data_dir("sf0.001"), ("name", "author", "community"))
    recommender.save_recommender(bundle, scratch_dir)
    other, trained = recommender.load_or_train(posts, scratch_dir, rank=2)
    assert trained and other.model.rank == 2
    recs = recommender.recommend_for_all(other, 2).toPandas()
    assert set(recs.groupby("author").size()) == {2}
    with pytest.raises(ValueError, match="rank-1"):
        recommender.factor_table(other)
