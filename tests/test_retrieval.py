"""Search by inner products, and recommendations for authors unknown to the model, against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from threadscope.__main__ import options
from threadscope.operators import newcomers, recommender, retrieval
from threadscope.plans import jobs, queries
from threadscope.sources import tables

CUTOFF = 1420070400


@pytest.mark.parametrize("piece", [1 << 22, 120])
def test_top_products_match_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(retrieval, "PIECE", piece)
    monkeypatch.setattr(retrieval, "STEP", 7)
    draw = np.random.default_rng(3)
    items = draw.normal(size=(150, 3)) * draw.exponential(size=(150, 1))
    items[5] = items[9]  # a tie goes to the smaller item
    askers = np.concatenate([draw.normal(size=(60, 3)), np.zeros((1, 3))])
    takes = [0, 1, 5, 150, 500, *[3] * 56]
    got = retrieval.top_products(
        spark.createDataFrame([(f"a{i}", v.tolist(), t) for i, (v, t) in enumerate(zip(askers, takes))],
                              "asker string, vector array<double>, take int"),
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "item long, vector array<double>")).collect()
    found = {(r.asker, r.rank): (r.item, r.score) for r in got}
    expected = {}
    for i, (u, take) in enumerate(zip(askers, takes)):
        scores = items @ u
        for rank, item in enumerate(np.lexsort((np.arange(150), -scores))[:take]):
            expected[f"a{i}", rank] = (item, pytest.approx(scores[item], abs=1e-12))
    assert len(got) == len(expected) and found == expected


def test_no_items_or_askers(spark):
    askers = spark.createDataFrame([("a", [1.0], 2)], "asker string, vector array<double>, take int")
    items = spark.createDataFrame([(1, [2.0])], "item long, vector array<double>")
    assert retrieval.top_products(askers, items.limit(0)).count() == 0
    assert retrieval.top_products(askers.limit(0), items).count() == 0
    assert retrieval.top_products(askers, items).count() == 1


@pytest.mark.parametrize("factors", [1, 3])
def test_new_authors_are_served_from_the_saved_model(spark, scratch_dir, factors):
    posts = tables.posts(spark, data_dir("sf0.001"), ("name", "author", "community", "created_utc"))
    got = jobs.newcomer_job(posts, scratch_dir + "/model", scratch_dir + "/out", CUTOFF, 4, factors).toPandas()
    bundle = recommender.load_recommender(spark, f"{scratch_dir}/model/before-{CUTOFF}")
    names = {r.community_id: r.community for r in bundle.community_ids.collect()}
    v = {names[r.id]: np.array(r.features) for r in bundle.model.itemFactors.collect()}
    rows = posts.toPandas().dropna(subset=["author", "community", "created_utc"])
    rows["weight"] = rows["name"].str[:3].map({"t1_": 1, "t3_": 2}).fillna(0)
    assert set(v) == set(rows[rows["created_utc"] < CUTOFF]["community"])
    rows = rows[~rows["author"].isin(rows[rows["created_utc"] < CUTOFF]["author"]) & rows["community"].isin(v.keys())]
    assert set(got["author"]) == set(rows["author"]) and len(got) == 4 * rows["author"].nunique()
    for author, g in rows.groupby("author"):
        ratings = g.groupby("community")["weight"].sum()
        a = np.stack([v[c] for c in ratings.index])
        u = np.linalg.solve(a.T @ a + 0.01 * len(a) * np.eye(factors), a.T @ ratings.to_numpy())
        best = sorted((float(u @ x) for x in v.values()), reverse=True)[:4]
        mine = got[got["author"] == author].sort_values("rank")
        assert list(mine["rank"]) == [0, 1, 2, 3] and mine["community"].is_unique
        assert mine["score"].tolist() == pytest.approx(best, rel=1e-6, abs=1e-9)
        assert mine["score"].tolist() == pytest.approx([float(u @ v[c]) for c in mine["community"]], rel=1e-6, abs=1e-9)


def test_a_refresh_can_be_asked_for(spark, scratch_dir):
    base = data_dir("sf0.001")
    assert options(["refresh=yes"]) == {"refresh": True} and options(["refresh=no"]) == {"refresh": False}
    for refresh, trained in ((False, True), (False, False), (True, True)):
        runs = queries.load_or_train_recommender(spark, base, state=scratch_dir, refresh=refresh)
        assert [r.trained for r in runs.orderBy("run").collect()] == [trained, False]


def test_long_decimals_are_cut_off(spark):
    from threadscope.functions.columns import truncated_long
    cases = {"7.9999999999999999999": 7, "-7.99999999999999999999": -7, "-0.99999999999999999999": 0, ".5": 0, "-.5": 0, " 7.5 ": 7,
             "7": 7, "7.": 7, "1e3": 1000, "1.5e3": 1500, "x": None, "7.x": None, "1.2.3": None, "": None, "-": None, ".": None,
             "99999999999999999999": None, "9223372036854775807.5": 2**63 - 1}
    rows = spark.createDataFrame([(c,) for c in cases], "x string").select("x", truncated_long("x").alias("y"))
    assert {r.x: r.y for r in rows.collect()} == cases
