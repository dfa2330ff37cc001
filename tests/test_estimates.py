"""Estimates and model-based queries checked against their stated bounds or brute force."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from threadscope.operators import recommender
from threadscope.plans import queries
from threadscope.sources import tables

BASE = "sf0.01"


def _posts(spark, columns):
    return tables.posts(spark, data_dir(BASE), columns).toPandas()


def _hour(t):
    return ((t % 86400) // 3600).astype(int)


def test_distinct_authors_within_five_percent(spark):
    got = queries.approx_distinct_authors_per_community(spark, data_dir(BASE)).toPandas()
    p = _posts(spark, ("author", "community"))
    exact = p.dropna(subset=["community"]).groupby("community")["author"].nunique()
    got = got.set_index("community")["authors_est"]
    assert set(got.index) == set(exact.index)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def test_hourly_quantiles_within_rank_bound(spark):
    got = queries.approx_hourly_score_quantiles(spark, data_dir(BASE)).toPandas().set_index("hour")
    p = _posts(spark, ("score", "created_utc")).dropna()
    p["hour"] = _hour(p["created_utc"])
    for hour, g in p.groupby("hour"):
        scores = np.sort(g["score"].to_numpy())
        n = len(scores)
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            v = got.loc[hour, col]
            assert v in set(scores.tolist())
            lo, hi = np.searchsorted(scores, v, "left"), np.searchsorted(scores, v, "right")
            # Some position of the value lies within 1% of n of the exact rank.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_sampled_mean_within_four_standard_errors(spark):
    got = queries.sampled_hourly_mean_score(spark, data_dir(BASE)).toPandas().set_index("hour")
    p = _posts(spark, ("score", "created_utc")).dropna()
    p["hour"] = _hour(p["created_utc"])
    exact = p.groupby("hour")["score"].mean()
    std = p.groupby("hour")["score"].std()
    for hour, row in got.iterrows():
        se = std[hour] / math.sqrt(row["sampled"])
        assert abs(row["avg_score_est"] - exact[hour]) <= 4 * se + 1e-9


def test_top_communities_by_share_bounds(spark):
    got = queries.approx_top_communities(spark, data_dir(BASE)).toPandas().set_index("community")
    p = _posts(spark, ("community",)).dropna()
    counts = p["community"].value_counts()
    total = counts.sum()
    must = set(counts[counts >= 0.01 * total].index)
    assert must <= set(got.index)
    for c, row in got.iterrows():
        assert counts[c] >= 0.9 * 0.01 * total
        assert abs(row["posts_est"] - counts[c]) <= 0.001 * total


def test_similar_communities_match_brute_force(spark):
    posts = tables.posts(spark, data_dir("sf0.001"), ("name", "author", "community"))
    bundle = recommender.build_recommender(posts)
    got = recommender.factor_neighbours(bundle, 3).toPandas()
    factors = pd.DataFrame([(r["id"], r["features"][0]) for r in bundle.model.itemFactors.collect()],
                           columns=["community_id", "v"]).merge(bundle.community_ids.toPandas())
    v = dict(zip(factors["community"], factors["v"].astype(float)))
    for community, g in got.groupby("community"):
        dists = sorted(abs(v[community] - v[o]) for o in v if o != community)[:3]
        assert g.sort_values("rank")["distance"].tolist() == pytest.approx(dists, abs=1e-12)


def test_holdout_error_accounts_for_every_pair(spark):
    got = queries.recommender_holdout_error(spark, data_dir(BASE)).toPandas().set_index("split")
    encoded = queries.encoded_ratings(spark, data_dir(BASE)).count()
    assert got["pairs"].sum() == encoded
    assert set(got.index) == {"train", "test"}
    assert np.isfinite(got.loc["train", "rmse"]) and got.loc["train", "unscored"] == 0


def test_reports_list_the_recommended_communities(spark):
    reports = queries.community_recommendations(spark, data_dir("sf0.001")).toPandas()
    recs = queries.recommend_top_n(spark, data_dir("sf0.001")).toPandas()
    assert set(reports["request_id"]) == set(recs["request_id"])
    for _, row in reports.iterrows():
        r = recs[recs["request_id"] == row["request_id"]].sort_values("rank")
        lines = [f"Recommendations for /u/{row['author']}:"] + [
            f"{k}: /r/{c}" for k, c in zip(r["rank"], r["community"])]
        assert row["report"] == "\n".join(lines) + "\n"
