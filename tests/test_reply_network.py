"""Author influence, keyword onset and recommendation foresight against brute force.

All posts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadscope.operators import foresight, influence, onset, recommender
from threadscope.operators.joins import join_spread, numbered_links


def standing(weights: np.ndarray) -> np.ndarray:
    """The influence equation solved directly."""
    n, out = len(weights), weights.sum(axis=1)
    passing = np.where(out[:, None] > 0, weights / np.maximum(out, 1)[:, None], 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * passing.T, np.full(n, 0.15 / n))


@pytest.mark.parametrize("kind", ["random", "pairs", "one way"])
def test_influence_solves_its_equation(spark, kind):
    rng = random.Random(3)
    links = {"random": {(rng.randrange(40), rng.randrange(25)): rng.randrange(1, 9) for _ in range(120)},
             "pairs": {(0, 1): 2, (1, 0): 1, (2, 3): 1, (3, 2): 5, (4, 2): 1}, "one way": {(0, 1): 1, (1, 2): 3}}[kind]
    links = {pair: w for pair, w in links.items() if pair[0] != pair[1]}
    authors = sorted({a for pair in links for a in pair})
    weights = np.zeros((len(authors), len(authors)))
    for (a, b), w in links.items():
        weights[authors.index(a), authors.index(b)] = w
    rows = spark.createDataFrame([(str(a), str(b), w) for (a, b), w in links.items()],
                                 "author string, target string, replies long")
    got = {r["author"]: r for r in influence.author_influence(rows).collect()}
    assert [got[str(a)]["replies"] for a in authors] == weights.sum(axis=0).astype(int).tolist()
    assert [got[str(a)]["influence"] for a in authors] == pytest.approx(standing(weights).tolist(), rel=1e-6)


def test_influence_without_links(spark):
    assert influence.author_influence(spark.createDataFrame([], "author string, target string, replies long")).count() == 0


def test_onset_lengths_without_and_with_threads(spark):
    schema = "link_id string, length long, onset long"
    assert onset.onset_by_length(spark.createDataFrame([], schema)).count() == 0
    got = onset.onset_by_length(spark.createDataFrame([("a", 3, 2), ("b", 1, None), ("c", 2, 1)], schema))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 3, 1, 1 / 3), (2, 2, 2, 1.0), (3, 1, 1, 1.0)]


def test_join_of_a_hot_key(spark):
    rows = spark.createDataFrame([("hot" if i % 3 else f"k{i}", i) for i in range(900)] + [(None, -1)], "k string, i long")
    lookup = spark.createDataFrame([("hot", 1), ("k0", 2), ("unused", 3)], "k string, v long")
    got = Counter((r["k"], r["v"]) for r in join_spread(rows, lookup, "k", "i").collect())
    assert got == {("hot", 1): 600, ("k0", 2): 1}


def test_hit_rate_matches_listed_recommendations(spark):
    rng, cutoff, n = random.Random(8), 100, 3
    rows = [(f"t{rng.choice('13')}_{i}", f"u{rng.randrange(30)}", f"c{int(rng.random() ** 2 * 25)}", rng.randrange(200))
            for i in range(700)] + [("t1_x", None, "c1", 5), ("t1_y", "u1", "c1", None), ("t1_z", "new", "c1", 150)]
    posts = spark.createDataFrame(rows, "name string, author string, community string, created_utc long")
    known = [r for r in rows if r[1] and r[3] is not None]
    rated = {(a, c) for _, a, c, t in known if t < cutoff}
    authors, fans = {a for a, _ in rated}, Counter(c for _, c in rated)
    joined = {(a, c) for _, a, c, _ in known if a in authors and c in fans} - rated
    bundle = recommender.build_recommender(posts.where((F.col("created_utc") < cutoff) & F.col("author").isNotNull()))
    order = {r["community"]: r["pos"] for r in recommender.community_order(bundle).collect()}
    sign = {r["author"]: 1 if r["u"] >= 0 else -1 for r in recommender.author_factors(bundle).collect()}
    hits = Counter()
    for a, c in joined:
        unrated = [x for x in fans if (a, x) not in rated]
        hits["popular"] += c in sorted(unrated, key=lambda x: (-fans[x], x))[:n]
        hits["model"] += c in sorted(unrated, key=lambda x: sign[a] * order[x])[:n]
    got = {r["method"]: tuple(r)[1:] for r in foresight.hit_rate(posts, cutoff, n).collect()}
    assert got == {m: (len({a for a, _ in joined}), len(joined), hits[m], hits[m] / len(joined))
                   for m in ("model", "popular")}


@pytest.mark.parametrize("cutoff", [0, 1000])
def test_hit_rate_with_nothing_to_foresee(spark, cutoff):
    posts = spark.createDataFrame([("t1_a", "u", "c", 5), ("t1_b", "v", "d", 6)],
                                  "name string, author string, community string, created_utc long")
    assert sorted(tuple(r) for r in foresight.hit_rate(posts, cutoff).collect()) == [
        ("model", 0, 0, 0, None), ("popular", 0, 0, 0, None)]


def test_numbered_links_keep_an_ordinary_author_in_one_seat(spark):
    rows = [("a", f"b{i}", i) for i in range(50)] + [("b1", "a", 7)]
    links, authors = numbered_links(spark.createDataFrame(rows, "author string, target string, replies long"))
    names = {r["id"]: r["author"] for r in authors.collect()}
    got = [(names[r["source"]], names[r["told"]], r["replies"], r["seat"]) for r in links.collect()]
    assert len(names) == 51 and sorted(got) == sorted((*row, 0) for row in rows)
