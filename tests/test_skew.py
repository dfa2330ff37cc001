"""Hot keys: one parent with a third of all replies, one author with a third of all rows.

The data is made up for the test.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from test_forest_properties import brute_roots, brute_walk
from threadscope.operators import affinity, threads


def hot_forest(n: int = 3000, seed: int = 11):
    rng = random.Random(seed)
    names = [f"c{i}" for i in range(n)]
    parent = {"c0": "t3_root"}
    for i in range(1, n):
        if i % 3 == 0:
            parent[names[i]] = "c0"  # the hot parent
        else:
            parent[names[i]] = names[rng.randrange(max(0, i - 20), i)]
    seeds = [nm for nm in names if rng.random() < 0.05]
    return parent, seeds


def test_walk_and_roots_with_a_hot_parent(spark):
    parent, seeds = hot_forest()
    edges = spark.createDataFrame(list(parent.items()), "name string, parent_id string")
    seed_df = edges.where(F.col("name").isin(seeds))
    got = {r["seed"]: r["depth"] for r in threads.ancestor_walk(edges, seed_df, 100).collect()}
    assert got == brute_walk(parent, seeds, 100)
    roots = {r["name"]: (r["root"], r["hops"]) for r in threads.comment_roots(edges).collect()}
    assert roots == brute_roots(parent)


def test_ratings_and_ids_with_a_hot_author(spark):
    rng = random.Random(5)
    rows = []
    for i in range(6000):
        author = "[deleted]" if i % 3 == 0 else f"u{rng.randrange(400)}"
        rows.append(("comments", f"t1_{i}", author, f"s{rng.randrange(50)}"))
    posts = spark.createDataFrame(rows, "source string, name string, author string, community string")
    ratings = {(r["author"], r["community"]): r["rating"] for r in affinity.merged_ratings(posts).collect()}
    expected = {}
    for _, _, a, c in rows:
        expected[(a, c)] = expected.get((a, c), 0) + 1
    assert ratings == expected
    ids = affinity.author_ids(posts).orderBy("author_id").collect()
    assert [r["author"] for r in ids] == sorted({a for _, _, a, _ in rows})
    report = affinity.top_rated_report(affinity.merged_ratings(posts), 3)
    assert report.where(F.col("author") == "[deleted]").count() == 1
