"""Reply-forest operators against brute-force walks on random small forests.

The forests mix long chains, shared parents, missing parents, null
parents and reply cycles.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from threadscope.operators import threads


def random_forest(rng: random.Random, n: int):
    names = [f"c{i}" for i in range(n)]
    parent = {}
    for i, name in enumerate(names):
        roll = rng.random()
        if i == 0 or roll < 0.1:
            parent[name] = rng.choice(["t3_x", "t3_y", None])
        elif roll < 0.15:
            parent[name] = "gone"
        elif roll < 0.2:
            parent[name] = rng.choice(names)  # may close a cycle
        elif roll < 0.6:
            parent[name] = names[i - 1]  # long chains
        else:
            parent[name] = rng.choice(names[:i])
    seeds = [nm for nm in names if rng.random() < 0.25]
    return parent, seeds


def brute_walk(parent, seeds, max_depth, stop_at_visited=True):
    first = {}
    for s in seeds:
        v, h = s, 0
        while v in parent and h <= max_depth:
            first[v] = min(first.get(v, h), h)
            v, h = parent[v], h + 1
    out = {}
    for s in seeds:
        v, d, depth = s, 0, None
        for d in range(1, max_depth + 1):
            v = parent[v] if v in parent else None
            if v is None or v not in parent or (stop_at_visited and first[v] < d):
                depth = d
                break
        out[s] = depth
    return out


def brute_roots(parent):
    out = {}
    for name in parent:
        v, hops, seen = name, 0, set()
        while True:
            if v in seen:
                out[name] = (None, None)
                break
            seen.add(v)
            p = parent[v]
            if p is None:
                out[name] = (v, hops)
                break
            if p not in parent:
                out[name] = (p, hops + 1)
                break
            v, hops = p, hops + 1
    return out


def brute_cycles(parent):
    out = {}
    for name in parent:
        v, path = parent[name], [name]
        while v is not None and v in parent and v != name and v not in path:
            path.append(v)
            v = parent[v]
        if v == name:
            out[name] = len(path)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_walks_match_brute_force(spark, seed):
    rng = random.Random(seed)
    parent, seeds = random_forest(rng, 60)
    edges = spark.createDataFrame(list(parent.items()), "name string, parent_id string")
    seed_df = edges.where(edges.name.isin(seeds))
    for stop in (True, False):
        for max_depth in (4, 100):
            got = {r["seed"]: r["depth"] for r in threads.ancestor_walk(edges, seed_df, max_depth, stop).collect()}
            assert got == brute_walk(parent, seeds, max_depth, stop), (stop, max_depth)


@pytest.mark.parametrize("seed", [4, 5])
def test_roots_and_cycles_match_brute_force(spark, seed):
    rng = random.Random(seed)
    parent, _ = random_forest(rng, 80)
    edges = spark.createDataFrame(list(parent.items()), "name string, parent_id string")
    roots = {r["name"]: (r["root"], r["hops"]) for r in threads.comment_roots(edges).collect()}
    assert roots == brute_roots(parent)
    cycles = {r["name"]: r["cycle_size"] for r in threads.reply_cycles(edges).collect()}
    assert cycles == brute_cycles(parent)


@pytest.mark.parametrize("seed", [6])
def test_hop_by_hop_walk_agrees_with_doubling(spark, seed):
    rng = random.Random(seed)
    parent, seeds = random_forest(rng, 40)
    edges = spark.createDataFrame(list(parent.items()), "name string, parent_id string")
    seed_df = edges.where(edges.name.isin(seeds))
    for stop in (True, False):
        hops = {r["seed"]: r["depth"] for r in threads.walk_by_hops(edges, seed_df, 6, stop).collect()}
        doubled = {r["seed"]: r["depth"] for r in threads.ancestor_walk(edges, seed_df, 6, stop).collect()}
        assert hops == doubled == brute_walk(parent, seeds, 6, stop)


@pytest.mark.parametrize("seed", [7, 8])
def test_keyword_walk_with_threads_crossing(spark, seed):
    """Threads are assigned at random, so many parents sit in another thread."""
    rng = random.Random(seed)
    parent, seeds = random_forest(rng, 50)
    rows = [(name, p, f"t3_{rng.randrange(6)}", "a nazi here" if name in seeds else "plain")
            for name, p in parent.items()]
    comments = spark.createDataFrame(rows, "name string, parent_id string, link_id string, body string") \
        .withColumn("community", F.lit("c")).withColumn("created_utc", F.lit(0).cast("long"))
    _, walks = threads.keyword_walks(comments, ["nazi"], 100)
    got = {r["seed"]: r["depth"] for r in walks.collect()}
    assert got == brute_walk(parent, seeds, 100)


def test_walk_without_seeds_or_without_comments(spark):
    schema = "name string, parent_id string, link_id string, body string"
    # Made up for the test: a comment without a keyword, then no comments at all.
    for rows in ([("t1_a", "t3_x", "t3_x", "tea")], []):
        _, walks = threads.keyword_walks(spark.createDataFrame(rows, schema))
        assert walks.collect() == []
        assert tuple(threads.walk_summary(walks).first()) == (0, 0, 0, None)
