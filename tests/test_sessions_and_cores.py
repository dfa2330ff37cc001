"""Author sessions and cores of the reply network against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from conftest import data_dir
from threadscope.operators import cores, sessions
from threadscope.plans import queries
from threadscope.sources import tables


def brute_sessions(rows, gap):
    latest = {}
    for name, author, community, at, seen in rows:
        if name not in latest or seen > latest[name][-1]:
            latest[name] = (author, community, at, seen)
    of = defaultdict(list)
    for author, community, at, _ in latest.values():
        if author not in (None, "[deleted]") and at is not None:
            of[author].append((at, community))
    out = set()
    for author, posts in of.items():
        posts.sort(key=lambda p: p[0])
        held = [posts[0]]
        for post in [*posts[1:], (float("inf"), None)]:
            if post[0] - held[-1][0] > gap:
                out.add((author, held[0][0], held[-1][0], len(held), len({c for _, c in held} - {None})))
                held = []
            held.append(post)
    return out


@pytest.mark.parametrize("gap", [0, 1800, 40_000, 200_000])
def test_sessions_across_days_match_brute_force(spark, gap):
    draw, rows = random.Random(gap), []
    for i in range(3000):
        author = draw.choice(["bot"] * 5 + ["a", "b", "A", " a", None, "[deleted]"])
        at = draw.choice([None, draw.randint(-200_000, 900_000), 86_400 * draw.randint(-2, 9), draw.randint(0, 90_000)])
        rows.append((f"t1_{i % 2900}", author, draw.choice(["x", "X", "y", None]), at, i))
    rows += [(f"t3_{i}", "steady", "x", 1000 * i, 1) for i in range(500)]  # one session over many days
    posts = spark.createDataFrame(rows, "name string, author string, community string, created_utc long, retrieved_on long")
    assert set(map(tuple, sessions.author_sessions(posts, gap).collect())) == brute_sessions(rows, gap)


def test_sessions_of_the_odd_tables(spark):
    base, columns = data_dir("odd"), ("name", "author", "community", "created_utc", "retrieved_on")
    rows = [tuple(r)[:5] for r in tables.posts(spark, base, columns).collect()]
    got = queries.author_sessions(spark, base).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == brute_sessions(rows, 1800)


def brute_cores(links):
    near = defaultdict(set)
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    partners, found, k = {a: len(n) for a, n in near.items()}, {}, 1
    while near:
        low = [a for a, n in near.items() if len(n) <= k]
        for a in low:
            found[a] = k
            for b in near.pop(a):
                if b in near:
                    near[b].discard(a)
        k += not low
    return {(a, partners[a], c) for a, c in found.items()}


def test_cores_match_peeling(spark):
    draw = random.Random(2)
    links = [(f"a{draw.randint(0, 90)}", f"a{int(draw.triangular(0, 90, 0))}") for _ in range(900)]
    links += [("hub", f"b{i}") for i in range(300)] + [(f"c{i}", f"c{i + 1}") for i in range(60)]
    got = cores.discussion_cores(spark.createDataFrame(links, "author string, target string")).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == brute_cores(links)
    assert cores.discussion_cores(spark.createDataFrame([], "author string, target string")).count() == 0
