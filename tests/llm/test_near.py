import os
import random

import numpy as np
import pyarrow as pa

from threadscope.llm import components, near
from threadscope.session import checkpoint_dir


def shingles(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute(rows, width=2, percent=80):
    sets = [(i, shingles(t, width)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (a, x) in enumerate(sets):
        for b, y in sets[:k]:
            common = len(x & y)
            if common and 100 * common >= percent * (len(x) + len(y) - common):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets}


def family(draw, first_id, base, copies, edits):
    """Copies of one text, each with some words replaced."""
    rows = []
    for i in range(copies):
        words = list(base)
        for at in draw.sample(range(len(words)), draw.randint(0, edits)):
            words[at] = f"new{draw.random()}"
        rows.append((first_id + i, " ".join(words)))
    return rows


def test_groups_match_brute_force(spark):
    draw = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE "), (6, "one two"), (7, "Two one"), (8, "One\ttwo")]
    rows += family(draw, 100, [f"w{i}" for i in range(60)], 150, 8)
    rows += family(draw, 300, [f"v{i}" for i in range(900)], 60, 60)
    rows += family(draw, 400, [f"u{i}" for i in range(9)], 30, 2)
    rows += [(500 + i, " ".join(f"x{draw.randint(0, 50)}" for _ in range(40))) for i in range(200)]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_groups(docs, shingle_words=2).collect()}
    assert got == brute(rows)


def test_groups_match_brute_force_on_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")
    docs = spark.read.parquet(path).select("doc_id", "text")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_groups(docs, shingle_words=2).collect()}
    assert got == brute([tuple(r) for r in docs.collect()])


def stored_bytes(spark):
    top = checkpoint_dir(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(top) for name in names)


def test_large_groups_match_and_take_less_room_than_their_texts(spark, monkeypatch):
    monkeypatch.setattr(near, "COPY_PAIRS", 4)
    draw, rows = random.Random(8), []
    for k in range(3):
        rows += family(draw, 100 * k, [f"w{draw.randint(0, 10**6)}" for _ in range(3000)], 40, 100)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    before = stored_bytes(spark)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_groups(docs, shingle_words=2).collect()}
    assert stored_bytes(spark) - before < sum(len(text) for _, text in rows) / 2
    assert got == brute(rows)


def test_sketches_never_exclude_similar_sets():
    draw = np.random.default_rng(3)
    for size in (1, 5, 40, 300, 512, 513, 3000, 20000):
        for _ in range(20):
            common = draw.integers(0, 2**64, size, dtype=np.uint64)
            extra = draw.integers(0, 2**64, size // 4, dtype=np.uint64)
            cut = draw.integers(0, len(extra) + 1)
            a, b = (np.unique(np.concatenate([common, part])) for part in (extra[:cut], extra[cut:]))
            maps = [near._bitmaps(pa.array([near.odd_sketches(s)])) for s in (a, b)]
            assert near.may_link(np.array([len(a)]), maps[0], np.array([len(b)]), maps[1], 80).all()


def test_null_ids_repeated_rows_and_other_columns(spark):
    rows = [(None, "a b c d e f", "x"), (None, "a b c d e f", "y"), (2, "a b c d e f", "z"), (2, "a b c d e f", "z"),
            (1, "A b c d e f", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    got = near.drop_near(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.label or "") for r in got.collect()) == [(0, "x"), (0, "y"), (1, ""), (3, "")]
    assert near.drop_near(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    labels = components.components(spark.createDataFrame(edges, "a long, b long"), "a", "b")
    assert {r.id: r.label for r in labels.collect()} == (
        {i: 100 for i in range(100, 161)} | {i: 7 for i in range(200, 260)} | {7: 7})
