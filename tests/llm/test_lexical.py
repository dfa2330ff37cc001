import math
import os
import random
import re
from collections import Counter

import pytest

from threadscope.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or ""))


def brute(docs, items, k):
    held = [(i, terms(t)) for i, t in docs]
    sizes = [sum(c.values()) for _, c in held]
    n_docs, total, df = sum(s > 0 for s in sizes), sum(sizes), Counter(t for _, c in held for t in c)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in queries.items():
        scored = []
        for (doc, c), n in zip(held, sizes):
            m = 50 + 50 * n * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if c[t])
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def found(spark, docs, items, k):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = lexical.search(docs, spark.createDataFrame(items, "item_id long, text string"), k)
    return sorted(map(tuple, got.collect()), key=str)


@pytest.fixture()
def small_parts(monkeypatch):
    """Several strata, visits, groups of queries and blocks even on few rows."""
    for name, value in (("STRATUM", 16), ("QUERIES", 3), ("POSTINGS", 500), ("BLOCK_BYTES", 400)):
        monkeypatch.setattr(lexical, name, value)


def test_ranking_matches_brute_force(spark, small_parts):
    draw = random.Random(4)
    words = ["the", "The", "tree's", "é", "Été", "字", "a-b", "x1", "\x7fdel", "rare", *(f"w{i}" for i in range(40))]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 5, 5, 5, 60])))) for i in range(400)]
    docs += [(900, None), (901, ""), (902, "--- !"), (903, "the " * 30_000), (None, "rare rare"), (7, "rare x1"), (7, "rare x1")]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 12)))) for i in range(30)]
    items += [(50, None), (51, "unseen"), (None, "rare"), (3, "rare"), (3, "rare")]
    assert found(spark, docs, items, 5) == brute(docs, items, 5)


def test_ranking_matches_brute_force_on_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs, items = (list(map(tuple, spark.read.parquet(f"{base}/{t}.parquet").select(c, "text").collect()))
                   for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert found(spark, docs, items, 50) == brute(docs, items, 50)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")], 5) == found(spark, [(1, "a")], [], 5) == found(spark, [(1, "a")], [(1, None)], 5) == []
