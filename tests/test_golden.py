"""Hand-worked cases for the rules that are easy to get wrong."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from threadscope.functions.columns import truncated_long, utc_hour, utc_weekday, utc_year
from threadscope.functions.keywords import body_matches, normalise_words
from threadscope.operators import affinity, threads


def _lines(spark, texts):
    return spark.createDataFrame([(i, "comments_2006-01", t) for i, t in enumerate(texts)],
                                 "line_no long, dump string, line string")


def test_time_helpers_at_year_and_week_boundaries(spark):
    ts = [-1, 1136073599, 1136073600, 1167609599, 1167609600, 0]
    df = spark.createDataFrame([(t,) for t in ts], "t long")
    rows = df.select(utc_year("t").alias("y"), utc_hour("t").alias("h"), utc_weekday("t").alias("w")).collect()
    assert [r["y"] for r in rows] == [1969, 2005, 2006, 2006, 2007, 1970]
    assert rows[0]["h"] == 23 and rows[5]["h"] == 0
    assert rows[5]["w"] == 4  # 1970-01-01 was a Thursday


def test_truncated_long_accepts_number_forms(spark):
    df = spark.createDataFrame([("7.9",), ("-7.9",), ("1136073600.0",), ("12",), ("abc",), ("",), (None,)],
                               "x string")
    assert [r[0] for r in df.select(truncated_long("x")).collect()] == [7, -7, 1136073600, 12, None, None, None]


@pytest.mark.parametrize("body,default,any_line", [
    ("Apple pie", True, True), ("pineAPPLEs", True, True), ("apple\n", True, True),
    ("x\rapple", True, True), ("x\u2028apple", True, True),
    ("apple\n\n", False, True), ("x\napple", False, True), ("apple\nx", False, True),
    ("banana", False, False), ("", False, False), (None, False, False),
])
def test_keyword_rule(spark, body, default, any_line):
    df = spark.createDataFrame([(body,)], "body string")
    row = df.select(body_matches("body", ["apple", "pear"]).alias("d"),
                    body_matches("body", ["apple", "pear"], single_line_only=False).alias("a")).first()
    assert (row["d"], row["a"]) == (default, any_line)


def test_keyword_words_are_literal_and_not_empty(spark):
    df = spark.createDataFrame([("a.b",), ("axb",)], "body string")
    assert [r[0] for r in df.select(body_matches("body", ["A.B"])).collect()] == [True, False]
    with pytest.raises(ValueError):
        normalise_words([])


# Threads: `b->a` means a is the parent of b; T is a submission missing from the table.
CASES = {
    "chain": ([("a", "T"), ("b", "a"), ("c", "b")], ["c"], {1: 0, 2: 0, 3: 1}, 3.0, 3.0),
    "nested": ([("a", "T"), ("b", "a"), ("c", "b")], ["a", "c"], {1: 1, 2: 1}, 1.5, 2.0),
    "siblings": ([("a", "T"), ("b", "a"), ("c", "a")], ["b", "c"], {1: 0, 2: 2}, 2.0, 2.0),
    "uneven": ([("a", "T"), ("b", "a"), ("c", "a"), ("d", "c")], ["b", "d"], {1: 0, 2: 2}, 2.0, 2.5),
    "orphan": ([("a", "missing")], ["a"], {1: 1}, 1.0, 1.0),
    "cycle": ([("a", "b"), ("b", "a")], ["a"], {1: 0, 2: 1}, 2.0, None),
    "no_match": ([("a", "T")], [], {}, None, None),
}


def _walk(spark, edges, seeds, max_depth=100, stop_at_visited=True):
    e = spark.createDataFrame(edges, "name string, parent_id string")
    s = e.where(F.col("name").isin(seeds)) if seeds else e.limit(0)
    return threads.ancestor_walk(e, s, max_depth, stop_at_visited)


@pytest.mark.parametrize("case", sorted(CASES))
def test_walk_cases(spark, case):
    edges, seeds, hist, mean, true_mean = CASES[case]
    walks = _walk(spark, edges, seeds)
    histogram = threads.depth_histogram(walks)
    got_hist = {r["depth"]: r["n"] for r in histogram.collect()}
    assert got_hist == hist
    summary = threads.walk_summary(walks).first()
    assert summary["mean_distance"] == mean
    assert threads.mean_depth(histogram).first()["avg_depth"] == mean
    true = threads.walk_summary(_walk(spark, edges, seeds, stop_at_visited=False)).first()
    assert true["mean_distance"] == true_mean


@pytest.mark.parametrize("length,capped", [(5, False), (6, True)])
def test_walk_cap(spark, length, capped):
    names = [f"n{i}" for i in range(length)]
    edges = [(names[0], "T")] + [(names[i], names[i - 1]) for i in range(1, length)]
    walks = _walk(spark, edges, [names[-1]], max_depth=5)
    row = walks.first()
    assert row["capped"] is capped
    hist = {r["depth"]: r["n"] for r in threads.depth_histogram(walks, 5).collect()}
    assert sorted(hist) == [1, 2, 3, 4, 5]
    assert sum(hist.values()) == (0 if capped else 1)


def test_affinity_cases(spark):
    # Made-up posts for the test.
    rows = [("comments", "t1_a", "u1", "s1"), ("comments", "t1_b", "u1", "s1"), ("submissions", "t3_a", "u1", "s1"),
            ("comments", "t1_c", "u1", "s2"), ("submissions", "t3_b", "u3", "s2"),
            ("comments", "t3_c", "u2", "s2"), ("comments", "t5_a", "u2", "s1"), ("comments", "t1x", "u2", "s1"),
            ("comments", "t1_d", None, "s1"), ("submissions", "t3_d", None, "s1")]
    posts = spark.createDataFrame(rows, "source string, name string, author string, community string")
    ratings = {(r["author"], r["community"]): r["rating"] for r in affinity.merged_ratings(posts).collect()}
    assert ratings == {("u1", "s1"): 4, ("u1", "s2"): 1, ("u3", "s2"): 2, ("u2", "s2"): 2, ("u2", "s1"): 0,
                       (None, "s1"): 3}
    per_source = affinity.author_affinity(posts)
    merged = affinity.merge_affinity(per_source.where("source = 'comments'"),
                                     per_source.where("source = 'submissions'"))
    assert {(r["author"], r["community"]): r["rating"] for r in merged.collect()} == ratings
    authors = {r["author"]: r["author_id"] for r in affinity.author_ids(posts).collect()}
    communities = {r["community"]: r["community_id"] for r in affinity.community_ids(posts).collect()}
    assert authors == {"u1": 0, "u2": 1, "u3": 2} and communities == {"s1": 0, "s2": 1}
    encoded = affinity.encode_ratings(affinity.merged_ratings(posts),
                                      affinity.author_ids(posts), affinity.community_ids(posts))
    assert encoded.count() == 5


def test_dense_index_is_dense_and_ordered(spark):
    keys = spark.createDataFrame([(f"k{i:04d}",) for i in range(997)], "k string")
    out = affinity.dense_index(keys, [F.col("k").asc()], "i", partitions=13).orderBy("k").collect()
    assert [r["i"] for r in out] == list(range(997))


def test_report_text_format(spark):
    recs = spark.createDataFrame([(7, "u", 1, "b"), (7, "u", 0, "a")],
                                 "request_id long, author string, rank int, community string")
    report = affinity.report_text(recs, ["request_id"]).first()["report"]
    assert report == "Recommendations for /u/u:\n0: /r/a\n1: /r/b\n"
