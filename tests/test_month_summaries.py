"""Activity over spans of months against exact figures, and summaries kept from call to call."""

from __future__ import annotations

import numpy as np
import pandas as pd

from conftest import data_dir
from threadscope.plans import jobs, queries
from threadscope.sources import tables


def check(got, posts):
    posts = posts.dropna(subset=["created_utc"]).copy()
    posts["month"] = pd.to_datetime(posts["created_utc"], unit="s").dt.strftime("%Y-%m")
    months = sorted(posts["month"].unique())
    rows = {(r.first_month, r.last_month): r for r in got.collect()}
    assert set(rows) == {(a, b) for i, a in enumerate(months) for b in months[i:]}
    for (first, last), row in rows.items():
        span = posts[(posts["month"] >= first) & (posts["month"] <= last)]
        assert row.posts == len(span)
        authors = span.loc[span["author"] != "[deleted]", "author"].nunique()
        assert abs(row.authors_est - authors) <= 0.05 * authors
        scores = np.sort(span["score"].dropna().to_numpy())
        if not len(scores):
            assert row.median_score is None
            continue
        low, high = np.searchsorted(scores, row.median_score) + 1, np.searchsorted(scores, row.median_score, "right")
        middle, slack = (len(scores) + 1) / 2, 0.5 + len(scores) / 100
        assert low <= high and low <= middle + slack and high >= middle - slack


def test_spans_match_exact_figures(spark):
    for scale in ("odd", "sf0.01"):
        posts = tables.posts(spark, data_dir(scale), ("author", "score", "created_utc"))
        check(queries.activity_by_month_span(spark, data_dir(scale)), posts.toPandas())


def test_a_later_month_is_added_to_stored_summaries(spark, scratch_dir):
    rows = [(f"a{i % 7}", i, 40 * 86_400 * (i % 4) + i) for i in range(200)] + [("x", None, 86_400 * 400), (None, 3, None)]
    posts = spark.createDataFrame(rows, "author string, score long, created_utc long")
    first = jobs.month_span_job(posts.where("created_utc < 86400 * 59"), scratch_dir)
    assert first.count() == 3
    # Stored months are not read again: their posts may be gone by now.
    later = posts.where("created_utc >= 86400 * 59 or created_utc is null")
    check(jobs.month_span_job(later, scratch_dir), posts.toPandas())
    check(jobs.month_span_job(posts, scratch_dir), posts.toPandas())


def test_no_posts(spark, scratch_dir):
    posts = spark.createDataFrame([], "author string, score long, created_utc long")
    assert jobs.month_span_job(posts, scratch_dir).count() == 0
