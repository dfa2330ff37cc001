"""Physical plans: no Python evaluation, pruned scans, pushed filters."""

from __future__ import annotations

import gzip
import json
import os

from conftest import data_dir
from threadscope.plans import queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_core_plans(spark):
    base = data_dir("sf0.001")
    for name in ("hourly_mean_score_posts", "merged_ratings", "keyword_comments", "reply_edges",
                 "latest_comment_versions", "dump_line_duplicates", "best_hour_per_community"):
        plan = plan_text(getattr(queries, name)(spark, base))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scans_read_only_needed_columns(spark):
    df = queries.hourly_mean_score_posts(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert "body" not in plan and "link_id" not in plan


def test_year_filter_reaches_the_scan(spark):
    df = queries.posts_in_years(spark, data_dir("sf0.01"), years=[2006, 2010])
    plan = plan_text(df)
    assert "PushedFilters" in plan and "created_utc" in plan.split("PushedFilters")[1][:400]


def test_keyword_rows_are_filtered_by_a_broadcast_semi_join(spark):
    plan = plan_text(queries.keyword_comments(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
