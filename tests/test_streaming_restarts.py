"""Streaming jobs resume where they stopped, and those left running can be read and stopped."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from threadscope.operators import activity, threads
from threadscope.sources import tables
from threadscope.streaming import jobs
from threadscope.streaming.engine import table_stream

JOBS = {
    "hourly_mean_score": ["forum_comments"],
    "keyword_comments": ["forum_comments"],
    "author_affinity": ["forum_comments", "forum_submissions"],
    "year_archive": ["dump_lines"],
    "latest_comment_versions": ["forum_comments"],
    "hourly_post_counts": ["forum_comments"],
    "dump_ingest": ["dump_lines"],
    "keyword_reply_distance": ["forum_comments"],
}


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("job", JOBS)
def test_a_restarted_job_ends_where_one_run_does(spark, scratch_dir, job):
    run, inputs = getattr(jobs, job), {}
    for table in JOBS[job]:
        df = tables.read_table(spark, data_dir("sf0.001"), table)
        inputs[table] = (df, df.randomSplit([0.5, 0.5], seed=7))

    def streams(name):
        return [table_stream(spark, os.path.join(scratch_dir, name, table), df.schema)
                for table, (df, _) in inputs.items()]

    for table, (df, halves) in inputs.items():
        _land(df, os.path.join(scratch_dir, "whole", table))
        _land(halves[0], os.path.join(scratch_dir, "halves", table))
    out = os.path.join(scratch_dir, "restarted")
    run(*streams("halves"), out)
    for table, (_, halves) in inputs.items():
        _land(halves[1], os.path.join(scratch_dir, "halves", table))
    restarted = _rows(run(*streams("halves"), out))
    assert restarted == _rows(run(*streams("whole"), os.path.join(scratch_dir, "once")))
    assert restarted == _rows(run(*streams("halves"), out))  # nothing new arrived


def test_streamed_walk_follows_late_parents_and_links_between_threads(spark, scratch_dir):
    schema = "name string, parent_id string, link_id string, body string"
    # Made up for the test: each batch changes walks that began in an earlier one.
    batches = [
        [("t1_c", "t1_b", "t3_x", "nazi"), ("t1_q", "t3_y", "t3_y", "none")],
        [("t1_b", "t1_a", "t3_x", "late parent"), ("t1_n", "t1_q", None, "hitler")],
        [("t1_a", "t1_q", "t3_x", "reply into another thread")],
        [("t1_q", "t1_p", "t3_y", "none"), ("t1_z", None, "t3_z", "nazi")],
        [("t1_p", "t3_y", "t3_y", "nazi"), ("t1_c", "t1_b", "t3_w", "same name, other thread")],
        [("t1_r", "t1_r", "t3_r", "hitler")],
    ]
    landing, seen = os.path.join(scratch_dir, "landing"), []
    for batch in batches:
        seen += batch
        _land(spark.createDataFrame(batch, schema), landing)
        stream = table_stream(spark, landing, spark.createDataFrame([], schema).schema)
        got = _rows(jobs.keyword_reply_distance(stream, os.path.join(scratch_dir, "walk"), max_depth=4))
        nodes = threads.comment_nodes(spark.createDataFrame(seen, schema))
        walks = threads.walk_by_hops(nodes.select("name", "parent_id"),
                                     nodes.where("is_seed").select("name", "parent_id"), 4)
        assert got == _rows(threads.walk_summary(walks)), len(seen)


def test_a_job_left_running_is_read_and_stopped_by_its_handle(spark, scratch_dir):
    comments = tables.comments(spark, data_dir("sf0.001"))
    landing = os.path.join(scratch_dir, "landing")
    _land(comments, landing)
    job = jobs.keyword_comments(table_stream(spark, landing, comments.schema), os.path.join(scratch_dir, "out"),
                                once=False)
    try:
        for query in job.queries:
            query.processAllAvailable()
        assert job.result().count() > 0
    finally:
        job.stop()
    assert not any(query.isActive for query in job.queries)


def test_running_totals_survive_a_restart_in_the_on_disk_state_store(spark, scratch_dir):
    base, setting = data_dir("sf0.001"), "spark.sql.streaming.stateStore.providerClass"
    comments = tables.comments(spark, base)
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    halves = comments.randomSplit([0.5, 0.5], seed=7)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        for half in halves:
            _land(half, landing)
            got = jobs.hourly_mean_score(table_stream(spark, landing, comments.schema), out)
        assert _rows(got) == _rows(activity.hourly_mean_score_posts(comments).select(*got.columns))
    finally:
        spark.conf.set(setting, before)
