"""Current tables kept by upsert: idempotent, order-free and restartable."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from threadscope.operators import activity
from threadscope.plans import jobs, queries, versioned
from threadscope.sources import tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_upsert_in_batches_equals_one_pass_and_rerun_changes_nothing(spark, scratch_dir):
    comments = tables.comments(spark, data_dir("odd"))
    expected = _rows(activity.latest_versions(comments))
    state = os.path.join(scratch_dir, "current")
    late_first = comments.where(F.col("retrieved_on") % 2 == 1)
    early = comments.where(F.col("retrieved_on") % 2 == 0)
    jobs.upsert_latest(late_first, state)
    jobs.upsert_latest(early, state)
    assert _rows(jobs.current_table(spark, state)) == expected
    jobs.upsert_latest(comments, state)
    assert _rows(jobs.current_table(spark, state)) == expected


def test_monthly_dumps_restart_and_order(spark, scratch_dir):
    lines = tables.dump_lines(spark, data_dir("sf0.01"))
    one_pass = _rows(jobs.monthly_dump_upsert(lines, os.path.join(scratch_dir, "a")))
    state = os.path.join(scratch_dir, "b")
    dumps = sorted(r[0] for r in lines.select("dump").distinct().collect())
    # Later dumps first, then everything (a restart that sees all dumps again).
    jobs.monthly_dump_upsert(lines.where(F.col("dump").isin(dumps[len(dumps) // 2:])), state,
                             dumps_per_commit=7)
    resumed = jobs.monthly_dump_upsert(lines, state, dumps_per_commit=50)
    assert _rows(resumed) == one_pass
    applied = [d for row in versioned.commits(spark, state) if not row["snapshot"] for d in row["labels"]]
    assert sorted(applied) == dumps


def test_a_failing_dump_costs_no_other_dump(spark, scratch_dir, monkeypatch):
    lines, state = tables.dump_lines(spark, data_dir("odd")), os.path.join(scratch_dir, "f")
    names = sorted(r[0] for r in lines.select("dump").distinct().collect())[:6]
    lines = lines.where(F.col("dump").isin(names))
    add = versioned._add

    def failing(rows, state, number, snapshot, labels=(), beside=None):
        if names[2] in labels:
            raise RuntimeError("made up: storage went away")
        add(rows, state, number, snapshot, labels, beside)

    monkeypatch.setattr(versioned, "_add", failing)
    with pytest.raises(RuntimeError, match="storage went away"):
        jobs.monthly_dump_upsert(lines, state)
    kept = versioned.commits(spark, state)
    assert sorted(row["labels"] for row in kept) == [[n] for n in names if n != names[2]]
    monkeypatch.undo()
    resumed = _rows(jobs.monthly_dump_upsert(lines, state))
    assert versioned.commits(spark, state)[-1]["labels"] == [names[2]]
    assert resumed == _rows(jobs.monthly_dump_upsert(lines, os.path.join(scratch_dir, "g"), dumps_per_commit=6))


def test_snapshots_and_unreadable_logs(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(versioned, "SNAPSHOT_EVERY", 3)
    state = os.path.join(scratch_dir, "d")
    for i in range(8):
        rows = [(f"n{j}", i, f"v{i}") for j in range(i, i + 3)]
        current = jobs.upsert_latest(spark.createDataFrame(rows, "name string, retrieved_on int, v string"), state)
    assert _rows(current) == sorted((f"n{j}", min(j, 7), f"v{min(j, 7)}") for j in range(10))
    with open(os.path.join(state, "log", "part-broken.parquet"), "w") as f:
        f.write("made up: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        jobs.upsert_latest(spark.createDataFrame([("x", 1, "v")], "name string, retrieved_on int, v string"), state)


def test_queries_keep_their_state(spark, scratch_dir):
    base, state = data_dir("sf0.001"), os.path.join(scratch_dir, "e")
    first = _rows(queries.monthly_dump_upsert(spark, base, state=state))
    log = versioned.commits(spark, state)
    assert _rows(queries.monthly_dump_upsert(spark, base, state=state)) == first
    assert versioned.commits(spark, state) == log
    runs = [queries.load_or_train_recommender(spark, base, state=os.path.join(state, "model")).first() for _ in range(2)]
    assert [r.trained for r in runs] == [True, False]
