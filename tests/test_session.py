"""Checkpoint folder and workspaces come from the session."""

from __future__ import annotations

from threadscope.session import checkpoint, checkpoint_dir, workspace


def test_workspaces_are_fresh_and_beside_checkpoints(spark):
    base = checkpoint_dir(spark)
    a, b = workspace(spark, "job"), workspace(spark, "job")
    assert a != b
    assert base.replace("file:", "") in a


def test_checkpoint_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS x")
    cut = checkpoint(df)
    assert sorted(r["x"] for r in cut.collect()) == list(range(0, 20, 2))
    assert "Range" not in cut._jdf.queryExecution().analyzed().toString()
