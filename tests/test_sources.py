"""Reading raw JSON Lines files and writing results."""

from __future__ import annotations

import gzip
import json
import os

from threadscope.functions import columns


def test_command_line_runs_a_query(spark, scratch_dir):
    from conftest import data_dir
    from threadscope.__main__ import available, main

    assert "hourly_mean_score_posts" in available() and "streaming_dump_ingest" in available()
    out = os.path.join(scratch_dir, "cli")
    assert main(["run", "hourly_mean_score_posts", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 24


def test_extreme_times_give_null_or_a_value_but_no_error(spark):
    rows = spark.createDataFrame([(-2**63,), (2**63 - 1,), (0,)], "t long")
    got = rows.select(columns.utc_year("t"), columns.utc_month("t"), columns.utc_weekday("t"),
                      columns.hour_window_start("t"), columns.utc_hour("t")).collect()
    assert got[2][0] == 1970 and got[0][0] is None and got[1][0] is None
