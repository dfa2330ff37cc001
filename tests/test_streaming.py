"""Streaming jobs reach the batch result, in several batches and across a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_dir
from threadscope.operators import activity, affinity
from threadscope.sources import tables
from threadscope.streaming import jobs
from threadscope.streaming.engine import table_stream


def _split(spark, df, folder, parts):
    """Write df in stored order as `parts` files, one folder each, to land one by one."""
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    paths = []
    for p in range(parts):
        lo, hi = p * n // parts, (p + 1) * n // parts
        chunk = ordered.orderBy("_i").limit(hi).offset(lo).drop("_i")
        path = os.path.join(folder, f"part{p}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(paths, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        target = os.path.join(landing, f"batch{i}.parquet")
        if not os.path.exists(target):
            src = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
            os.link(os.path.join(path, src), target)


def test_hourly_and_ratings_survive_restart(spark, scratch_dir):
    comments = tables.comments(spark, data_dir("sf0.001"))
    paths = _split(spark, comments, os.path.join(scratch_dir, "parts"), 4)
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    _land(paths, landing, 2)
    stream = table_stream(spark, landing, comments.schema, files_per_batch=1)
    jobs.hourly_mean_score(stream, out)
    _land(paths, landing, 4)
    stream = table_stream(spark, landing, comments.schema, files_per_batch=1)
    got = {r["hour"]: (r["posts"], round(r["avg_score"], 9)) for r in jobs.hourly_mean_score(stream, out).collect()}
    batch = activity.hourly_mean_score_posts(comments)
    expected = {r["hour"]: (r["posts"], round(r["avg_score"], 9)) for r in batch.collect()}
    assert got == expected


def test_latest_versions_and_keyword_matches_in_batches(spark, scratch_dir):
    comments = tables.comments(spark, data_dir("sf0.001"))
    paths = _split(spark, comments, os.path.join(scratch_dir, "parts"), 3)
    landing = os.path.join(scratch_dir, "landing")
    _land(paths, landing, 3)
    stream = table_stream(spark, landing, comments.schema, files_per_batch=1)
    got = jobs.latest_comment_versions(stream, os.path.join(scratch_dir, "latest"))
    expected = activity.latest_versions(comments)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    stream = table_stream(spark, landing, comments.schema, files_per_batch=1)
    matches = jobs.keyword_comments(stream, os.path.join(scratch_dir, "matches"))
    from threadscope.functions.keywords import body_matches

    assert matches.count() == comments.where(body_matches("body")).count()


def test_streamed_ratings_equal_merged_ratings(spark, scratch_dir):
    base = data_dir("sf0.001")
    c = tables.comments(spark, base)
    s = tables.submissions(spark, base)
    cs = table_stream(spark, os.path.join(base, "forum_comment[s].parquet"), c.schema)
    ss = table_stream(spark, os.path.join(base, "forum_submission[s].parquet"), s.schema)
    got = jobs.author_affinity(cs, ss, os.path.join(scratch_dir, "ratings"))
    expected = affinity.merged_ratings(tables.posts(spark, base, ("name", "author", "community")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_change_log_snapshots_give_the_same_table(spark, scratch_dir):
    from threadscope.streaming.engine import change_log_writer, current_from_changes

    path = os.path.join(scratch_dir, "log")
    write = change_log_writer(path, ["k"], snapshot_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 3)], [("a", 4)]]
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "k string, v long"), i)
    write(spark.createDataFrame([("b", 3)], "k string, v long"), 3)  # a replayed batch
    got = {r["k"]: r["v"] for r in current_from_changes(spark, path, ["k"]).collect()}
    assert got == {"a": 4, "b": 3, "c": 5}
    assert os.path.isdir(path + "_snapshots")


def test_version_log_snapshots_keep_the_newest_crawl(spark, scratch_dir):
    from threadscope.streaming.engine import change_log_writer, current_from_changes

    path = os.path.join(scratch_dir, "versions")
    write = change_log_writer(path, ["name"], snapshot_every=1, order="retrieved_on")
    # Made-up crawls for the test: the older crawl of "a" arrives last.
    batches = [[("a", 5, "new")], [("b", 1, "x")], [("a", 3, "old")]]
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "name string, retrieved_on long, body string"), i)
    got = {r["name"]: r["body"] for r in current_from_changes(spark, path, ["name"], order="retrieved_on").collect()}
    assert got == {"a": "new", "b": "x"}


def test_streamed_archive_files_hold_the_lines_byte_for_byte(spark, scratch_dir):
    import gzip
    from collections import Counter

    base = data_dir("sf0.001")
    lines = tables.dump_lines(spark, base)
    stream = table_stream(spark, os.path.join(base, "dump_line[s].parquet"), lines.schema)
    out = os.path.join(scratch_dir, "archive")
    index = jobs.year_archive(stream, out)
    on_disk = Counter()
    for root, _, files in os.walk(os.path.join(out, "archive")):
        year = os.path.basename(root).replace("year=", "")
        for f in files:
            if f.endswith(".gz"):
                for raw in gzip.open(os.path.join(root, f), "rb").read().split(b"\n")[:-1]:
                    on_disk[(int(year), raw)] += 1
    expected = Counter((r["year"], r["line"].encode()) for r in index.collect())
    assert on_disk == expected and sum(expected.values()) > 0
