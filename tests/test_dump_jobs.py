"""The jobs run from the command line over folders of JSON Lines dumps."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from threadscope.__main__ import main, options

# Posts made up for the test: a reply chain with two keyword comments, and two communities.
COMMENTS = [
    {"name": "t1_a", "parent_id": "t3_x", "link_id": "t3_x", "author": "ann", "community": "tea", "body": "hello",
     "score": 4, "created_utc": 1136073600},
    {"name": "t1_b", "parent_id": "t1_a", "link_id": "t3_x", "author": "bob", "community": "tea", "body": "a Zebra",
     "score": "2", "created_utc": "1136073601"},
    {"name": "t1_c", "parent_id": "t1_b", "link_id": "t3_x", "author": "ann", "community": "tea", "body": "zebra?",
     "score": 0, "created_utc": 1136077200.0},
]
SUBMISSIONS = [
    {"name": "t3_x", "author": "bob", "subreddit": "maps", "title": "x", "score": 7, "created_utc": 1136073600},
    {"name": "t3_y", "author": "cat", "subreddit": "tea", "title": "y", "score": 1, "created_utc": 1200000000},
]


@pytest.fixture()
def dump_folders(scratch_dir):
    folders = {}
    for kind, posts in (("comments", COMMENTS), ("submissions", SUBMISSIONS)):
        folders[kind] = os.path.join(scratch_dir, kind)
        os.makedirs(folders[kind])
        with gzip.open(os.path.join(folders[kind], "2006-01.gz"), "wt") as file:
            file.write("".join(json.dumps(post) + "\n" for post in posts) + "{cut off\n")
    return folders


def test_keyword_depth_with_chosen_words(spark, dump_folders, scratch_dir):
    out = os.path.join(scratch_dir, "depth")
    main(["dumps", "keyword_depth", "--out", out, "--set", f"comments={dump_folders['comments']}",
          "--set", "words=zebra,1984", "--set", "max_depth=5"])
    # t1_b climbs past t1_a to the missing t3_x; t1_c stops at once on t1_b.
    walks = {r["seed"]: r["depth"] for r in spark.read.parquet(f"{out}/walks").collect()}
    assert walks == {"t1_b": 2, "t1_c": 1}
    assert tuple(spark.read.parquet(f"{out}/summary").first()) == (2, 2, 0, 1.5)


def test_recommender_reuses_its_model(spark, dump_folders, scratch_dir):
    model = os.path.join(scratch_dir, "model")
    for run, author in enumerate(("ann", "cat")):
        out = os.path.join(scratch_dir, f"reports-{run}")
        main(["dumps", "recommend", "--out", out, "--set", f"comments={dump_folders['comments']}", "--set",
              f"submissions={dump_folders['submissions']}", "--set", f"author={author}", "--set", "n=2",
              "--set", f"model={model}"])
        lines = spark.read.parquet(f"{out}/reports").first()["report"].splitlines()
        assert lines[0] == f"Recommendations for /u/{author}:"
        assert {line.split(": ")[1] for line in lines[1:]} == {"/r/tea", "/r/maps"}
    assert len(os.listdir(os.path.join(model, "versions"))) == 1


def test_hourly_score_and_year_archive(spark, dump_folders, scratch_dir):
    hours, archive = os.path.join(scratch_dir, "hours"), os.path.join(scratch_dir, "archive")
    main(["dumps", "hourly_score", "--out", hours, "--set", f"posts={dump_folders['comments']}"])
    assert {tuple(r) for r in spark.read.parquet(hours).collect()} == {(0, 3.0), (1, 0.0)}
    main(["dumps", "year_archive", "--out", archive, "--set", f"submissions={dump_folders['submissions']}",
          "--set", "years=2006,2007"])
    assert [r["value"] for r in spark.read.text(archive).collect()] == [json.dumps(SUBMISSIONS[0])]


def test_parameters_keep_their_types():
    assert options(["author=1984", "n=3", "words=1984,b", "years=2006"]) == {
        "author": "1984", "n": 3, "words": ["1984", "b"], "years": [2006]}
    with pytest.raises(SystemExit):
        main(["dumps", "keyword_depth", "--out", "unused", "--set", "comment=misspelt"])
