"""The word index as dumps are added. The comments are made up for the test."""

from __future__ import annotations

import json

from threadscope.plans import versioned, word_index


def line(dump, name, body):
    return (dump, json.dumps({"name": name, "body": body}))


def test_dumps_are_added_once_in_any_order(spark, scratch_dir):
    later = [line("comments_2010-02", "t1_a", "Cats, cats"), line("comments_2010-02", "t1_b", "CAT_2 é"),
             line("submissions_2010-02", "t3_a", "cats"), ("comments_2010-02", "[1]"), line("comments_2010-02", None, "cats")]
    earlier = [line("comments_2010-01", "t1_a", "cats"), line("comments_2010-01", "t1_c", None)]

    def add(rows):
        word_index.add_dumps(spark.createDataFrame(rows, "dump string, line string"), scratch_dir, 1)
        return {r.word: (r.comments, r.first_dump) for r in word_index.word_counts(spark, scratch_dir).collect()}

    assert word_index.word_counts(spark, scratch_dir).count() == 0
    assert add(later) == {"cats": (1, "comments_2010-02"), "cat": (1, "comments_2010-02"), "2": (1, "comments_2010-02"),
                          "é": (1, "comments_2010-02")}
    both = add(later + earlier)
    assert both["cats"] == (1, "comments_2010-01") and len(both) == 4
    assert add(later + earlier) == both and len(versioned.commits(spark, scratch_dir)) == 2

    def found(*words, **options):
        return sorted(map(tuple, word_index.comments_with(spark, scratch_dir, words, **options).collect()))

    assert found("CAT") == [("cat", "t1_b"), ("cats", "t1_a")]
    assert found("cat", "é", inside=False) == [("cat", "t1_b"), ("é", "t1_b")] and found() == []
