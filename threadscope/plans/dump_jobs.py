"""The four jobs run straight from JSON Lines dumps, without prepared tables.

An input is a file, folder or glob of dump files, plain or compressed.
Lines that are not one JSON object are set aside. Every job writes under
`out` and returns what it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from threadscope.functions.keywords import DEFAULT_WORDS
from threadscope.operators import threads
from threadscope.plans import jobs
from threadscope.sources import dumps


def hourly_score(spark: SparkSession, out: str, posts: str) -> DataFrame:
    """Mean score of the dumped posts per UTC hour of day."""
    return jobs.hourly_score_job(dumps.read_json_lines(spark, posts), out)


def keyword_depth(spark: SparkSession, out: str, comments: str, words: Iterable[str] = DEFAULT_WORDS,
                  max_depth: int = threads.DEFAULT_MAX_DEPTH) -> DataFrame:
    """How far up their reply chains the comments with a keyword sit: walks, histogram and summary."""
    return jobs.dumped_keyword_depth_job(dumps.read_json_lines(spark, comments), out, words, max_depth)["summary"]


def year_archive(spark: SparkSession, out: str, submissions: str, years: Iterable[int] = (2006,)) -> DataFrame:
    """The submission lines of the chosen years as gzip text, one folder per year."""
    return jobs.archive_lines(dumps.read_json_lines(spark, submissions), out, years)


def recommend(spark: SparkSession, out: str, comments: str, submissions: str, author: str, n: int = 10,
              model: str | None = None, refresh: bool = False) -> DataFrame:
    """The `n` communities predicted to suit an author, as report text.

    The model is kept in the `model` folder and reused by later calls, unless `refresh` asks for a new one.
    """
    lines = dumps.read_json_lines(spark, [comments, submissions])
    request = spark.createDataFrame([(0, author, n)], "request_id long, author string, n int")
    return jobs.dumped_recommendation_job(lines, request, model or os.path.join(out, "model"), out, refresh)
