"""Streaming queries over a folder of forum tables.

Each function streams a table of the folder (its Parquet files become
micro-batches), runs the streaming job until it has caught up, and
returns the job's result table. Outputs and checkpoints go to a fresh
workspace beside the session's checkpoint folder, or to `state`, from
which a later call resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadscope.session import workspace
from threadscope.sources import tables
from threadscope.streaming import jobs
from threadscope.streaming.engine import exact_glob, table_stream


def _stream(spark: SparkSession, base: str, table: str) -> DataFrame:
    schema = tables.read_table(spark, base, table).schema
    return table_stream(spark, exact_glob(base, table), schema)


def streaming_hourly_mean_score(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Running mean score per UTC hour as comments arrive."""
    return jobs.hourly_mean_score(_stream(spark, base, "forum_comments"),
                                  state or workspace(spark, "streaming_hourly_mean_score"))


def streaming_keyword_comments(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Every arriving comment row with a single-line keyword body, appended once."""
    return jobs.keyword_comments(_stream(spark, base, "forum_comments"),
                                 state or workspace(spark, "streaming_keyword_comments"))


def streaming_author_affinity(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Running author-community ratings as comments and submissions arrive."""
    return jobs.author_affinity(_stream(spark, base, "forum_comments"),
                                _stream(spark, base, "forum_submissions"),
                                state or workspace(spark, "streaming_author_affinity"))


def streaming_year_archive(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Arriving submission dump lines archived as gzip text per UTC year."""
    return jobs.year_archive(_stream(spark, base, "dump_lines"), state or workspace(spark, "streaming_year_archive"))


def streaming_latest_comment_versions(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """The latest crawl of each comment, kept current as rows arrive."""
    return jobs.latest_comment_versions(_stream(spark, base, "forum_comments"),
                                        state or workspace(spark, "streaming_latest_comment_versions"))


def streaming_hourly_post_counts(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Posts and distinct authors per UTC clock hour, late rows included."""
    return jobs.hourly_post_counts(_stream(spark, base, "forum_comments"),
                                   state or workspace(spark, "streaming_hourly_post_counts"))


def streaming_dump_ingest(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Arriving dump lines parsed into posts, with bad lines quarantined."""
    return jobs.dump_ingest(_stream(spark, base, "dump_lines"), state or workspace(spark, "streaming_dump_ingest"))


def streaming_keyword_reply_distance(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """The keyword walk summary, refreshed after every batch."""
    return jobs.keyword_reply_distance(_stream(spark, base, "forum_comments"),
                                       state or workspace(spark, "streaming_keyword_reply_distance"))


def streaming_first_replies(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """How long each submission waits for its first reply, kept current as posts arrive."""
    return jobs.first_replies(_stream(spark, base, "forum_comments"), _stream(spark, base, "forum_submissions"),
                              state or workspace(spark, "streaming_first_replies"))
