"""Readers for the forum tables stored as Parquet.

Each reader selects only the columns a job needs, so the Parquet scan
reads just those (`ReadSchema` in the plan), and filters placed after it
are pushed into the scan by Catalyst.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMENT_COLUMNS = (
    "name", "parent_id", "link_id", "author", "community", "body", "score",
    "created_utc", "retrieved_on", "edited_utc", "distinguished",
)
SUBMISSION_COLUMNS = (
    "name", "author", "community", "title", "selftext", "url", "domain", "is_self",
    "over_18", "score", "created_utc", "retrieved_on",
)
DUMP_LINE_COLUMNS = ("line_no", "dump", "line")
REQUEST_COLUMNS = ("request_id", "author", "n", "requested_at")


def table_path(base_dir: str, table: str) -> str:
    """Path of a table stored as `<base_dir>/<table>.parquet`."""
    return os.path.join(base_dir, f"{table}.parquet")


def read_written(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """A table written earlier by a job, or None when nothing was written there yet.

    Any other failure is raised: an unreadable table is not an empty one.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_table(spark: SparkSession, base_dir: str, table: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table, keeping only `columns` when given."""
    df = spark.read.parquet(table_path(base_dir, table))
    if columns is not None:
        df = df.select(*columns)
    return df


def comments(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The crawled comments (`forum_comments`)."""
    return read_table(spark, base_dir, "forum_comments", columns or COMMENT_COLUMNS)


def submissions(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The crawled submissions (`forum_submissions`)."""
    return read_table(spark, base_dir, "forum_submissions", columns or SUBMISSION_COLUMNS)


def dump_lines(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Raw JSON Lines text of the monthly dumps (`dump_lines`)."""
    return read_table(spark, base_dir, "dump_lines", columns or DUMP_LINE_COLUMNS)


def recommend_requests(spark: SparkSession, base_dir: str,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """Queue of recommendation requests (`recommend_requests`)."""
    return read_table(spark, base_dir, "recommend_requests", columns or REQUEST_COLUMNS)


def posts(spark: SparkSession, base_dir: str, columns: Sequence[str]) -> DataFrame:
    """Comments and submissions as one set of posts, with a `source` column.

    `columns` must exist in both tables. Every stored row is kept.
    """
    from pyspark.sql import functions as F

    c = comments(spark, base_dir, columns).withColumn("source", F.lit("comments"))
    s = submissions(spark, base_dir, columns).withColumn("source", F.lit("submissions"))
    return c.unionByName(s)
