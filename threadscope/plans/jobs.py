"""End-to-end batch jobs: read, compute, write, and return what was written.

These are the four jobs of the library, plus the monthly dump loader.
Each takes its inputs as DataFrames or paths and writes under an output
folder it is given.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions.columns import truncated_long, utc_year
from threadscope.functions.keywords import DEFAULT_WORDS
from threadscope.operators import activity, affinity, month_summaries, newcomers, recommender, threads
from threadscope.plans import versioned
from threadscope.session import checkpoint
from threadscope.sources import dumps, sinks

# Keys under which dumps name a post's community, in order of preference.
COMMUNITY_KEYS = ("community", "subreddit")


def hourly_score_job(lines: DataFrame, output: str) -> DataFrame:
    """Mean score per UTC hour of day from raw dump lines, written as Parquet."""
    posts = dumps.parse_records(lines, keep=(), fields=("created_utc", "score"))
    sinks.write_result(activity.hourly_mean_score(posts), output)
    return lines.sparkSession.read.parquet(output)


def keyword_depth_job(comments: DataFrame, output: str, words: Iterable[str] = DEFAULT_WORDS,
                      max_depth: int = threads.DEFAULT_MAX_DEPTH) -> dict[str, DataFrame]:
    """The keyword depth job: walk, histogram and one-row summary, all written.

    Writes `walks`, `histogram` and `summary` under `output` and returns
    them read back.
    """
    spark = comments.sparkSession
    _, walks = threads.keyword_walks(comments, words, max_depth)
    sinks.write_result(walks, os.path.join(output, "walks"))
    walks = spark.read.parquet(os.path.join(output, "walks"))
    sinks.write_result(threads.depth_histogram(walks, max_depth), os.path.join(output, "histogram"))
    sinks.write_result(threads.walk_summary(walks), os.path.join(output, "summary"))
    return {name: spark.read.parquet(os.path.join(output, name))
            for name in ("walks", "histogram", "summary")}


def dumped_keyword_depth_job(lines: DataFrame, output: str, words: Iterable[str] = DEFAULT_WORDS,
                             max_depth: int = threads.DEFAULT_MAX_DEPTH) -> dict[str, DataFrame]:
    """`keyword_depth_job` over the raw lines of comment dumps; bad lines are written to `quarantine`."""
    sinks.write_result(dumps.quarantine_lines(lines), os.path.join(output, "quarantine"))
    posts = dumps.parse_records(lines, keep=(), fields=("name", "parent_id", "link_id", "body"))
    return keyword_depth_job(posts.where(F.col("name").isNotNull()), output, words, max_depth)


def lines_in_years(lines: DataFrame, years: Iterable[int] = (2006,)) -> DataFrame:
    """(year, line) for the dump lines created in the chosen UTC years.

    Lines are kept exactly as stored, repeats included. Lines that are not
    JSON objects or lack a usable created_utc fall in no year.
    """
    years = [int(y) for y in years]
    parsed = dumps.with_records(lines, "line", ("created_utc",)).where(F.col("_ok"))
    t = truncated_long(F.col("_rec.created_utc"))
    return (parsed.select(utc_year(t).alias("year"), "line")
            .where(F.col("year").isin(years)))


def archive_lines(lines: DataFrame, output: str, years: Iterable[int] = (2006,)) -> DataFrame:
    """Write the lines of the chosen years as gzip text under `year=YYYY` folders, in one pass."""
    sinks.write_year_archive(lines_in_years(lines, years), output)
    return sinks.read_year_archive(lines.sparkSession, output, years)


def year_archive_job(lines: DataFrame, output: str, years: Iterable[int] = (2006,)) -> DataFrame:
    """Archive the chosen years of the submission dumps; comment dumps are not read."""
    return archive_lines(lines.where(F.col("dump").startswith("submissions_")), output, years)


def recommendation_job(posts: DataFrame, requests: DataFrame, model_path: str, output: str,
                       refresh: bool = False) -> DataFrame:
    """Serve recommendation requests with text reports, reusing a complete saved model.

    Builds ratings from both post tables, writes the id dictionaries and
    the model (manifest last), then writes one report per servable
    request under `output`.
    """
    bundle, _ = recommender.load_or_train(posts, model_path, refresh=refresh)
    recs = recommender.recommend(bundle, requests.select("request_id", "author", "n"))
    reports = affinity.report_text(recs, ["request_id"])
    sinks.write_result(reports, output)
    return posts.sparkSession.read.parquet(output)


def dumped_recommendation_job(lines: DataFrame, requests: DataFrame, model_path: str, output: str,
                              refresh: bool = False) -> DataFrame:
    """`recommendation_job` over the raw lines of dumps, writing `reports` and `quarantine` under `output`.

    Posts name their community by the first of COMMUNITY_KEYS that they have.
    """
    sinks.write_result(dumps.quarantine_lines(lines), os.path.join(output, "quarantine"))
    posts = (dumps.parse_records(lines, keep=(), fields=("name", "author", *COMMUNITY_KEYS))
             .select("name", "author", F.coalesce(*COMMUNITY_KEYS).alias("community")))
    return recommendation_job(posts, requests, model_path, os.path.join(output, "reports"), refresh)


def newcomer_job(posts: DataFrame, model_path: str, output: str, cutoff: int, n: int = 10, factors: int = 1,
                 refresh: bool = False) -> DataFrame:
    """Train on the posts before `cutoff`, save the model, and serve the authors who first post later from it."""
    spark = posts.sparkSession
    posts = posts.where(F.col("author").isNotNull() & F.col("community").isNotNull())
    earlier, later = posts.where(F.col("created_utc") < cutoff), posts.where(F.col("created_utc") >= cutoff)
    path = os.path.join(model_path, f"before-{cutoff}")
    if earlier.isEmpty():
        return spark.createDataFrame([], "author string, rank int, community string, score double")
    recommender.load_or_train(earlier, path, refresh, factors)
    saved = recommender.load_recommender(spark, path, recommender.latest_complete_version(spark, path, factors))
    sinks.write_result(newcomers.recommend_to_newcomers(saved, later, n), output)
    return spark.read.parquet(output)


# --- Current tables kept by upsert -------------------------------------------------------


def current_table(spark: SparkSession, state: str, key: str = "name", order: str = "retrieved_on") -> DataFrame | None:
    """The current table under `state`, or None before the first upsert."""
    return versioned.current(spark, state, lambda rows: activity.latest_versions(rows, key, order))


def upsert_latest(batch: DataFrame, state: str, key: str = "name", order: str = "retrieved_on") -> DataFrame:
    """Upsert a batch into the current table under `state`: one row per key, greatest `order`.

    Only the batch is written. Rows equal in key and order are copies, so
    applying the same batch again, in any split or order, gives the same table.
    """
    versioned.commit(batch, state, lambda rows: activity.latest_versions(rows, key, order))
    return current_table(batch.sparkSession, state, key, order)


def month_span_job(posts: DataFrame, state: str) -> DataFrame:
    """Activity over every span of months, from summaries kept under `state`.

    Months that have a summary are not read again, so they must be complete
    when they are first summarised.
    """
    spark = posts.sparkSession

    def each_once(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates(["month"])

    done = [month for row in versioned.commits(spark, state) for month in row["labels"]]
    fresh = checkpoint(month_summaries.month_summaries(
        posts.where(month_summaries.outside_months("created_utc", done))))
    months = [row["month"] for row in fresh.select("month").collect()]  # one row per month
    if months or not done:
        versioned.commit(fresh, state, each_once, months)
    return month_summaries.month_spans(versioned.current(spark, state, each_once))


# --- Monthly dump loading ----------------------------------------------------------------


MONTHLY_COLUMNS = ("name", "kind", "author", "community", "score", "created_utc",
                   "retrieved_on", "dump", "line_no")


def _latest_posts(rows: DataFrame) -> DataFrame:
    """One row per name: greatest retrieved_on (null lowest), ties to the greater line_no."""
    order = F.struct(F.coalesce(F.col("retrieved_on"), F.lit(-(2 ** 63))).alias("r"),
                     F.col("line_no").alias("l"))
    packed = F.struct(*[F.col(c) for c in MONTHLY_COLUMNS if c != "name"])
    return (rows.groupBy("name").agg(F.max_by(packed, order).alias("_v"))
            .select("name", *[F.col(f"_v.{c}").alias(c) for c in MONTHLY_COLUMNS if c != "name"]))


def monthly_dump_upsert(lines: DataFrame, state: str, dumps_per_commit: int = 1) -> DataFrame:
    """Apply monthly dumps, oldest first, as upserts by post name into a current posts table.

    Each dump is committed by itself, with its bad lines, so a job stopped
    at any point keeps every finished dump and skips it when run again.
    `dumps_per_commit` joins more of them in one commit. The result does not depend on dump order
    or repeats, because each name keeps its greatest (retrieved_on, line_no).
    """
    spark = lines.sparkSession
    # One row per monthly dump file, so both lists are small.
    done = {dump for row in versioned.commits(spark, state) for dump in row["labels"]}
    pending = sorted((r["dump"] for r in lines.select("dump").distinct().collect() if r["dump"] not in done),
                     key=lambda dump: (dump[-7:], dump))

    def read(group: Sequence[str]) -> tuple[DataFrame, dict[str, DataFrame]]:
        batch = lines.where(F.col("dump").isin(list(group)))
        posts = dumps.parse_dump_lines(batch).where(F.col("name").isNotNull()).select(*MONTHLY_COLUMNS)
        return posts, {"quarantine": dumps.quarantine_lines(batch)}

    groups = [pending[i:i + dumps_per_commit] for i in range(0, len(pending), dumps_per_commit)]
    versioned.commit_each(spark, groups, read, state, _latest_posts)
    current = versioned.current(spark, state, _latest_posts)
    if current is None:
        return spark.createDataFrame([], dumps.parse_dump_lines(lines).select(*MONTHLY_COLUMNS).schema)
    return current


def quarantined_lines(spark: SparkSession, state: str) -> DataFrame | None:
    """The bad lines of every dump applied so far."""
    return versioned.read_beside(spark, state, "quarantine")
