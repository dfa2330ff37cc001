"""Streaming versions of the jobs: results kept current as posts arrive.

Each function starts one or more Structured Streaming queries over
already-built input streams and writes under `out`. With `once` it
processes all available input and returns the result table; otherwise
it returns a `Running` handle at once. Run again with the same `out`, a
job resumes from its checkpoints.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.functions.columns import (
    activity_weight, hour_window_start, safe_ratio, truncated_long, utc_hour, utc_year,
)
from threadscope.functions.keywords import DEFAULT_WORDS, body_matches
from threadscope.operators import threads
from threadscope.operators.activity import latest_versions
from threadscope.session import checkpoint
from threadscope.sources import dumps
from threadscope.streaming.engine import (
    Running, appended, change_log_writer, current_from_changes, outcome, run_until_caught_up,
)

# Change logs get a snapshot of the current table every this many batches.
SNAPSHOT_EVERY = 50


def _ckpt(out: str, name: str) -> str:
    return os.path.join(out, "_checkpoints", name)


def hourly_mean_score(comments: DataFrame, out: str, once: bool = True) -> DataFrame | Running:
    """Running (hour, posts, avg_score); per-hour count and sum are the query's state."""
    spark = comments.sparkSession
    scored = comments.where(F.col("created_utc").isNotNull() & F.col("score").isNotNull())
    sums = (scored.groupBy(utc_hour("created_utc").alias("hour"))
            .agg(F.count(F.lit(1)).alias("posts"), F.sum("score").alias("total")))
    log = os.path.join(out, "changes")
    query = run_until_caught_up(sums.writeStream.outputMode("update")
                                .foreachBatch(change_log_writer(log, ["hour"], SNAPSHOT_EVERY)),
                                _ckpt(out, "hourly"), once)

    def result() -> DataFrame:
        current = current_from_changes(spark, log, ["hour"], schema="hour int, posts bigint, total bigint")
        return current.select("hour", "posts", (F.col("total") / F.col("posts")).alias("avg_score"))

    return outcome([query], result, once)


def keyword_comments(comments: DataFrame, out: str, words: Iterable[str] = DEFAULT_WORDS,
                     once: bool = True) -> DataFrame | Running:
    """Append every arriving row whose single-line body contains a word (exactly once)."""
    spark = comments.sparkSession
    matches = comments.where(body_matches("body", list(words))).select(
        "name", "parent_id", "community", "created_utc", "retrieved_on")
    path = os.path.join(out, "matches")
    query = run_until_caught_up(matches.writeStream.format("parquet").option("path", path),
                                _ckpt(out, "matches"), once)
    return outcome([query], lambda: appended(spark, path, matches.schema), once)


def author_affinity(comments: DataFrame, submissions: DataFrame, out: str,
                    once: bool = True) -> DataFrame | Running:
    """Running (author, community, rating) over both streams; changed pairs go to the log."""
    spark = comments.sparkSession
    rows = (comments.select("name", "author", "community")
            .unionByName(submissions.select("name", "author", "community")))
    ratings = (rows.groupBy("author", "community")
               .agg(F.sum(activity_weight("name")).cast("bigint").alias("rating")))
    log = os.path.join(out, "changes")
    query = run_until_caught_up(ratings.writeStream.outputMode("update")
                                .foreachBatch(change_log_writer(log, ["author", "community"], SNAPSHOT_EVERY)),
                                _ckpt(out, "ratings"), once)
    return outcome([query], lambda: current_from_changes(
        spark, log, ["author", "community"], schema="author string, community string, rating bigint"), once)


def year_archive(lines: DataFrame, out: str, once: bool = True) -> DataFrame | Running:
    """Archive submission dump lines as gzip text per UTC year, exactly once, append only.

    Two queries share the input: the text archive under `archive/year=YYYY`
    and an index of (year, line_no, line) used to report what was archived.
    """
    spark = lines.sparkSession
    subs = lines.where(F.col("dump").startswith("submissions_"))
    parsed = dumps.with_records(subs, "line", ("created_utc",)).where(F.col("_ok"))
    dated = (parsed.select(utc_year(truncated_long(F.col("_rec.created_utc"))).alias("year"),
                           "line_no", "line")
             .where(F.col("year").isNotNull()))
    archive = os.path.join(out, "archive")
    index = os.path.join(out, "index")
    queries = [
        run_until_caught_up(dated.select("year", "line").writeStream.format("text")
                            .option("path", archive).option("compression", "gzip")
                            .option("lineSep", "\n").partitionBy("year"),
                            _ckpt(out, "archive"), once),
        run_until_caught_up(dated.writeStream.format("parquet").option("path", index),
                            _ckpt(out, "index"), once),
    ]
    return outcome(queries, lambda: appended(spark, index, dated.schema), once)


def latest_comment_versions(comments: DataFrame, out: str, once: bool = True) -> DataFrame | Running:
    """Keep the latest crawl per comment name as rows arrive.

    Each batch is reduced to its newest row per name and appended to a
    version log (one folder per batch, with periodic snapshots); the
    current table takes the greatest retrieved_on per name, so an older
    crawl arriving late never wins and a replayed batch changes nothing.
    """
    spark = comments.sparkSession
    log = os.path.join(out, "versions")
    write = change_log_writer(log, ["name"], SNAPSHOT_EVERY, order="retrieved_on")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write(latest_versions(batch), batch_id)

    query = run_until_caught_up(comments.writeStream.foreachBatch(upsert), _ckpt(out, "versions"), once)
    return outcome([query], lambda: current_from_changes(
        spark, log, ["name"], schema=comments.schema, order="retrieved_on").select(*comments.columns), once)


def hourly_post_counts(comments: DataFrame, out: str, once: bool = True) -> DataFrame | Running:
    """Posts and distinct authors per UTC clock hour of creation, late rows included.

    Post counts are a running aggregate per window; distinct authors come
    from a de-duplicated (window, author) stream written exactly once.
    Without a watermark, a window can be updated however late a row is.
    """
    spark = comments.sparkSession
    dated = comments.where(F.col("created_utc").isNotNull()).select(
        hour_window_start("created_utc").alias("window_start"), "author")
    counts = dated.groupBy("window_start").agg(F.count(F.lit(1)).alias("posts"))
    log = os.path.join(out, "counts")
    counting = run_until_caught_up(counts.writeStream.outputMode("update")
                                   .foreachBatch(change_log_writer(log, ["window_start"], SNAPSHOT_EVERY)),
                                   _ckpt(out, "counts"), once)
    pairs = dated.where(F.col("author").isNotNull()).dropDuplicates(["window_start", "author"])
    pairs_path = os.path.join(out, "authors")
    pairing = run_until_caught_up(pairs.writeStream.format("parquet").option("path", pairs_path),
                                  _ckpt(out, "authors"), once)

    def result() -> DataFrame:
        posts = current_from_changes(spark, log, ["window_start"], schema="window_start bigint, posts bigint")
        authors = (appended(spark, pairs_path, pairs.schema)
                   .groupBy("window_start").agg(F.count(F.lit(1)).alias("authors")))
        return (posts.join(authors, "window_start", "left")
                .select("window_start", "posts", F.coalesce("authors", F.lit(0)).alias("authors")))

    return outcome([counting, pairing], result, once)


INGEST_COLUMNS = ("line_no", "dump", "kind", "name", "author", "community", "score", "created_utc")


def dump_ingest(lines: DataFrame, out: str, once: bool = True) -> DataFrame | Running:
    """Parse arriving dump lines into `posts`; bad lines go to `quarantine`, both exactly once."""
    spark = lines.sparkSession
    posts = dumps.parse_dump_lines(lines).select(*INGEST_COLUMNS)
    bad = dumps.quarantine_lines(lines)
    posts_path = os.path.join(out, "posts")
    queries = [
        run_until_caught_up(posts.writeStream.format("parquet").option("path", posts_path),
                            _ckpt(out, "posts"), once),
        run_until_caught_up(bad.writeStream.format("parquet").option("path", os.path.join(out, "quarantine")),
                            _ckpt(out, "quarantine"), once),
    ]
    return outcome(queries, lambda: appended(spark, posts_path, posts.schema), once)


def _touched_threads(log: DataFrame, facts: DataFrame, out: str) -> DataFrame:
    """(link_id): the threads whose walks a batch of facts can change.

    Those are the batch's own threads and every thread tied to them by a
    name: one that has rows in two threads, or a parent in another thread.
    Only corrupt rows do that, so the ties, kept in a log, are few.
    """
    names = facts.select("name").unionByName(facts.select(F.col("parent_id").alias("name")))
    mentions = (log.select("name", "link_id", F.lit(True).alias("own"))
                .unionByName(log.where(F.col("parent_id").isNotNull())
                             .select(F.col("parent_id").alias("name"), "link_id", F.lit(False).alias("own"))))
    near = threads.keep_keys(mentions, names.where(F.col("name").isNotNull()), "name")
    shared = (near.groupBy("name").agg(F.min("link_id").alias("hub"), F.max("link_id").alias("last"),
                                       F.bool_or("own").alias("known"))
              .where(F.col("known") & (F.col("hub") != F.col("last"))))
    ties_log = os.path.join(out, "ties")
    (near.join(shared.select("name", "hub"), "name").where(F.col("hub") != F.col("link_id"))
     .select("hub", "link_id").distinct().write.mode("append").parquet(ties_log))
    ties = log.sparkSession.read.parquet(ties_log)
    both = ties.unionByName(ties.select(F.col("link_id").alias("hub"), F.col("hub").alias("link_id")))
    touched = checkpoint(facts.select("link_id").distinct())
    while True:
        more = checkpoint(threads.keep_keys(both, touched.select(F.col("link_id").alias("hub")), "hub")
                          .select("link_id").distinct().join(touched, "link_id", "left_anti"))
        if more.isEmpty():
            return touched
        touched = checkpoint(touched.unionByName(more))


def keyword_reply_distance(comments: DataFrame, out: str, words: Iterable[str] = DEFAULT_WORDS,
                           max_depth: int = threads.DEFAULT_MAX_DEPTH, once: bool = True) -> DataFrame | Running:
    """Keep the keyword walk summary current after every batch.

    A new comment can change walks that started earlier (it may fill a
    missing parent), but only in threads it is tied to. Each batch adds its
    rows' (name, parent, thread, seed) facts to a log, walks the touched
    threads anew and logs their counts; the summary adds up the newest
    counts of every thread. Facts combine with min and or, and counts
    replace older ones, so a replayed batch is harmless.
    """
    spark = comments.sparkSession
    words = list(words)
    facts_log, counts_log = os.path.join(out, "facts"), os.path.join(out, "counts")
    sums = ("matched", "stopped", "capped", "hops")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        facts = checkpoint(
            batch.select("name", "parent_id", F.coalesce("link_id", F.lit("")).alias("link_id"),
                         body_matches("body", words).alias("hit"))
            .groupBy("name", "link_id").agg(F.min("parent_id").alias("parent_id"), F.bool_or("hit").alias("is_seed")))
        facts.write.mode("append").parquet(facts_log)
        log = spark.read.parquet(facts_log)
        touched = _touched_threads(log, facts, out)
        nodes = (threads.keep_keys(log, touched, "link_id").groupBy("name")
                 .agg(F.min("parent_id").alias("parent_id"), F.bool_or("is_seed").alias("is_seed"),
                      F.min("link_id").alias("link_id")))
        scope = threads.seed_scope(checkpoint(nodes))
        seeds = scope.where(F.col("is_seed"))
        walks = threads.ancestor_walk(scope.select("name", "parent_id"), seeds.select("name", "parent_id"), max_depth)
        counts = (walks.join(seeds.select(F.col("name").alias("seed"), "link_id"), "seed").groupBy("link_id")
                  .agg(F.count(F.lit(1)).alias("matched"), F.count("depth").alias("stopped"),
                       F.count_if("capped").alias("capped"), F.sum("depth").alias("hops")))
        # Threads left without seeds get zeros, which replace what they had.
        change_log_writer(counts_log, ["link_id"], SNAPSHOT_EVERY)(
            touched.join(counts, "link_id", "left").na.fill(0, list(sums)), batch_id)

    def result() -> DataFrame:
        current = current_from_changes(spark, counts_log, ["link_id"],
                                       schema="link_id string, " + ", ".join(f"{c} bigint" for c in sums))
        total = current.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
        return total.select("matched", "stopped", "capped", safe_ratio("hops", "stopped").alias("mean_distance"))

    query = run_until_caught_up(comments.writeStream.foreachBatch(refresh), _ckpt(out, "walk"), once)
    return outcome([query], result, once)


def first_replies(comments: DataFrame, submissions: DataFrame, out: str, once: bool = True) -> DataFrame | Running:
    """Keep (name, posted_utc, first_reply_utc, delay) current for every submission as posts arrive.

    Both streams add to one running minimum per name, so a reply counts
    however late it comes and whether or not its submission came first.
    Only names that a batch changes are written.
    """
    spark, none = comments.sparkSession, F.lit(None).cast("bigint")
    seen = submissions.select("name", F.col("created_utc").alias("posted_utc"), none.alias("first_reply_utc"),
                              F.lit(True).alias("submitted"))
    replies = comments.where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("name"), none.alias("posted_utc"), F.col("created_utc").alias("first_reply_utc"),
        F.lit(False).alias("submitted"))
    firsts = seen.unionByName(replies).groupBy("name").agg(
        F.min("posted_utc").alias("posted_utc"), F.min("first_reply_utc").alias("first_reply_utc"),
        F.max("submitted").alias("submitted"))
    log = os.path.join(out, "changes")
    query = run_until_caught_up(firsts.writeStream.outputMode("update")
                                .foreachBatch(change_log_writer(log, ["name"], SNAPSHOT_EVERY)),
                                _ckpt(out, "firsts"), once)

    def result() -> DataFrame:
        current = current_from_changes(spark, log, ["name"], schema=firsts.schema)
        return current.where("submitted").select(
            "name", "posted_utc", "first_reply_utc", (F.col("first_reply_utc") - F.col("posted_utc")).alias("delay"))

    return outcome([query], result, once)
