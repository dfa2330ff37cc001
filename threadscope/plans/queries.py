"""Ready-made queries over a folder of forum tables.

Every function here takes a SparkSession and the folder holding the
tables (`forum_comments.parquet`, `forum_submissions.parquet`,
`dump_lines.parquet`, `recommend_requests.parquet`) and returns a
DataFrame. Jobs that must write tables write them to a fresh workspace
beside the session's checkpoint folder and return what they wrote. Those
that take a `state` folder keep their tables or model there instead, and a
later call with the same folder goes on from them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.functions.keywords import DEFAULT_WORDS
from threadscope.operators import (
    activity, affinity, approx, cores, endings, foresight, influence, onset, quality, recommender, sessions, threads,
)
from threadscope.plans import jobs, word_index
from threadscope.session import checkpoint, workspace
from threadscope.sources import  tables

SCORE_COLUMNS = ("name", "community", "score", "created_utc")


def _posts(spark: SparkSession, base: str, columns=SCORE_COLUMNS) -> DataFrame:
    return tables.posts(spark, base, columns)


# --- Raw dumps ---------------------------------------------------------------------------


def hourly_mean_score(spark: SparkSession, base: str) -> DataFrame:
    """Mean score per UTC hour of day from the raw dump lines; the result is also written."""
    lines = tables.dump_lines(spark, base, ["line"])
    return jobs.hourly_score_job(lines, workspace(spark, "hourly_mean_score"))


def year_archive(spark: SparkSession, base: str, years=(2006,)) -> DataFrame:
    """Submission dump lines of the chosen years, archived as gzip text per year."""
    return jobs.year_archive_job(tables.dump_lines(spark, base), workspace(spark, "year_archive"), years)


def dump_line_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Dump lines occurring more than once, with copies, first line_no and dumps."""
    return quality.dump_line_duplicates(tables.dump_lines(spark, base))


def monthly_dump_upsert(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """The current posts table after loading every monthly dump as an upsert."""
    return jobs.monthly_dump_upsert(tables.dump_lines(spark, base), state or workspace(spark, "monthly_dump_upsert"))


def dump_word_index(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Every word of the dumped comments with its number of comments and first dump, from an index kept dump by dump."""
    state = state or workspace(spark, "dump_word_index")
    word_index.add_dumps(tables.dump_lines(spark, base, ["dump", "line"]), state)
    return word_index.word_counts(spark, state)


def dump_keyword_reply_distance(spark: SparkSession, base: str, words=DEFAULT_WORDS,
                                max_depth: int = threads.DEFAULT_MAX_DEPTH) -> DataFrame:
    """The keyword depth job from the raw comment dumps to its one-row summary."""
    lines = tables.dump_lines(spark, base).where(F.col("dump").startswith("comments_"))
    out = workspace(spark, "dump_keyword_reply_distance")
    return jobs.dumped_keyword_depth_job(lines, out, words, max_depth)["summary"]


def dump_community_recommendations(spark: SparkSession, base: str, state: str | None = None,
                                   refresh: bool = False) -> DataFrame:
    """The recommender job from the raw dumps to one text report per servable request."""
    out = workspace(spark, "dump_community_recommendations")
    return jobs.dumped_recommendation_job(tables.dump_lines(spark, base), tables.recommend_requests(spark, base),
                                          os.path.join(state or out, "model"), out, refresh)


# --- Score and volume --------------------------------------------------------------------


def hourly_mean_score_posts(spark: SparkSession, base: str) -> DataFrame:
    """Mean score and post count per UTC hour of day over comments and submissions."""
    return activity.hourly_mean_score_posts(_posts(spark, base))


def hourly_mean_score_by_community(spark: SparkSession, base: str) -> DataFrame:
    """Mean score per community and UTC hour: when posting pays off in each community."""
    return activity.hourly_mean_score_by_community(_posts(spark, base))


def hourly_mean_score_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Mean score per UTC year and hour: does the best hour move over the years?"""
    return activity.hourly_mean_score_by_year(_posts(spark, base))


def weekday_hour_mean_score(spark: SparkSession, base: str) -> DataFrame:
    """Mean score per UTC weekday (1 = Monday) and hour of day."""
    return activity.weekday_hour_mean_score(_posts(spark, base))


def hourly_mean_score_by_kind(spark: SparkSession, base: str) -> DataFrame:
    """Mean score per UTC hour, separately for comments and submissions (by name prefix)."""
    return activity.hourly_mean_score_by_kind(_posts(spark, base))


def best_hour_per_community(spark: SparkSession, base: str) -> DataFrame:
    """Each community's UTC hour with the highest mean score, ties to the earlier hour."""
    return activity.best_hour_per_community(_posts(spark, base))


def yearly_post_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows and distinct names per UTC year and post kind: the size of each yearly archive."""
    return activity.yearly_post_counts(_posts(spark, base, ("name", "created_utc")))


def monthly_active_authors(spark: SparkSession, base: str) -> DataFrame:
    """Distinct authors (not [deleted]) and posts per UTC month."""
    return activity.monthly_active_authors(_posts(spark, base, ("author", "created_utc")))


def author_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per author, over the latest crawl of each post: comments, submissions, communities, first and last post."""
    cols = ("name", "author", "community", "created_utc", "retrieved_on")
    return activity.author_activity_summary(_posts(spark, base, cols))


def top_communities(spark: SparkSession, base: str) -> DataFrame:
    """The 100 communities with the most distinct authors, ranked from 1."""
    return activity.top_communities(_posts(spark, base, ("author", "community")))


def posts_in_years(spark: SparkSession, base: str, years=(2006,)) -> DataFrame:
    """Submissions created in the chosen UTC years (default 2006), tagged with their year."""
    return activity.posts_in_years(tables.submissions(spark, base), years)


def thread_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """Per thread: submission time, comments, first and last comment, median comment delay."""
    return activity.thread_lifetimes(tables.comments(spark, base, ["name", "link_id", "created_utc", "retrieved_on"]),
                                     tables.submissions(spark, base, ["name", "created_utc", "retrieved_on"]))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC year of creation: comment rows crawled more than 90 days after posting."""
    return activity.late_arrivals(tables.comments(spark, base, ["created_utc", "retrieved_on"]))


def author_sessions(spark: SparkSession, base: str, gap: int = sessions.GAP) -> DataFrame:
    """Each author's posting split at pauses of over half an hour: how long they stay and how many communities they visit."""
    posts = _posts(spark, base, ("name", "author", "community", "created_utc", "retrieved_on"))
    return sessions.author_sessions(posts, gap)


# --- Estimates ---------------------------------------------------------------------------


def approx_distinct_authors_per_community(spark: SparkSession, base: str) -> DataFrame:
    """Distinct authors per community, within about 1% (exact for small communities)."""
    return approx.distinct_authors_per_community(_posts(spark, base, ("author", "community")))


def approx_hourly_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile score per UTC hour of day."""
    return approx.hourly_score_quantiles(_posts(spark, base, ("score", "created_utc")))


def sampled_hourly_mean_score(spark: SparkSession, base: str) -> DataFrame:
    """Mean score per UTC hour estimated from a 10% Bernoulli sample, with the sample size."""
    return approx.sampled_hourly_mean_score(_posts(spark, base, ("score", "created_utc")))


def approx_top_communities(spark: SparkSession, base: str) -> DataFrame:
    """Communities holding at least 1% of all posts, with their post counts."""
    return approx.top_communities_by_share(_posts(spark, base, ("community",)))


def activity_by_month_span(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Active authors and the median score over every span of months, from one stored summary per month."""
    return jobs.month_span_job(_posts(spark, base, ("author", "score", "created_utc")),
                               state or workspace(spark, "activity_by_month_span"))


# --- Crawl quality -----------------------------------------------------------------------


def latest_comment_versions(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Upsert the crawled comments into a current-comments table and return it."""
    return jobs.upsert_latest(tables.comments(spark, base), state or workspace(spark, "current_comments"))


def latest_submission_versions(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Upsert the crawled submissions into a current-submissions table and return it."""
    return jobs.upsert_latest(tables.submissions(spark, base), state or workspace(spark, "current_submissions"))


def removed_content_by_community(spark: SparkSession, base: str) -> DataFrame:
    """Per community, latest versions with a deleted author or a deleted or removed body."""
    cols = ["name", "author", "community", "body", "retrieved_on"]
    return quality.removed_content_by_community(tables.comments(spark, base, cols))


def score_changes_on_recrawl(spark: SparkSession, base: str) -> DataFrame:
    """Comments crawled more than once, with their score at the first and last crawl."""
    return quality.score_changes_on_recrawl(tables.comments(spark, base, ["name", "score", "retrieved_on"]))


# --- Reply forest and the keyword walk ---------------------------------------------------


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return checkpoint(threads.reply_edges(tables.comments(spark, base, ["name", "parent_id"])))


def reply_edges(spark: SparkSession, base: str) -> DataFrame:
    """The reply forest as child-to-parent edges, one per comment name."""
    return threads.reply_edges(tables.comments(spark, base, ["name", "parent_id"]))


def keyword_comments(spark: SparkSession, base: str, words=DEFAULT_WORDS) -> DataFrame:
    """Comments whose single-line body contains a keyword: the seeds of the keyword depth walk."""
    return threads.keyword_comments(tables.comments(spark, base, ["name", "parent_id", "body"]), words)


def keyword_comments_any_line(spark: SparkSession, base: str, words=DEFAULT_WORDS) -> DataFrame:
    """Comments whose body contains a keyword on any line."""
    return threads.keyword_comments(tables.comments(spark, base, ["name", "parent_id", "body"]), words,
                                    single_line_only=False)


def keyword_count(spark: SparkSession, base: str, words=DEFAULT_WORDS) -> DataFrame:
    """Number of distinct keyword seed comments."""
    return threads.keyword_count(tables.comments(spark, base, ["name", "body"]), words)


def ancestor_walk(spark: SparkSession, base: str, words=DEFAULT_WORDS,
                  max_depth: int = threads.DEFAULT_MAX_DEPTH) -> DataFrame:
    """For every keyword seed, the round in which its walk up the reply chain stops."""
    _, walks = threads.keyword_walks(tables.comments(spark, base), words, max_depth)
    return walks


def true_reply_depth(spark: SparkSession, base: str) -> DataFrame:
    """For every keyword seed, its true depth: hops until the chain leaves the comment table."""
    nodes = checkpoint(threads.comment_nodes(tables.comments(spark, base, ["name", "parent_id", "link_id",
                                                                          "body"])))
    scope = threads.seed_scope(nodes)
    seeds = scope.where(F.col("is_seed")).select("name", "parent_id")
    return threads.true_reply_depth(scope.select("name", "parent_id"), seeds)


def depth_histogram(spark: SparkSession, base: str, words=DEFAULT_WORDS,
                    max_depth: int = threads.DEFAULT_MAX_DEPTH) -> DataFrame:
    """Keyword seeds stopping in each walk round, zero-filled from round 1 to the last round."""
    _, walks = threads.keyword_walks(tables.comments(spark, base), words, max_depth)
    return threads.depth_histogram(checkpoint(walks), max_depth)


def keyword_reply_distance(spark: SparkSession, base: str, words=DEFAULT_WORDS,
                           max_depth: int = threads.DEFAULT_MAX_DEPTH) -> DataFrame:
    """The keyword depth job: writes the walks, the histogram and the one-row summary."""
    out = jobs.keyword_depth_job(tables.comments(spark, base), workspace(spark, "keyword_reply_distance"),
                                 words, max_depth)
    return out["summary"]


def keyword_distance_by_community(spark: SparkSession, base: str, words=DEFAULT_WORDS,
                                  max_depth: int = threads.DEFAULT_MAX_DEPTH) -> DataFrame:
    """Keyword walk results per seed community."""
    comments = tables.comments(spark, base)
    _, walks = threads.keyword_walks(comments, words, max_depth)
    return threads.keyword_distance_by(comments, checkpoint(walks), "community")


def keyword_distance_by_year(spark: SparkSession, base: str, words=DEFAULT_WORDS,
                             max_depth: int = threads.DEFAULT_MAX_DEPTH) -> DataFrame:
    """Keyword walk results per UTC year of the seed comment."""
    comments = tables.comments(spark, base)
    _, walks = threads.keyword_walks(comments, words, max_depth)
    return threads.keyword_distance_by(comments, checkpoint(walks), "year")


def keyword_rate_by_community(spark: SparkSession, base: str) -> DataFrame:
    """Share of each community's comments that are keyword seeds."""
    return threads.keyword_rate_by_community(tables.comments(spark, base))


def keyword_rate_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Share of each UTC month's comments that are keyword seeds: how the walk's words trend."""
    return threads.keyword_rate_by_month(tables.comments(spark, base, ["name", "parent_id", "body",
                                                                      "created_utc"]))


def keyword_onset_by_thread_length(spark: SparkSession, base: str, words=DEFAULT_WORDS) -> DataFrame:
    """Share of threads with k comments or more that mention a keyword within their first k."""
    comments = tables.comments(spark, base, ["name", "parent_id", "link_id", "created_utc", "body"])
    return onset.onset_by_length(onset.thread_onsets(comments, words))


def keyword_discussion_endings(spark: SparkSession, base: str, words=DEFAULT_WORDS) -> DataFrame:
    """Whether comments with a keyword end their discussions: answers and followers by depth, with and without one."""
    return endings.discussion_endings(tables.comments(spark, base, ["name", "parent_id", "body"]), words)


def author_influence(spark: SparkSession, base: str) -> DataFrame:
    """Authors' standing in the reply network: who draws replies from authors who draw replies themselves."""
    links = influence.author_replies(tables.comments(spark, base, ["name", "parent_id", "author", "retrieved_on"]),
                                     tables.submissions(spark, base, ["name", "author", "retrieved_on"]))
    return influence.author_influence(links)


def discussion_cores(spark: SparkSession, base: str) -> DataFrame:
    """Authors who keep discussions going: how deep in the reply network's densely linked cores each one sits."""
    links = influence.author_replies(tables.comments(spark, base, ["name", "parent_id", "author", "retrieved_on"]),
                                     tables.submissions(spark, base, ["name", "author", "retrieved_on"]))
    return cores.discussion_cores(links)


def thread_depths(spark: SparkSession, base: str) -> DataFrame:
    """Per thread: comments, deepest reply chain, and comments whose chain never ends."""
    return threads.thread_depths(tables.comments(spark, base, ["name", "parent_id", "link_id"]))


def reply_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of direct replies to each comment or submission."""
    return threads.reply_counts(threads.reply_edges(tables.comments(spark, base, ["name", "parent_id"])))


def orphan_comments(spark: SparkSession, base: str) -> DataFrame:
    """Comments whose parent is missing from the crawl or absent, with the reason."""
    edges = threads.reply_edges(tables.comments(spark, base, ["name", "parent_id"]))
    return threads.orphan_comments(edges, tables.submissions(spark, base, ["name"]))


def reply_cycles(spark: SparkSession, base: str) -> DataFrame:
    """Comments on reply cycles, with the size of their cycle."""
    return threads.reply_cycles(_edges(spark, base))


def comment_roots(spark: SparkSession, base: str) -> DataFrame:
    """For every comment, where its reply chain ends and after how many links."""
    return threads.comment_roots(_edges(spark, base))


# --- Ratings and the recommender ---------------------------------------------------------


def _activity(spark: SparkSession, base: str) -> DataFrame:
    return tables.posts(spark, base, ("name", "author", "community"))


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    return checkpoint(affinity.merged_ratings(_activity(spark, base)))


def activity_weights(spark: SparkSession, base: str) -> DataFrame:
    """Rating weight of every stored post: 1 per comment, 2 per submission, 0 otherwise."""
    return affinity.activity_weights(_activity(spark, base))


def author_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Summed activity weight per input table, author and community."""
    return affinity.author_affinity(_activity(spark, base))


def merged_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Author-community ratings over both tables, a missing side counting as zero."""
    return affinity.merged_ratings(_activity(spark, base))


def author_ids(spark: SparkSession, base: str) -> DataFrame:
    """Dense author ids from 0 in code-point order, for the factor model."""
    return affinity.author_ids(_activity(spark, base))


def community_ids(spark: SparkSession, base: str) -> DataFrame:
    """Dense community ids from 0 in code-point order, for the factor model."""
    return affinity.community_ids(_activity(spark, base))


def encoded_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Known-pair ratings with author and community names replaced by their dense ids."""
    ratings = _ratings(spark, base)
    authors = checkpoint(affinity.author_ids(ratings))
    communities = checkpoint(affinity.community_ids(ratings))
    return affinity.encode_ratings(ratings, authors, communities)


def rating_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Number of author-community pairs, and of their authors, per rating value."""
    return affinity.rating_distribution(affinity.merged_ratings(_activity(spark, base)))


def author_rating_report(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Each author's three top-rated communities as recommender report text."""
    return affinity.top_rated_report(affinity.merged_ratings(_activity(spark, base)), k)


def lookup_request_authors(spark: SparkSession, base: str) -> DataFrame:
    """Each recommendation request's author id, or why the request cannot be served."""
    authors = affinity.author_ids(_activity(spark, base))
    return affinity.lookup_authors(tables.recommend_requests(spark, base), authors)


def train_recommender(spark: SparkSession, base: str) -> DataFrame:
    """Train and save the rank-1 model; returns the saved model's factors, one row per id."""
    path = workspace(spark, "train_recommender")
    bundle = recommender.build_recommender(_activity(spark, base))
    recommender.save_recommender(bundle, path)
    saved = recommender.load_recommender(spark, path)
    return recommender.factor_table(saved)


def load_or_train_recommender(spark: SparkSession, base: str, state: str | None = None,
                              refresh: bool = False) -> DataFrame:
    """Train on first use, or when asked to refresh, then reuse the complete save; returns both runs' model facts."""
    path = state or workspace(spark, "load_or_train_recommender")
    posts = _activity(spark, base)
    first, trained_first = recommender.load_or_train(posts, path, refresh)
    second, trained_second = recommender.load_or_train(posts, path)
    rows = [(run, trained, bundle.model.rank, recommender.factor_table(bundle).count())
            for run, trained, bundle in (("first", trained_first, first), ("second", trained_second, second))]
    return spark.createDataFrame(rows, "run string, trained boolean, rank int, factors long")


def recommend_top_n(spark: SparkSession, base: str, author: str | None = None, n: int = 10) -> DataFrame:
    """For each servable request, the n communities with the highest predicted rating.

    With `author`, that author's `n` communities instead of the stored requests.
    """
    bundle = recommender.build_recommender(_activity(spark, base))
    if author is None:
        requests = tables.recommend_requests(spark, base, ["request_id", "author", "n"])
    else:
        requests = spark.createDataFrame([(0, author, n)], "request_id long, author string, n int")
    return recommender.recommend(bundle, requests)


def recommend_for_all_authors(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The 10 best communities for every rated author by the rank-1 factor model."""
    bundle = recommender.build_recommender(_activity(spark, base))
    return recommender.recommend_for_all(bundle, n)


def multi_factor_recommendations(spark: SparkSession, base: str, n: int = 10, factors: int = 8) -> DataFrame:
    """The 10 best communities for every rated author by a model of several factors, which tells tastes apart."""
    return recommender.recommend_for_all(recommender.build_recommender(_activity(spark, base), rank=factors), n)


def new_author_recommendations(spark: SparkSession, base: str, cutoff: int = foresight.CUTOFF, n: int = 10,
                               factors: int = 1, state: str | None = None, refresh: bool = False) -> DataFrame:
    """The 10 best communities for authors who first posted after the model was trained."""
    out = workspace(spark, "new_author_recommendations")
    posts = _posts(spark, base, ("name", "author", "community", "created_utc"))
    return jobs.newcomer_job(posts, os.path.join(state or out, "model"), os.path.join(out, "result"), cutoff, n, factors, refresh)


def community_recommendations(spark: SparkSession, base: str, state: str | None = None,
                              refresh: bool = False) -> DataFrame:
    """The recommender job: model saved with a manifest, reports written per request."""
    out = workspace(spark, "community_recommendations")
    return jobs.recommendation_job(_activity(spark, base), tables.recommend_requests(spark, base),
                                   os.path.join(state or out, "model"), os.path.join(out, "reports"), refresh)


def similar_communities(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The 10 communities whose learned factor is closest to each community's."""
    bundle = recommender.build_recommender(_activity(spark, base))
    return recommender.factor_neighbours(bundle, k)


def recommender_holdout_error(spark: SparkSession, base: str) -> DataFrame:
    """Rating error of the rank-1 model on held-out author-community pairs."""
    return recommender.holdout_error(_activity(spark, base))


def recommendation_hit_rate(spark: SparkSession, base: str, cutoff: int = foresight.CUTOFF, n: int = 10) -> DataFrame:
    """Share of the communities authors join after a cutoff that the model, or popularity, had recommended."""
    return foresight.hit_rate(_posts(spark, base, ("name", "author", "community", "created_utc")), cutoff, n)
