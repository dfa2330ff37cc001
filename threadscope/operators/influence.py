"""Standing of authors in the reply network.

An author stands high when authors who stand high reply to them. With
w(a, b) replies by a to b, that is PageRank over weighted links:

    r(b) = (1 - d) / N + d * (sum of r(a) * w(a, b) / w(a) + D / N)

where D is the standing of authors who reply to nobody. Their share goes
to everyone alike, so it only scales the result: r is the solution of
x = 1 + d * (replies' share of x), divided by its sum. That solution is
the sum of what one unit per author passes on in 0, 1, 2, ... hops, added
up here one hop per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from threadscope.functions.columns import COMMENT_PREFIX, SUBMISSION_PREFIX
from threadscope.operators.activity import latest_versions
from threadscope.operators.joins import at_seats, join_spread, numbered_links
from threadscope.session import checkpoint

DAMPING = 0.85
DELETED_AUTHOR = "[deleted]"


def author_replies(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """(author, target, replies): how often each author replied to each other author.

    Only the latest version of a post counts. Replies to oneself, to posts
    missing from the crawl, and by or to unknown or deleted authors are left out.
    """
    known = F.col("author").isNotNull() & (F.col("author") != DELETED_AUTHOR)
    latest = checkpoint(latest_versions(comments.select("name", "parent_id", "author", "retrieved_on")).where(known))
    posts = latest_versions(submissions.select("name", "author", "retrieved_on")).where(known)
    targets = (latest.where(F.col("name").startswith(COMMENT_PREFIX)).select("name", "author")
               .unionByName(posts.where(F.col("name").startswith(SUBMISSION_PREFIX)).select("name", "author"))
               .select(F.col("name").alias("parent_id"), F.col("author").alias("target")))
    replies = (latest.where(F.col("parent_id").isNotNull())
               .groupBy("parent_id", "author").agg(F.count(F.lit(1)).alias("replies")))
    return (join_spread(replies, targets, "parent_id", "author").where(F.col("author") != F.col("target"))
            .groupBy("author", "target").agg(F.sum("replies").alias("replies")))


def author_influence(links: DataFrame, damping: float = DAMPING, tolerance: float = 1e-9) -> DataFrame:
    """(author, replies, influence) for every author on a link of `author_replies`.

    `replies` counts replies received. What a round passes on soon becomes a
    fixed multiple of the round before, so the later rounds are added as a
    geometric series once that is off by at most `tolerance` of the total.
    An author's links are spread over tasks, so one with very many is no hot key.
    """
    links, names = numbered_links(links)
    sides = (links.select(F.col("source").alias("id"), F.col("replies").alias("sent"), F.lit(0).alias("received"))
             .unionByName(links.select(F.col("told").alias("id"), F.lit(0).alias("sent"), F.col("replies").alias("received"))))
    state = checkpoint(sides.groupBy("id").agg(F.sum("received").alias("replies"), F.sum("sent").alias("sent"))
                       .join(names.select("id", "seats"), "id").withColumns({"passed": F.lit(1.0), "total": F.lit(1.0)}))
    authors = state.count()
    before, ratio, error = float(authors), damping, float(authors)
    while before > 0 and error > tolerance * authors:
        share = at_seats(state.where("passed > 0 and sent > 0")
                         .select("id", "seats", (damping * F.col("passed") / F.col("sent")).alias("share")))
        arriving = (links.join(share, ["source", "seat"]).groupBy(F.col("told").alias("id"))
                    .agg(F.sum(F.col("share") * F.col("replies")).alias("arriving")))
        seen, arrived = Observation(), F.coalesce("arriving", F.lit(0.0))
        state = checkpoint(
            state.join(arriving, "id", "left")
            .select("id", "replies", "sent", "seats", arrived.alias("passed"), (F.col("total") + arrived).alias("total"),
                    F.abs(arrived - ratio * F.col("passed")).alias("off"))
            .observe(seen, F.sum("passed").alias("passed"), F.sum("off").alias("off")).drop("off"))
        passed, off = seen.get["passed"] or 0.0, seen.get["off"] or 0.0
        # Were every later round `ratio` times the one before, they would add up to `rest`.
        rest, error = ratio / (1 - ratio), off / ((1 - damping) * (1 - ratio))
        before, ratio = passed, min(passed / before, damping)
    if authors == 0:
        return names.select("author", F.col("links").alias("replies"), F.lit(0.0).alias("influence"))
    whole = state.withColumn("total", F.col("total") + rest * F.col("passed"))
    total = whole.agg(F.sum("total")).first()[0]
    return whole.join(names, "id").select("author", "replies", (F.col("total") / F.lit(total)).alias("influence"))
