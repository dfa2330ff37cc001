"""Is a discussion over once a chosen word has come up?

Compares comments with a keyword to others at the same depth: how many are
answered at all, and how many comments follow somewhere below them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.functions.keywords import DEFAULT_WORDS
from threadscope.operators import threads
from threadscope.operators.joins import join_spread
from threadscope.session import checkpoint, store_and_test


def following(edges: DataFrame) -> DataFrame:
    """(name, following): how many other names lead up to each name of a forest without cycles.

    Every name knows how many names it covers within some distance and who
    stands at that distance above it. Passing the number on to that ancestor
    doubles the distance, so the rounds are the logarithm of the longest chain.
    """
    known = edges.select(F.col("name").alias("parent_id"), F.col("name").alias("up"))
    state, climbing = store_and_test(
        threads.left_join_where_set(edges.select("name", "parent_id"), known, "parent_id")
        .select("name", "up", F.lit(1).cast("long").alias("covered")), F.col("up").isNotNull())
    while climbing:
        moving = state.where(F.col("up").isNotNull())
        passed = moving.groupBy(F.col("up").alias("name")).agg(F.sum("covered").alias("passed"))
        # Many names may share an ancestor, so they are spread over tasks.
        above = join_spread(moving.select("name", "up"), state.select(F.col("name").alias("up"), F.col("up").alias("next")),
                            "up", "name").select("name", "next")
        state, climbing = store_and_test(
            state.select("name", "covered").join(above, "name", "left").join(passed, "name", "left")
            .select("name", F.col("next").alias("up"), (F.col("covered") + F.coalesce("passed", F.lit(0))).alias("covered")),
            F.col("up").isNotNull())
    return state.select("name", (F.col("covered") - 1).alias("following"))


def discussion_endings(comments: DataFrame, words: Iterable[str] = DEFAULT_WORDS) -> DataFrame:
    """(depth, keyword, comments, answered, mean_following) per depth, apart for comments with a keyword.

    Names whose chain never ends are left out.
    """
    nodes = checkpoint(threads.comment_nodes(comments.select("name", "parent_id", "body"), words))
    chains = threads.resolve_chains(nodes.select("name", "parent_id")).where(F.col("hops").isNotNull())
    placed = checkpoint(nodes.join(chains.select("name", threads.chain_depth().alias("depth")), "name")
                        .select("name", "parent_id", "depth", F.col("is_seed").alias("keyword")))
    return (placed.join(following(placed), "name").groupBy("depth", "keyword")
            .agg(F.count(F.lit(1)).alias("comments"), F.count_if(F.col("following") > 0).alias("answered"),
                 F.avg("following").alias("mean_following")))
