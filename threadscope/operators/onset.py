"""How likely a thread is to have mentioned a chosen word by the time it has k comments."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.columns import safe_ratio
from threadscope.functions.keywords import DEFAULT_WORDS
from threadscope.operators.joins import join_spread
from threadscope.operators.threads import comment_nodes
from threadscope.session import checkpoint

# Output rows made from one input row at a time, so long threads keep tasks small.
_BLOCK = 100_000


def thread_onsets(comments: DataFrame, words: Iterable[str] = DEFAULT_WORDS) -> DataFrame:
    """(link_id, length, onset): comments of each thread, and the place of its first keyword comment.

    Places count from 1 by time, ties by name; threads without a keyword
    comment have a null onset. The place is found by counting the comments
    up to the first match, so no thread is ever sorted in one task.
    """
    nodes = comment_nodes(comments.select("name", "parent_id", "link_id", "created_utc", "body"), words)
    nodes = checkpoint(nodes.where(F.col("created_utc").isNotNull())
                       .select("link_id", "is_seed", F.struct("created_utc", "name").alias("place")))
    threads = checkpoint(nodes.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("length"), F.min(F.when(F.col("is_seed"), F.col("place"))).alias("first")))
    matched = threads.where(F.col("first").isNotNull()).select("link_id", "first")
    onsets = (join_spread(nodes.select("link_id", "place"), matched, "link_id", "place")
              .where(F.col("place") <= F.col("first")).groupBy("link_id").agg(F.count(F.lit(1)).alias("onset")))
    return threads.select("link_id", "length").join(onsets, "link_id", "left")


def onset_by_length(onsets: DataFrame) -> DataFrame:
    """(k, threads, reached, share) for k from 1 to the longest thread's length.

    `threads` have at least k comments; `reached` of them have a keyword
    comment among their first k. Both change only at a k where some thread
    ends or first matches. N comments allow no more than about 3 * sqrt(N)
    such values, so running sums over them fit one task at any size.
    """
    has = F.col("onset").isNotNull().cast("int")
    changes = onsets.select(F.explode(F.array(
        F.struct(F.lit(1).cast("long").alias("k"), F.lit(1).alias("threads"), F.lit(0).alias("reached")),
        F.struct(F.coalesce("onset", F.lit(1)).alias("k"), F.lit(0).alias("threads"), has.alias("reached")),
        F.struct((F.col("length") + 1).alias("k"), F.lit(-1).alias("threads"), (-has).alias("reached")),
    )).alias("c")).select("c.*")
    order = Window.orderBy("k")
    steps = (changes.groupBy("k").agg(F.sum("threads").alias("threads"), F.sum("reached").alias("reached"))
             .select("k", F.sum("threads").over(order).alias("threads"), F.sum("reached").over(order).alias("reached"),
                     (F.lead("k").over(order) - 1).alias("last")).where(F.col("last").isNotNull()))
    blocks = steps.withColumn("k", F.explode(F.sequence("k", "last", F.lit(_BLOCK)))).repartition("k")
    return (blocks.withColumn("k", F.explode(F.sequence("k", F.least(F.col("k") + (_BLOCK - 1), "last"))))
            .select("k", "threads", "reached", safe_ratio("reached", "threads").alias("share")))
