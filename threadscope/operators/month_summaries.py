"""Authors and scores over any span of months, from one small summary per month.

A month's summary holds its number of posts, a sketch of its authors and a
sketch of its scores. Sketches of several months merge, so a span is
answered without reading posts, and an author active in many months counts
once. Author counts are within 5% with near certainty (the sketch's
standard error is 1.2%); the median's rank is off by well under 1%.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.columns import utc_month
from threadscope.operators.activity import DELETED

#: Log2 of the author sketch's registers, and the score sketch's size.
AUTHOR_BITS, SCORE_SIZE = 13, 800


def month_summaries(posts: DataFrame) -> DataFrame:
    """(month, posts, authors, scores) with one row per UTC month that has posts."""
    return (posts.where(F.col("created_utc").isNotNull())
            .groupBy(utc_month("created_utc").alias("month"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.hll_sketch_agg(F.when(F.col("author") != DELETED, F.col("author")), AUTHOR_BITS).alias("authors"),
                 F.kll_sketch_agg_bigint("score", SCORE_SIZE).alias("scores")))


def outside_months(t: str, months: Iterable[str]) -> Column:
    """Whether an epoch second lies in none of the months, as ranges that a scan can skip data by."""
    keep, runs = F.lit(True), []
    for month in sorted(np.datetime64(m, "M") for m in months):
        low, high = (int((m).astype("datetime64[s]").astype(np.int64)) for m in (month, month + 1))
        if runs and runs[-1][1] == low:
            runs[-1][1] = high
        else:
            runs.append([low, high])
    for low, high in runs:
        keep = keep & ((F.col(t) < low) | (F.col(t) >= high))
    return keep


def month_spans(summaries: DataFrame) -> DataFrame:
    """(first_month, last_month, posts, authors_est, median_score) for every pair of summarised months.

    From each first month on, the summaries of later months are added one by
    one, so a span costs one merge. There is a row per pair of months, however many posts.
    """
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (summaries.select("month", F.collect_list("month").over(so_far).alias("months"))
              .select("month", F.explode("months").alias("first_month")))
    span = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = starts.join(summaries, "month").select(
        "first_month", F.col("month").alias("last_month"), F.sum("posts").over(span).alias("posts"),
        F.hll_sketch_estimate(F.hll_union_agg("authors").over(span)).cast("double").alias("authors_est"),
        F.kll_merge_agg_bigint("scores").over(span).alias("scores"))
    median = F.when(F.kll_sketch_get_n_bigint("scores") > 0, F.kll_sketch_get_quantile_bigint("scores", F.lit(0.5)))
    return merged.select("first_month", "last_month", "posts", "authors_est", median.alias("median_score"))
