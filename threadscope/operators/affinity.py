"""Author-community ratings and the dense id dictionaries of the recommender.

Each post weighs 1 (comment) or 2 (submission) by its name prefix, 0
otherwise. An author's rating of a community is the summed weight of all
their posts there, over comments and submissions together. Rows with a
null author or community are kept as their own pairs until the ratings
are encoded, where they drop out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.columns import activity_weight
from threadscope.operators.joins import join_spread
from threadscope.session import checkpoint

# Report text of the recommender: a header naming the author, then one
# numbered line per community ("<rank>: /r/<community>"), every line
# ending in a newline.
REPORT_HEADER_START = "Recommendations for /u/"
REPORT_HEADER_END = ":\n"
REPORT_LINE = "%d: /r/%s\n"

# Positions within a range partition fit in the low 33 bits of
# monotonically_increasing_id; the partition index sits above them.
_ROW_BITS = 33


def activity_weights(posts: DataFrame) -> DataFrame:
    """(source, name, author, community, weight) for every stored post row."""
    return posts.select("source", "name", "author", "community",
                        activity_weight("name").alias("weight"))


def author_affinity(posts: DataFrame) -> DataFrame:
    """(source, author, community, rating): summed weight per input table and pair."""
    return (activity_weights(posts)
            .groupBy("source", "author", "community")
            .agg(F.sum("weight").cast("bigint").alias("rating")))


def merged_ratings(posts: DataFrame) -> DataFrame:
    """(author, community, rating) over both tables, a missing side counting as zero.

    A union followed by one aggregate: the same as a null-safe full
    outer join of the per-table sums, with one shuffle instead of three.
    """
    return (posts.groupBy("author", "community")
            .agg(F.sum(activity_weight("name")).cast("bigint").alias("rating")))


def merge_affinity(comment_affinity: DataFrame, submission_affinity: DataFrame) -> DataFrame:
    """(author, community, rating) from two per-table rating tables, a missing side as 0.

    Equal to a null-safe full outer join with the sides added, as one
    union and one aggregate.
    """
    cols = ["author", "community", "rating"]
    both = comment_affinity.select(cols).unionByName(submission_affinity.select(cols))
    return both.groupBy("author", "community").agg(F.sum("rating").cast("bigint").alias("rating"))


def known_ratings(ratings: DataFrame) -> DataFrame:
    """The ratings whose author and community are both known."""
    return ratings.where(F.col("author").isNotNull() & F.col("community").isNotNull())


def dense_index(rows: DataFrame, order: Sequence[Column], index_col: str,
                partitions: int | None = None) -> DataFrame:
    """Number the rows 0..n-1 in the given total order, without a single-task sort.

    The rows are range-partitioned on the order and sorted within each
    partition; `monotonically_increasing_id` then holds (partition,
    position). After a checkpoint freezes that layout, the sizes of the
    partitions (one small row each) give every partition its offset.
    The order must be total, or equal rows get an arbitrary order.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    laid = checkpoint(laid.withColumn("_mid", F.monotonically_increasing_id()))
    laid = laid.withColumn("_part", F.shiftright("_mid", _ROW_BITS)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.shiftright("_mid", _ROW_BITS), _ROW_BITS))
    sizes = laid.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this table is small by construction.
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    return (laid.join(F.broadcast(offsets), "_part")
            .withColumn(index_col, (F.col("_off") + F.col("_pos")))
            .drop("_mid", "_part", "_pos", "_off"))


def id_dictionary(values: DataFrame, key: str, id_col: str) -> DataFrame:
    """(key, id): distinct non-null keys numbered densely from 0 in code-point order."""
    keys = values.select(key).where(F.col(key).isNotNull()).distinct()
    return dense_index(keys, [F.col(key).asc()], id_col).select(key, F.col(id_col).cast("int"))


def author_ids(posts: DataFrame) -> DataFrame:
    """(author, author_id) over the distinct non-null authors of the posts."""
    return id_dictionary(posts.select("author"), "author", "author_id")


def community_ids(posts: DataFrame) -> DataFrame:
    """(community, community_id) over the distinct non-null communities of the posts."""
    return id_dictionary(posts.select("community"), "community", "community_id")


def encode_ratings(ratings: DataFrame, authors: DataFrame, communities: DataFrame) -> DataFrame:
    """(author_id, community_id, rating) for the pairs whose names both have ids.

    A popular community is rated by a large share of all authors, so its
    pairs are spread over tasks by author.
    """
    return (join_spread(known_ratings(ratings), communities, "community", "author")
            .join(authors, "author")
            .select("author_id", "community_id", "rating"))


def decode_ratings(encoded: DataFrame, authors: DataFrame, communities: DataFrame) -> DataFrame:
    """(author, community, rating): the inverse of `encode_ratings`."""
    return (encoded.join(authors, "author_id").join(communities, "community_id")
            .select("author", "community", "rating"))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """(rating, pairs, authors): pairs per rating value over the known pairs."""
    return (known_ratings(ratings).groupBy("rating")
            .agg(F.count(F.lit(1)).alias("pairs"), F.countDistinct("author").alias("authors")))


def top_rated_report(ratings: DataFrame, k: int = 3) -> DataFrame:
    """(author, report): each author's k highest-rated communities as recommender text.

    Ties go to the community first in code-point order. Ratings hold one
    row per pair, so an author's group is bounded by the number of
    communities, not by their number of posts.
    """
    w = Window.partitionBy("author").orderBy(F.col("rating").desc(), F.col("community").asc())
    top = (known_ratings(ratings)
           .withColumn("rank", F.row_number().over(w))
           .where(F.col("rank") <= k)
           .withColumn("rank", (F.col("rank") - 1).cast("int")))
    return report_text(top, ["author"])


def report_text(recs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One report row per group of `keys` (plus `author`) from (rank, community) rows.

    'Recommendations for /u/<author>:' followed by '<rank>: /r/<community>'
    lines, each ending in a newline, in rank order.
    """
    group = list(keys) + ([] if "author" in keys else ["author"])
    items = F.array_sort(F.collect_list(F.struct("rank", "community")))
    lines = F.transform(items, lambda r: F.format_string(REPORT_LINE, r["rank"], r["community"]))
    report = F.concat(F.lit(REPORT_HEADER_START), F.col("author"), F.lit(REPORT_HEADER_END),
                      F.array_join(F.col("_lines"), ""))
    return recs.groupBy(*group).agg(lines.alias("_lines")).select(*group, report.alias("report"))


def recommendation_report(recs: DataFrame) -> DataFrame:
    """(author, report): one report per author from (author, rank, community) rows."""
    return report_text(recs, ["author"])


def lookup_authors(requests: DataFrame, authors: DataFrame) -> DataFrame:
    """(request_id, author, author_id, status) for every request.

    status: 'null_author', 'unknown_author', 'bad_n' (n null or < 1) or
    'ok'. Authors match exactly: case and spaces matter.
    """
    joined = requests.join(authors, "author", "left")
    status = (F.when(F.col("author").isNull(), F.lit("null_author"))
              .when(F.col("author_id").isNull(), F.lit("unknown_author"))
              .when(F.col("n").isNull() | (F.col("n") < 1), F.lit("bad_n"))
              .otherwise(F.lit("ok")))
    return joined.select("request_id", "author", "author_id", status.alias("status"))
