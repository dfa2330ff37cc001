"""An index from words to the comments that hold them, kept dump by dump.

A newly chosen word is then found without reading all comments again. A
word is a longest run of letters, combining marks and digits, lower-cased.
The index is a versioned table (see `versioned`): every added dump writes
only its own entries, and adding one again changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.plans import versioned
from threadscope.sources import dumps

WORD = r"[\p{L}\p{M}\p{N}]+"


def entries(lines: DataFrame) -> DataFrame:
    """(word, name, dump) for every word of the comments in dump lines."""
    posts = dumps.parse_records(lines, keep=("dump",), fields=("name", "body")).where(
        F.col("name").isNotNull() & F.col("body").isNotNull())
    words = F.array_distinct(F.regexp_extract_all(F.lower("body"), F.lit(WORD), F.lit(0)))
    return posts.select(F.explode(words).alias("word"), "name", "dump")


def _first_dumps(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word", "name").agg(F.min("dump").alias("dump"))


def _sorted_entries(rows: DataFrame) -> DataFrame:
    """One entry per word and comment, laid out by word so that a lookup skips most of the files."""
    return _first_dumps(rows).repartitionByRange("word", "name").sortWithinPartitions("word", "name")


def add_dumps(lines: DataFrame, state: str, dumps_per_commit: int = 24) -> None:
    """Index the comment dumps among `lines` that the index under `state` doesn't hold yet.

    A stopped run goes on after its last commit; commits of several dumps
    save fixed cost on small ones.
    """
    spark = lines.sparkSession
    comments = lines.where(F.col("dump").startswith("comments_"))
    done = {dump for row in versioned.commits(spark, state) for dump in row["labels"]}
    # One row per monthly dump file, so the list is small.
    pending = sorted(r["dump"] for r in comments.select("dump").distinct().collect() if r["dump"] not in done)
    for at in range(0, len(pending), dumps_per_commit):
        group = pending[at:at + dumps_per_commit]
        versioned.commit(entries(comments.where(F.col("dump").isin(group))), state, _sorted_entries, group)


def indexed(spark: SparkSession, state: str) -> DataFrame:
    """(word, name, dump): every word of every comment, with the first dump that shows it there."""
    current = versioned.current(spark, state, _first_dumps)
    return spark.createDataFrame([], "word string, name string, dump string") if current is None else current


def word_counts(spark: SparkSession, state: str) -> DataFrame:
    """(word, comments, first_dump) for every word of the index."""
    return indexed(spark, state).groupBy("word").agg(F.count(F.lit(1)).alias("comments"), F.min("dump").alias("first_dump"))


def comments_with(spark: SparkSession, state: str, words: Iterable[str], inside: bool = True) -> DataFrame:
    """(word, name) of the comments holding a chosen word, also inside longer words unless `inside` is off.

    `word` is the one that the comment holds. Only the index is read. Chosen
    words consist of letters, marks and digits; case doesn't matter.
    """
    wanted = [word.lower() for word in words]
    if inside:
        hit = reduce(lambda a, b: a | b, [F.col("word").contains(w) for w in wanted], F.lit(False))
    else:
        hit = F.col("word").isin(wanted)
    return indexed(spark, state).where(hit).select("word", "name")
