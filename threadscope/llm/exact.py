"""Exact duplicate removal: equal texts share a 128-bit hash, and their bytes are compared.

Texts are compared after each run of ASCII white space becomes one space;
a null text counts as empty. Grouping is by (hash, text), so the hash
deals out the work and the text itself decides equality: a hash collision
never merges two documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.llm.skew import join_groups
from threadscope.session import checkpoint


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256): the verdict on every row.

    The smallest id of equal texts stays. Ids are taken as unique: rows
    repeating both id and text are one document and share its verdict. A
    null id counts as larger than any other. Partial aggregation collapses
    a large group inside each task before anything is shuffled, and only
    groups with copies are joined back to the rows.
    """
    text = normalised(F.col(text_col))
    keyed = docs.select(F.col(id_col), text.alias("_text"))
    groups = (keyed.groupBy(F.unhex(F.md5("_text")).alias("_hash"), "_text")
              .agg(F.min(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1)
              .select(F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"))
    rows = keyed.select(id_col, F.sha2("_text", 256).alias("text_sha256"))
    joined = join_groups(rows, checkpoint(groups), "text_sha256", "group_size")
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col(id_col)).otherwise(F.col("keep_id"))
    return joined.select(id_col, keep.alias("keep_id"),
                         F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         F.col(id_col).eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without copies, all columns unchanged: one row per distinct text.

    The smallest id stays, null ids last; of rows repeating an id and
    text, one stays. The rank limit also runs before the shuffle, so each
    task passes on one row per text however large the group.
    """
    # The document travels as one column, so none of its own can clash with the ones added here.
    keyed = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    w = Window.partitionBy("hash", "text").orderBy(F.col("id").asc_nulls_last())
    return (keyed.withColumn("hash", F.unhex(F.md5("text"))).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") == 1).select("doc.*"))
