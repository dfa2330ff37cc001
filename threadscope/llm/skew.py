"""Joining rows to a table of their groups when one group may hold much of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000
#: Ids sent to every task at most: about 60 MB.
SENT_IDS = 1_000_000
#: Rows of 64 marks each that are sent in place of more ids; a power of two.
MARK_ROWS = 1 << 20


def keep_ids(rows: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """The rows whose `key` is in `ids` (with `left_anti`: isn't), a stored table of distinct ids.

    A few ids go to the rows; only where there are more do whole rows, which
    may hold long texts, move to the ids. Most rows to be dropped stay where
    they are even then.
    """
    if ids.count() <= SENT_IDS:
        return rows.join(F.broadcast(ids), key, how)
    if how == "left_semi" and rows.schema[key].dataType == ids.schema[key].dataType:
        rows = _marked(rows, ids, key)
    return rows.join(ids, key, how)


def _marked(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """All rows whose `key` is in `ids`, and those of the others whose hash shares a mark with one.

    Of the others that is 2 % for a million ids and 14 % for ten million. The
    marks sent to the rows stay below a fixed size however many ids there are.
    """
    code = F.xxhash64(key)
    place, bit = code.bitwiseAND(F.lit(MARK_ROWS - 1)), F.shiftrightunsigned(code, 58).cast("int")
    marks = (ids.select(place.alias("_place"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_mark"))
             .groupBy("_place").agg(F.bit_or("_mark").alias("_marks")))
    return rows.join(F.broadcast(marks), (place == F.col("_place")) & (F.getbit("_marks", bit) == 1), "left_semi")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join of `rows` with `groups`, a stored table of one row per `key` and its row count.

    Groups holding over 1/SHARE of the counted rows, of which there are
    fewer than SHARE, are broadcast; rows they match leave the shuffled
    join's keys and are spread evenly. So no task receives more than a
    small group, and what is broadcast does not grow with the data. Null
    keys match nothing.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot, cold = (groups.where(c) for c in (F.col(size) * SHARE > total, F.col(size) * SHARE <= total))
    values = [c for c in groups.columns if c != key]
    first = rows.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), key, "left")
    if cold.isEmpty():
        return first.drop("_hot")
    renamed = cold.select(F.col(key), F.lit(0).alias("_seat"), *[F.col(c).alias(f"_cold_{c}") for c in values])
    # Matched and keyless rows take a random-like seat, so they share no task and match no group.
    loose = F.col("_hot").isNotNull() | F.col(key).isNull()
    spread = F.pmod(F.monotonically_increasing_id(), F.lit(1 << 20)).cast("int") + 1
    both = first.withColumn("_seat", F.when(loose, spread).otherwise(0)).join(renamed, [key, "_seat"], "left")
    kept = [c for c in rows.columns if c != key]
    return both.select(key, *kept, *[F.coalesce(c, f"_cold_{c}").alias(c) for c in values])
