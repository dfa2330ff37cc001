"""Joining rows to a lookup table when one key may hold much of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.session import checkpoint

#: Links of one author that share a seat, about.
SEAT_LINKS = 100_000


def seat(*columns: str, seats: int):
    """A number from 0 to seats - 1 that spreads rows by the values of `columns`."""
    return F.pmod(F.xxhash64(*columns), F.lit(seats)).cast("int")


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Inner join of `rows` with `lookup`, which has one row per `key`.

    The rows of a key take seats by their `spread_by` value, as many as a
    shuffle has partitions, and a lookup row is repeated only for the seats
    its key uses: a rare key's row once or twice, a hot key's row for every
    task. So no key's rows meet in one task, and nothing is broadcast by force.
    """
    seats = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seated = rows.withColumn("_seat", seat(spread_by, seats=seats))
    used = seated.groupBy(key).agg(F.collect_set("_seat").alias("_seats"))
    repeated = lookup.join(used, key).withColumn("_seat", F.explode("_seats")).drop("_seats")
    return seated.join(repeated, [key, "_seat"]).drop("_seat")


def numbered_links(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between numbers instead of names, and the authors on them.

    `links` has `author`, `target` and other columns. The first table has
    `source`, `seat` and `told` instead of the names: an author with very many
    links has several seats. The second has `author`, `id`, `links` and `seats`.
    Rounds over a network so move a few numbers per link.
    """
    ends = links.select("author", F.lit(1).alias("n")).unionByName(links.select(F.col("target").alias("author"), F.lit(0).alias("n")))
    authors = checkpoint(ends.groupBy("author").agg(F.sum("n").alias("links"))
                         .withColumns({"id": F.monotonically_increasing_id(), "seats": (1 + F.col("links") / SEAT_LINKS).cast("int")}))
    told = authors.select(F.col("author").alias("target"), F.col("id").alias("told"))
    found = join_spread(links, authors.select("author", F.col("id").alias("source"), "seats"), "author", "target")
    found = join_spread(found, told, "target", "source")
    found = found.withColumn("seat", F.pmod(F.xxhash64("told"), "seats").cast("int")).drop("author", "target", "seats")
    return checkpoint(found.repartition("source", "seat")), authors


def at_seats(rows: DataFrame) -> DataFrame:
    """`rows` of authors, with `id` and `seats`, once for every `source` and `seat` of their links."""
    return rows.withColumn("seat", F.explode(F.sequence(F.lit(0), F.col("seats") - 1))).withColumnRenamed("id", "source").drop("seats")
