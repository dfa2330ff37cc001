"""Cores of the reply network: the authors who keep discussions going.

The k-core is the largest set of authors in which everyone is linked to at
least k others of the set; an author's core number is the greatest k for
which they belong to it. Peeling authors off one level at a time would take
a round per level. Instead every author starts from their number of
partners and, round after round, takes the greatest h for which h of their
partners stand at h or more. The numbers only fall, and settle at the cores.
After the first round only authors whose number fell tell their partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.operators.joins import at_seats, numbered_links
from threadscope.session import store_and_test


def discussion_cores(links: DataFrame) -> DataFrame:
    """(author, partners, core) for (author, target) links, taken in both directions.

    An author's links are spread over tasks, and partners are counted by
    their present number before they meet, so no author is a hot key.
    """
    ways = links.select("author", "target").where(F.col("author") != F.col("target"))
    ways = ways.unionByName(ways.select(F.col("target").alias("author"), F.col("author").alias("target"))).distinct()
    ways, authors = numbered_links(ways)
    author, best_first = Window.partitionBy("id"), Window.partitionBy("id").orderBy(F.col("level").desc())
    # How many partners an author has at each level, which is the partner's number.
    levels = at_seats(authors.select("id", "seats", F.col("links").alias("level")))
    seen = (ways.join(levels, ["source", "seat"]).groupBy(F.col("told").alias("id"), "level").agg(F.count(F.lit(1)).alias("n"))
            .join(authors.select("id", F.col("links").alias("core")), "id"))
    while True:
        reached = F.max(F.least("level", "_at_least")).over(author)
        seen, falling = store_and_test(
            seen.withColumn("_at_least", F.sum("n").over(best_first))
            .select("id", "level", "n", F.col("core").alias("before"), F.least("core", reached).alias("core")),
            F.col("core") < F.col("before"))
        if not falling:
            break
        fallen = seen.where("core < before").select("id", "before", "core").distinct().join(authors.select("id", "seats"), "id")
        moves = F.inline(F.array(F.struct(F.col("before").alias("level"), F.lit(-1).alias("n")),
                                 F.struct(F.col("core").alias("level"), F.lit(1).alias("n"))))
        told = (ways.join(at_seats(fallen), ["source", "seat"]).select(F.col("told").alias("id"), moves)
                .groupBy("id", "level").agg(F.sum("n").alias("n")).withColumn("core", F.lit(None).cast("long")))
        # Levels above an author's own number count as that number: it never rises again.
        seen = (seen.select("id", "level", "n", "core").unionByName(told).withColumn("core", F.max("core").over(author))
                .groupBy("id", "core", F.least("level", "core").alias("level")).agg(F.sum("n").alias("n")).where("n > 0"))
    return (seen.select("id", "core").distinct().join(authors, "id")
            .select("author", F.col("links").alias("partners"), F.col("core").cast("int").alias("core")))
