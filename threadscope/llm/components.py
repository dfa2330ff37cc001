"""Connected components of an edge table, by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.session import checkpoint


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(id, label): every node of the edges with the smallest node it is connected to.

    Each round takes the smallest label among a node's neighbours and then
    that label's own label, so labels travel doubling distances. Rounds end
    when nothing changes. Nothing but that one flag reaches the driver, and
    each round is written to the checkpoint folder.
    """
    ways = edges.select(F.col(a).alias("id"), F.col(b).alias("next")).where(F.col("id") != F.col("next"))
    ways = checkpoint(ways.unionByName(ways.select(F.col("next").alias("id"), F.col("id").alias("next"))).distinct())
    labels = checkpoint(ways.groupBy("id").agg(F.least(F.min("next"), "id").alias("label")))
    while True:
        told = (ways.join(labels.withColumnRenamed("id", "next"), "next")
                .groupBy("id").agg(F.min("label").alias("_told")))
        lower = labels.join(told, "id").select("id", F.col("label").alias("_old"), F.least("label", "_told").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("label").alias("_far"))
        new = checkpoint(lower.join(jump, "label", "left").select(
            "id", "_old", F.least("label", F.coalesce("_far", "label")).alias("label")))
        if new.where(F.col("label") != F.col("_old")).isEmpty():
            return new.drop("_old")
        labels = new.drop("_old")
