"""Mixing sources to target weights by Pareto order sampling.

A source's target is its share of the wanted words, held to a multiple of
what it has; what a full source cannot take goes to the others by weight.
Within a source every document first gets the whole copies it is certain
of. The remaining words are drawn by Pareto order sampling: documents rank
by the odds of a random number divided by the odds of their inclusion, and
the lowest ranks are taken until the target is reached. That gives samples
of fixed size whose inclusion probabilities may differ by document.

A document's number comes from a hash of its id and the seed, so reruns
agree. Which ranks a source takes is found from sums over a grid of ranks
and one refined cell, so no task ever sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.llm.skew import join_groups
from threadscope.operators.affinity import dense_index
from threadscope.session import checkpoint

CELLS = 4096
#: Columns that the plan adds to the documents.
ADDED = ("size", "source_size", "target", "copies")


def word_count(text: Column) -> Column:
    """Number of runs outside ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def plainness(text: Column) -> Column:
    """An appeal from 0 to 1 that falls with the share of symbols, so that a mix prefers prose to markup and tables."""
    text = F.coalesce(text, F.lit(""))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>{}[]=_~^", ""))
    return 1 / (1 + 20 * symbols / F.greatest(F.length(text), F.lit(1)))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float = 1.0,
                   max_copies: int = 3) -> DataFrame:
    """Adds `target` to a table of (source, source_size).

    Sources in code-point order, null last, take the weights in turn. The
    targets add up to `share` of all sizes. One pass per round of capping
    finds the common words-per-weight; only its one-row sums reach the driver.
    """
    ordered = dense_index(sources, [F.col("source").asc_nulls_last()], "_place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rated = checkpoint(ordered.select(
        *sources.columns, F.element_at(cycle, (F.col("_place") % len(weights) + 1).cast("int")).alias("_weight"),
        (F.col("source_size") * float(max_copies)).alias("_most")))
    level = -1.0
    while True:
        full = F.col("_most") <= level * F.col("_weight")
        total, capped, open_weight = rated.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("_most")).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("_weight")))).first()
        rise = ((total or 0) * share - (capped or 0.0)) / open_weight if open_weight else level
        if rise <= level:
            break
        level = rise
    return (rated.withColumn("target", F.least(F.col("_most"), level * F.col("_weight")))
            .drop("_weight", "_most"))


def plan_mix(docs: DataFrame, weights: Sequence[float], share: float = 1.0, max_copies: int = 3,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             appeal: Column | None = None, seed: int = 0) -> DataFrame:
    """The documents plus `size`, `source_size`, `target` and `copies`.

    `appeal` (positive, default 1) scales a document's expected copies
    within its source. No document gets more than `max_copies`. Empty and
    null texts have size 0; a null source is a source of its own, last in
    order. Rows repeating an id share their random number. Existing
    columns with the added names are replaced.
    """
    plan = _planned(docs, weights, share, max_copies, id_col, text_col, source_col, appeal, seed)
    kept = [F.col("_doc")[c].alias(c) for c in docs.columns if c not in ADDED]
    return plan.select(*kept, *ADDED)


def _planned(docs: DataFrame, weights: Sequence[float], share: float = 1.0, max_copies: int = 3, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source", appeal: Column | None = None, seed: int = 0) -> DataFrame:
    """`plan_mix` with the documents as one column `_doc`, so that none of their own can clash."""
    appeal = F.lit(1.0) if appeal is None else appeal.cast("double")
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    sized = docs.select(F.struct("*").alias("_doc"), F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
                        key.alias("_key"), word_count(F.col(text_col)).alias("size"), appeal.alias("_appeal"))
    narrow = checkpoint(sized.drop("_doc"))
    sums = narrow.groupBy("_key").agg(
        F.first("source").alias("source"), F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("size") * F.col("_appeal")).alias("_pull"))
    sources = checkpoint(source_targets(sums, weights, share, max_copies).drop("source"))

    def ranked(rows: DataFrame, table: DataFrame) -> DataFrame:
        """Joins the sources; adds certain copies and the Pareto rank, as r = q / (1 + q) in [0, 1]."""
        joined = join_groups(rows, table, "_key", "_rows")
        expected = F.when(F.col("_pull") > 0, F.col("target") * F.col("_appeal") / F.col("_pull")).otherwise(0.0)
        luck = (F.pmod(F.xxhash64("_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        joined = joined.withColumn("_whole", F.least(F.floor(expected), F.lit(max_copies)).cast("int"))
        chance = F.least(expected - F.col("_whole"), F.lit(1.0))
        odds = luck * (1 - chance)
        rank = odds / (odds + chance * (1 - luck))
        return joined.withColumn("_rank", F.when((chance > 0) & (F.col("_whole") < max_copies), rank))

    drawn = ranked(narrow, sources).withColumn(
        "_cell", F.least(F.floor(F.col("_rank") * CELLS), F.lit(CELLS - 1)).cast("int"))
    certain = F.sum(F.col("_whole") * F.col("size"))
    cells = checkpoint(drawn.groupBy("_key", "_cell").agg(certain.alias("_certain"), F.sum("size").alias("_words")))
    # At most CELLS + 1 rows per source from here on.
    left = Window.partitionBy("_key")
    below = left.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    edges = (cells.join(sources.select("_key", "target"), "_key")
             .withColumn("_left", F.col("target") - F.sum("_certain").over(left))
             .where(F.col("_cell").isNotNull())
             .withColumn("_before", F.coalesce(F.sum("_words").over(below), F.lit(0)))
             .where((F.col("_before") <= F.col("_left")) & (F.col("_before") + F.col("_words") > F.col("_left")))
             .select("_key", F.col("_cell").alias("_edge"), F.col("_left"), "_before"))
    # In the cell where the words run out, documents are taken one by one to the nearest whole document.
    inside = drawn.select("_key", "_cell", "_rank", "size").join(
        edges.withColumnRenamed("_edge", "_cell"), ["_key", "_cell"])
    run = Window.partitionBy("_key").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    last = (inside.withColumn("_sum", F.col("_before") + F.coalesce(F.sum("size").over(run), F.lit(0)))
            .where(F.col("_sum") + F.col("size") / 2 <= F.col("_left"))
            .groupBy("_key").agg(F.max("_rank").alias("_inner")))
    limits = edges.join(last, "_key", "left").select(
        "_key", F.coalesce("_inner", F.col("_edge") / CELLS - 1e-12).alias("_limit"))
    # A source without an edge takes every ranked document.
    table = checkpoint(sources.join(limits, "_key", "left").fillna(2.0, ["_limit"]))
    extra = F.coalesce((F.col("_rank") <= F.col("_limit")).cast("int"), F.lit(0))
    chosen = ranked(sized.drop("source"), table).withColumn("copies", F.col("_whole") + extra)
    return chosen.select("_doc", *ADDED)


def mix(docs: DataFrame, weights: Sequence[float], **options) -> DataFrame:
    """The mixed corpus: each document's row as many times as it has copies, columns unchanged."""
    planned = _planned(docs, weights, **options).where(F.col("copies") > 0)
    return planned.select("_doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_doc.*")
