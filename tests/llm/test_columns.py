"""Documents keep their own columns, whatever these are called, and prose is preferred in a mix."""

import pytest
from pyspark.sql import functions as F

from threadscope.llm import exact, mixing, near, quality

NAMES = ("_key", "_rank", "_rows", "_hash", "_text", "_whole", "_pull", "_limit", "_hot", "_cell", "_seat", "_copy", "_doc", "_id",
         "quality", "quality_", "size", "source_size", "target", "copies", "id", "text_sha256", "rank", "hash", "doc", "keep_id",
         "component_id", "kept", "label", "key")
PROSE = "The old mill stood by the river, and nobody in the village knew who had built it. It was dry."


@pytest.mark.parametrize("operator", [
    exact.drop_copies, near.drop_near, quality.keep_good, lambda docs: mixing.mix(docs, (1,))],
    ids=["exact", "near", "quality", "mix"])
def test_own_columns_stay(spark, operator):
    rows = [(i, f"{PROSE} {i} {PROSE.upper()[:20 * i]}", "a", "x" * i) for i in (1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, first string")
    docs = docs.withColumns({name: F.concat(F.lit(name), "first") for name in NAMES})
    got = operator(docs)
    assert got.columns == docs.columns
    found = {r.doc_id: r for r in got.drop("text").collect()}
    assert found and all(found[r.doc_id] == r for r in docs.drop("text").collect() if r.doc_id in found)


def test_a_mix_prefers_prose(spark):
    rows = [(i, "| # | " * 30 if i % 2 else "plain words " * 45, "ab"[i < 1000]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs, (1, 3), appeal=mixing.plainness(F.col("text")))
    shares = plan.groupBy("source", (F.col("doc_id") % 2).alias("odd")).agg(F.avg("copies")).collect()
    mean = {(r[0], r[1]): r[2] for r in shares}
    assert mean["b", 0] > 3 * mean["b", 1] > 0
    assert plan.where("text is null").count() == 0
