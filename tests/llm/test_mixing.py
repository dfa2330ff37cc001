import pytest
from pyspark.sql import functions as F

from threadscope.llm import mixing


def water_filling(sizes, weights, most=3):
    """Targets by repeated resharing, over sources in order."""
    targets, left, free = {}, float(sum(sizes.values())), dict(zip(sizes, weights))
    while free:
        level = left / sum(free.values())
        full = [s for s, w in free.items() if level * w > most * sizes[s]]
        if not full:
            return targets | {s: level * w for s, w in free.items()}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            del free[s]
    return targets


def corpus(spark):
    rows, doc = [], 0
    for source, n in (("a", 900), ("b", 30), ("Z", 200), (None, 60), ("é", 5)):
        for i in range(n):
            rows.append((doc := doc + 1, "w " * (1 + i * 7 % 90), source))
    rows += [(doc + 1, None, "b"), (doc + 2, "", "a"), (doc + 3, None, "empty"), (None, "a b c", "a")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)


def test_targets_and_words_taken(spark):
    plan = mixing.plan_mix(corpus(spark), (1, 2, 3)).cache()
    by = {r.source: r for r in plan.groupBy("source").agg(
        F.sum("size").alias("size"), F.max("source_size").alias("source_size"), F.max("target").alias("target"),
        F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    order = sorted((s for s in by if s is not None)) + [None]
    expected = water_filling({s: by[s].size for s in order}, [1, 2, 3] * 2)
    for source, row in by.items():
        assert row.source_size == row["size"]
        assert row.target == pytest.approx(expected[source])
        assert abs(row.taken - row.target) <= 90
    assert plan.agg(F.max("copies")).first()[0] <= 3
    assert sum(r.target for r in by.values()) == pytest.approx(sum(r["size"] for r in by.values()))
    plan.unpersist()


def test_reruns_agree_whatever_the_partitioning(spark):
    one = mixing.plan_mix(corpus(spark), (1, 2, 3)).select("doc_id", "copies").collect()
    two = mixing.plan_mix(corpus(spark).repartition(3), (1, 2, 3)).select("doc_id", "copies").collect()
    assert sorted(one, key=str) == sorted(two, key=str)


def test_appeal_raises_inclusion(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two three four").alias("text"),
                                    F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"))
    plan = mixing.plan_mix(docs, (1, 3), appeal=F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0))
    mean = {r[0]: r[1] for r in plan.where("source = 'a'").groupBy(F.col("doc_id") % 2).agg(F.avg("copies")).collect()}
    assert mean[0] == pytest.approx(0.75, abs=0.06) and mean[1] == pytest.approx(0.25, abs=0.06)


def test_mix_repeats_rows_and_keeps_columns(spark):
    docs = corpus(spark).withColumn("size", F.lit("own"))
    mixed = mixing.mix(corpus(spark).withColumn("note", F.lit(1)), (1, 2, 3))
    plan = mixing.plan_mix(docs, (1, 2, 3))
    assert mixed.columns == ["doc_id", "text", "source", "note"]
    assert mixed.count() == plan.agg(F.sum("copies")).first()[0]
    assert mixing.mix(docs.limit(0), (1, 2)).count() == 0
