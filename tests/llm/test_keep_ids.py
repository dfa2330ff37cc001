from pyspark.sql import functions as F

from threadscope.llm import skew


def test_rows_without_a_match_stay_in_place_when_ids_are_many(spark, monkeypatch):
    monkeypatch.setattr(skew, "SENT_IDS", 100)
    rows = spark.range(-20_000, 20_000).select(F.when(F.col("id") != 7, F.col("id")).alias("id"), F.lit("text").alias("text"))
    ids = spark.range(-3000, 3000, 3)
    few = skew._marked(rows, ids, "id")
    assert few.count() < 2100 and few.join(ids, "id").count() == 2000
    kept = skew.keep_ids(rows.hint("merge"), ids, "id")
    assert kept.columns == ["id", "text"] and sorted(r.id for r in kept.collect()) == list(range(-3000, 3000, 3))
    assert "_marks" in kept._jdf.queryExecution().executedPlan().toString()


def test_ids_of_another_type_and_dropped_ids(spark, monkeypatch):
    monkeypatch.setattr(skew, "SENT_IDS", 2)
    rows = spark.createDataFrame([(i,) for i in (None, 1, 1, 2, 3, 4)], "id int")
    ids = spark.createDataFrame([(i,) for i in (1, 3, 9)], "id long")
    assert sorted(r.id for r in skew.keep_ids(rows, ids, "id").collect()) == [1, 1, 3]
    left = skew.keep_ids(rows, ids, "id", "left_anti").collect()
    assert sorted(r.id or 0 for r in left) == [0, 2, 4]
