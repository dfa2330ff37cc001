import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from threadscope.llm import toxicity


def made_up(draw, n):
    """Made-up texts: toxic ones hold a few forms of an invented bad stem per language."""
    rows = []
    for i in range(n):
        lang, stem = draw.choice([("aa", "grobli"), ("bb", "zurkan")])
        words = ["".join(draw.choices("abcdefghijklmno", k=draw.randint(2, 8))) for _ in range(draw.randint(5, 120))]
        toxic = i % 4 == 0
        for _ in range(3 * toxic):
            words[draw.randrange(len(words))] = (stem + "".join(draw.choices("aeiou", k=3))).title() + "!"
        rows.append((i, " ".join(words), lang, int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up(random.Random(1), 1600)
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    docs, labels = table.drop("toxic"), table.select("doc_id", "toxic")
    model = toxicity.train(docs, labels, usable=F.col("doc_id") % 5 != 0)
    held = {r.doc_id: r for r in toxicity.score(docs, model).where("doc_id % 5 = 0").collect()}
    right = [(held[i].score >= 0.5) == bool(t) for i, _, _, t in rows if i in held]
    flagged = [held[i].flagged == bool(t) for i, _, _, t in rows if i in held]
    assert np.mean(right) > 0.97 and np.mean(flagged) > 0.97
    assert set(model.thresholds) == {"aa", "bb"}


def test_scores_follow_the_true_share_of_toxic_texts(spark):
    # Made-up texts: the invented word is in all toxic ones, a tenth, and in a fifth of the clean ones.
    draw, rows = random.Random(3), []
    for i in range(4000):
        words = ["".join(draw.choices("abcdefghijklmno", k=5)) for _ in range(12)]
        if i % 10 == 0 or draw.random() < 0.2:
            words[3] = "zurkan"
        rows.append((i, " ".join(words), "aa", int(i % 10 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    docs, labels = table.drop("toxic"), table.select("doc_id", "toxic")
    model = toxicity.train(docs, labels, usable=F.col("doc_id") < 3500, sample=300)
    scores = [r.score for r in toxicity.score(docs, model).where("doc_id >= 3500 and text like '%zurkan%'").collect()]
    assert np.mean(np.array(scores) >= 0.5) < 0.2


def test_scores_of_odd_rows_and_independence_of_the_batch(spark):
    rows = made_up(random.Random(2), 400)
    model = toxicity.fit([r[1] for r in rows], np.array([r[3] for r in rows], np.float32), [r[2] for r in rows])
    texts = [None, "", "!!", "a", "grobliaei", "x " * 50_000 + "grobliaei", *(r[1] for r in rows[:50])]
    together = np.concatenate([model.scores(t) for t in toxicity.tokens_of(pa.array(texts))])
    alone = [float(model.scores(next(toxicity.tokens_of(pa.array([t], pa.string()))))[0]) for t in texts]
    assert np.allclose(together, alone, atol=1e-6)
    assert together[0] == together[1] == together[2]
    docs = spark.createDataFrame([(i, t, None, "old") for i, t in enumerate(texts)], "n long, text string, lang string, score string")
    got = toxicity.score(docs, model)
    assert got.columns == ["n", "text", "lang", "score", "flagged"] and got.count() == len(texts)
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b", "aa")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, usable=F.lit(True))
    assert not toxicity.score(docs, model).first().flagged


def test_every_labelled_text_is_learnt_from(spark):
    # Made-up texts: half are toxic, by one invented word in the 4000 whose hashes come first and another in the rest.
    ranks = spark.range(12_000).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic").selectExpr(
        "*", "row_number() over (partition by toxic order by xxhash64(doc_id), doc_id) as place")
    table = ranks.selectExpr("doc_id", "toxic", "'aa' as lang", """concat('word', doc_id % 97, ' more', doc_id % 89, ' ',
        case when toxic = 0 then 'fine' when place <= 4000 then 'zurkan' else 'grobli' end) as text""")
    model = toxicity.train(table.drop("toxic"), table.select("doc_id", "toxic"), usable=F.lit(True))
    first, later, clean = model.scores(next(toxicity.tokens_of(pa.array(["word5 zurkan", "word5 grobli", "word5 fine"]))))
    assert first > 0.5 and later > 0.5 and clean < 0.5
