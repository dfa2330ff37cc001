import hashlib
import re

from threadscope.llm import exact


def brute(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


ODD = [(5, "a  b"), (3, "a\t\nb"), (4, "a b "), (9, None), (8, ""), (7, " "), (6, "\n"), (2, "A b"),
       (10, "a b"), (11, "é"), (12, "é"), (13, "x" * 300_000), (1, "x" * 300_000)]


def test_matches_brute_force_on_odd_texts_and_a_hot_group(spark):
    rows = ODD + [(i, "same  text") for i in range(100, 2100)] + [(i, f"own {i}") for i in range(3000, 3500)]
    got = exact.copy_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()
    assert len(got) == len(rows)
    assert {r[0]: tuple(r)[1:] for r in got} == brute(rows)


def test_dropping_keeps_columns_and_one_row_per_text(spark):
    rows = [(i, t, "kept as is") for i, t in ODD] + [(3, "a\t\nb", "kept as is"), (None, "a b", "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _rows string")
    got = exact.drop_copies(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == sorted(i for i, v in brute(ODD).items() if v[2])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact.copy_groups(docs).count() == 0
    assert exact.drop_copies(docs).count() == 0
