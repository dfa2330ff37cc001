"""What the ready-made queries and the pipeline return over the smallest tables, against plain Python."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece

import corpus_pipeline
from test_near import brute as near_groups
from threadscope.llm import queries

BASE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return {r.doc_id: r for r in spark.read.parquet(f"{BASE}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))


def test_mixed_sources(spark, docs):
    got = queries.mixed_sources(spark, BASE).collect()
    sizes = {i: len(WORD.findall(r.text or "")) for i, r in docs.items()}
    assert {r.doc_id: r["size"] for r in got} == sizes
    taken, targets, longest = Counter(), {}, Counter()
    for r in got:
        source = docs[r.doc_id].source
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source] += r.taken
        targets[source] = r.target
        longest[source] = max(longest[source], r["size"])
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - t) <= longest[s] for s, t in targets.items())


def test_exact_and_near_copies(spark, docs):
    equal = defaultdict(list)
    for i, r in docs.items():
        equal[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(i)
    expected = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in equal.items() for i in ids}
    assert {r[0]: tuple(r)[1:] for r in queries.exact_copies(spark, BASE).collect()} == expected
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.near_copies(spark, BASE).collect()}
    assert got == near_groups([(i, r.text) for i, r in docs.items()])


def test_quality_measures(spark, docs):
    for r in queries.document_quality(spark, BASE).collect():
        text = docs[r.doc_id].text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often, repeated = Counter(windows), set()
        for i, w in enumerate(windows):
            repeated.update(range(i, i + 8) if often[w] > 1 else ())
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.kept and r.base_failed)


def test_pieces(spark, docs, library):
    for r in queries.piece_round_trip(spark, BASE).collect():
        ids = library.encode(docs[r.doc_id].text or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))))


def test_pipeline_stages_take_effect(spark, docs, library):
    table = spark.read.parquet(f"{BASE}/documents.parquet")
    held, before = table, set(docs)
    for name, stage in corpus_pipeline.STAGES[:4]:
        held = stage(spark, held, BASE).cache()
        assert held.columns == table.columns
        rows = held.collect()
        assert {r.doc_id for r in rows} <= before, name
        if name == "exact dedup":
            assert len({re.sub(r"\s+", " ", r.text) for r in rows}) == len(rows) < len(before)
        before = {r.doc_id for r in rows}
    copies = Counter(r.doc_id for r in rows)
    assert max(copies.values()) <= 3
    texts = {r.doc_id: r.text for r in rows}
    coded = corpus_pipeline.encode_pieces(spark, held, BASE).collect()
    assert Counter(r.doc_id for r in coded) == copies
    assert all(list(r.ids) == library.encode(texts[r.doc_id]) for r in coded)
