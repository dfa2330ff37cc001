import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from threadscope.llm import packing


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_pieces_hold_every_id_once_without_gaps(spark, definition):
    draw, length = random.Random(2), 64
    texts = [None, "", " \n", "one", "the end " * 5000, "日本語 😀"] + [
        " ".join(draw.choices(["a", "Tree", "unbelievable", "x1"], k=draw.randint(0, 90))) for _ in range(300)]
    rows = [(i, t, "extra", 1) for i, t in enumerate(texts)] + [(None, "no id", "extra", 2), (5, "same id", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, length int").repartition(7)
    pieces = packing.pack(docs, definition, end_id=2, length=length)
    got = sorted(pieces.collect(), key=lambda p: (p.sequence_id, p.offset))
    library, total = Tokenizer.from_str(definition), 0
    for p in got:  # pieces follow one another without a gap
        assert (p.sequence_id, p.offset) == divmod(total, length) and 0 < p.length == len(p.ids) // 4 <= length - p.offset
        total += p.length
    found, held = [], []
    for p in got:  # the pieces of a document lie side by side in the row of all ids
        held.append(p)
        assert p.start == sum(h.length for h in held[:-1])
        if p.start + p.length == p.doc_tokens:
            found.append((p.doc_id, tuple(np.frombuffer(b"".join(h.ids for h in held), "<u4").tolist())))
            held = []
    expected = [(i, (*library.encode(t or "", add_special_tokens=False).ids, 2)) for i, t, *_ in rows]
    assert not held and sorted(found, key=str) == sorted(expected, key=str)

    whole = packing.sequences(pieces, pad_id=7, length=length).orderBy("sequence_id").collect()
    ids = np.frombuffer(b"".join(s.ids for s in whole), "<u4")
    assert len(ids) == len(whole) * length == -(-total // length) * length
    assert ids[:total].tobytes() == b"".join(p.ids for p in got) and (ids[total:] == 7).all()
    assert [(s.sequence_id, b) for s in whole for b in s.bounds] == [(p.sequence_id, p.offset) for p in got]


def test_empty_table(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, definition, end_id=2).count() == 0
