import os
import random
import tracemalloc

import pyarrow as pa
import pytest
import sentencepiece

from threadscope.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as f:
        return f.read()


def test_ids_and_decoding_equal_the_library(spark, model):
    draw = random.Random(1)
    texts = [None, "", "a", " ", "  a ", "\n", "\n\n a\r\n", "▁", "a▁▁b", "</s> <unk>", "日本 語　x", "ﬁ ́", "\x00",
             "a" * 5000, " " * 300 + "b", "one\ntwo  three " * 9000]
    texts += ["".join(draw.choices(" \n▁ab.é<s>/0\t字", k=draw.randint(1, 40))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = pieces.decode(pieces.encode(docs, model), model).orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    ids = library.encode([t or "" for t in texts])
    assert [r.ids for r in got] == ids
    assert [r.decoded for r in got] == library.decode(ids)


def test_other_columns_and_empty_tables(spark, model):
    docs = spark.createDataFrame([("x", 1.5, "a b")], "ids string, n double, text string")
    assert pieces.encode(docs, model).columns == ["n", "text", "ids"]
    assert pieces.decode(pieces.encode(docs.limit(0), model), model).count() == 0


def test_encoding_needs_little_memory_beside_the_text(model):
    texts = pa.array([" ".join(f"w{i % 997}" for i in range(j, j + 2000)) for j in range(400)])
    coder = pieces.ChunkEncoder(model)
    tracemalloc.start()
    try:
        n = sum(len(ids) for _, _, ids, _ in coder.encode(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n > 400 * 2000 and peak < 45 << 20
