import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from threadscope.llm import token_files
from threadscope.llm.elias_fano import EliasFano

DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def definition():
    with open(DEFINITION, encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("values", [[], [5], [-3, -3, 0, 7], [0] * 1000, list(range(0, 10**6, 997)), [-2**62, 2**62],
                                    sorted(random.Random(1).choices(range(10**12), k=3000))])
def test_elias_fano_returns_any_range(values):
    coded = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.int64)).to_bytes())
    assert coded.select(0, len(values)).tolist() == values
    for first, last in ((0, 1), (255, 257), (256, 300), (700, 10**6), (3, 3)):
        assert coded.select(first, last).tolist() == values[first:last]


def test_elias_fano_is_near_minimal():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert len(EliasFano.encode(values).to_bytes()) * 8 / len(values) < 13


def test_files_hold_the_tokenizers_ids_in_order(spark, scratch_dir, definition):
    draw = random.Random(3)
    texts = [None, "", " \n", "It's THE end***", "<|endoftext|>x <|startoftext|>", "ſİΣς ΑΣ é ﬁ", "a\u00a0b\u3000c\x1cd\x85e",
             "日本語 😀", "x" * 3000, "one two " * 30_000]
    texts += ["".join(draw.choices(" \n\tabcIT'sé<|>5\u0301.字", k=draw.randint(1, 30))) for _ in range(2000)]
    rows = [(3 * i - 50, t) for i, t in enumerate(texts)] + [(None, "no id")]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    files = token_files.write(docs, definition, scratch_dir, end_id=1)
    got = token_files.read(files).orderBy("start").collect()
    library, start = Tokenizer.from_str(definition), 0
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_empty_table(spark, scratch_dir, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.read(token_files.write(docs, definition, scratch_dir, end_id=1)).count() == 0
