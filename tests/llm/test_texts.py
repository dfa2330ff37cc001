"""Texts that share a hash under polynomials modulo a power of two must stay apart."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from threadscope.llm import near, pieces, quality, texts, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
#: The Thue-Morse word of 1,024 letters and its complement.
ONE = "".join("ab"[i.bit_count() % 2] for i in range(1024))
OTHER = ONE.translate(str.maketrans("ab", "ba"))


@pytest.fixture(params=[False, True], ids=["hashed", "one hash for all"])
def hashing(request, monkeypatch):
    """The usual hashes, and ones so weak that every span meets another's."""
    if request.param:
        monkeypatch.setattr(texts, "span_hashes", lambda data, starts, ends, sums=None: np.zeros(len(starts), np.uint64))


def test_hashes_tell_regular_words_apart():
    data = np.frombuffer((ONE + OTHER).encode(), np.uint8)
    first, second = texts.span_hashes(data, np.array([0, 1024]), np.array([1024, 2048]))
    assert first != second
    first, second = texts.span_hashes(data, np.array([0, 0]), np.array([5, 5]))
    assert first == second


def test_tokens_of_regular_words(hashing):
    column = pa.array([ONE, OTHER, f"{OTHER} {ONE} and {ONE}", None])
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    words, chunks = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    for coder, library in ((token_files.WordEncoder(definition), lambda t: words.encode(t, add_special_tokens=False).ids),
                           (pieces.ChunkEncoder(model), chunks.encode)):
        got = [ids[a:b].tolist() for _, _, ids, offsets in coder.encode(column) for a, b in zip(offsets, offsets[1:])]
        assert got == [library(t or "") for t in column.to_pylist()]


def test_regular_lines_and_documents_are_no_copies(spark):
    docs = spark.createDataFrame([(1, f"{ONE}\n{OTHER}"), (2, f"{OTHER}\n{OTHER}")], "doc_id long, text string")
    assert {r.doc_id: r.quality.n_dup_lines for r in quality.judge(docs).collect()} == {1: 0, 2: 1}
    words = spark.createDataFrame([(1, ONE), (2, OTHER), (3, OTHER)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near.near_groups(words, shingle_words=2).collect()} == {1: 1, 2: 2, 3: 2}
