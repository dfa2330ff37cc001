import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from threadscope.llm import alignment, texts
from threadscope.llm.token_files import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def vocabularies():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def brute(rows, definition, model):
    a, b = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    letters = {c: i for i, c in byte_letters().items()}
    found, documents = [], Counter()
    for doc_id, text in rows:
        text = text or ""
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text)
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append((doc_id, 0, 0, [], Counter()))
            continue
        groups, links, at_a, at_b = [], Counter(), 0, 0
        ends_a, ends_b = (np.cumsum([len(t) for t in held]).tolist() for held in (bytes_a, bytes_b))
        for end in sorted(set(ends_a) & set(ends_b)):
            next_a, next_b = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((ids_a[at_a:next_a], ids_b[at_b:next_b]))
            links.update((x, y) for x in groups[-1][0] for y in groups[-1][1])
            at_a, at_b = next_a, next_b
        documents.update(links.keys())
        found.append((doc_id, len(ids_a), len(ids_b), groups, links))
    most = defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    out = []
    for doc_id, n_a, n_b, groups, links in found:
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((doc_id, n_a, n_b, len(groups), sum(links.values()),
                    sum(n for p, n in links.items() if documents[p] == most[p[0]]),
                    sum(n * documents[p] for p, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return sorted(out, key=str), {(x, y, n, n == most[x]) for (x, y), n in documents.items()}


def odd_texts():
    draw = random.Random(8)
    texts = [None, "", " ", "\n", "  two  spaces ", "a  b", "à la carte　 x", "tab\t x\r\n y", "mark ▁ inside", "<s> </s> <|endoftext|> a",
             "<0x0A> don't it's 's", "日本語 のテキスト 😀 é é", "x" * 3000, "\x00 \x1c \x7f \x85 z", "  a  b", " " * 500 + "z", "!!! ... ---"]
    return texts + ["".join(draw.choices(" \n\tabcIT'sé<|>5́.字 à▁", weights=[9] * 20 + [.2], k=draw.randint(1, 40)))
                    for _ in range(1500)]


def test_alignment_matches_brute_force(spark, vocabularies, monkeypatch):
    monkeypatch.setattr(alignment, "SEGMENT", 5000)
    rows = [(i, t) for i, t in enumerate(odd_texts())] + [(None, "no id"), (4, "two rows"), (4, "two rows")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, segment string").repartition(5)
    got, links = alignment.align(docs, *vocabularies)
    expected, expected_links = brute(rows, *vocabularies)
    assert sorted(map(tuple, got.collect()), key=str) == expected
    assert set(map(tuple, links.collect())) == expected_links


def test_empty_table(spark, vocabularies):
    got, links = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *vocabularies)
    assert got.count() == links.count() == 0


def test_words_sharing_a_hash_stay_apart(vocabularies, monkeypatch):
    import pyarrow as pa
    column = pa.array(["one two three", "four five"])
    expected = [(m.tolist(), g) for *_, m, g, _ in alignment.Aligner(*vocabularies).align(column)]
    monkeypatch.setattr(texts, "span_hashes", lambda data, starts, ends: np.zeros(len(starts), np.uint64))
    assert [(m.tolist(), g) for *_, m, g, _ in alignment.Aligner(*vocabularies).align(column)] == expected
