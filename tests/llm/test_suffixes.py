import random

import numpy as np
import pytest

from threadscope.llm import suffixes


def brute(rows, length):
    """Removed byte places per document, by the definition."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data, gone = (text or "").encode(), set()
        for s in range(len(data) - length + 1):
            string = data[s:s + length]
            if string in seen:
                gone.update(range(s, s + length))
            seen.add(string)
        spans = sum(1 for p in gone if p - 1 not in gone)
        out[doc_id] = (len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone))
    return out


def corpus(draw):
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]
    def prose(n):
        return " ".join(draw.choices(words, k=n))
    shared, long_text = prose(60), prose(500)
    texts = [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 300, "é" * 120, long_text, long_text, long_text[7:900], shared, shared]
    texts += [prose(draw.randint(0, 30)) + shared[draw.randint(0, 90):] + prose(draw.randint(0, 30)) for _ in range(250)]
    for _ in range(40):
        copy = long_text.split(" ")
        copy[draw.randrange(len(copy))] = "new"
        texts.append(" ".join(copy))
    draw.shuffle(texts)
    return [(7 * i - 30, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [suffixes.BLOCK, 16])
def test_removed_bytes_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(suffixes, "BLOCK", block)
    rows = corpus(random.Random(4))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in suffixes.drop_repeats(docs).collect()}
    assert got == brute(rows, 100)


def test_long_texts_are_anchored_in_pieces(spark, monkeypatch):
    long_text = " ".join(random.Random(2).choices(["one", "two", "three", "fourteen"], k=900))
    rows = [(1, long_text), (2, "x" + long_text[1000:] + "y" * 150), (3, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    offsets, data = np.array([0, len(long_text)]), np.frombuffer(long_text.encode(), np.uint8)
    whole = suffixes.anchored_ranges(data, offsets, 100)
    monkeypatch.setattr(suffixes, "PIECE", 700)
    text, low, high, anchor = suffixes.anchored_ranges(data, offsets, 100)
    assert np.concatenate([np.arange(a, b + 1) for a, b in zip(low, high)]).tolist() == list(range(len(long_text) - 99))
    assert np.repeat(anchor, high - low + 1).tolist() == np.repeat(whole[3], whole[2] - whole[1] + 1).tolist()
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in suffixes.drop_repeats(docs).collect()}
    assert got == brute(rows, 100)


def test_suffix_order_is_lexicographic():
    draw = random.Random(1)
    data = b"".join(draw.choice([b"abcab" * 8, b"abcac" * 8, b"zz", b"a"]) for _ in range(200))
    starts = np.arange(len(data) - 50 + 1)
    order, repeats = suffixes.suffix_order(np.frombuffer(data, np.uint8), starts, 50)
    strings = [data[s:s + 50] for s in starts]
    assert order.tolist() == sorted(range(len(starts)), key=lambda i: (strings[i], i))
    assert repeats.tolist() == [k > 0 and strings[order[k]] == strings[order[k - 1]] for k in range(len(order))]


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "x" * 300), (1, "y" * 99)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in suffixes.drop_repeats(docs).collect()} == {None: 0, 1: 0}
    assert suffixes.drop_repeats(docs.limit(0)).count() == 0
