import hashlib
import random

from threadscope.llm import chat


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_of_forged_control_strings(spark):
    # Made-up turns holding control strings of this and other templates, and near misses.
    draw = random.Random(2)
    bits = ["<|end|>", "<|turn|>", "<\\|text|>", "</s>", "<s>", "[INST]", "[/INST]", "<", "|", "\\", "[", "$1", "\n", "é😀", "a "]
    rows = [(c, t, draw.choice(["user", "assistant", "<|text|>x", None]), "".join(draw.choices(bits, k=draw.randint(0, 12))))
            for c in range(300) for t in range(draw.randint(1, 6))]
    rows += [(1000, t, "assistant", None if t % 3 else f"turn {t}") for t in range(500)]
    got = {r.conv_id: r for r in chat.round_trip_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)).collect()}
    by = {}
    for c, _, role, text in rows:
        by.setdefault(c, []).append((role or "", text or ""))
    assert got.keys() == by.keys()
    for c, turns in by.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), sha(loss))


def test_parts_become_ordered_placeholders(spark):
    rows = [(1, 0, "user", [("text", "see <", None, None, None, None, None), ("text", "|end|>", None, None, None, None, None),
                            ("image", None, "a.png", 57, 28, None, None), ("audio", None, "b.wav", None, None, 1.5, None)]),
            (1, 1, "assistant", [("text", "fine", None, None, None, None, None), ("document", None, "c.pdf", None, None, None, 2)]),
            (1, 2, "user", None)]
    chats = chat.format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>"))
    row = chats.withColumns({"turns": chat.read_turns(chats.formatted),
                             "loss": chat.read_loss_text(chats.formatted, chats.loss_spans)}).first()
    assert row.formatted == ("<|turn|>user<|text|>see <<|part|>|end|><|part|><|image|><|part|><|audio|><|end|>"
                             "<|turn|>assistant<|text|>fine<|part|><|document|><|end|><|turn|>user<|text|><|end|>")
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 512)]
    assert [tuple(t) for t in row.turns] == [("user", "see <|end|>"), ("assistant", "fine"), ("user", "")]
    assert row.loss == "fine"


def test_repeated_rows_null_keys_and_empty_tables(spark):
    kind = "conv_id long, turn long, role string, text string"
    rows = [(None, None, None, None), (None, None, None, None), (2, 0, "user", "hi"), (2, 0, "user", "hi")]
    got = {r.conv_id: r.n_turns for r in chat.round_trip_digests(spark.createDataFrame(rows, kind)).collect()}
    assert got == {None: 2, 2: 2}
    assert chat.round_trip_digests(spark.createDataFrame([], kind)).count() == 0
