"""Quality rules, line by line first: clean a document, then judge what is left.

Each line is tested for navigation (separator lists), symbol noise,
shouting, repetition, boilerplate phrases and missing punctuation. Failing lines are
removed, and from long lines the sentences with boilerplate phrases; a document that loses too much of its text that way is rejected,
as is one failing the base rules on length and repetition.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.llm.texts import Words, buffer_of, mix, per_text, runs, span_hashes

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
MAX_LOST_PERCENT = 50

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"
#: Separators between the entries of a menu line.
SEPARATORS = "|•»·›"
#: Phrases that mark boilerplate, in lower case.
BOILERPLATE = re.compile(
    r"licensed under|all rights reserved|copyright (?:©|\(c\)|\d{4})|terms of (?:use|service)"
    r"|privacy policy|cookie policy|uses? cookies|accept (?:all )?cookies|enable javascript"
    r"|sign up for our|subscribe to our|click here to|powered by|lorem ipsum")
#: A line is boilerplate as a whole if it has a phrase per so many words; longer ones lose the sentence with the phrase.
PHRASE_WORDS = 20
#: Stretches of more words without a stop are not taken for one sentence.
SENTENCE_WORDS = 40
_SENTENCE_END = re.compile(r"(?<=[.!?…])[\"')\]”’»]*\s+(?![a-z])")
#: Words over which repetition is judged, as the share of distinct words falls with the length of any text.
SPAN = 200
#: Capitals shout in lines of at least this many words; shorter ones may be headings.
SHOUTED_WORDS = 12
#: A line of at least LIST_WORDS words without closing punctuation is a word list, unless the next line carries it on.
#: So are consecutive lines that have LONG_LIST_WORDS together.
LIST_WORDS, LONG_LIST_WORDS = 20, 40
#: This many entries of few words, one per line, are a menu.
MENU_LINES, ENTRY_WORDS, ENTRY_CHARS = 5, 4, 30
#: Text lacks closing punctuation if it has less than one mark per so many words.
WORDS_PER_MARK = 100

# Closing marks of all scripts. ASCII ones also stand inside numbers and names, so there they must end a word.
_MARKS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1))
                 if unicodedata.category(c) in ("Po", "Pe", "Pf", "Pi") and c not in SEPARATORS + "§¶†‡")
_CLOSING = re.compile(rf"[.,:;!?)\]}}\"'](?=\W|$)|[{re.escape(_MARKS)}]")
# Thai and Lao sentences end without a mark.
_UNMARKED_SCRIPT = re.compile("[\u0e00-\u0eff]")

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True

RESULT = T.StructType([
    T.StructField(name, kind) for name, kind in (
        ("n_words", T.LongType()), ("word_chars", T.LongType()), ("n_symbols", T.LongType()),
        ("n_dup_lines", T.LongType()), ("n_repeat_words", T.LongType()), ("base_failed", T.BooleanType()),
        ("kept", T.BooleanType()), ("clean_text", T.StringType()), ("removed_chars", T.LongType()))])


def repetitive(words: list[str]) -> bool:
    """Whether half of a line's spans, or the line's runs of WINDOW words, are at most a third distinct."""
    if len(words) < WINDOW:
        return False
    parts = -(-len(words) // SPAN)
    edges = [len(words) * i // parts for i in range(parts + 1)]
    low = sum(3 * len(set(words[a:b])) <= b - a for a, b in zip(edges, edges[1:]))
    if 2 * low >= parts:
        return True
    if parts == 1 or 3 * len(set(words)) > len(words):
        return False
    # Passages longer than a span that come again and again.
    h, n = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), len(words) - WINDOW + 1
    key = np.zeros(n, np.uint64)
    for j in range(WINDOW):
        key = key * np.uint64(0x9E3779B97F4A7C15) + h[j:j + n]
    return 3 * len(np.unique(key)) <= n


def unclosed(line: str, n_words: int) -> bool:
    """Whether a line lacks closing punctuation for its number of words."""
    for marks, _ in enumerate(_CLOSING.finditer(line), 1):
        if marks * WORDS_PER_MARK >= n_words:
            return False
    return not _UNMARKED_SCRIPT.search(line)


def listed(lines: list[str]) -> set[int]:
    """Places of the lines that form menus with one entry per line, and word lists."""
    found, run, menu, run_words, entries = set(), [], [], 0, 0
    for i, line in enumerate(lines):
        n = len(line.split())
        start = line.lstrip()[:1]
        is_open = n > 0 and unclosed(line, n)
        if not is_open:
            run, run_words = [], 0
        # Blank lines may stand between the entries of a menu.
        if n:
            if is_open and n <= ENTRY_WORDS and len(line) <= ENTRY_CHARS and start.isalpha() and not start.islower():
                menu.append(i)
                entries += 1
            else:
                menu, entries = [], 0
        if entries >= MENU_LINES:
            found.update(menu)
            menu = []
        if is_open:
            run.append(i)
            run_words += n
            after = lines[i + 1].lstrip()[:1] if i + 1 < len(lines) else ""
            if run_words >= LONG_LIST_WORDS:
                found.update(run)
                run = []
            elif n >= LIST_WORDS and not (after.isalpha() and not after.isupper()):
                found.add(i)
    return found


def line_fault(line: str) -> str | None:
    """Why a line is removed, or None for a line that stays. Blank lines stay."""
    words = line.split()
    if not words:
        return None
    bars = sum(map(line.count, SEPARATORS))
    if bars >= 3 and 4 * bars >= len(words):
        return "navigation"
    marks = sum(map(line.count, "#*$%&<>"))
    if marks >= 3 and 2 * marks >= len(words):
        return "symbols"
    if len(words) >= 3 and 2 * line.count("!!") >= len(words) and line.upper() == line:
        return "shouting"
    if len(words) >= SHOUTED_WORDS and 4 * sum(map(str.isupper, words)) >= 3 * len(words):
        return "shouting"
    if repetitive(words):
        return "repetition"
    if PHRASE_WORDS * len(BOILERPLATE.findall(line.lower())) >= len(words):
        return "boilerplate"
    if len(words) >= LONG_LIST_WORDS and unclosed(line, len(words)):
        return "punctuation"
    return None


def without_boilerplate(line: str) -> str:
    """The line without the sentences that hold a boilerplate phrase."""
    if not BOILERPLATE.search(line.lower()):
        return line
    edges = [0, *(m.end() for m in _SENTENCE_END.finditer(line)), len(line)]
    sentences = [line[a:b] for a, b in zip(edges, edges[1:])]
    return "".join(s for s in sentences if len(s.split()) > SENTENCE_WORDS or not BOILERPLATE.search(s.lower()))


def clean(text: str) -> tuple[str, int]:
    """(text without its failing lines and boilerplate sentences, characters removed)."""
    lines = text.split("\n")
    lists = listed(lines)
    kept = [without_boilerplate(line) for i, line in enumerate(lines) if i not in lists and line_fault(line) is None]
    return "\n".join(kept), sum(map(len, lines)) - sum(map(len, kept))


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Flags the entries whose key occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def base_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The countable base measures of consecutive texts, one array entry per text."""
    words = Words(data, offsets)
    of = words.texts()
    out = {"n_words": words.counts.astype(np.int64),
           "word_chars": per_text(words.inside & ((data & 0xC0) != 0x80), offsets),
           "n_symbols": per_text(_IS_SYMBOL[data], offsets)}

    # Windows of eight words, keyed by text, found twice or more.
    h, n = words.hashes(data), len(of) - WINDOW + 1
    repeated = np.zeros(len(of) + 1, np.int64)
    if n > 0:
        key = mix(of[:n].astype(np.uint64) + np.uint64(1))
        for j in range(WINDOW):
            key = key * np.uint64(0x9E3779B97F4A7C15) + h[j:j + n]
        whole = np.flatnonzero(of[:n] == of[WINDOW - 1:])
        hits = whole[_repeats(mix(key[whole]))]
        repeated[hits] += 1
        np.subtract.at(repeated, hits + WINDOW, 1)
    out["n_repeat_words"] = per_text(np.cumsum(repeated)[:-1] > 0, words.first)

    # Lines: cut at line feeds and text ends; only those with a word count.
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([feeds, offsets[1:]]), kind="stable")
    line_of = np.repeat(np.arange(len(offsets) - 1), 1 + per_text(data == 10, offsets))
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, line_of = starts[filled], ends[filled], line_of[filled]
    key = mix(span_hashes(data, starts, ends) + mix(line_of.astype(np.uint64) + np.uint64(1)))
    copies = np.ones(len(key), bool)
    copies[np.unique(key, return_index=True)[1]] = False
    out["n_dup_lines"] = np.bincount(line_of[copies], minlength=len(offsets) - 1).astype(np.int64)
    return out


def _judge(batch: pa.RecordBatch, text_col: str, result: str) -> Iterator[pa.RecordBatch]:
    column = batch.column(batch.schema.get_field_index(text_col))
    data, offsets = buffer_of(column)
    for first, last in runs(offsets):
        counts = base_counts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        n, repeated = counts["n_words"], counts["n_repeat_words"]
        failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
        cleaned = [clean(t or "") for t in column[first:last].to_pylist()]
        lost = np.array([c[1] for c in cleaned], np.int64)
        length = np.array([len(c[0]) for c in cleaned], np.int64) + lost
        kept = ~failed & (100 * lost <= MAX_LOST_PERCENT * length)
        columns = [*(counts[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                   failed, kept, pa.array([c[0] for c in cleaned], pa.string()), lost]
        rows = batch.slice(first, last - first)
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.StructArray.from_arrays([pa.array(c) for c in columns], RESULT.names)],
            [*rows.schema.names, result])


def judge(docs: DataFrame, text_col: str = "text", result: str = "quality") -> DataFrame:
    """The documents plus a struct `result` of measures, verdict and cleaned text (see RESULT).

    Every row is judged on its whole text. Null or empty texts have no
    words and fail the base rules. Other columns pass through unchanged,
    except one named `result`, which is replaced.
    """
    docs = docs.drop(result)
    schema = T.StructType([*docs.schema.fields, T.StructField(result, RESULT)])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _judge(batch, text_col, result)

    return docs.mapInArrow(judged, schema)


def keep_good(docs: DataFrame, text_col: str = "text", chars_col: str | None = None) -> DataFrame:
    """The documents that pass, without the text that failed; all other columns unchanged.

    `chars_col` names a column holding the text's length, which is lowered by what was cut.
    """
    result = "quality"
    while result in docs.columns:
        result += "_"
    judged = judge(docs, text_col, result).where(F.col(result)["kept"])
    changed = {text_col: F.col(result)["clean_text"]}
    if chars_col:
        changed[chars_col] = (F.col(chars_col) - F.col(result)["removed_chars"]).cast(docs.schema[chars_col].dataType)
    return judged.withColumns(changed).select(*docs.columns)
