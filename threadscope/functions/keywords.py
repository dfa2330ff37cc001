"""Keyword predicates on comment bodies.

The keyword depth job looks for comments that mention chosen words. Its
matching rule, kept here, is a case-insensitive substring test that only
accepts single-line bodies: no line break except one optional final
newline. Only '\\n' breaks a line; '\\r' and U+2028 do not.

The test is built from `contains` and `instr`, which run inside
whole-stage code generation, instead of a regular expression.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The words the keyword depth job looks for by default.
DEFAULT_WORDS = ("hitler", "nazi")


def normalise_words(words: Iterable[str]) -> list[str]:
    """Lower-case the words and drop repeats; reject an empty list or word."""
    if isinstance(words, str):
        words = [words]
    out: list[str] = []
    for w in words:
        w = w.lower()
        if w == "":
            raise ValueError("a keyword is empty")
        if w not in out:
            out.append(w)
    if not out:
        raise ValueError("the keyword list is empty")
    return out


def is_single_line(text: Column) -> Column:
    """No '\\n' in the text, except possibly as its last character."""
    first_break = F.instr(text, "\n")
    return (first_break == 0) | (first_break == F.length(text))


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """The text contains at least one of the words as a literal substring."""
    return reduce(lambda a, b: a | b, [text.contains(F.lit(w)) for w in normalise_words(words)])


def body_matches(body: str | Column, words: Iterable[str] = DEFAULT_WORDS,
                 single_line_only: bool = True) -> Column:
    """True when the lower-cased body contains a word (and is one line, by default).

    Null bodies never match; the result is never null.
    """
    body = F.col(body) if isinstance(body, str) else body
    cond = contains_any(F.lower(body), words)
    if single_line_only:
        # Lower-casing never adds or removes a line break, so the cheap
        # line test runs first, on the raw text, and short-circuits.
        cond = is_single_line(body) & cond
    return F.coalesce(cond, F.lit(False))
