"""Vectorised scanning of whole texts inside Arrow tasks.

An Arrow text column is one byte buffer plus offsets, so words, lines and
their hashes are found with numpy over the buffer, never per character in
Python. A run of texts is handled at a time (`runs`), which keeps memory
bounded by the longest text, not by the batch.

Words are runs of bytes outside space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are pairs of polynomials modulo a prime:
modulo a power of two, regular texts of a few letters can share a hash
whatever the base. They come from running sums over the buffer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
#: Text scanned at once; numpy needs some 50 times as much for its columns.
RUN_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

PRIME = np.uint64((1 << 31) - 1)
#: Bases of the two polynomials, each with its inverse.
_BASES = [(base, pow(base, -1, int(PRIME))) for base in (0x2545F491, 0x5851F42D)]
#: So many terms add up without overflow before they are reduced.
_UNREDUCED = 1 << 24

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))
_prime_powers = [(np.ones(1, np.uint32), np.ones(1, np.uint32)) for _ in _BASES]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n; the tables grow on demand."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        tables = []
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers[0][:n], _powers[1][:n]


def prime_powers(n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Powers of each base and of its inverse modulo PRIME, for exponents below n."""
    if len(_prime_powers[0][0]) < n:
        size = max(n, RUN_BYTES + 1)
        for i, pair in enumerate(_BASES):
            tables = []
            for base, table in zip(pair, _prime_powers[i]):
                while len(table) < size:
                    step = np.uint64(pow(base, len(table), int(PRIME)))
                    more = table[:size - len(table)] * step % PRIME
                    table = np.concatenate([table, more.astype(np.uint32)])
                tables.append(table)
            _prime_powers[i] = tuple(tables)
    return _prime_powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(offsets: np.ndarray, limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive (first, last) text ranges of about `limit` bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


class Words:
    """The words of consecutive texts: byte spans, hashes, and each text's range of words.

    `letters` says for each byte value whether it belongs to a word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = ~_SPACE):
        inside = letters[data]
        edges = offsets[offsets < len(data)]
        before = np.empty(len(data), bool)
        before[1:] = inside[:-1]
        before[edges] = False
        self.starts = np.flatnonzero(inside & ~before)
        after = np.empty(len(data), bool)
        after[:-1] = inside[1:]
        after[offsets[offsets > 0] - 1] = False
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.inside = inside
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        return span_hashes(data, self.starts, self.ends)

    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """S with S[j] - S[i] = sum of (byte + 1) * BASE**position over [i, j), modulo 2**64."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0], out=sums[1:])
    return sums


def prime_sums(data: np.ndarray) -> list[np.ndarray]:
    """As `prefix_sums`, for each of the polynomials modulo PRIME."""
    raised, out = data.astype(np.uint64) + np.uint64(1), []
    for up, _ in prime_powers(len(data)):
        terms = raised * up[:len(data)]
        if len(data) > _UNREDUCED:
            terms %= PRIME
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=sums[1:])
        out.append(sums)
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                sums: list[np.ndarray] | None = None) -> np.ndarray:
    """Position-free 64-bit hashes of the byte spans [start, end); `sums` are the data's `prime_sums`."""
    out = np.zeros(len(starts), np.uint64)
    for part, (_, down) in zip(prime_sums(data) if sums is None else sums, prime_powers(len(data) + 1)):
        out = (out << np.uint64(31)) + (part[ends] - part[starts]) % PRIME * down[starts] % PRIME
    return mix(mix(out) + (ends - starts).astype(np.uint64))


def check_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes independent of `span_hashes`, to tell apart spans that share one."""
    sums, inverse = prefix_sums(data), powers(len(data) + 1)[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text's range."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


class SpanRows:
    """Numbers the distinct byte spans that a worker meets, so that each is worked on once.

    Spans are told apart by two independent 64-bit hashes, the first kept
    sorted. The table starts anew beyond `limit` spans, so a long-lived
    worker's memory stays bounded.
    """

    def __init__(self, limit: int = 1_000_000):
        self._limit = limit
        self._clear()

    def _clear(self) -> None:
        self._keys, self._checks = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int32)

    def _learn(self, spans: list[bytes]) -> None:
        """Works on spans that take the next numbers."""

    def rows(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray | None:
        """The number of each span, or None where two different spans share their first hash."""
        if len(self._rows) > self._limit:
            self._clear()
        keys, first, place = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        checks = check_hashes(data, starts, ends)
        if (checks != checks[first][place]).any():
            return None
        at, checks = np.searchsorted(self._keys, keys), checks[first]
        known = np.zeros(len(keys), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == keys[inside]
        if (self._checks[at[known]] != checks[known]).any():
            return None
        if not known.all():
            raw, new, n = data.tobytes(), first[~known], len(self._rows)
            self._learn([raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            self._rows = np.insert(self._rows, at[~known], np.arange(n, n + len(new), dtype=np.int32))
            self._keys, self._checks = (np.insert(old, at[~known], more[~known])
                                        for old, more in ((self._keys, keys), (self._checks, checks)))
            at = np.searchsorted(self._keys, keys)
        return self._rows[at][place]


class SpanTable(SpanRows):
    """Token ids of distinct byte spans: each distinct span is encoded once, and ids join back by position."""

    def __init__(self, encode: Callable[[list[bytes]], list[Sequence[int]]], limit: int = 1_000_000):
        self._encode = encode
        super().__init__(limit)

    def _clear(self) -> None:
        super()._clear()
        self._ids = np.zeros(1 << 20, np.int32)
        self._ends = np.zeros(1 << 18, np.int64)

    def _learn(self, spans: list[bytes]) -> None:
        coded = self._encode(spans)
        n, sizes = len(self._rows), np.fromiter(map(len, coded), np.int64, len(coded))
        ends = self._ends[n] + np.cumsum(sizes)
        for name, need in (("_ids", ends[-1]), ("_ends", n + len(spans) + 1)):
            held = getattr(self, name)
            if need > len(held):
                setattr(self, name, np.concatenate([held, np.zeros(max(len(held), need - len(held)), held.dtype)]))
        self._ids[self._ends[n]:ends[-1]] = np.fromiter(chain.from_iterable(coded), np.int32, sizes.sum())
        self._ends[n + 1:n + 1 + len(spans)] = ends

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all spans in order, number of ids before each span and in all)."""
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        rows = self.rows(data, starts, ends)
        if rows is None:  # span by span
            raw = data.tobytes()
            coded = self._encode([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())])
            return (np.fromiter(chain.from_iterable(coded), np.int32),
                    np.concatenate([[0], np.cumsum([len(ids) for ids in coded])]))
        sizes = self._ends[rows + 1] - self._ends[rows]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return self._ids[np.arange(before[-1]) + np.repeat(self._ends[rows] - before[:-1], sizes)], before
