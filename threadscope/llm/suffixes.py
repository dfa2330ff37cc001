"""Removal of repeated passages by a hash-compared suffix sort.

Every byte covered by a string of LENGTH bytes that also starts earlier (in
a smaller document id, or further left in the same document) is removed.
Strings are judged on the texts as given and never cross documents.

Sorting every suffix of a large corpus would be wasteful, as most text is
unique. Repeats are narrowed down first, without losing any:

1. Each start of a LENGTH-byte string has an anchor: the place of the
   smallest hash of a short gram inside it. Equal strings have equal
   anchors, so a text falls into ranges of starts with one anchor each.
2. Anchors alone are shuffled, to find those that occur more than once.
   Only ranges around such anchors go on, with their bytes (the context).
3. Ranges meet by anchor. A range whose whole context, byte for byte, was
   seen before is a repeat. Where contexts differ around one anchor, as at
   the edges of copied passages, the first range of each goes on to be sorted.
4. The suffixes of those contexts are sorted. Prefix polynomial hashes and
   binary search find how far two suffixes agree, so ties are skipped in
   logarithmic time; each merge pass orders them by the next differing
   bytes. Neighbours agreeing over LENGTH bytes are compared byte by byte,
   and the earliest of them stays.

An anchor with very many contexts is sorted in blocks of bounded size; the
strings left in each block then meet by a 128-bit hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadscope.llm.storage import stored
from threadscope.llm.texts import (
    PRIME, buffer_of, mix, powers, prefix_sums, prime_powers, prime_sums, runs, span_hashes,
)

LENGTH = 100
GRAM = 24
#: Contexts of one anchor sorted together at most, and contexts in one sort at least.
BLOCK = 20_000
_PLACE_BITS = np.uint64(28)
#: Text searched at once, where repeats are settled before anything is shuffled.
RUN = 1 << 21
#: Longer texts are anchored piece by piece, as places must fit in _PLACE_BITS.
PIECE = 1 << 27


def _sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of keys[i:i + width] for every i."""
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[:len(keys) - (width - span)], keys[width - span:])


def anchored_ranges(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, first start, last start, anchor hash) of all ranges; places count from each text."""
    if len(data) > PIECE:  # one text, as runs of several are much shorter
        parts = []
        for at in range(0, len(data) - length + 1, PIECE):
            piece = data[at:at + PIECE + length - 1]
            text, low, high, anchor = _anchored(piece, np.array([0, len(piece)]), length)
            parts.append((text, low + at, high + at, anchor))
        return tuple(np.concatenate(x) for x in zip(*parts))
    return _anchored(data, offsets, length)


def _anchored(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    starts_in = np.maximum(np.diff(offsets) - length + 1, 0)
    if not starts_in.any():
        return (np.zeros(0, np.int64),) * 4
    sums = prefix_sums(data)
    at = np.arange(len(data) - GRAM + 1)
    keys = mix((sums[GRAM:] - sums[:-GRAM]) * powers(len(data) + 1)[1][at])
    least = _sliding_least((keys >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64), length - GRAM + 1)
    anchor = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(starts_in)), starts_in)
    start = np.arange(starts_in.sum()) + np.repeat(offsets[:-1] - np.cumsum(starts_in) + starts_in, starts_in)
    anchor = anchor[start]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    low, high = start[first], start[np.append(first[1:], len(start)) - 1]
    place = anchor[first]
    return (text[first], low - offsets[text[first]], high - offsets[text[first]],
            mix(keys[place]).view(np.int64))


def _words_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Eight bytes from each place as one big-endian number; `data` is padded."""
    out = np.zeros(len(at), np.uint64)
    for j in range(8):
        out = (out << np.uint64(8)) | data[at + j]
    return out


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, repeats): the starts sorted by their next `length` bytes, ties by position in `starts`,
    and whether each sorted entry equals the one before it in all those bytes."""
    hashes = [(part, down) for part, (_, down) in zip(prime_sums(data), prime_powers(len(data) + 1))]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])

    def agree(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common extension of two suffixes, at most `length`: binary search over prefix hashes."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), length)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = np.ones(len(a), bool)
            for part, down in hashes:
                x, y = ((part[at + middle] - part[at]) % PRIME * down[at] % PRIME for at in (a, b))
                same &= x == y
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    order = np.argsort(_words_at(padded, starts), kind="stable")
    words = _words_at(padded, starts[order])
    group = np.concatenate([[0], np.cumsum(words[1:] != words[:-1])])
    todo = np.arange(len(order))
    while len(todo):
        # Entries alone in their group are in place.
        tied = np.zeros(len(todo), bool)
        same = group[todo[1:]] == group[todo[:-1]]
        tied[1:] |= same
        tied[:-1] |= same
        todo = todo[tied]
        if not len(todo):
            break
        edge = np.flatnonzero(np.concatenate([[True], group[todo[1:]] != group[todo[:-1]]]))
        extent = np.full(len(todo), length)
        inner = np.ones(len(todo), bool)
        inner[edge] = False
        inner = np.flatnonzero(inner)
        extent[inner] = agree(starts[order[todo[inner]]], starts[order[todo[inner - 1]]])
        # What a whole group shares is the least agreement of its neighbours; go on behind it.
        sizes = np.diff(np.append(edge, len(todo)))
        shared = np.repeat(np.minimum.reduceat(extent, edge), sizes)
        todo, shared = todo[shared < length], shared[shared < length]
        if not len(todo):
            break
        # The next bytes, of which those past the compared length do not count.
        words = _words_at(padded, starts[order[todo]] + shared)
        past = np.maximum(shared + 8 - length, 0).astype(np.uint64) * np.uint64(8)
        words = words >> past << past
        merged = np.lexsort((words, group[todo]))
        order[todo] = order[todo[merged]]
        words, groups = words[merged], group[todo]
        cut = np.concatenate([[True], (groups[1:] != groups[:-1]) | (words[1:] != words[:-1])])
        # Positions in the order name groups uniquely, so split groups never meet again.
        group[todo] = np.repeat(todo[cut] + len(order), np.diff(np.append(np.flatnonzero(cut), len(todo))))
    ranked = starts[order]
    repeats = np.zeros(len(order), bool)
    close = np.flatnonzero(_words_at(padded, ranked[1:]) == _words_at(padded, ranked[:-1])) + 1
    close = close[agree(ranked[close], ranked[close - 1]) == length]
    for j in range(length):  # equal hashes are confirmed on the bytes
        close = close[data[ranked[close] + j] == data[ranked[close - 1] + j]]
    repeats[close] = True
    return order, repeats


def _compressed(docs: DataFrame) -> DataFrame:
    """(id, text) with each text as compressed bytes: whole texts are most of what the joins move."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = zstandard.ZstdCompressor()
        for batch in batches:
            data, offsets = buffer_of(batch.column(1))
            view, bounds = memoryview(data), offsets.tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([coder.compress(view[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary())], ["id", "text"])

    return docs.select("id", "text").mapInArrow(run, "id long, text binary")


def _plain(column: pa.Array) -> pa.Array:
    """The texts of a column of `_compressed` rows, as bytes."""
    coder = zstandard.ZstdDecompressor()
    return pa.array([coder.decompress(x) for x in column.to_pylist()], pa.large_binary())


def _own_keys(ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Keys that spread ranges over tasks, so that common text crowds none."""
    return mix(mix(ids.astype(np.uint64)) + places.astype(np.uint64)).view(np.int64)


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """(key, id, anchor): a row per range, keyed by its anchor.

    An anchor met more than once within a task's run of texts is repeated
    for certain. It is then named in `anchor`, and all but its first row take keys of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = buffer_of(batch.column(1))
            for first, last in runs(offsets, RUN):
                text, low, _, anchor = anchored_ranges(
                    data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], length)
                order = np.argsort(anchor, kind="stable")
                doc_id, low, anchor = ids[first + text][order], low[order], anchor[order]
                later = np.zeros(len(order), bool)
                later[1:] = anchor[1:] == anchor[:-1]
                again = later.copy()
                again[:-1] |= later[1:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(later, _own_keys(doc_id, low), anchor)), pa.array(doc_id), pa.array(anchor, mask=~again)],
                    ["key", "id", "anchor"])

    return docs.mapInArrow(run, "key long, id long, anchor long")


def _contexts(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, id, low, high, bytes) of the ranges in compressed (id, text, anchors) rows around one of the row's anchors.

    Of equal contexts met in one run only the earliest can be the first of
    all. The others are repeats already: they come without bytes, under keys of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column(0).to_numpy(), batch.column(2)
            data, offsets = buffer_of(_plain(batch.column(1)))
            listed = wanted.offsets.to_numpy()
            anchors = wanted.values.to_numpy().view(np.uint64)
            for first, last in runs(offsets, RUN):
                part = data[offsets[first]:offsets[last]]
                text, low, high, anchor = anchored_ranges(part, offsets[first:last + 1] - offsets[first], length)
                mine = anchors[listed[first]:listed[last]] + mix(
                    np.repeat(np.arange(last - first), np.diff(listed[first:last + 1])).astype(np.uint64))
                found = np.isin(anchor.view(np.uint64) + mix(text.astype(np.uint64)), mine)
                text, low, high, anchor = (x[found] for x in (text, low, high, anchor))
                doc_id, base = ids[first + text], offsets[first + text] - offsets[first]
                context = span_hashes(part, base + low, base + high + length)
                order = np.lexsort((low, doc_id, context, anchor))
                anchor, context, doc_id, low, high, base = (x[order] for x in (anchor, context, doc_id, low, high, base))
                raw = part.tobytes()
                texts = [raw[a:b] for a, b in zip((base + low).tolist(), (base + high + length).tolist())]
                known = np.zeros(len(order), bool)
                known[1:] = (anchor[1:] == anchor[:-1]) & (context[1:] == context[:-1])
                for i in np.flatnonzero(known).tolist():
                    known[i] = texts[i] == texts[i - 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(known, _own_keys(doc_id, low), anchor)), pa.array(doc_id), pa.array(low), pa.array(high),
                     pa.array(texts, pa.binary(), mask=known)], ["anchor", "id", "low", "high", "bytes"])

    return docs.mapInArrow(run, "anchor long, id long, low long, high long, bytes binary")


_SORTED = T.StructType([T.StructField("id", T.LongType()), T.StructField("start", T.LongType()),
                        T.StructField("end", T.LongType()), T.StructField("string", T.StringType())])


def _sort_contexts(table: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Repeated byte runs of whole anchor blocks; of split blocks also the strings that stay so far."""
    table = table.combine_chunks()
    ids, lows = table["id"].to_numpy(), table["low"].to_numpy()
    # Earlier contexts come first, so that the stable sort puts the earliest start of equal strings first.
    table = table.take(pa.array(np.lexsort((lows, ids))))
    ids, lows, split = (table[c].to_numpy() for c in ("id", "low", "split"))
    data, offsets = buffer_of(table["bytes"])
    counts = np.diff(offsets) - length + 1
    of = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(counts.sum()) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
    order, repeats = suffix_order(data, starts, length)
    repeated = np.zeros(len(starts), bool)
    repeated[order] = repeats
    place = lows[of] + starts - offsets[of]
    hits = np.flatnonzero(repeated)
    if len(hits):
        new = np.flatnonzero(np.concatenate([[True], (of[hits[1:]] != of[hits[:-1]]) | (hits[1:] != hits[:-1] + 1)]))
        last = np.append(new[1:], len(hits)) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[of[hits[new]]]), pa.array(place[hits[new]]), pa.array(place[hits[last]] + length),
             pa.nulls(len(new), pa.string())], _SORTED.names)
    rest = np.flatnonzero(~repeated & split[of])
    for at in range(0, len(rest), 50_000):
        part = rest[at:at + 50_000]
        raw = data.tobytes() if at == 0 else raw
        names = [hashlib.blake2b(raw[s:s + length], digest_size=16).hexdigest() for s in starts[part].tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(ids[of[part]]), pa.array(place[part]), pa.array(place[part] + length),
                                          pa.array(names)], _SORTED.names)


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, start, end): byte runs of (id, text) rows covered by strings that also start earlier."""
    repeated = (_anchors(docs, length).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key")))
                .where((F.col("n") > 1) | F.col("anchor").isNotNull())
                .groupBy("id").agg(F.collect_set(F.coalesce("anchor", "key")).alias("anchors")))
    # One shuffle: an anchor's ranges are ordered by context and place as they arrive.
    anchor = Window.partitionBy("anchor")
    context = Window.partitionBy("anchor", "bytes").orderBy("id", "low")
    ranges = (_contexts(_compressed(docs).join(repeated, "id").select("id", "text", "anchors"), length)
              .withColumns({"nth": F.when(F.col("bytes").isNull(), 2).otherwise(F.row_number().over(context)),
                            "least": F.min("bytes").over(anchor), "most": F.max("bytes").over(anchor),
                            "n": F.count(F.lit(1)).over(anchor)})
              .where((F.col("nth") > 1) | (F.col("least") < F.col("most"))))
    first = F.col("nth") == 1
    ranges = stored(ranges.select("id", "low", "high", first.alias("first"), F.when(first, F.col("anchor")).alias("anchor"),
                                  F.when(first, F.col("bytes")).alias("bytes"), F.ceil(F.col("n") / BLOCK).alias("blocks")),
                    "repeated_ranges")
    seen = ranges.where("not first").select("id", F.col("low").alias("start"), (F.col("high") + length).alias("end"))

    dealt = (ranges.where("first")
             .select("anchor", F.pmod(F.xxhash64("id", "low"), F.col("blocks")).alias("block"),
                     (F.col("blocks") > 1).alias("split"), "id", "low", "bytes")
             .repartition("anchor", "block").sortWithinPartitions("anchor", "block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size < BLOCK:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            keys = np.stack([table["anchor"].to_numpy(), table["block"].to_numpy()])
            cut = size - 1 - int(np.argmin((keys[:, ::-1] == keys[:, -1:]).all(0)))
            if (keys[:, 0] == keys[:, -1]).all():
                continue  # one block, not yet whole
            yield from _sort_contexts(table.slice(0, cut + 1), length)
            held, size = table.slice(cut + 1).to_batches(), size - cut - 1
        if size:
            yield from _sort_contexts(pa.Table.from_batches(held), length)

    sorted_runs = stored(dealt.mapInArrow(run, _SORTED), "repeated_runs")
    later = Window.partitionBy("string").orderBy("id", "start")
    across = (sorted_runs.where(F.col("string").isNotNull())
              .withColumn("nth", F.row_number().over(later)).where("nth > 1"))
    return (seen.unionByName(sorted_runs.where(F.col("string").isNull()).drop("string"))
            .unionByName(across.select("id", "start", "end")))


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, n_bytes, n_removed, spans, kept): every document with its repeated bytes cut out.

    `spans` are the maximal removed (start, end) byte runs and `kept` the
    remaining bytes, which need not be whole characters. Ids are taken as
    unique integers; rows without one are left whole and match nothing.
    Null texts are empty.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    named = texts.where(F.col("id").isNotNull())
    runs_of = repeated_runs(named, length).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                out = []
                part = batch.slice(at, 256)
                for doc_id, data, found in zip(*(c.to_pylist() for c in (part.column(0), _plain(part.column(1)), part.column(2)))):
                    spans, kept, done = [], [], 0
                    for start, end in sorted((r["start"], r["end"]) for r in found or ()):
                        if spans and start <= spans[-1][1]:
                            spans[-1][1] = max(spans[-1][1], end)
                        else:
                            spans.append([start, end])
                    for start, end in spans:
                        kept.append(data[done:start])
                        done = end
                    kept = b"".join([*kept, data[done:]])
                    out.append({"id": doc_id, "n_bytes": len(data), "n_removed": len(data) - len(kept),
                                "spans": [{"start": a, "end": b} for a, b in spans], "kept": kept})
                yield pa.RecordBatch.from_pylist(out, pa.schema([
                    ("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))

    return (_compressed(texts).join(runs_of, "id", "left").select("id", "text", "runs")
            .mapInArrow(cut, "id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary")
            .withColumnRenamed("id", id_col))
