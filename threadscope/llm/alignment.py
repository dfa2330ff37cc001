"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Both tokenizers split a text into tokens. Where a token of each ends at the
same byte, the text is cut; what lies between two cuts is a group, and its
tokens are linked. Groups are found by pointer jumping: every token points
to the overlapping token that reaches farthest right, and doubling these
steps leads each token to the last one of its group.

Neither tokenizer looks past the start of a run of white space, so each
distinct word is tokenized and aligned once and the results are joined by
position. How many documents link two ids is counted over the whole corpus:
tasks count in segments of their documents, and the sums return to each
segment by its number. Texts are read once and never shuffled.

The first tokenizer (A) is a byte-level one of the tokenizers library and
reads a space before each text; the second (B) is a sentencepiece model,
which adds that space itself.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadscope.llm import pieces
from threadscope.llm.texts import SpanRows, buffer_of, runs
from threadscope.llm.token_files import byte_letters
from threadscope.session import checkpoint

#: Text per segment in bytes; a longer text is a segment of its own.
SEGMENT = 1 << 24
#: Distinct words that a worker keeps, and those that go to the first tokenizer together.
WORDS, LEARNT = 300_000, 4096
_ID_BITS = 20
_MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_aligners: dict[int, "Aligner"] = {}


def farthest(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the last B token in the group of each A and each B token.

    Both lists hold the ascending ends of tokens that cover the same bytes.
    Where both end, the B token counts as the farther one and points to itself.
    """
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    step = np.concatenate([n + over_a, np.where(ends_a[over_b] > ends_b, over_b, n + np.arange(len(ends_b)))])
    while True:
        leap = step[step]
        if (leap == step).all():
            return step[:n] - n, step[n:] - n
        step = leap


def _counted(*keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct rows of the key columns, in order, and the sum of their times."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    first = np.flatnonzero(new)
    times = np.ones(len(order), np.int64) if times is None else times[order]
    return *(k[first] for k in keys), np.add.reduceat(times, first) if len(first) else times


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class Aligner(SpanRows):
    """Both tokenizers' view of each distinct word: its measures, groups and linked id pairs."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = Tokenizer.from_str(definition), pieces.ChunkEncoder(model)
        self.a.encode_special_tokens = True  # their strings are ordinary text
        spec, letters = json.loads(definition), {c: b for b, c in byte_letters().items()}
        split = spec["pre_tokenizer"]
        self.by_word = (self.b.by_chunk and spec["normalizer"] is None and split["type"] == "ByteLevel"
                        and not split["add_prefix_space"] and split.get("use_regex", True))
        vocabulary = self.a.get_vocab()
        self._bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self._bytes_a[i] = bytes(letters.get(c, 0) for c in token)
        library = self.b.library
        self._bytes_b = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace(pieces.MARK, " ").encode()
                         for i, p in enumerate(map(library.id_to_piece, range(library.get_piece_size())))]
        if max(len(self._bytes_a), len(self._bytes_b)) > 1 << _ID_BITS:
            raise ValueError(f"ids must fit in {_ID_BITS} bits")
        self._sizes_a, self._sizes_b = (np.array(list(map(len, t))) for t in (self._bytes_a, self._bytes_b))
        super().__init__(limit=WORDS)

    def _clear(self) -> None:
        super()._clear()
        self.groups: list[str] = []
        self.measures = np.zeros((0, 5), np.int64)
        self._links, self._times, self._ends = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where texts fall into words: at white space after a byte that surely isn't part of any."""
        cut = np.zeros(len(data), bool)
        if self.by_word and len(data) > 2:
            last, before = data[1:-1], data[:-2]
            # Other white space ends in these bytes: C2 85, C2 A0, and three-byte forms with 80, 81 or 9A in the middle.
            odd = (before == 0xC2) & ((last == 0x85) | (last == 0xA0)) | (before == 0x80) | (before == 0x81) | (before == 0x9A)
            cut[2:] = ((data[2:] == 32) | (data[2:] == 10)) & (last > 32) & (last != 127) & ~((last > 127) & odd)
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(cut)

    def _learn(self, spans: list[bytes]) -> None:
        ids_a, ids_b = [], self.b.segment(spans)
        for at in range(0, len(spans), LEARNT):  # its results are much larger than the ids
            coded = self.a.encode_batch_fast([s.decode() for s in spans[at:at + LEARNT]], add_special_tokens=False)
            ids_a += [e.ids for e in coded]
        length = np.fromiter(map(len, spans), np.int64, len(spans))
        whole, tokens = np.ones(len(spans), bool), []
        for ids, table, sizes in ((ids_a, self._bytes_a, self._sizes_a), (ids_b, self._bytes_b, self._sizes_b)):
            count = np.fromiter(map(len, ids), np.int64, len(spans))
            flat = np.fromiter(chain.from_iterable(ids), np.int64, count.sum())
            sums = np.concatenate([[0], np.cumsum(sizes[flat])])
            ends = np.cumsum(count)
            whole &= sums[ends] - sums[ends - count] == length
            if b"".join(map(table.__getitem__, flat.tolist())) != b"".join(spans):
                whole &= [b"".join([table[i] for i in x]) == s for x, s in zip(ids, spans)]
            tokens.append((flat, count))
        # Words that a tokenizer doesn't give back have no tokens.
        (a, n_a), (b, n_b) = ((flat[np.repeat(whole, count)], np.where(whole, count, 0)) for flat, count in tokens)
        ends_a, ends_b = np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b])
        group_a, group_b = farthest(ends_a, ends_b)
        stops, size_b = np.unique(group_b, return_counts=True)
        size_a = np.bincount(np.searchsorted(stops, group_a), minlength=len(stops))
        span_of = np.repeat(np.arange(len(spans)), n_b)[stops]
        n_groups = np.bincount(span_of, minlength=len(spans))
        n_links = np.bincount(span_of, size_a * size_b, len(spans)).astype(np.int64)

        texts_a, texts_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        at_a, at_b = (np.concatenate([[0], np.cumsum(s)]).tolist() for s in (size_a, size_b))
        texts = [f"{','.join(texts_a[at_a[g]:at_a[g + 1]])}|{','.join(texts_b[at_b[g]:at_b[g + 1]])}" for g in range(len(stops))]
        at = np.concatenate([[0], np.cumsum(n_groups)]).tolist()
        self.groups += [";".join(texts[x:y]) for x, y in zip(at, at[1:])]
        self.measures = np.concatenate([self.measures, np.stack([n_a, n_b, n_groups, n_links, ~whole], 1)])

        # Ids repeated in a group count with their numbers, so that only distinct pairs are made.
        left, a, times_a = _counted(np.searchsorted(stops, group_a), a)
        right, b, times_b = _counted(np.searchsorted(stops, group_b), b)
        low, high = np.searchsorted(right, left), np.searchsorted(right, left, "right")
        mine = np.repeat(np.arange(len(left)), high - low)
        other = np.repeat(low, high - low) + _within(high - low)
        span, pairs, times = _counted(span_of[left[mine]], a[mine] << _ID_BITS | b[other], times=times_a[mine] * times_b[other])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(np.bincount(span, minlength=len(spans)))])
        self._links, self._times = np.concatenate([self._links, pairs]), np.concatenate([self._times, times])

    def align(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, list[str], tuple[np.ndarray, ...]]]:
        """(first, last, measures, groups, links) for runs of texts.

        Links are (text, id pair, times), sorted. Texts that are null, empty
        or not given back whole by either tokenizer have no tokens.
        """
        texts = pc.fill_null(column.cast(pa.large_string()), "")
        empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        marked = pc.or_(pc.equal(pc.binary_length(texts), 0), pc.match_substring(texts, pieces.MARK))
        texts = pc.if_else(marked, empty, pc.binary_join_element_wise(empty, texts, space))
        data, offsets = buffer_of(texts)
        for first, last in runs(offsets, 1 << 20):
            part, cuts = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            starts = self.starts(part, cuts)
            ends = np.append(starts[1:], len(part))[:len(starts)]
            rows = self.rows(part, starts, ends)
            if rows is None:  # two words share a hash: number them anew, one by one
                self._clear()
                raw = part.tobytes()
                self._learn([raw[x:y] for x, y in zip(starts.tolist(), ends.tolist())])
                rows = np.arange(len(starts))
            bounds = np.searchsorted(starts, cuts)
            sums = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(self.measures[rows], 0)])
            measures = sums[bounds[1:]] - sums[bounds[:-1]]
            whole = measures[:, 4] == 0
            measures[~whole] = 0
            listed = rows.tolist()
            groups = [";".join([self.groups[r] for r in listed[x:y]]) if ok else ""
                      for x, y, ok in zip(bounds[:-1].tolist(), bounds[1:].tolist(), whole.tolist())]
            text, rows, often = _counted(np.repeat(np.arange(last - first), np.diff(bounds)), rows)
            rows, text, often = (x[whole[text]] for x in (rows, text, often))
            counts = self._ends[rows + 1] - self._ends[rows]
            at = np.repeat(self._ends[rows], counts) + _within(counts)
            links = _counted(np.repeat(text, counts), self._links[at], times=np.repeat(often, counts) * self._times[at])
            yield first, last, measures[:, :4], groups, links
            if len(self._rows) == 0:
                self._clear()  # words numbered one by one are not kept


def _aligner(definition: str, model: bytes) -> Aligner:
    key = hash((definition, model))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(definition, model)
    return _aligners[key]


def segments(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(segment, table, pairs, held): aligned documents, and how many of them link each id pair.

    `table` is a compressed Arrow table of a segment's documents, whose
    links name pairs by their place in `pairs`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, kept, size, number = _aligner(definition, model), [], 0, 0

        def pack() -> pa.RecordBatch:
            ids, measures, digests, links = zip(*kept)
            before = np.cumsum([0, *map(len, digests)])
            text, pair, times = (np.concatenate([x[i] for x in links]) for i in range(3))
            text = text + np.repeat(before[:-1], [len(x[0]) for x in links])
            pairs, place, held = np.unique(pair, return_inverse=True, return_counts=True)
            bounds = pa.array(np.searchsorted(text, np.arange(before[-1] + 1)), pa.int32())
            table = pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids), *(pa.array(m) for m in np.concatenate(measures).T.copy()),
                 pa.array(list(chain.from_iterable(digests)), pa.string()),
                 pa.ListArray.from_arrays(bounds, pa.array(place, pa.int32())),
                 pa.ListArray.from_arrays(bounds, pa.array(times, pa.int64()))],
                ["id", *_MEASURES, "groups_sha256", "links", "times"])
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(table)
            return pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId() << 32 | number]), pa.array([out.getvalue().to_pybytes()], pa.binary()),
                 pa.array([pairs], pa.list_(pa.int64())), pa.array([held], pa.list_(pa.int64()))],
                ["segment", "table", "pairs", "held"])

        for batch in batches:
            for first, last, measures, groups, links in aligner.align(batch.column(1)):
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                kept.append((batch.column(0).slice(first, last - first), measures, digests, links))
                size += sum(map(len, groups))
                if size >= SEGMENT:
                    yield pack()
                    kept, size, number = [], 0, number + 1
        if kept:
            yield pack()

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "segment long, table binary, pairs array<long>, held array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a_id, b_id, documents, best): how many documents link two ids, and whether no other b_id has more for a_id."""
    pairs = aligned.select(F.explode(F.arrays_zip("pairs", "held")).alias("x")).select("x.pairs", "x.held")
    # An id meets at most the other tokenizer's whole vocabulary, so no window outgrows a task.
    most = F.max("documents").over(Window.partitionBy("a_id"))
    return (pairs.groupBy("pairs").agg(F.sum("held").alias("documents"))
            .select(F.shiftright("pairs", _ID_BITS).cast("int").alias("a_id"),
                    F.col("pairs").bitwiseAND((1 << _ID_BITS) - 1).cast("int").alias("b_id"), "documents")
            .withColumn("best", F.col("documents") == most))


def align(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id",
          text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Per document (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256), and the `link_counts`.

    `count_sum` adds up the documents of each link's id pair and `n_best`
    counts the links that are best for their A id. The digest is of the
    groups as `a1,a2|b1;a3|b2`. Texts without tokens have zeros and an empty
    digest. Rows without an id, or repeating one, are documents of their own.
    """
    aligned = checkpoint(segments(docs, definition, model, id_col, text_col))
    counts = checkpoint(link_counts(aligned))
    asked = aligned.select("segment", F.posexplode("pairs").alias("place", "pair"))
    known = counts.select(F.shiftleft(F.col("a_id").cast("long"), _ID_BITS).bitwiseOR(F.col("b_id").cast("long")).alias("pair"),
                          "documents", "best")
    told = asked.join(known, "pair").select("segment", "place", "documents", "best", F.lit(None).cast("binary").alias("table"))
    tables = aligned.select("segment", F.lit(-1).alias("place"), F.lit(None).cast("long").alias("documents"),
                            F.lit(None).cast("boolean").alias("best"), "table")

    def add_up(segment: pa.Table) -> pa.Table:
        order = pc.sort_indices(segment, sort_keys=[("place", "ascending")])
        segment = segment.select(["documents", "best", "table"]).take(order)
        with pa.ipc.open_stream(segment["table"][0].as_buffer()) as reader:
            table = reader.read_all().combine_chunks()
        documents, best = (segment[c].slice(1).to_numpy() for c in ("documents", "best"))
        links, times = (table[c].combine_chunks() for c in ("links", "times"))
        bounds, place, times = links.offsets.to_numpy(), links.flatten().to_numpy(), times.flatten().to_numpy()
        out = table.drop_columns(["links", "times"])
        for name, value in (("n_best", best), ("count_sum", documents)):
            sums = np.concatenate([[0], np.cumsum(times * value[place].astype(np.int64))])
            out = out.append_column(name, pa.array(sums[bounds[1:]] - sums[bounds[:-1]]))
        return out.select(["id", *_MEASURES, "n_best", "count_sum", "groups_sha256"])

    schema = ", ".join(f"{c} long" for c in ("id", *_MEASURES, "n_best", "count_sum")) + ", groups_sha256 string"
    return told.unionByName(tables).groupBy("segment").applyInArrow(add_up, schema).withColumnRenamed("id", id_col), counts
