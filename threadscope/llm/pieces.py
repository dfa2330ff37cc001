"""SentencePiece encoding and decoding through tables of distinct chunks.

In a vocabulary whose pieces hold the white-space marker only at their
start, no merge crosses from a word into the next marker. A text can then
be cut before each run of markers, and each distinct chunk is segmented
once by the sentencepiece library; ids are joined back by position. Line
feeds, which are in no piece, are chunks of their own where the vocabulary
allows it. Other vocabularies are encoded text by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from threadscope.llm.texts import SpanTable, buffer_of, runs

MARK = "▁"
#: Text cut into chunks at once. The worker also holds the table of chunks, so this is less than elsewhere.
SCAN_BYTES = 1 << 18
_encoders: dict[bytes, "ChunkEncoder"] = {}


class ChunkEncoder:
    """Encodes texts exactly as the library does, segmenting each distinct chunk once."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        probe = "a  b\nc \n d"
        prefix = self.library.encode("\n", out_type=str)[:1] == [MARK]
        plain = self.library.decode(self.library.encode(probe)) == probe
        self.by_chunk = prefix and plain and not any(MARK in p.lstrip(MARK) or "\n" in p for p in pieces)
        self._mark_id = self.library.piece_to_id(MARK)
        self._table = SpanTable(self.segment)

    def segment(self, spans: list[bytes]) -> list[list[int]]:
        """The library puts one marker before any input: it stands for a chunk's own first
        marker, or goes, with the line feed it is kept apart by, from a chunk without one."""
        chunks = [s.decode() for s in spans]
        coded = self.library.encode([c[1:] if c[0] == " " else "\n" + c for c in chunks], num_threads=1)
        return [(ids or [self._mark_id]) if c[0] == " " else ids[2:] for c, ids in zip(chunks, coded)]

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first, last, all ids, offsets) for runs of texts, without begin or end ids or sampling."""
        texts = pc.fill_null(column.cast(pa.large_string()), "")
        if not self.by_chunk:
            for i, text in enumerate(texts.to_pylist()):
                ids = self.library.encode(text)
                yield i, i + 1, np.array(ids, np.int32), np.array([0, len(ids)])
            return
        # A space stands for the marker; the library puts one before every text that isn't empty.
        empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        for first, last in runs(buffer_of(texts)[1], SCAN_BYTES):  # copies are made of a run at a time, not of the batch
            run = texts[first:last]
            spaced = pc.binary_join_element_wise(empty, pc.replace_substring(run, MARK, " "), space)
            part, cuts = buffer_of(pc.if_else(pc.equal(pc.binary_length(run), 0), run, spaced))
            before = np.concatenate([np.array([10], np.uint8), part[:-1]])[:len(part)]
            starts = (part == 10) | (part == 32) & (before != 32) | (part != 32) & (before == 10)
            starts[cuts[cuts < len(part)]] = True
            starts = np.flatnonzero(starts)
            ids, counts = self._table.lookup(part, starts, np.append(starts[1:], len(part)))
            yield first, last, ids, counts[np.searchsorted(starts, cuts)]


def encoder(model: bytes) -> ChunkEncoder:
    """The worker's encoder of a model; a worker keeps its table from task to task."""
    if model not in _encoders:
        _encoders.clear()
        _encoders[model] = ChunkEncoder(model)
    return _encoders[model]


def encode(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Adds `ids_col`, the piece ids of each whole text; null and empty texts have none.

    `model` is the content of the vocabulary file. A column already named
    `ids_col` is replaced.
    """
    docs = docs.drop(ids_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(ids_col, T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model)
        for batch in batches:
            for first, last, ids, offsets in coder.encode(batch.column(batch.schema.get_field_index(text_col))):
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, ids_col])

    return docs.mapInArrow(run, schema)


def decode(coded: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Adds `text_col`, the library's decoding of each id list; null and empty lists give an empty text."""
    coded = coded.drop(text_col)
    schema = T.StructType([*coded.schema.fields, T.StructField(text_col, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(model).library
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids_col))
            step = 256
            for first in range(0, len(lists), step):
                rows = batch.slice(first, step)
                texts = library.decode([x or [] for x in lists[first:first + step].to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())],
                                                 [*rows.schema.names, text_col])

    return coded.mapInArrow(run, schema)
