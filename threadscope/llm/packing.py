"""Packing of tokenized documents into training sequences of one length: concatenate and cut.

All documents, each closed by an end id, form one long row of ids that is
cut into windows of `length`. Where a document stands in that row comes
from two passes of prefix sums: each task numbers the ids of its own
documents, and the totals of the tasks, one number each, give every task
its global offset. So no id moves between tasks, and only the last
sequence of all needs padding.

The result is one boundary record per piece: the part of a document that
lies in one sequence, with its place there. Training code uses the records
to keep attention inside documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.llm.token_files import encoder
from threadscope.session import checkpoint

LENGTH = 4096


def _encoded(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """(part, before, id, ids): each document's ids, and how many its task had before it.

    Ids are little-endian, two bytes wide where the vocabulary allows it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, total = encoder(definition), TaskContext.get().partitionId(), 0
        kind = np.dtype("<u2" if coder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4")
        for batch in batches:
            for first, last, ids, offsets in coder.encode(batch.column(1)):
                stops = offsets[1:] + np.arange(last - first)
                row = np.full(len(ids) + last - first, end_id, kind)
                inner = np.ones(len(row), bool)
                inner[stops] = False
                row[inner] = ids
                bounds = np.concatenate([[0], stops + 1])
                held = pa.Array.from_buffers(pa.large_binary(), last - first, [
                    None, pa.py_buffer(bounds * kind.itemsize), pa.py_buffer(row)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(last - first, part)), pa.array(total + bounds[:-1]),
                     pa.array(np.diff(bounds)), batch.column(0).slice(first, last - first), held.cast(pa.binary())],
                    ["part", "before", "n", "id", "ids"])
                total += len(row)

    return docs.mapInArrow(run, "part long, before long, n long, id long, ids binary")


def pack(docs: DataFrame, definition: str, end_id: int, length: int = LENGTH, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """(id, start, length, doc_tokens, sequence_id, offset, ids), one row per piece.

    `start` counts the document's ids before the piece, `offset` those of
    the sequence; `ids` is a binary of little-endian unsigned 32-bit
    integers. Null and empty texts hold just the end id. Rows without an id
    and rows repeating one are packed like any other. Other columns are
    left aside; an empty table gives no rows.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    held = checkpoint(_encoded(source, definition, end_id))
    # One row per task from here: small by construction, however large the documents.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = held.groupBy("part").agg(F.sum("n").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("base"))
    placed = held.join(F.broadcast(tasks), "part").select(
        (F.col("base") + F.col("before")).alias("place"), "n", "id", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < len(batch):
                # About a million ids at a time; a longer document stands alone.
                sizes = np.cumsum(batch.column(1).slice(at, 4096).to_numpy())
                take = max(1, int(np.searchsorted(sizes, 1 << 20, "right")))
                part, at = batch.slice(at, take), at + take
                place, n = (part.column(i).to_numpy() for i in (0, 1))
                data = np.frombuffer(b"".join(part.column(3).to_pylist()), np.uint8)
                ids = data.view("<u2" if len(data) == 2 * n.sum() else "<u4").astype("<u4")
                windows = (place + n - 1) // length - place // length + 1
                doc = np.repeat(np.arange(len(n)), windows)
                nth = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)
                window = place[doc] // length + nth
                low = np.maximum(window * length, place[doc])
                high = np.minimum((window + 1) * length, (place + n)[doc])
                edges = np.concatenate([[0], np.cumsum(high - low)]) * 4
                yield pa.RecordBatch.from_arrays(
                    [part.column(2).take(pa.array(doc)), pa.array(low - place[doc]), pa.array(high - low), pa.array(n[doc]),
                     pa.array(window), pa.array(low - window * length),
                     pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(ids)])],
                    ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return placed.mapInArrow(cut, "id long, start long, length long, doc_tokens long, sequence_id long, "
                                  "offset long, ids binary").withColumnRenamed("id", id_col)


def sequences(pieces: DataFrame, pad_id: int, length: int = LENGTH) -> DataFrame:
    """(sequence_id, ids, bounds): whole sequences of packed pieces, the last one padded.

    `bounds` lists where pieces begin. A sequence has `length` pieces at
    most, so none outgrows a task.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    pad = F.lit(pad_id.to_bytes(4, "little").hex().upper())
    joined = F.array_join(F.transform("parts", lambda p: p["ids"]), "")
    return (pieces.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.unhex(F.rpad(joined, F.lit(8 * length), pad)).alias("ids"),
                    F.transform("parts", lambda p: p["offset"]).alias("bounds")))
