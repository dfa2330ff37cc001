"""Binary token files: one concatenated id array with Elias-Fano coded document boundaries.

A file holds the ids of consecutive documents as little-endian unsigned
integers of two or four bytes, then three sections, then a fixed trailer:

    ids | boundaries | document ids | trailer

`boundaries` and `document ids` are Elias-Fano sequences, so the offset of
any document is a bit lookup and no table of 64-bit offsets exists. Rows
without a document id come first; the trailer counts them. Files follow
one another in ascending document id.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadscope.llm.elias_fano import EliasFano
from threadscope.llm.storage import file_system, new_file
from threadscope.llm.texts import SpanTable, Words, buffer_of, runs
from threadscope.session import checkpoint

_TRAILER = "<qqqqq8s"
_MAGIC = b"TOKENS01"
#: Ids returned per batch when reading.
READ_IDS = 1 << 20

MANIFEST = "shard long, path string, n_docs long, n_ids long"
_encoders: dict[str, "WordEncoder"] = {}


def byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and the others from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts exactly as the tokenizer does, each distinct word once.

    This holds for tokenizers that drop white space before splitting words;
    texts of others are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        self.by_word = ([s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed"
                        and not steps[1]["add_prefix_space"] and len(self.tokenizer.encode(
                            " \n\t ", add_special_tokens=False).ids) == 0)
        self._pattern = regex.compile(steps[0]["pattern"]["Regex"]) if self.by_word else None
        self._special = [t["content"][:2] for t in spec["added_tokens"]]
        self._letters = byte_letters()
        self._table = SpanTable(lambda spans: [self._word(s.decode()) for s in spans])

    def _word(self, word: str) -> list[int]:
        """Plain words go straight to the merge model; odd ones through the whole tokenizer."""
        if not word.isprintable() or any(s in word for s in self._special):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        normal = self.tokenizer.normalizer.normalize_str(word)
        return [t.id for part in self._pattern.findall(normal)
                for t in self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(self._letters))]

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first, last, all ids, offsets) for runs of texts; null texts are empty."""
        if not self.by_word:
            for i, text in enumerate(column.to_pylist()):
                ids = self.tokenizer.encode(text or "", add_special_tokens=False).ids
                yield i, i + 1, np.array(ids, np.int32), np.array([0, len(ids)])
            return
        data, offsets = buffer_of(column)
        for first, last in runs(offsets):
            part = data[offsets[first]:offsets[last]]
            words = Words(part, offsets[first:last + 1] - offsets[first])
            ids, before = self._table.lookup(part, words.starts, words.ends)
            yield first, last, ids, before[words.first]


def encoder(definition: str) -> WordEncoder:
    """The worker's encoder of a tokenizer definition; a worker keeps its table from task to task."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def write(docs: DataFrame, definition: str, folder: str, end_id: int, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Encodes whole texts, appends `end_id` to each and writes token files; returns their manifest.

    The manifest (shard, path, n_docs, n_ids, start) has one row per file in
    ascending document id; `start` is the number of ids in earlier files.
    """
    placed = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
              .repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first()))

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, out, ids_of, ends, missing, total = encoder(definition), None, [], [np.zeros(1, np.int64)], 0, 0
        kind = np.dtype("<u2" if coder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4")
        for batch in batches:
            if not len(batch):
                continue
            if out is None:
                path = new_file(folder, ".tokens")
                system, inside = file_system(path)
                out = system.open_output_stream(inside)
            missing += batch.column(0).null_count
            ids_of.append(batch.column(0).drop_null().to_numpy())
            for first, last, ids, offsets in coder.encode(batch.column(1)):
                stops = offsets[1:] + np.arange(last - first)
                row = np.full(len(ids) + last - first, end_id, kind)
                inner = np.ones(len(row), bool)
                inner[stops] = False
                row[inner] = ids
                out.write(row.tobytes())
                ends.append(total + stops + 1)
                total += len(row)
        if out is not None:
            sections = [EliasFano.encode(np.concatenate(x)).to_bytes() for x in (ends, ids_of)]
            for section in sections:
                out.write(section)
            out.write(struct.pack(_TRAILER, total, kind.itemsize, *map(len, sections), missing, _MAGIC))
            out.close()
            yield pa.RecordBatch.from_pydict({
                "shard": [TaskContext.get().partitionId()], "path": [path],
                "n_docs": [missing + sum(map(len, ids_of))], "n_ids": [total]})

    files = checkpoint(placed.mapInArrow(save, MANIFEST))
    # One row per file, so this window is small by construction.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


class TokenFile:
    """Direct access to the documents of one token file."""

    def __init__(self, path: str):
        system, inside = file_system(path)
        self._file = system.open_input_file(inside)
        size = self._file.size()
        self.n_ids, self._width, bounds, names, self.missing, magic = struct.unpack(
            _TRAILER, self._file.read_at(struct.calcsize(_TRAILER), size - struct.calcsize(_TRAILER)))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        at = self.n_ids * self._width
        self.bounds = EliasFano.from_bytes(self._file.read_at(bounds, at))
        self.doc_ids = EliasFano.from_bytes(self._file.read_at(names, at + bounds))

    def __len__(self) -> int:
        return self.bounds.count - 1

    def read(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, boundaries) of documents first..last-1; boundaries count from the file's start."""
        bounds = self.bounds.select(first, last + 1)
        data = self._file.read_at(int(bounds[-1] - bounds[0]) * self._width, int(bounds[0]) * self._width)
        return np.frombuffer(data, f"<u{self._width}"), bounds

    def names(self, first: int, last: int) -> list[int | None]:
        """Document ids of documents first..last-1."""
        nulls = max(0, min(last, self.missing) - first)
        return [None] * nulls + self.doc_ids.select(max(first - self.missing, 0), last - self.missing).tolist()


def read(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files of a manifest.

    `start` counts all ids before the document over all files; `ids` is a
    binary of little-endian unsigned 32-bit integers.
    """
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file, first = TokenFile(path), 0
                while first < len(file):
                    ahead = file.bounds.select(first, first + 4097)
                    last = first + max(1, int(np.searchsorted(ahead, ahead[0] + READ_IDS, "right")) - 1)
                    ids, bounds = file.read(first, last)
                    data = pa.py_buffer(ids.astype("<u4"))
                    offsets = pa.py_buffer(((bounds - bounds[0]) * 4).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.names(first, last), pa.int64()), pa.array(bounds[:-1] + start),
                         pa.array(np.diff(bounds)), pa.Array.from_buffers(pa.binary(), last - first, [None, offsets, data])],
                        ["doc_id", "start", "n_tokens", "ids"])
                    first = last

    files = manifest.select("path", "start")
    return (files.repartition(max(1, manifest.count()))
            .mapInArrow(load, "doc_id long, start long, n_tokens long, ids binary"))
