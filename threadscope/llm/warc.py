"""Web archives in ZIP packages: WARC records that are read by range, without extraction.

A package is a ZIP file with two stored (uncompressed) members:

    archive/data.warc.gz   WARC 1.1 records, each its own gzip member
    indexes/index.tsv      a line per record: record id, offset, length

`ZipDirectory` parses the end records, ZIP64 ones included, and the
central directory to find where a member's bytes lie in the package.
Index and records are then fetched by byte range.

Pages with equal payloads are archived once: the smallest id becomes a
response record, the others revisit records that name it.
"""

from __future__ import annotations

import gzip
import hashlib
import struct
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.llm.skew import join_groups
from threadscope.llm.storage import file_system, new_file
from threadscope.session import checkpoint

DATA, INDEX = "archive/data.warc.gz", "indexes/index.tsv"
#: Payloads below this many bytes are always archived in full.
MIN_REVISIT_BYTES = 100
#: Neighbouring records are fetched together up to this many bytes.
READ_BYTES = 4 << 20

_END, _END64_AT, _END64, _ENTRY = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


class ZipDirectory:
    """Where the stored members of a ZIP file lie, from its end records and central directory."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        size = file.size()
        tail_at = max(0, size - 65_557)  # the end record and the longest comment
        tail = file.read_at(size - tail_at, tail_at)
        end = tail.rfind(_END)
        if end < 0:
            raise ValueError("not a ZIP file: it has no end record")
        entries, length, start = struct.unpack_from("<10xHII", tail, end)
        locator = end - 20
        if locator >= 0 and tail[locator:locator + 4] == _END64_AT:
            record = file.read_at(56, struct.unpack_from("<8xQ", tail, locator)[0])
            if record[:4] != _END64:
                raise ValueError("the ZIP64 end record is not where its locator says")
            entries, length, start = struct.unpack_from("<32xQQQ", record)
        self._members: dict[str, tuple[int, int]] = {}
        table, at = file.read_at(length, start), 0
        for _ in range(entries):
            method, packed, full, name_size, extra_size, note_size, header = struct.unpack_from("<10xH8xIIHHH8xI", table, at)
            if table[at:at + 4] != _ENTRY:
                raise ValueError("the central directory is damaged")
            name = table[at + 46:at + 46 + name_size].decode()
            extra = table[at + 46 + name_size:at + 46 + name_size + extra_size]
            full, packed, header = self._wide(extra, [full, packed, header])
            if method == zipfile.ZIP_STORED:
                self._members[name] = header, packed
            at += 46 + name_size + extra_size + note_size

    @staticmethod
    def _wide(extra: bytes, values: list[int]) -> list[int]:
        """Values of all ones stand in the ZIP64 extra field, in order."""
        at = 0
        while at + 4 <= len(extra):
            kind, size = struct.unpack_from("<HH", extra, at)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
                return [next(wide) if v == 0xFFFFFFFF else v for v in values]
            at += 4 + size
        return values

    def span(self, name: str) -> tuple[int, int]:
        """(offset, length) of a stored member's bytes in the file."""
        header, length = self._members[name]
        name_size, extra_size = struct.unpack("<26xHH", self._file.read_at(30, header))
        return header + 30 + name_size + extra_size, length


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str) -> int | None:
    number = urn[len("<urn:page:"):-1]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, keep_id: int | None,
           revisit: bool, date: str) -> bytes:
    """One WARC record. A revisit has the response's headers but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page_id)}",
             f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        lines += [f"WARC-Refers-To: {_urn(keep_id)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record; a response's payload is measured and hashed anew."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if kind == "revisit":
        size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
        digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha256:"), None
    return {"page_id": _page_id(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": kind,
            "refers_to": _page_id(fields["WARC-Refers-To"]) if kind == "revisit" else None,
            "payload_bytes": size, "payload_digest": digest, "payload": payload}


def write(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
          date: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """Archives every page and returns the packages as (path, n_records).

    A null page is an empty payload. Page ids are taken as unique: rows
    repeating an id and payload are alike. Null ids count as largest.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")).withColumn(
                            "digest", F.sha2("payload", 256))
    same = checkpoint(rows.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
                      .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    joined = join_groups(rows, same, "digest", "_n")
    revisit = F.col("keep_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("keep_id"))
    planned = joined.select("id", "url", "payload", "digest", "keep_id", revisit.alias("revisit"))

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple]:
            for batch in batches:
                for at in range(0, len(batch), 64):
                    yield from zip(*(c.to_pylist() for c in batch.slice(at, 64).columns))

        todo = records()
        first = next(todo, None)
        if first is None:
            return
        path, index, at = new_file(folder, ".wacz"), [], 0
        system, inside = file_system(path)
        with system.open_output_stream(inside) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as member:
                row = first
                while row is not None:
                    packed = gzip.compress(record(*row, date), compresslevel=1, mtime=0)
                    member.write(packed)
                    index.append(f"{_urn(row[0])}\t{at}\t{len(packed)}\n")
                    at += len(packed)
                    row = next(todo, None)
            package.writestr(INDEX, "".join(index))
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [len(index)]})

    return checkpoint(planned.mapInArrow(save, "path string, n_records long"))


def read_package(path: str) -> Iterator[dict]:
    """The records of one package, fetched by range from its index."""
    system, inside = file_system(path)
    with system.open_input_file(inside) as file:
        directory = ZipDirectory(file)
        (start, _), (index_at, index_size) = directory.span(DATA), directory.span(INDEX)
        ranges = [tuple(map(int, line.split("\t")[1:])) for line in file.read_at(index_size, index_at).decode().splitlines()]
        done = 0
        while done < len(ranges):
            first, stop = ranges[done][0], done + 1
            while stop < len(ranges) and sum(ranges[stop]) - first <= READ_BYTES:
                stop += 1
            data = file.read_at(sum(ranges[stop - 1]) - first, start + first)
            for offset, length in ranges[done:stop]:
                yield parse_record(zlib.decompress(data[offset - first:offset - first + length], wbits=31))
            done = stop


def read(packages: DataFrame) -> DataFrame:
    """Every record of the packages, with its payload (null for revisits)."""
    schema = packages.sparkSession.createDataFrame([], _RECORD).schema

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("payload", pa.binary())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for row in read_package(path):
                    held.append(row)
                    size += len(row["payload"] or b"") + 200
                    if size > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(held, kinds)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, kinds)

    return packages.select("path").repartition(max(1, packages.count())).mapInArrow(load, schema)
