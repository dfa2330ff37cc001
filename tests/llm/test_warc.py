import hashlib
import io
import zipfile

import pyarrow as pa

from threadscope.llm import warc


def brute(rows):
    first, out = {}, {}
    for page_id, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (html or "").encode()
        keep = first.setdefault(data, page_id) if len(data) >= 100 else page_id
        out[page_id] = (len(data), hashlib.sha256(data).hexdigest(), "response" if keep == page_id else "revisit",
                        None if keep == page_id else keep)
    return out


def test_pages_are_archived_and_read_back(spark, scratch_dir):
    rows = [(9, "http://a/ b\r\nX: y", "é" * 50), (4, None, "é" * 50), (5, "u", "x" * 99), (6, "u", "x" * 99), (7, "u", None),
            (8, "u", ""), (2, "u", "\r\n\r\nHTTP/1.1\r\n\r\n" * 20), (None, "u", "é" * 50), (1, "u", "z" * 5_000_000)]
    rows += [(i, "http://hot", "same page " * 20) for i in range(100, 900)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    records = warc.read(warc.write(pages, scratch_dir)).collect()
    assert len(records) == len(rows)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records} == brute(rows)
    html = {r[0]: (r[2] or "").encode() for r in rows}
    assert all(r.payload == html[r.page_id] for r in records if r.record_type == "response")


def test_empty_table(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read(warc.write(pages, scratch_dir)).count() == 0


def test_directory_of_plain_and_zip64_packages():
    for wide in (False, True):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as package:
            package.comment = b"a comment"
            for name in ("a.txt", "b/c.bin"):
                with package.open(name, "w", force_zip64=wide) as member:
                    member.write(name.encode() * 3)
            package.writestr("packed", b"0" * 1000, zipfile.ZIP_DEFLATED)
        file = pa.PythonFile(io.BytesIO(data.getvalue()), "r")
        directory = warc.ZipDirectory(file)
        for name in ("a.txt", "b/c.bin"):
            at, length = directory.span(name)
            assert data.getvalue()[at:at + length] == name.encode() * 3


def test_directory_with_more_entries_than_the_plain_end_record_counts():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        for i in range(65_600):
            package.writestr(str(i), b"x" if i else b"first")
    directory = warc.ZipDirectory(pa.PythonFile(data, "r"))
    at, length = directory.span("65599")
    assert data.getvalue()[at:at + length] == b"x"
