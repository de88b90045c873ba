"""Archives of pages: what is read back equals what was written, and single records are found."""

import hashlib
from uuid import uuid4

import pytest
import zstandard

from carelens.llm.archives import fetch_record, frame_sizes, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, payload string, digest string, n int"
LONG = "<p>" + "word " * 300_000


def made_up_pages() -> list[tuple]:
    shared = "<html>" + "same text " * 20 + "é漢</html>"
    pages = [(i, f"http://host.example/{i}", f"<html>page {i} " + "x" * i + "</html>") for i in range(40)]
    pages += [(100 + i, "http://host.example/copy", shared) for i in range(30)]
    pages += [(200, None, None), (201, "", ""), (202, "http://a b\r\nX: y/é", "short"), (203, "u", "short"), (204, "u", LONG)]
    return [(*p, "x", "y", 1) for p in pages]


def expected(rows: list[tuple], smallest: int) -> set[tuple]:
    first = {}
    for page_id, _, html, *_ in rows:
        body = (html or "").encode()
        if len(body) >= smallest and page_id is not None:
            first[body] = min(first.get(body, page_id), page_id)
    found = set()
    for page_id, _, html, *_ in rows:
        body = (html or "").encode()
        refers_to = None if first.get(body, page_id) == page_id else str(first[body])
        id_text = None if page_id is None else str(page_id)
        found.add((id_text, len(body), hashlib.sha256(body).hexdigest(), "revisit" if refers_to else "response", refers_to, None if refers_to else body))
    return found


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return lambda: str(tmp_path_factory.mktemp("archives") / uuid4().hex)


def read(spark, path):
    rows = read_archives(spark, path).collect()
    return rows, {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in rows}


def test_records_come_back(spark, folder):
    rows = made_up_pages()
    path = folder()
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path, frame_bytes=2000, archive_bytes=4000)
    records, found = read(spark, path)
    assert len(records) == len(rows) and found == expected(rows, 100)
    assert len({r.archive for r in records}) > 3 and max(r.frame for r in records) > 0
    for r in records[::9]:
        record = fetch_record(spark, r.archive, r.frame, r.offset)
        assert record.fields["WARC-Target-URI"] == r.url
        assert record.payload == (b"" if r.payload is None else bytes(r.payload))


def test_rows_with_nulls_and_repeats(spark, folder):
    body = "z" * 150
    rows = [(1, None, body, None, None, None), (1, None, body, None, None, None), (None, None, body, None, None, None), (None, "u", None, None, None, None)]
    path = folder()
    write_archives(spark.createDataFrame(rows, SCHEMA), path)
    records, found = read(spark, path)
    assert len(records) == 4 and found == expected(rows, 100)


def test_any_zstandard_tool_reads_an_archive(spark, folder):
    path = folder()
    write_archives(spark.createDataFrame(made_up_pages(), SCHEMA).coalesce(1), path, frame_bytes=2000)
    (archive,) = [bytes(r.content) for r in spark.read.format("binaryFile").load(path).collect()]
    text = zstandard.ZstdDecompressor().stream_reader(archive, read_across_frames=True).read()
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") and text.count(b"WARC-Type: response") == 46
    assert sum(size for _, size in frame_sizes(archive)) == len(text)


def test_no_pages(spark, folder):
    path = folder()
    write_archives(spark.createDataFrame([], SCHEMA), path)
    assert read_archives(spark, path).count() == 0
