"""Web pages as WARC records in seekable Zstandard archives.

An archive is a series of independently compressed frames, each with a group of whole records, and
ends with a seek table in the public seekable format: the compressed and the full size of every
frame. A record is found by its frame and its offset in the decompressed frame, so one is read by
decompressing one frame.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import read_table, saved, ship_package
from carelens.session import work_dir
from carelens.sources.fs import FileStore

#: Magic number of the skippable frame that holds a seek table, and the one that ends the archive.
TABLE_MAGIC, END_MAGIC = b"\x5e\x2a\x4d\x18", b"\xb1\xea\x92\x8f"
#: Number of frames and descriptor, before the final magic number.
FOOTER = struct.Struct("<IB")
SIZES = struct.Struct("<II")

ID_PREFIX = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Characters of a URI that stand in a header as they are; white space, control and non-ASCII characters are escaped.
URI_SAFE = "%:/?#[]@!$&'()*+,;=~"
CONTENT_LENGTH = re.compile(rb"^Content-Length: (\d+)", re.M)


class Page(NamedTuple):
    """A page to archive; a revisit has no payload but names the page that has the same one."""

    id: object
    url: str | None
    payload: bytes | None
    payload_bytes: int
    digest: str
    refers_to: object


def record_id(page_id: object) -> str:
    return f"<{ID_PREFIX}{'' if page_id is None else quote(str(page_id), safe='')}>"


def id_of(field: str | None) -> str | None:
    """The page's id as text, from a record identifier; null for a page without one."""
    return unquote(field[len(ID_PREFIX) + 1 : -1]) or None if field else None


def warc_record(fields: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_record(page: Page, date: str) -> bytes:
    """A ``response`` record with the page as an HTTP message, or a ``revisit`` with the message's header alone."""
    revisit = page.payload is None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page.id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page.url or "", safe=URI_SAFE) or record_id(page.id)[1:-1],
        "WARC-Payload-Digest": f"sha256:{page.digest}",
    }
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(page.refers_to)}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.payload_bytes}\r\n\r\n"
    return warc_record(fields | {"Content-Type": "application/http; msgtype=response"}, http.encode() + (page.payload or b""))


class ArchiveWriter:
    """Groups records into frames of about ``frame_bytes`` and frames into archives of about ``archive_bytes``."""

    def __init__(self, frame_bytes: int, archive_bytes: int, first: bytes):
        self.frame_bytes, self.archive_bytes, self.first = frame_bytes, archive_bytes, first
        self.compressor = zstandard.ZstdCompressor(level=3)
        self._begin()

    def _begin(self) -> None:
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.group, self.group_bytes, self.written = [self.first], len(self.first), 0

    def add(self, record: bytes) -> bytes | None:
        """Takes a record; returns the archive if it is now full."""
        self.group.append(record)
        self.group_bytes += len(record)
        if self.group_bytes >= self.frame_bytes:
            self._close_frame()
        return self.finish() if self.written >= self.archive_bytes else None

    def _close_frame(self) -> None:
        frame = self.compressor.compress(b"".join(self.group))
        self.frames.append(frame)
        self.sizes.append((len(frame), self.group_bytes))
        self.written += len(frame)
        self.group, self.group_bytes = [], 0

    def finish(self) -> bytes | None:
        """The archive with its seek table, or nothing if no record came since the last one."""
        if self.group == [self.first] and not self.frames:
            return None
        if self.group:
            self._close_frame()
        table = b"".join(SIZES.pack(*s) for s in self.sizes) + FOOTER.pack(len(self.sizes), 0) + END_MAGIC
        archive = b"".join([*self.frames, TABLE_MAGIC, len(table).to_bytes(4, "little"), table])
        self._begin()
        return archive


def frame_sizes(end: bytes) -> list[tuple[int, int]]:
    """Compressed and full size of every frame, from the last bytes of an archive that hold at least its seek table."""
    at = len(end) - len(END_MAGIC) - FOOTER.size
    if end[-len(END_MAGIC) :] != END_MAGIC:
        raise ValueError("no seek table at the end of the archive")
    count, descriptor = FOOTER.unpack_from(end, at)
    step = SIZES.size + (4 if descriptor & 0x80 else 0)
    return [SIZES.unpack_from(end, at - (count - i) * step) for i in range(count)]


class Record(NamedTuple):
    """A record of a decompressed frame: where it begins, its fields, and the HTTP message's header and payload."""

    offset: int
    fields: dict[str, str]
    http: bytes
    payload: bytes


def read_record(frame: bytes, offset: int) -> tuple[Record, int]:
    """The record at an offset, and where the next one begins."""
    body = frame.index(b"\r\n\r\n", offset) + 4
    fields = dict(line.split(": ", 1) for line in frame[offset : body - 4].decode().split("\r\n")[1:])
    end = body + int(fields["Content-Length"])
    http, _, payload = frame[body:end].partition(b"\r\n\r\n")
    return Record(offset, fields, http, payload), end + 4


def records_of(frame: bytes) -> Iterator[Record]:
    offset = 0
    while offset < len(frame):
        record, offset = read_record(frame, offset)
        yield record


def with_originals(pages: DataFrame, min_payload: int) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``payload_bytes``, ``digest`` and ``refers_to`` of every page.

    Of pages with the same payload of ``min_payload`` bytes or more, the smallest id keeps it; for the
    others ``refers_to`` is that id and the payload null. A payload on many pages is joined by broadcast:
    those on more than a 4096-th of all pages are fewer than 4096.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    shared = saved(
        rows.where(F.col("payload_bytes") >= min_payload).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    )
    often = F.col("n") * 4096 > pages.count()
    frequent = F.broadcast(shared.where(often).drop("n"))
    rest = rows.join(frequent, "digest", "left_anti").join(shared.where(~often).drop("n"), "digest", "left")
    original = F.col("first_id").isNull() | F.col("first_id").eqNullSafe(F.col("page_id"))
    return rows.join(frequent, "digest").unionByName(rest).select(
        "page_id", "url", F.when(original, F.col("payload")).alias("payload"), "payload_bytes", "digest", F.when(~original, F.col("first_id")).alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str, min_payload: int = 100, frame_bytes: int = 1 << 20, archive_bytes: int = 64 << 20, date: datetime | None = None) -> None:
    """Writes one WARC record per page into seekable archives in a new ``folder``.

    A page is a ``response`` record; of pages with equal payloads of ``min_payload`` bytes or more only
    the one with the smallest ``page_id`` is, and the others are ``revisit`` records that refer to it.
    Every archive is a file of its own with about ``archive_bytes``, named by Spark, and any
    Zstandard tool decompresses it to plain WARC. Tasks write through Spark's own file output, so a
    repeated task leaves no second copy, on any store that Spark writes to.

    A null ``html`` is an empty payload. Pages without an id never are the one referred to while another has one; pages
    with the same smallest id and payload are each a response. A very long page is a frame of its own.
    Other columns are ignored; an empty table leaves no archive.
    """
    spark = pages.sparkSession
    ship_package(spark)
    moment = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    info = warc_record({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:x-archive:info>", "WARC-Date": moment, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ArchiveWriter(frame_bytes, archive_bytes, info)
        # The file output ends every row with the final magic number.
        row = lambda archive: pa.RecordBatch.from_arrays([pa.array([archive[: -len(END_MAGIC)]], pa.binary())], ["archive"])
        for batch in batches:
            for values in zip(*(column for column in batch.columns)):
                if archive := writer.add(page_record(Page(*(v.as_py() for v in values)), moment)):
                    yield row(archive)
        if archive := writer.finish():
            yield row(archive)

    archives = with_originals(pages, min_payload).mapInArrow(bundled, "archive binary").select(F.col("archive").cast("string"))
    archives.write.options(lineSep=END_MAGIC.decode("latin-1"), encoding="ISO-8859-1", maxRecordsPerFile=1).text(folder)


RECORD_COLUMNS = "page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, archive string, frame int, offset long, payload binary"


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every page record of the archives in a folder, and where it lies.

    ``archive``, ``frame`` and ``offset`` (in the decompressed frame) locate a record for
    ``fetch_record``. ``payload_bytes`` and ``payload_digest`` are those of the whole payload, for
    revisits too, whose ``payload`` is null. Ids come back as text. Frames are decompressed one by
    one; a payload that doesn't match its digest fails the job. Without ``payloads`` the result is an index.
    """
    ship_package(spark)

    def rows_of(path: str, archive: memoryview) -> Iterator[tuple]:
        decompressor, start = zstandard.ZstdDecompressor(), 0
        for number, (size, full_size) in enumerate(frame_sizes(archive)):
            for record in records_of(decompressor.decompress(archive[start : start + size], max_output_size=full_size)):
                kind, digest = record.fields["WARC-Type"], record.fields.get("WARC-Payload-Digest", "").removeprefix("sha256:")
                if kind == "warcinfo":
                    continue
                payload = record.payload if kind == "response" else None
                if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{path}: damaged record {record.fields['WARC-Record-ID']}")
                length = int(CONTENT_LENGTH.search(record.http)[1])
                yield (
                    id_of(record.fields["WARC-Record-ID"]), record.fields["WARC-Target-URI"], kind, length, digest,
                    id_of(record.fields.get("WARC-Refers-To")), path, number, record.offset, payload if payloads else None,
                )
            start += size

    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
    schema = pa.schema(list(zip([c.split()[0] for c in RECORD_COLUMNS.split(", ")], types)))

    def unbundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for row in rows_of(path.as_py(), memoryview(content.as_py())):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if len(rows) >= 10_000 or held >= 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
    found = files.mapInArrow(unbundled, RECORD_COLUMNS)
    return found if payloads else found.drop("payload")


def fetch_record(spark: SparkSession, archive: str, frame: int, offset: int) -> Record:
    """One record, read with its frame alone by seeking in the archive."""
    store = FileStore(spark)
    size = store.size(archive)
    tail = len(END_MAGIC) + FOOTER.size
    count = FOOTER.unpack_from(store.read_range(archive, size - tail, tail))[0]
    # Entries with checksums take 12 bytes.
    held = min(size, count * 12 + tail)
    sizes = frame_sizes(store.read_range(archive, size - held, held))
    packed = store.read_range(archive, sum(s for s, _ in sizes[:frame]), sizes[frame][0])
    return read_record(zstandard.ZstdDecompressor().decompress(packed, max_output_size=sizes[frame][1]), offset)[0]


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all ``pages`` in a new folder and lists the records read back from there."""
    pages, archives = read_table(spark, folder, "pages"), f"{work_dir(spark)}/archives"
    write_archives(pages, archives)
    of_type: Column = F.col("page_id").cast(pages.schema["page_id"].dataType)
    return read_archives(spark, archives, payloads=False).withColumns({"page_id": of_type, "refers_to": F.col("refers_to").cast(pages.schema["page_id"].dataType)})
