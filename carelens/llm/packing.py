"""Packing documents into fixed-length training windows."""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from carelens.llm.common import read_table, ship_package
from carelens.llm.tokens import share_tokenizer, worker_table

COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
#: A task hands on its closed pieces when they are this many, or hold this many bytes of ids.
BATCH_ROWS, BATCH_BYTES = 10_000, 1 << 24


class Piece(NamedTuple):
    """Consecutive ids of a document, from its ``start``-th on, as packed 32-bit numbers."""

    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int


class WindowPacker:
    """Places pieces into partly filled windows by the sum-of-squares rule.

    ``levels[h]`` counts the open windows that hold ``h`` tokens. A piece goes to the level that
    leaves the sum of the squared counts smallest, or opens a window if that is smaller; so fill
    levels stay spread out and later pieces find windows that they complete. Once more than
    ``max_open`` windows are open, what they hold is cut into full ones.
    """

    def __init__(self, width: int, first_id: int, max_open: int):
        self.width, self.next_id, self.max_open = width, first_id, max_open
        self.rows: list[tuple] = []
        self.row_bytes = 0
        self._empty()

    def _empty(self) -> None:
        self.levels = np.zeros(self.width, np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(self.width)]

    def add(self, doc_id: object, ids: bytes) -> None:
        """Full windows are cut off first; the rest of the document finds its place among the open ones."""
        total = len(ids) // 4
        for start in range(0, total, self.width):
            piece = Piece(doc_id, start, ids[4 * start : 4 * (start + self.width)], total)
            if total - start >= self.width:
                self._close([piece])
            else:
                self._place(piece, total - start)

    def _place(self, piece: Piece, size: int) -> None:
        # Change of the sum of squares when a window of level h rises to h + size; full windows don't count.
        lower = self.levels[1 : self.width - size + 1]
        change = 2 - 2 * lower
        change[:-1] += 2 * self.levels[size + 1 :]
        change[-1:] -= 1
        change[lower == 0] = np.iinfo(np.int64).max
        level, window = 0, []
        if len(change) and change.min() <= 2 * self.levels[size] + 1:
            level = int(change.argmin()) + 1
            window = self.windows[level].pop()
            self.levels[level] -= 1
        window.append(piece)
        self._keep(window, level + size)
        if self.levels.sum() > self.max_open:
            self.pour()

    def _keep(self, window: list[Piece], level: int) -> None:
        if level == self.width:
            self._close(window)
        elif level:
            self.windows[level].append(window)
            self.levels[level] += 1

    def pour(self, last: bool = False) -> None:
        """Cuts what all open windows hold into full ones. Less than a window remains: it stays open,
        or at the end is cut into lengths that are powers of two, which need no padding."""
        pieces = [p for level in reversed(self.windows) for window in level for p in window]
        self._empty()
        left = sum(len(p.ids) for p in pieces) // 4
        size = lambda: min(self.width, 1 << max(left.bit_length() - 1, 0)) if last else self.width
        window, room = [], size()
        for doc_id, start, ids, total in pieces:
            at = 0
            while at < len(ids):
                part = ids[at : at + 4 * room]
                window.append(Piece(doc_id, start + at // 4, part, total))
                at, room, left = at + len(part), room - len(part) // 4, left - len(part) // 4
                if not room:
                    self._close(window)
                    window, room = [], size()
        self._keep(window, self.width - room if window else 0)

    def _close(self, window: list[Piece]) -> None:
        offset = 0
        for doc_id, start, ids, total in window:
            self.rows.append((doc_id, start, len(ids) // 4, ids, total, self.next_id, offset))
            self.row_bytes += len(ids)
            offset += len(ids) // 4
        self.next_id += 1


def pack_documents(docs: DataFrame, tokenizer_file: str, width: int = 4096, end_id: int = 2, max_open: int = 2048) -> DataFrame:
    """Packs the token ids of every document, each followed by ``end_id``, into windows of ``width`` tokens.

    One row per piece of a document: ``start`` and ``length`` within the document's ids, the piece's
    ``ids`` as little-endian 32-bit numbers and their CRC-32, the document's length, and the window and
    offset where the piece lies. The ids of a window's pieces, joined by offset, are the window. Every task packs its own documents, so nothing is shuffled. All
    windows are full but the last few of a task, whose lengths are powers of two (``width`` must be
    one); no window needs padding. A task keeps at most ``max_open`` partly filled windows in memory; beyond
    that it cuts their contents into full windows, which splits more documents but loses nothing.

    A null or empty text is the end id alone. Repeated rows are packed each time; null ids stay
    null; other columns are ignored; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    spec = share_tokenizer(docs, tokenizer_file, "ids")
    end = end_id.to_bytes(4, "little")

    schema = pa.schema([("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), *((c, pa.binary() if c == "ids" else pa.int64()) for c in COLUMNS[1:])])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_table(spec)
        packer = WindowPacker(width, TaskContext.get().partitionId() << 36, max_open)

        def taken() -> pa.RecordBatch:
            rows, packer.rows, packer.row_bytes = packer.rows, [], 0
            return pa.RecordBatch.from_pylist([dict(zip(COLUMNS, r)) for r in rows], schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                packer.add(doc_id, table.of(text.as_py()) + end)
                if len(packer.rows) >= BATCH_ROWS or packer.row_bytes >= BATCH_BYTES:
                    yield taken()
        packer.pour(last=True)
        yield taken()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    types = ", ".join(f"`{c}` {'binary' if c == 'ids' else 'long'}" for c in COLUMNS[1:])
    pieces = docs.select("doc_id", "text").mapInArrow(packed, f"doc_id {id_type}, {types}")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in 4096-token windows, with the word-level vocabulary of ``TOKENIZER_DIR``;
    the ids themselves are left out, but for their checksum."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("ids")
