"""Folders of Excel workbook exports as one typed DataFrame.

Spark has no Excel source, so the files are listed and loaded with the
``binaryFile`` source and decoded inside ``mapInArrow``: each task decodes the
workbooks of its own partition, so ingestion runs in parallel per file and no
file passes through the driver. Only the first sheet is read; its first row is
the header. Cells are mapped onto one declared schema, and a workbook that lacks
a declared column fails the job with the file named.
"""

from __future__ import annotations

import codecs
import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Generator, Iterator
from functools import lru_cache
from itertools import islice
from typing import IO
from xml.etree import ElementTree as ET
from xml.sax.saxutils import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ..schema import REGISTER_SCHEMA

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)")
# A sheet as Excel and most libraries write it: cells with a value or an inline text, nothing else.
_PLAIN_HEAD = re.compile(r'(?:<\?xml version="1.0"(?: encoding="(?i:utf-8)")?[^<>]*\?>\s*)?<worksheet xmlns="' + _MAIN[1:-1] + r'"[^<]*>[^!?]*?<sheetData>')
_PLAIN_ROW = re.compile(r'\s*<row r="(\d+)"[^<>]*(?<!/)>')
_PLAIN_REF = re.compile(r'<c r="([A-Z]+)\d+"')
_PLAIN_CELL = re.compile(r'(?: s="\d+")?(?: t="(\w+)")?(?:/>|>(?:<v>([^<]+)</v>|<is><t(?: xml:space="preserve")?>([^<]*)</t></is>)</c>)\s*')
_NOT_PLAIN = re.compile(r"<[!?]|&#|\r")
_ENTITIES = {"&quot;": '"', "&apos;": "'"}
EXCEL_EPOCH = dt.datetime(1899, 12, 30)

# The decoder runs in Python workers, which need not have this package
# installed: its functions travel with the task by value instead of by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns that keep the text the sheet shows; numeric cells there are read as
# spreadsheet serial dates, which end with the year 9999.
DATE_TEXT_COLUMNS = ("Fecha_Atencion", "Fecha_Ultima_Regla")
LAST_SERIAL = 2_958_466

# Sheet rows that a task holds at once, beside the workbook file itself.
CHUNK_ROWS = 5_000

# Cells of a workbook that are remembered, as most values repeat from row to row.
KNOWN_CELLS = 10_000


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    out = []
    for si in root.findall(f"{_MAIN}si"):
        out.append(_unescape("".join(t.text or "" for t in si.iter(f"{_MAIN}t"))))
    return out


def _cell_text(c: ET.Element, shared: list[str]) -> tuple[str | None, bool]:
    """The cell's text and whether it is numeric."""
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        return (_unescape("".join(t.text or "" for t in node.iter(f"{_MAIN}t"))) if node is not None else ""), False
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None, False
    if kind == "s":
        return shared[int(v.text)], False
    if kind in ("str", "e"):
        return _unescape(v.text), False
    if kind == "b":
        return ("TRUE" if v.text == "1" else "FALSE"), False
    return v.text, True


def _parsed_rows(sheet: IO[bytes], shared: list[str]) -> Iterator[tuple[int, dict[int, tuple[str | None, bool]]]]:
    """The rows of any sheet, by an XML parser."""
    number = 0
    for _, el in ET.iterparse(sheet, events=("end",)):
        if el.tag != f"{_MAIN}row":
            continue
        number = int(el.get("r", number + 1))
        cells: dict[int, tuple[str | None, bool]] = {}
        for pos, c in enumerate(el.findall(f"{_MAIN}c")):
            ref = c.get("r")
            cells[_column_index(ref) if ref else pos] = _cell_text(c, shared)
        yield number, cells
        el.clear()


def _plain_cell(xml: str, shared: list[str]) -> tuple[str | None, bool] | None:
    """The cell's text and whether it is numeric, from its XML behind the reference; None in another form."""
    found = _PLAIN_CELL.fullmatch(xml)
    if not found or _NOT_PLAIN.search(xml):
        return None
    kind, value, inline = found.groups("")
    content = value or inline
    if "&" in content:
        content = unescape(content, _ENTITIES)
    if kind == "inlineStr" and not value:
        return _unescape(content), False
    if not value or inline:
        return None, False
    if kind in ("", "n"):
        return content, True
    if kind == "s":
        return shared[int(content)], False
    if kind == "b":
        return ("TRUE" if content == "1" else "FALSE"), False
    return (_unescape(content), False) if kind in ("str", "e") else None


def _plain_rows(sheet: IO[bytes], shared: list[str]) -> Generator[tuple[int, dict[int, tuple[str | None, bool]]], None, int | None]:
    """The rows of a sheet in the plain form, many times faster than by an XML parser. Ends before the
    first row in another form and returns the number of rows read, or None after the last row."""
    head, text, n_read = False, "", 0
    column, cell = lru_cache(KNOWN_CELLS)(_column_index), lru_cache(KNOWN_CELLS)(lambda xml: _plain_cell(xml, shared))
    decoder = codecs.getincrementaldecoder("utf-8")()
    while block := sheet.read(1 << 20):
        try:
            text += decoder.decode(block)
        except UnicodeDecodeError:
            return n_read
        if not head:
            found = _PLAIN_HEAD.match(text)
            if not found:
                return n_read
            head, text = True, text[found.end() :]
        *rows, text = text.split("</row>")
        for row in rows:
            start, *parts = _PLAIN_REF.split(row)
            number, cells = _PLAIN_ROW.fullmatch(start), list(map(cell, parts[1::2]))
            if not number or None in cells:
                return n_read
            n_read += 1
            yield int(number[1]), dict(zip(map(column, parts[::2]), cells))
    return None if "</sheetData>" in text and "<row" not in text else n_read


def read_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, tuple[str | None, bool]]]]:
    """(row number, {column index: (text, numeric)}) of the first sheet's rows, header
    included. A row without a number follows the one before it."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared, path = _shared_strings(z), _first_sheet_path(z)
        with z.open(path) as sheet:
            n_read = yield from _plain_rows(sheet, shared)
        if n_read is not None:
            with z.open(path) as sheet:
                yield from islice(_parsed_rows(sheet, shared), n_read, None)


def _serial_to_text(text: str) -> str:
    moment = EXCEL_EPOCH + dt.timedelta(days=float(text))
    if moment.time() == dt.time(0):
        return moment.strftime("%Y-%m-%d")
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _to_int(text: str | None) -> int | None:
    if text is None or text.strip() == "":
        return None
    try:
        f = float(text)
    except ValueError:
        return None
    return int(f) if f == int(f) else None


def _date_text(cell: tuple[str | None, bool]) -> str | None:
    text, numeric = cell
    return _serial_to_text(text) if numeric and 0 <= float(text) < LAST_SERIAL else text


def _typed(cells: list[tuple[str | None, bool] | None], field: T.StructField) -> list:
    """The values of one column; each different cell is converted once."""
    if isinstance(field.dataType, T.IntegerType):
        convert = lambda cell: _to_int(cell[0])
    elif field.name in DATE_TEXT_COLUMNS:
        convert = _date_text
    else:
        return [cell and cell[0] for cell in cells]
    values = {cell: cell and convert(cell) for cell in set(cells)}
    return [values[cell] for cell in cells]


def decode_workbook(content: bytes, record_fields: list[T.StructField], source: str) -> Iterator[list[list]]:
    """The row numbers and the columns ``record_fields`` of the first sheet, ``CHUNK_ROWS`` rows at a time."""
    rows = read_sheet_rows(content)
    _, header = next(rows, (1, {}))
    positions = {(text or "").strip(): i for i, (text, _) in sorted(header.items(), reverse=True)}
    missing = [f.name for f in record_fields if f.name not in positions]
    if missing:
        raise ValueError(f"{source}: missing columns {', '.join(missing)}")
    while chunk := list(islice(rows, CHUNK_ROWS)):
        yield [[number for number, _ in chunk], *(_typed([cells.get(positions[f.name]) for _, cells in chunk], f) for f in record_fields)]


def relative_path(path: str, root: str) -> str:
    """The file's path below the folder that was read."""
    marker = root.split("://", 1)[-1].replace("file:", "").rstrip("/") + "/"
    plain = path.split("://", 1)[-1].replace("file:", "")
    i = plain.find(marker)
    return plain[i + len(marker):] if i >= 0 else plain


def decode_file_rows(files: DataFrame, folder: str, schema: T.StructType = REGISTER_SCHEMA) -> DataFrame:
    """Decodes a DataFrame of ``binaryFile`` rows (path, modificationTime, content)
    into sheet rows of ``schema``; works on batch and streaming frames alike."""
    record_fields = [f for f in schema.fields if f.name not in ("source_file", "file_modified_at", "sheet_row")]
    out_schema = T.StructType(
        [
            T.StructField("source_file", T.StringType(), False),
            T.StructField("file_modified_at", T.TimestampType(), False),
            T.StructField("sheet_row", T.IntegerType(), False),
        ]
        + [T.StructField(f.name, f.dataType, True) for f in record_fields]
    )
    names, types = out_schema.names, [to_arrow_type(f.dataType) for f in out_schema.fields[2:]]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, mtime, content in zip(*batch.columns):
                source = relative_path(path.as_py(), folder)
                for columns in decode_workbook(content.as_py(), record_fields, source):
                    n, cells = len(columns[0]), [pa.array(column, kind) for column, kind in zip(columns, types)]
                    yield pa.RecordBatch.from_arrays([pa.repeat(source, n), pa.repeat(mtime, n), *cells], names)

    # Tasks get equal numbers of files, also where a batch of a stream brings few.
    dealt = files.select("path", "modificationTime", "content").repartition(4 * files.sparkSession.sparkContext.defaultParallelism)
    return dealt.mapInArrow(decode, out_schema)


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType = REGISTER_SCHEMA) -> DataFrame:
    """Every ``.xlsx`` below ``folder`` as rows of ``schema`` (source_file,
    file_modified_at, sheet_row, then the record columns)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return decode_file_rows(files, folder, schema)
