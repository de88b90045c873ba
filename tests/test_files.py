"""Round trips through the file formats: CSV reports and workbook folders."""

import csv
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from carelens.schema import REGISTER_SCHEMA, RECORD_COLUMNS
from carelens.sources.workbooks import read_sheet_rows, read_workbooks


def _inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


def _workbook(header, rows, shared=None):
    """A minimal workbook (made up for the test): first sheet, inline or shared strings."""
    def col(i):
        return chr(65 + i) if i < 26 else "A" + chr(65 + i - 26)

    lines = ['<row r="1">' + "".join(_inline(f"{col(i)}1", h) for i, h in enumerate(header)) + "</row>"]
    for r, cells in rows:
        lines.append(f'<row r="{r}">' + "".join(c.replace("{r}", str(r)) for c in cells) + "</row>")
    sheet = (
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        + "".join(lines) + "</sheetData></worksheet>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if shared:
            z.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
    return buf.getvalue()


def test_workbook_folder_with_sparse_cells_serial_dates_and_shared_strings(spark):
    folder = tempfile.mkdtemp(prefix="run-xlsx-")
    header = list(RECORD_COLUMNS)
    idx = {c: i for i, c in enumerate(header)}

    def ref(c):
        i = idx[c]
        return (chr(65 + i) if i < 26 else "A" + chr(65 + i - 26)) + "{r}"

    rows = [
        (2, [f'<c r="{ref("Fecha_Atencion")}"><v>46023</v></c>', _inline(ref("Mes"), "1.0"),
             f'<c r="{ref("Codigo_Item")}" t="s"><v>0</v></c>', f'<c r="{ref("Anio")}"><v>2026</v></c>',
             _inline(ref("Numero_Documento_Paciente"), "0012")]),
        (4, [_inline(ref("Fecha_Atencion"), "05/01/2026"), f'<c r="{ref("Num_Pag")}"><v>7.0</v></c>']),
    ]
    os.makedirs(os.path.join(folder, "exports", "2026-01"))
    with open(os.path.join(folder, "exports", "2026-01", "E1_202601_a.xlsx"), "wb") as f:
        f.write(_workbook(header, rows, shared=["Z019"]))
    got = sorted(read_workbooks(spark, folder).collect(), key=lambda r: r.sheet_row)
    assert [r.sheet_row for r in got] == [2, 4]
    assert got[0].source_file == "exports/2026-01/E1_202601_a.xlsx"
    assert (got[0].Fecha_Atencion, got[0].Mes, got[0].Codigo_Item, got[0].Anio) == ("2026-01-01", "1.0", "Z019", 2026)
    assert got[0].Numero_Documento_Paciente == "0012"
    assert got[1].Fecha_Atencion == "05/01/2026" and got[1].Num_Pag == 7 and got[1].Codigo_Item is None
    assert [f.name for f in read_workbooks(spark, folder).schema.fields] == REGISTER_SCHEMA.fieldNames()


def test_workbook_missing_a_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-xlsx-")
    with open(os.path.join(folder, "bad.xlsx"), "wb") as f:
        f.write(_workbook(list(RECORD_COLUMNS[:-1]), []))
    with pytest.raises(Exception, match="missing columns Num_Reg"):
        read_workbooks(spark, folder).collect()


def test_workbook_rows_come_in_chunks_with_dates_carriage_returns_and_rows_without_number(spark, monkeypatch, tmp_path):
    # Made-up rows; a sheet may leave out row numbers and cell references.
    monkeypatch.setattr("carelens.sources.workbooks.CHUNK_ROWS", 2)
    header = list(RECORD_COLUMNS)
    at = header.index("Fecha_Ultima_Regla")
    ref = chr(65 + at) if at < 26 else "A" + chr(65 + at - 26)
    cells = [f'<c r="{ref}"><v>46023</v></c>', _inline(ref, "a_x000D_\nb"), f'<c r="{ref}"><v>99999999</v></c>', _inline(ref, ""), ""]
    content = _workbook(header, [("{r}", [c]) for c in cells])
    source, target = zipfile.ZipFile(io.BytesIO(content)), tmp_path / "a.xlsx"
    with zipfile.ZipFile(target, "w") as z:
        for name in source.namelist():
            z.writestr(name, source.read(name).replace(b'<row r="{r}">', b"<row>"))
    got = {r.sheet_row: r.Fecha_Ultima_Regla for r in read_workbooks(spark, str(tmp_path)).collect()}
    assert got == {2: "2026-01-01", 3: "a\r\nb", 4: "99999999", 5: "", 6: None}


def test_plain_sheets_are_read_without_an_xml_parser_and_others_whole(monkeypatch):
    # Made-up cells; "odd" ones are valid but not in the form that is read directly.
    plain = [_inline("A{r}", "a &amp; &lt;b&gt; _x0041_ é"), '<c r="B{r}" s="1"/>', '<c r="C{r}" t="b"><v>1</v></c>', '<c r="D{r}"><v>2.5</v></c>']
    expected = {0: ("a & <b> A é", False), 1: (None, False), 2: ("TRUE", False), 3: ("2.5", True)}
    for odd, text in (("<c r='A{r}'><f>1+1</f><v>2</v></c>", ("2", True)), (_inline("A{r}", "<![CDATA[</row><row>]]>&#65;"), ("</row><row>A", False))):
        got = list(read_sheet_rows(_workbook(["h"], [(2, plain), (3, [odd]), (5, plain)])))
        assert got == [(1, {0: ("h", False)}), (2, expected), (3, {0: text}), (5, expected)]
    monkeypatch.setattr("carelens.sources.workbooks.ET.iterparse", None)
    assert list(read_sheet_rows(_workbook(["h"], [(2, plain)])))[1:] == [(2, expected)]


def test_a_repeated_cell_is_read_once(monkeypatch):
    read = []
    monkeypatch.setattr("carelens.sources.workbooks._unescape", lambda text: read.append(text) or text)
    rows = list(read_sheet_rows(_workbook(["h"], [(r, [_inline("A{r}", "same"), _inline("B{r}", f"{r % 3}")]) for r in range(2, 62)])))
    assert rows[1:] == [(r, {0: ("same", False), 1: (f"{r % 3}", False)}) for r in range(2, 62)]
    assert sorted(read) == ["0", "1", "2", "h", "same"]


def test_few_small_workbooks_are_read_by_several_tasks(spark, tmp_path):
    for i in range(8):
        (tmp_path / f"{i}.xlsx").write_bytes(_workbook(list(RECORD_COLUMNS), [(2, [])]))
    tasks = read_workbooks(spark, str(tmp_path)).select(F.spark_partition_id()).distinct().count()
    assert tasks >= min(4, spark.sparkContext.defaultParallelism)
