"""Identity links and column-wide date parsing against plain-Python versions."""

import datetime as dt
import re

import pyarrow.parquet as pq

from carelens import jobs

WS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def test_identity_links_match_a_union_find(spark, sf0001):
    docs = set()
    for t in ("service_records", "register_rows"):
        docs |= {d for d in pq.read_table(f"{sf0001}/{t}.parquet", columns=["Numero_Documento_Paciente"]).column(0).to_pylist() if d is not None}
    docs.discard("00000000")
    parent = {d: d for d in docs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for d in sorted(docs):
        rest = re.sub(r"^0+", "", re.sub(r"^[A-Za-z]+", "", d.strip(WS)))
        if re.fullmatch(r"[0-9]+", rest):
            if rest in by_key:
                a, b = find(d), find(by_key[rest])
                parent[max(a, b)] = min(a, b)
            else:
                by_key[rest] = d
    groups = {}
    for d in docs:
        groups.setdefault(find(d), []).append(d)
    expected = {d: (min(g), len(g)) for g in groups.values() for d in g}
    got = {r.raw_id: (r.patient_key, r.group_size) for r in jobs.patient_identity_links(spark, sf0001).collect()}
    assert got == expected


def _parse(text, style):
    head = (text or "")[:10]
    pats = {"yyyy-MM-dd": r"(\d{4})-(\d{1,2})-(\d{1,2})", "dd/MM/yyyy": r"(\d{1,2})/(\d{1,2})/(\d{4})", "dd-MM-yyyy": r"(\d{1,2})-(\d{1,2})-(\d{4})"}
    m = re.fullmatch(pats[style], head)
    if not m:
        return None
    a, b, c = (int(x) for x in m.groups())
    y, mo, d = (a, b, c) if style == "yyyy-MM-dd" else (c, b, a)
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def test_column_format_is_the_first_style_that_parses_any_row(spark, sf0001):
    texts = pq.read_table(f"{sf0001}/register_rows.parquet", columns=["Fecha_Atencion"]).column(0).to_pylist()
    styles = ["yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy"]
    chosen = next((s for s in styles if any(_parse(t, s) for t in texts)), None)
    rows = jobs.parse_dates_column_format(spark, sf0001).collect()
    assert {r.chosen_format for r in rows} == {chosen}
    got = sorted(((r.Fecha_Atencion or ""), str(r.service_date)) for r in rows)
    exp = sorted(((t or ""), str(_parse(t, chosen) if chosen else None)) for t in texts)
    assert got == exp
