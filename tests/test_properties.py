"""Generated service tables (made up for the tests) against plain-Python versions
of the audit and the indicators."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carelens.plans import audits, dashboard
from carelens.schema import VISITS_SCHEMA
from carelens.sources.parquet import catalog_items, read_catalog

WS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
DOCS = ["001", "002", " 003", "0004\t", "AB5", "０６", None, "00000000"]
CODES = ["99801", " z019 ", "Z017", "99401", "A00", "96150.01", "90658", None]
VALUES = ["1", "TA", " ta", "", "nan", "RSA", None, "MUJERES"]
CONDS = ["N", "n", " N", "C", "c", "R", None]


def strip(s):
    return None if s is None else s.strip(WS)


rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(DOCS),
        st.one_of(st.none(), st.dates(dt.date(2025, 1, 1), dt.date(2026, 12, 31))),
        st.sampled_from(CODES),
        st.sampled_from(VALUES),
        st.integers(28, 61),
        st.sampled_from(CONDS),
    ),
    min_size=0,
    max_size=40,
)


def _frame(spark, rows):
    out = []
    for i, (doc, date, code, value, age, cond) in enumerate(rows):
        rec = {f.name: None for f in VISITS_SCHEMA.fields}
        rec.update(
            row_seq=1000 - 7 * i, Fecha_Atencion=date, Codigo_Item=code, Valor_Lab=value,
            Numero_Documento_Paciente=doc, Anio_Actual_Paciente=age, Id_Condicion_Servicio=cond,
            Nombre_Establecimiento=" F1 ", Apellido_Paterno_Paciente="A", Apellido_Materno_Paciente="B",
            Nombres_Paciente=f"N{i}", Lote="L", Num_Pag=1, Num_Reg=i,
        )
        out.append(tuple(rec[f.name] for f in VISITS_SCHEMA.fields))
    return spark.createDataFrame(out, VISITS_SCHEMA)


def brute_latest(rows, items):
    cohort = [(1000 - 7 * i, r) for i, r in enumerate(rows) if 30 <= r[4] <= 59]
    patients = {}
    for seq, (doc, date, code, value, age, cond) in cohort:
        patients.setdefault(doc if doc is not None else "None", []).append((seq, date, code, value))
    out = {}
    for p, recs in patients.items():
        cells = {}
        for pos, icode, req, _ in items:
            best = None
            for seq, date, code, value in recs:
                ck = strip(code).upper() if code is not None else None
                vk = strip(value) if value is not None else ""
                if date is None or ck != icode or (req is not None and vk != req):
                    continue
                key = (date, -seq)
                if best is None or key > best[0]:
                    best = (key, date, vk)
            if best:
                d = best[1].strftime("%d/%m/%Y")
                cells[pos] = d if best[2] in ("", "nan", "None", "NaN") else f"{d} ({best[2]})"
        out[p] = cells
    return out


@pytest.fixture(scope="module")
def items(spark, sf0001):
    cat = read_catalog(spark, f"{sf0001}/care_items.parquet", "latest")
    return cat, catalog_items(cat)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_latest_audit_matches_brute_force(spark, items, rows):
    cat, listed = items
    got = {r.Numero_Documento_Paciente: r.asDict() for r in audits.latest_audit(_frame(spark, rows), cat).collect()}
    expected = brute_latest(rows, listed)
    assert set(got) == set(expected)
    for p, cells in expected.items():
        row = got[p]
        assert row["Realizados"] == len(cells)
        assert row["Realizados"] + row["Faltan"] == 30
        for pos in range(1, 31):
            assert row[f"item_{pos:02d}"] == cells.get(pos, "❌")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_indicators_match_brute_force(spark, rows):
    r = dashboard.dashboard_kpis(_frame(spark, rows)).first()
    valid = {}
    for doc, _, _, _, _, cond in rows:
        t = strip(doc)
        if t and all("0" <= ch <= "9" for ch in t):
            flags = valid.setdefault(t, set())
            if cond is not None and cond.upper() in ("N", "C"):
                flags.add(cond.upper())
    new = sum("N" in f for f in valid.values())
    assert (r.services, r.patients, r.new_patients) == (len(rows), len(valid), new)
    assert r.continuing_patients == sum("C" in f for f in valid.values())
    assert r.capture_ratio == pytest.approx(new / len(valid) if valid else 0.0)
