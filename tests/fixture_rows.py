"""Hand-made service records with the edge cases of the reports (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from carelens.schema import REGISTER_SCHEMA, VISITS_SCHEMA

# row_seq, document, date, Mes, code, value, current age, condition, payer, diagnosis
EDGE_ROWS = [
    (1, "001", dt.date(2026, 1, 5), "1", "99801", "1", 30, "N", "SIS", "D"),
    (2, "001", dt.date(2026, 1, 10), "01", "Z019", None, 30, "c", "SIS", "d"),
    (3, "001", dt.date(2026, 2, 3), "2", "Z019", "RSA", 30, "C", "SIS", "P"),
    (4, "002", dt.date(2026, 1, 31), "1", " z017 ", "nan", 59, "n", None, "R"),
    (5, "003", dt.date(2026, 1, 15), " 1 ", "A00", None, 45, " N", "None", "X"),
    (6, " 004", dt.date(2026, 1, 20), "1", "99401", None, 29, "N", "PRIVADO", "D"),
    (7, "AB5", dt.date(2026, 2, 11), "2", "96150.01", "MUJERES", 40, "N", "SIS", "D"),
    (8, "006", dt.date(2027, 1, 8), "1", "99401", None, 60, "R", "SIS", None),
    (9, None, dt.date(2026, 2, 12), "2", "99801", "TA", 50, "C", None, "D"),
]


def _record(seq, doc, date, mes, code, value, age, cond, payer, diag):
    return {
        "row_seq": seq,
        "Fecha_Atencion": date,
        "Anio": date.year if date else None,
        "Mes": mes,
        "Nombre_Establecimiento": "CENTRO DE SALUD UNO ",
        "Codigo_Item": code,
        "Descripcion_Item": f"ACTIVIDAD {code.strip().upper()}",
        "Valor_Lab": value,
        "Tipo_Diagnostico": diag,
        "Id_Condicion_Servicio": cond,
        "Descripcion_Financiador": payer,
        "Numero_Documento_Paciente": doc,
        "Apellido_Paterno_Paciente": "PAT",
        "Apellido_Materno_Paciente": "MAT",
        "Nombres_Paciente": f"NOM{seq}",
        "Genero": "F",
        "Edad_Reg": age,
        "Anio_Actual_Paciente": age,
        "Fecha_Ultima_Regla": "2025-12-01" if seq == 1 else None,
        "Apellido_Paterno_Personal": "APE",
        "Apellido_Materno_Personal": "SEG",
        "Nombres_Personal": "PROF",
        "Lote": "L1",
        "Num_Pag": 1,
        "Num_Reg": seq,
    }


def edge_visits(spark):
    rows = [_record(*r) for r in EDGE_ROWS]
    return spark.createDataFrame([tuple(r[f.name] for f in VISITS_SCHEMA.fields) for r in rows], VISITS_SCHEMA)


def edge_register(spark):
    """The same records as workbook rows of one file, dates as text."""
    rows = []
    for r in EDGE_ROWS:
        rec = _record(*r)
        rec["source_file"] = "exports/2026-02/E01_202602_a.xlsx"
        rec["file_modified_at"] = dt.datetime(2026, 3, 1, 8, 30)
        rec["sheet_row"] = r[0] + 1
        rec["Fecha_Atencion"] = rec["Fecha_Atencion"].isoformat()
        rows.append(tuple(rec[f.name] for f in REGISTER_SCHEMA.fields))
    return spark.createDataFrame(rows, REGISTER_SCHEMA)
