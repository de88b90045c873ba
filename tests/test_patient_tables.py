"""Look-ups in the dashboard cube, found documents, the research extract and the return forecast."""

import datetime as dt
import hashlib
import hmac
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelens import jobs
from carelens.operators.filters import DashboardSelection
from carelens.plans import cube, dashboard, forecast, history, research, unidentified
from carelens.schema import VISITS_SCHEMA
from helpers import duck, norm, rows_of, sort_key, sql_rows

START = dt.date(2026, 7, 1)
# Made up for the test.
SECRET = b"a secret of the tests"


def records(spark, *rows):
    """Service records with the given columns and null elsewhere."""
    return spark.createDataFrame([tuple(({"row_seq": i} | r).get(f.name) for f in VISITS_SCHEMA) for i, r in enumerate(rows)], VISITS_SCHEMA)


def test_cube_answers_selections(spark, sf0001, tmp_path):
    visits = jobs.visits(spark, sf0001)
    table = cube.write_cube(visits, str(tmp_path))
    facility, item = visits.groupBy("Nombre_Establecimiento", "Codigo_Item").count().dropna().orderBy(F.desc("count")).first()[:2]
    assert rows_of(cube.look_up(table)) == rows_of(dashboard.dashboard_kpis(visits))
    for month in (3, 10):
        selection = DashboardSelection(facilities=(facility,), codes=(item,), months=(month,))
        expected = [r for r in rows_of(dashboard.dashboard_kpis(visits, selection)) if r[0]]
        assert rows_of(cube.look_up(table, facility, item, month)) == expected
    assert rows_of(cube.look_up(table, "no such facility")) == []


def test_cube_of_no_records_is_empty(spark, tmp_path):
    assert cube.write_cube(records(spark), str(tmp_path)).count() == 0


def test_cube_counts_a_patient_within_one_task_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(cube, "RECORDS_PER_TASK", 2, raising=False)
    # Made-up documents; the last row has none.
    documents = [f"4{i:07d}" for i in range(20)] + ["40000000", None]
    seen = [{"Nombre_Establecimiento": f"F{i % 2}", "Codigo_Item": "Z019", "Numero_Documento_Paciente": d} for i, d in enumerate(documents)]
    table = cube.dashboard_cube(records(spark, *seen))
    plan = table._jdf.queryExecution().sparkPlan().toString()
    assert "Expand" not in plan and "RepartitionByExpression" in table._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.facility, r.item): (r.services, r.patients) for r in table.collect()} == {
        (None, None): (22, 20), (None, "Z019"): (22, 20), ("F0", None): (11, 10), ("F0", "Z019"): (11, 10), ("F1", None): (11, 10), ("F1", "Z019"): (11, 10),
    }


def test_history_is_replaced_not_doubled(spark, sf0001, tmp_path):
    tables = jobs.visits(spark, sf0001), jobs.register(spark, sf0001)
    first = rows_of(history.publish_care_history(*tables, str(tmp_path)))
    assert sorted(rows_of(history.publish_care_history(*tables, str(tmp_path))), key=sort_key) == sorted(first, key=sort_key)


def test_found_documents_are_filled_in(spark, tmp_path):
    def person(document, name="Ana", age=40, sex="F"):
        names = {"Apellido_Paterno_Paciente": "Ríos", "Apellido_Materno_Paciente": " paz", "Nombres_Paciente": name}
        return names | {"Numero_Documento_Paciente": document, "Anio_Actual_Paciente": age, "Genero": sex}

    visits = records(
        spark,
        person("00000012"), person("00000012", age=41),  # one patient, seen twice
        person("7", "Eva"), person(" 8", "Eva"), person("X9", "Ida"),
        person(None), person("000", age=42), person(" \t", age=43),  # rows 5 to 7: found, found, too old
        person("0", "EVA "), person("0", "Ida"), person(None, ""), person(None, age=None), person("0", sex="M"),
    )
    filled, report = unidentified.fill_missing_documents(visits, str(tmp_path / "out"))
    assert sorted(report.collect()) == [
        (5, 1, "00000012"), (6, 1, "00000012"), (7, 0, None), (8, 2, None), (9, 0, None), (10, 0, None), (11, 0, None), (12, 0, None),
    ]
    expected = visits.withColumn("Numero_Documento_Paciente", F.when(F.col("row_seq").isin(5, 6), "00000012").otherwise(F.col("Numero_Documento_Paciente")))
    assert filled.columns == visits.columns
    assert filled.orderBy("row_seq").collect() == expected.orderBy("row_seq").collect()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_research_extract(spark, sf001, odd_dir, tmp_path, name):
    folder = {"sf0.01": sf001, "odd": odd_dir}[name]
    got = research.publish_research_extract(jobs.visits(spark, folder), SECRET, str(tmp_path))
    columns, expected = sql_rows(duck(folder), research.RESEARCH_EXTRACT_SQL)
    assert got.columns == columns
    hidden = [(hmac.new(SECRET, r[0].encode(), hashlib.sha256).hexdigest(), *r[1:]) for r in expected]
    assert Counter(tuple(map(norm, r)) for r in got.collect()) == Counter(hidden)


def test_secret_stays_out_of_the_plan_and_decides_the_pseudonyms(spark, sf0001):
    visits = jobs.visits(spark, sf0001)
    one, other = research.research_extract(visits, SECRET, 1), research.research_extract(visits, b"another", 1)
    plan = one._jdf.queryExecution().toString()
    assert SECRET.decode() not in plan and SECRET.hex() not in plan.lower()
    patients = [{r.patient for r in t.select("patient").distinct().collect()} for t in (one, other)]
    assert len(patients[0]) == len(patients[1]) and not patients[0] & patients[1]


def test_forecast_ranks_patients_and_ignores_what_comes_later(spark, sf001, tmp_path):
    visits = jobs.visits(spark, sf001)
    rows = forecast.return_forecast(visits, START, str(tmp_path / "all")).collect()
    scores = {r.id: r.score for r in rows}
    earlier = forecast.return_forecast(visits.where(F.col("Fecha_Atencion") < START), START, str(tmp_path / "earlier")).collect()
    assert {r.id: r.score for r in earlier} == pytest.approx(scores, abs=2e-6) and not any(r.returned for r in earlier)
    back, away = [r.score for r in rows if r.returned], [r.score for r in rows if not r.returned]
    assert min(len(back), len(away)) >= 100 and all(0 <= s <= 1 for s in scores.values())
    wins = sum((b > a) + (b == a) / 2 for b in back for a in away)
    assert wins / len(back) / len(away) >= 0.75
    assert abs(sum(scores.values()) / len(rows) - len(back) / len(rows)) <= 0.1


def test_forecast_of_little_history(spark, tmp_path):
    def visit(document, day):
        return {"Numero_Documento_Paciente": document, "Fecha_Atencion": day}

    few = records(spark, visit("1", dt.date(2026, 6, 30)), visit(" 1", START), visit("2", START), visit("3", None), visit("0", dt.date(2026, 1, 1)))
    assert [tuple(r) for r in forecast.return_forecast(few, START, str(tmp_path / "few")).collect()] == [("1", 0.5, True)]
    assert forecast.return_forecast(records(spark), START, str(tmp_path / "none")).count() == 0
