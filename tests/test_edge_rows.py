"""Reports over hand-made rows whose answers are worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelens.operators.filters import DashboardSelection
from carelens.plans import audits, dashboard
from carelens.sources.parquet import read_catalog

from fixture_rows import edge_register, edge_visits


@pytest.fixture(scope="module")
def visits(spark):
    return edge_visits(spark)


@pytest.fixture(scope="module")
def latest_catalog(spark, sf0001):
    return read_catalog(spark, f"{sf0001}/care_items.parquet", "latest")


@pytest.fixture(scope="module")
def first_catalog(spark, sf0001):
    return read_catalog(spark, f"{sf0001}/care_items.parquet", "first")


def test_indicators_without_selection(visits):
    r = dashboard.dashboard_kpis(visits).first()
    assert (r.services, r.patients, r.new_patients, r.continuing_patients) == (9, 5, 3, 1)
    assert r.capture_ratio == pytest.approx(0.6)


def test_one_month_limits_dates_to_the_base_year(visits):
    sel = DashboardSelection(months=(1,)).apply(visits)
    assert sorted(r.row_seq for r in sel.collect()) == [1, 2, 4, 5, 6]


def test_two_months_span_every_year(visits):
    sel = DashboardSelection(months=(1, 2)).apply(visits)
    assert sorted(r.row_seq for r in sel.collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 9]


def test_explicit_range_inside_the_month(visits):
    sel = DashboardSelection(months=(1,), start=dt.date(2026, 1, 10), end=dt.date(2026, 1, 20)).apply(visits)
    assert sorted(r.row_seq for r in sel.collect()) == [2, 5, 6]


def test_month_out_of_range_is_rejected(visits):
    with pytest.raises(ValueError):
        DashboardSelection(months=(13,)).apply(visits)


def test_empty_selection_gives_a_row_of_zeros(visits):
    r = dashboard.dashboard_kpis(visits.limit(0)).first()
    assert tuple(r) == (0, 0, 0, 0, 0.0)


def test_roster_takes_untrimmed_digit_documents(visits):
    got = [(r.listing_no, r.Numero_Documento_Paciente, r.Fecha_Ultima_Regla) for r in dashboard.patient_roster(visits).collect()]
    assert sorted(got) == [(1, "001", "01-12-2025"), (2, "002", ""), (3, "003", ""), (4, "006", "")]


def test_payers_drop_null_and_none_after_ranking(visits):
    got = sorted((r.rank, r.Descripcion_Financiador, r.Cant) for r in dashboard.top_payers(visits).collect())
    assert got == [(1, "SIS", 5), (4, "PRIVADO", 1)]


def test_diagnosis_decoded_after_grouping(visits):
    got = {(r.Tipo_Diagnostico, r.label, r.Cant) for r in dashboard.diagnosis_counts(visits).collect()}
    assert got == {
        ("D", "Definitivo", 4), ("d", "Definitivo", 1), ("P", "Presuntivo", 1),
        ("R", "Repetitivo", 1), ("X", "X", 1), (None, "None", 1),
    }


def test_staff_total_row(visits):
    rows = dashboard.staff_workload_total(visits).collect()
    total = [r for r in rows if r.is_total]
    assert len(total) == 1 and total[0].Total_Atenciones == 9 and total[0].label == "TOTAL GENERAL"
    assert dashboard.staff_workload_total(visits.limit(0)).count() == 0


def test_latest_audit_items_and_cells(visits, latest_catalog):
    audit = {r.Numero_Documento_Paciente: r for r in audits.latest_audit(visits, latest_catalog).collect()}
    assert {k: v.Realizados for k, v in audit.items()} == {"001": 2, "002": 1, "003": 0, "AB5": 1, "None": 1}
    assert audit["001"].item_01 == "05/01/2026 (1)"
    assert audit["001"].item_03 == "03/02/2026 (RSA)"
    assert audit["002"].item_04 == "31/01/2026"
    assert audit["003"].item_01 == "❌"
    assert all(v.Realizados + v.Faltan == 30 for v in audit.values())
    s = audits.latest_summary(audits.latest_audit(visits, latest_catalog)).first()
    assert s.patients == 5 and s.mean_progress == pytest.approx(3.32) and s.rating == "poor"


def test_first_audit_over_workbook_rows(spark, first_catalog):
    audit = {r.Numero_Documento_Paciente: r for r in audits.first_audit(edge_register(spark), first_catalog).collect()}
    assert {k: v.Realizados for k, v in audit.items()} == {"001": 2, "AB5": 1, None: 0}
    assert audit["001"].item_02 == "05/01/2026 (1)"
    assert audit["001"].item_06 == "10/01/2026"


def test_audit_scores_band_counts_sum_to_patients(visits, latest_catalog):
    s = audits.latest_summary(audits.latest_audit(visits, latest_catalog)).first()
    assert s.complete + s.in_progress + s.critical == s.patients


def test_calendar_spellings_and_month_names(visits):
    from carelens.operators.filters import filter_month_names, with_calendar

    first = {r.row_seq: (r.Mes_Num, r.Mes_Nombre) for r in with_calendar(visits, "first").collect()}
    latest = {r.row_seq: r.Mes_Nombre for r in with_calendar(visits, "latest").collect()}
    assert first[1] == (1, "Enero") and latest[3] == "FEBRERO"
    assert sorted(r.row_seq for r in filter_month_names(visits, ["febrero"]).collect()) == [3, 7, 9]
    assert filter_month_names(visits, []).count() == 9
    with pytest.raises(ValueError):
        filter_month_names(visits, ["Brumario"])


def test_staff_drill_down(visits):
    from carelens.operators.filters import filter_staff

    assert filter_staff(visits, " APE ", "").count() == 9
    assert filter_staff(visits, "APE", "OTHER").count() == 0
    roster = dashboard.staff_patients(visits, DashboardSelection(months=(2,)), "APE", "PROF").collect()
    assert sorted(r.Numero_Documento_Paciente for r in roster) == ["001"]


def test_one_month_over_text_dates(spark):
    from pyspark.sql import functions as F

    reg = edge_register(spark)
    sel = DashboardSelection(months=(1,)).apply(reg)
    assert sorted(r.sheet_row - 1 for r in sel.collect()) == [1, 2, 4, 5, 6]
    # Made-up unreadable dates: no style parses any value, so the date condition is skipped.
    junk = reg.withColumn("Fecha_Atencion", F.lit("sin fecha"))
    assert sorted(r.sheet_row - 1 for r in DashboardSelection(months=(1,)).apply(junk).collect()) == [1, 2, 4, 5, 6, 8]


def test_copies_need_equal_values_in_the_same_columns(spark, visits):
    from pyspark.sql import functions as F

    from carelens.plans.quality import duplicate_records

    base = visits.where(F.col("row_seq") == 1)
    copy = base.withColumn("row_seq", F.lit(10).cast("long"))
    # Made-up rows: the same text moved from one column into the next, with a null left behind.
    shifted = base.withColumn("row_seq", F.lit(11).cast("long")).withColumn("Lote", F.lit(None).cast("string")).withColumn(
        "Num_Pag", F.lit(None).cast("int")
    )
    shifted2 = base.withColumn("row_seq", F.lit(12).cast("long")).withColumn("Apellido_Materno_Personal", F.lit("L1")).withColumn(
        "Lote", F.lit(None).cast("string")
    )
    got = [tuple(r) for r in duplicate_records(base.unionByName(copy).unionByName(shifted).unionByName(shifted2)).collect()]
    assert got == [(1, 2, 10)]


def test_service_date_column_is_found_by_name(spark):
    from carelens.operators.filters import service_date_column

    df = spark.createDataFrame([(1, "2026-01-01", "2026-01-02")], "id int, Fecha_Ultima_Regla string, fecha_atencion string")
    assert service_date_column(df) == "fecha_atencion"
    assert service_date_column(df.drop("fecha_atencion")) is None


def test_base_year_rules(spark, visits):
    from carelens.operators.filters import base_year

    assert base_year(visits).first().base_year == 2026
    assert base_year(visits.drop("Anio")).first().base_year == 2026
    assert base_year(visits.limit(0)).first().base_year == 2026
    texts = spark.createDataFrame([("2025",), ("dos mil",)], "Anio string")
    assert base_year(texts).first().base_year == 2026
    assert base_year(spark.createDataFrame([("2025",), ("2027",)], "Anio string")).first().base_year == 2025


def test_exports_without_optional_columns(spark, visits):
    bare = visits.drop("Nombres_Personal", "Nombres_Paciente", "Fecha_Ultima_Regla")
    assert [(r.label, r.Total_Atenciones) for r in dashboard.staff_workload_total(bare).collect()] == [("APE", 9), ("TOTAL GENERAL", 9)]
    assert dashboard.staff_workload_total(bare.drop("Apellido_Paterno_Personal")).count() == 0
    roster = dashboard.patient_roster(bare).collect()
    assert roster and {(r.Nombres_Paciente, r.Apellido_Paterno_Paciente, r.Fecha_Ultima_Regla) for r in roster} == {(None, "PAT", "")}
    timed = visits.withColumn("Fecha_Ultima_Regla", F.to_timestamp("Fecha_Ultima_Regla"))
    assert dashboard.patient_roster(timed).first().Fecha_Ultima_Regla == "01-12-2025"


@pytest.mark.parametrize("start, end", [((2026, 2, 1), None), ((2026, 1, 5), (2026, 2, 1)), ((2025, 1, 5), (2026, 1, 9))])
def test_dates_outside_the_selected_month_are_refused(start, end):
    with pytest.raises(ValueError, match="selected month"):
        DashboardSelection(months=(1,), start=dt.date(*start), end=end and dt.date(*end))


def test_follow_up_reports(visits, latest_catalog):
    from carelens.plans import followup

    history = [tuple(r) for r in followup.month_end_history(visits, latest_catalog).orderBy("month").collect()]
    assert [(r[0].month, r[1], r[3]) for r in history] == [(1, 3, 0), (2, 5, 0)]
    scores = audits.latest_scores(visits, latest_catalog).agg(F.sum("Realizados"), F.avg("Avance")).first()
    assert (history[-1][2], history[-1][4]) == (scores[0], pytest.approx(scores[1]))
    retained = {(r.first_month.isoformat(), r.months_since): (r.patients, r.started) for r in followup.new_patient_retention(visits).collect()}
    assert retained == {("2026-01-01", 0): (4, 4), ("2026-01-01", 1): (1, 4), ("2027-01-01", 0): (1, 1)}
    again = visits.withColumn("Id_Condicion_Servicio", F.lit("N"))
    conflicts = [tuple(r) for r in followup.new_patient_flag_conflicts(again).orderBy("row_seq").collect()]
    assert conflicts == [
        (2, "001", dt.date(2026, 1, 10), dt.date(2026, 1, 5)), (3, "001", dt.date(2026, 2, 3), dt.date(2026, 1, 10)),
    ]
