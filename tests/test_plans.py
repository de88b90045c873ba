"""Physical-plan checks: pushed filters, pruned columns, broadcast catalog, no
Python evaluation in the reports, and results that do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from carelens import jobs
from carelens.operators.ranking import number_rows
from carelens.plans import audits, dashboard

from helpers import rows_of, sort_key


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_audit_pushes_the_age_band_and_broadcasts_the_catalog(spark, sf001):
    df = audits.latest_audit(jobs.visits(spark, sf001), jobs.catalog(spark, sf001, "latest"))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "GreaterThanOrEqual(Anio_Actual_Paciente,30)" in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_indicator_scan_reads_only_two_columns(spark, sf001):
    text = _plan(jobs.dashboard_kpis(spark, sf001))
    assert "ReadSchema: struct<Id_Condicion_Servicio:string,Numero_Documento_Paciente:string>" in (
        jobs.dashboard_kpis(spark, sf001)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    )
    assert "PythonUDF" not in text


@pytest.mark.parametrize("name", ["audit_latest", "dashboard_kpis", "staff_workload_total", "patient_care_episodes"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    from carelens.plans import trends

    visits = jobs.visits(spark, sf001)
    fn = {
        "audit_latest": lambda v: audits.latest_audit(v, jobs.catalog(spark, sf001, "latest")),
        "dashboard_kpis": dashboard.dashboard_kpis,
        "staff_workload_total": dashboard.staff_workload_total,
        "patient_care_episodes": trends.patient_care_episodes,
    }[name]
    a = sorted(rows_of(fn(visits)), key=sort_key)
    b = sorted(rows_of(fn(visits.repartition(13, "Codigo_Item"))), key=sort_key)
    assert a == b


def test_number_rows_matches_a_sorted_enumeration(spark):
    df = spark.range(0, 5000, 1, 7).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g")
    )
    numbered = number_rows(df, [F.desc("g"), F.asc("k")]).collect()
    expected = sorted(((r.g, r.k) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    got = sorted(numbered, key=lambda r: r.listing_no)
    assert [r.listing_no for r in got] == list(range(1, 5001))
    assert [(r.g, r.k) for r in got] == expected


def test_report_properties(spark, sf001):
    visits = jobs.visits(spark, sf001)
    services = visits.count()
    total = [r for r in dashboard.staff_workload_total(visits).collect() if r.is_total][0]
    assert total.Total_Atenciones == services
    size = dashboard.roster_size(visits).first()
    assert dashboard.patient_roster(visits).count() == size.all_patients
    assert dashboard.staff_patient_roster(visits).count() == size.staff_patients
    scores = jobs.audit_latest_scores(spark, sf001)
    assert scores.where((F.col("Realizados") + F.col("Faltan")) != 30).count() == 0
    s = jobs.audit_latest_summary(spark, sf001).first()
    assert s.complete + s.in_progress + s.critical == s.patients == scores.count()
    gaps = jobs.care_gaps_latest(spark, sf001).count()
    assert gaps == scores.agg(F.sum("Faltan")).first()[0]


def test_each_audit_shuffles_its_records_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        latest = audits.latest_audit(jobs.visits(spark, sf001), jobs.catalog(spark, sf001, "latest"))
        first = audits.first_audit(jobs.register(spark, sf001), jobs.catalog(spark, sf001, "first"))
        for df in (latest, first):
            plan = _plan(df)
            assert plan.count("Exchange hashpartitioning") == 1, plan
            assert "BroadcastExchange" in plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("job", [jobs.audit_latest_summary, jobs.audit_latest_scores, jobs.item_coverage_latest, jobs.overdue_items])
def test_counting_reports_carry_no_text(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


@pytest.mark.parametrize(
    "job", [jobs.patient_care_episodes, jobs.facility_month_over_month, jobs.approx_top_codes, jobs.staff_patient_counts]
)
def test_one_scan(spark, sf001, job):
    assert _plan(job(spark, sf001)).count("FileScan parquet") == 1
