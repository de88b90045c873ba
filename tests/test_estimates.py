"""Estimates against exact answers computed by DuckDB over the same tables."""

import pytest

from carelens import jobs
from carelens.plans import audits
from carelens.plans import sqltext as sq

from helpers import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_distinct_patients_per_facility_within_five_percent(spark, sf001, con):
    exact = dict(con.execute(
        f"SELECT {sq.strip('Nombre_Establecimiento')}, count(DISTINCT {sq.valid_id()}) FROM service_records GROUP BY 1"
    ).fetchall())
    got = {r.facility: r.patients_est for r in jobs.approx_patients_by_facility(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_distinct_patients_per_month_within_five_percent(spark, sf001, con):
    exact = dict(con.execute(
        f"SELECT date_trunc('month', Fecha_Atencion)::DATE, count(DISTINCT {sq.valid_id()}) FROM service_records "
        "WHERE Fecha_Atencion IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r.month: r.patients_est for r in jobs.approx_monthly_patients(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_frequent_codes_cover_every_code_above_one_percent(spark, sf001, con):
    total = con.execute("SELECT count(*) FROM service_records").fetchone()[0]
    exact = dict(con.execute(
        f"SELECT upper({sq.strip('Codigo_Item')}), count(*) FROM service_records WHERE Codigo_Item IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r.code: r.services_est for r in jobs.approx_top_codes(spark, sf001).collect()}
    assert {c for c, n in exact.items() if n > 0.01 * total} <= set(got)
    for c, n in got.items():
        assert exact[c] >= 0.005 * total
        assert abs(n - exact[c]) <= 0.001 * total


def test_age_quartiles_rank_within_one_percent(spark, sf001, con):
    ages = {}
    for fac, age in con.execute(
        f"SELECT {sq.strip('Nombre_Establecimiento')}, Anio_Actual_Paciente FROM service_records WHERE Anio_Actual_Paciente IS NOT NULL"
    ).fetchall():
        ages.setdefault(fac, []).append(age)
    for r in jobs.approx_age_quartiles(spark, sf001).collect():
        values = sorted(ages[r.facility])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            target = max(0, int(-(-q * n // 1)) - 1)
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n


def test_sampled_progress_close_to_exact(spark, sf01):
    exact = jobs.audit_latest_summary(spark, sf01).first()
    est = jobs.sampled_progress_estimate(spark, sf01).first()
    assert 0 < est.sampled < exact.patients
    if exact.patients >= 1000:
        assert abs(est.mean_progress_est - exact.mean_progress) <= 3.0


def test_learned_codes_on_held_out_records(spark, sf001):
    from pyspark.sql import functions as F

    from carelens.plans import identity

    visits = jobs.visits(spark, sf001).where(F.col("Codigo_Item").isNotNull())
    held = F.pmod(F.xxhash64("row_seq"), F.lit(5)) == 0
    learned = identity.learn_codes(visits.where(~held))
    test_rows = visits.where(held).withColumn("Codigo_Item", F.lit(None).cast("string"))
    filled = identity.fill_codes(test_rows, learned).join(
        visits.select("row_seq", F.upper(F.trim("Codigo_Item")).alias("truth")), "row_seq"
    )
    stats = filled.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("filled_code").alias("filled"),
        F.count_if(F.col("filled_code") == F.col("truth")).alias("right"),
    ).first()
    assert stats.filled >= 0.95 * stats.n
    assert stats.right >= 0.95 * stats.filled
    majority = visits.groupBy(F.upper(F.trim("Codigo_Item"))).count().agg(F.max("count")).first()[0]
    assert stats.right / stats.n > majority / visits.count()


def test_summary_of_empty_cohort_has_nulls(spark, sf001):
    from carelens.operators.audit import AgeBand

    audit = audits.latest_audit(jobs.visits(spark, sf001), jobs.catalog(spark, sf001, "latest"), band=AgeBand(200, 300))
    s = audits.latest_summary(audit).first()
    assert (s.patients, s.complete, s.mean_progress, s.rating) == (0, 0, None, None)


def test_code_fill_keeps_every_record_once(spark, sf001):
    from pyspark.sql import functions as F

    out = jobs.code_from_description(spark, sf001)
    n = jobs.visits(spark, sf001).count()
    stats = out.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("row_seq").alias("ids")).first()
    assert stats.rows == stats.ids == n
    recorded = out.where(F.col("code_source") == "recorded")
    assert recorded.where(F.col("filled_code") != F.upper(F.trim("Codigo_Item"))).count() == 0
