"""Entry points that refresh every output of the dashboard or of both audits.

Each refresh computes its tables once, writes them as Parquet under an output
folder, and derives the summaries and reports from the written tables rather
than recomputing the plans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.filters import DashboardSelection
from ..operators.ranking import top_groups
from . import audits, dashboard
from . import sqltext as sq


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def refresh_dashboard(visits: DataFrame, output: str) -> DataFrame:
    """Writes the indicators, the four breakdowns, the staff workload with its total
    and the patient roster under ``output``; returns the indicators with the row
    count of each written table.

    Each output scans only its own columns of the export, two or three for most.
    """
    tables = {
        "kpis": dashboard.dashboard_kpis(visits),
        "top_activities": dashboard.top_activities(visits),
        "top_facilities": dashboard.top_facilities(visits),
        "top_payers": dashboard.top_payers(visits),
        "diagnosis_counts": dashboard.diagnosis_counts(visits),
        "staff_workload_total": dashboard.staff_workload_total(visits),
        "patient_roster": dashboard.patient_roster(visits),
    }
    written = {name: _write(df, f"{output}/{name}") for name, df in tables.items()}
    counts = {
        "top_rows": "top_activities",
        "facility_rows": "top_facilities",
        "payer_rows": "top_payers",
        "diagnosis_rows": "diagnosis_counts",
        "staff_rows": "staff_workload_total",
        "roster_rows": "patient_roster",
    }
    out = written["kpis"]
    for col, name in counts.items():
        out = out.crossJoin(written[name].agg(F.count(F.lit(1)).alias(col)))
    return out


def refresh_selection(visits: DataFrame, codes: DataFrame, output: str, selection: DashboardSelection = DashboardSelection(months=(3,)), facilities: int = 8) -> DataFrame:
    """Rebuilds the dashboard for the busiest ``facilities``, the item codes in the column ``code``
    and a selection, by default March, and returns every breakdown in one table. Dates outside
    the selected month are refused by the selection.

    The selected rows are written once under ``output``; each breakdown, the indicators and the
    patient roster are tables computed from them. A null value is a group of its own.
    """
    busiest = top_groups(visits.where(F.col("Nombre_Establecimiento").isNotNull()), "Nombre_Establecimiento", facilities)
    chosen = (
        selection.apply(visits)
        .join(F.broadcast(busiest.select("Nombre_Establecimiento")), "Nombre_Establecimiento", "left_semi")
        .join(codes.select(F.col("code").alias("Codigo_Item")).distinct(), "Codigo_Item", "left_semi")
    )
    rows = _write(chosen, f"{output}/rows")
    none = F.lit(None).cast("string")
    staff = dashboard.staff_workload_total(rows).where("NOT is_total")
    tables = {
        "activity": dashboard.top_activities(rows).select(F.col("Descripcion_Item").alias("value"), none.alias("given_names"), "Cant"),
        "facility": dashboard.top_facilities(rows).select("Nombre_Establecimiento", none, "Cant"),
        "payer": dashboard.top_payers(rows).select("Descripcion_Financiador", none, "Cant"),
        "diagnosis": dashboard.diagnosis_counts(rows).select("Tipo_Diagnostico", none, "Cant"),
        "staff": staff.select("Apellido_Paterno_Personal", "Nombres_Personal", "Total_Atenciones"),
        "total": rows.agg(F.count(F.lit(1)).alias("n")).where("n > 0").select(F.lit("TOTAL GENERAL"), none, "n"),
    }
    _write(dashboard.dashboard_kpis(rows), f"{output}/kpis")
    _write(dashboard.patient_roster(rows), f"{output}/patient_roster")
    written = [
        _write(t.toDF("value", "given_names", "services").select(F.lit(name).alias("breakdown"), "*"), f"{output}/{name}")
        for name, t in tables.items()
    ]
    return reduce(DataFrame.unionByName, written)


def refresh_audits(
    spark: SparkSession, visits: DataFrame, register: DataFrame, latest_catalog: DataFrame, first_catalog: DataFrame, output: str
) -> DataFrame:
    """Writes both audits, their CSV reports and summaries under ``output``; returns
    one summary row per package."""
    latest = _write(audits.latest_audit(visits, latest_catalog), f"{output}/audit_latest")
    first = _write(audits.first_audit(register, first_catalog), f"{output}/audit_first")
    audits.export_latest_csv(latest, latest_catalog, f"{output}/audit_latest.csv")
    audits.export_first_csv(first, first_catalog, f"{output}/audit_first.csv")
    latest_summary = _write(audits.latest_summary(latest), f"{output}/audit_latest_summary")
    first_summary = _write(audits.first_summary(first), f"{output}/audit_first_summary")
    return latest_summary.select(F.lit("latest").alias("package"), "patients", "complete", "mean_progress").unionByName(
        first_summary.select(F.lit("first").alias("package"), "patients", "complete", "mean_progress")
    )


def _refresh_sql():
    from . import audits as au
    from . import dashboard as da

    counts = {
        "top_rows": da.TOP_ACTIVITIES_SQL,
        "facility_rows": da.TOP_FACILITIES_SQL,
        "payer_rows": da.TOP_PAYERS_SQL,
        "diagnosis_rows": da.DIAGNOSIS_COUNTS_SQL,
        "staff_rows": da.STAFF_WORKLOAD_TOTAL_SQL,
        "roster_rows": da.PATIENT_ROSTER_SQL,
    }
    extra = ",\n".join(f"(SELECT count(*) FROM ({sql}))::BIGINT AS {name}" for name, sql in counts.items())
    dashboard_sql = f"SELECT k.*, {extra} FROM ({da.DASHBOARD_KPIS_SQL}) k"
    audits_sql = (
        f"SELECT 'latest' AS package, patients, complete, mean_progress FROM ({au.AUDIT_LATEST_SUMMARY_SQL})\n"
        f"UNION ALL SELECT 'first', patients, complete, mean_progress FROM ({au.AUDIT_FIRST_SUMMARY_SQL})"
    )
    return dashboard_sql, audits_sql


# Reference SQL (DuckDB): the refresh results restated from the reports' own SQL.
DASHBOARD_REFRESH_SQL, AUDIT_REFRESH_SQL = _refresh_sql()

_TOP = "SELECT '{name}' AS breakdown, {column} AS value, NULL::VARCHAR AS given_names, count(*)::BIGINT AS services FROM s GROUP BY 2"

DASHBOARD_SELECTION_REFRESH_SQL = f"""
WITH s AS (
  SELECT * FROM service_records
  WHERE Nombre_Establecimiento IN (
      SELECT Nombre_Establecimiento FROM service_records WHERE Nombre_Establecimiento IS NOT NULL
      GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 8)
    AND Codigo_Item IN (SELECT code FROM care_items) AND {sq.strip('Mes')} IN ('3', '03', '3.0')
    AND month(Fecha_Atencion) = 3 AND year(Fecha_Atencion) = (SELECT coalesce(min(Anio), 2026) FROM service_records))
(SELECT * FROM ({_TOP.format(name='activity', column='Descripcion_Item')}) ORDER BY services DESC, value NULLS LAST LIMIT 6)
UNION ALL (SELECT * FROM ({_TOP.format(name='facility', column='Nombre_Establecimiento')}) ORDER BY services DESC, value NULLS LAST LIMIT 6)
UNION ALL SELECT * FROM (
  SELECT * FROM ({_TOP.format(name='payer', column='Descripcion_Financiador')}) ORDER BY services DESC, value NULLS LAST LIMIT 6)
  WHERE {sq.strip('value')} != 'None'
UNION ALL ({_TOP.format(name='diagnosis', column='Tipo_Diagnostico')})
UNION ALL (SELECT 'staff', Apellido_Paterno_Personal, Nombres_Personal, count(*) FROM s GROUP BY 2, 3)
UNION ALL (SELECT 'total', 'TOTAL GENERAL', NULL, count(*) FROM s HAVING count(*) > 0)"""
