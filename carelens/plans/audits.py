"""Care-package audits and the reports derived from them.

``latest_audit`` lists every cohort patient with the latest evidence of each
catalog item; ``first_audit`` lists the patients of the workbook exports with a
matched record and the first evidence of each item in file order. The other
functions summarise, rank or unfold those audits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip
from ..operators import audit as A
from ..operators.filters import AuditSelection
from ..operators.ranking import number_rows
from ..schema import item_column
from ..sources.parquet import catalog_items
from . import sqltext as sq


def clean_records(visits: DataFrame) -> DataFrame:
    """Service records as the latest-evidence audit reads them: trimmed facility,
    trimmed upper-case code, trimmed value ('' for null), month number and name."""
    from ..functions.text import clean_code, clean_value, month_name_upper

    m = F.month("Fecha_Atencion")
    return visits.select(
        "row_seq",
        strip("Nombre_Establecimiento").alias("Nombre_Establecimiento"),
        clean_code("Codigo_Item").alias("Codigo_Item"),
        clean_value("Valor_Lab").alias("Valor_Lab"),
        "Fecha_Atencion",
        m.alias("Mes_Num"),
        month_name_upper(m).alias("Mes_Nombre"),
    )


def _positions(catalog: DataFrame) -> list[int]:
    return [p for p, _, _, _ in catalog_items(catalog)]


def latest_audit_wide(
    visits: DataFrame,
    catalog: DataFrame,
    selection: AuditSelection = AuditSelection(),
    band: A.AgeBand = A.ADULT,
) -> tuple[DataFrame, list[int]]:
    """The audit before layout: one row per patient with a profile and evidence structs."""
    positions = _positions(catalog)
    rows = selection.apply(visits.where(band.predicate()))
    cohort = A.latest_cohort_records(rows, band)
    return A.latest_audit_wide(cohort, catalog, positions), positions


def latest_audit(visits: DataFrame, catalog: DataFrame, selection: AuditSelection = AuditSelection(), band: A.AgeBand = A.ADULT) -> DataFrame:
    """The 44-column latest-evidence audit, one row per cohort patient."""
    wide, positions = latest_audit_wide(visits, catalog, selection, band)
    return A.layout_latest(wide, positions)


def latest_audit_selected(visits: DataFrame, catalog: DataFrame, month: int = 3, band: A.AgeBand = A.ADULT) -> DataFrame:
    """The audit restricted to the busiest cohort facility and one month of any year."""
    cohort_rows = visits.where(band.predicate())
    fac = (
        cohort_rows.select(strip("Nombre_Establecimiento").alias("_facility"))
        .where(F.col("_facility").isNotNull())
        .groupBy("_facility")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("_facility"))
        .limit(1)
        .select("_facility")
    )
    chosen = cohort_rows.join(
        F.broadcast(fac), strip("Nombre_Establecimiento") == F.col("_facility"), "left_semi"
    ).where(F.month("Fecha_Atencion") == month)
    return latest_audit(chosen, catalog, band=band)


def latest_item_flags(
    visits: DataFrame, catalog: DataFrame, band: A.AgeBand = A.ADULT, profile: tuple[str, ...] = ()
) -> tuple[DataFrame, list[int]]:
    """Delivered items per cohort patient as bits, for reports that only count them."""
    positions = _positions(catalog)
    return A.latest_item_flags(A.latest_cohort_records(visits, band), catalog, positions, profile), positions


def latest_scores(visits: DataFrame, catalog: DataFrame, band: A.AgeBand = A.ADULT, profile: tuple[str, ...] = ()) -> DataFrame:
    """Item counts, progress and band per cohort patient, with the asked columns of its most recent record."""
    flags, positions = latest_item_flags(visits, catalog, band, profile)
    return A.latest_scores(flags, A.count_flags(positions), len(positions), tuple(f"profile.{c}" for c in profile))


def latest_summary(audit: DataFrame) -> DataFrame:
    return A.audit_summary(audit).select("patients", "complete", "in_progress", "critical", "mean_progress", "rating")


def ranking(audit: DataFrame) -> DataFrame:
    """Audit rows numbered by progress, highest first, then document ascending."""
    n = number_rows(audit, [F.desc("Avance"), F.asc("Numero_Documento_Paciente")])
    return n.select("listing_no", "Numero_Documento_Paciente", "Realizados", "Avance")


def _coverage_counts(flags: DataFrame, positions: list[int], keys: list[Column], patients: str) -> DataFrame:
    """Per group and position: the patients and how many of them have the item."""
    counts = flags.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(patients), *[F.count_if(A.has_item(p)).alias(f"c_{p}") for p in positions]
    )
    items = F.array(*[F.struct(F.lit(p).alias("position"), F.col(f"c_{p}").alias("covered")) for p in positions])
    return counts.select(*[c for c in counts.columns if not c.startswith("c_")], F.inline(items))


def item_coverage(visits: DataFrame, catalog: DataFrame, band: A.AgeBand = A.ADULT) -> DataFrame:
    """Share of cohort patients with evidence of each item."""
    flags, positions = latest_item_flags(visits, catalog, band)
    return _coverage_counts(flags, positions, [], "cohort_patients").join(catalog, "position").select(
        "position",
        "code",
        "label",
        "cohort_patients",
        "covered",
        F.round(F.try_divide(F.col("covered").cast("double"), F.col("cohort_patients").cast("double")), 4).alias("coverage"),
    )


def item_coverage_by_facility(visits: DataFrame, catalog: DataFrame, band: A.AgeBand = A.ADULT) -> DataFrame:
    flags, positions = latest_item_flags(visits, catalog, band, ("Nombre_Establecimiento",))
    facility = F.col("profile.Nombre_Establecimiento").alias("facility")
    return _coverage_counts(flags, positions, [facility], "patients").select(
        "facility", "position", "patients", "covered", F.round(F.col("covered") / F.col("patients"), 4).alias("coverage")
    )


def care_gaps(visits: DataFrame, catalog: DataFrame, band: A.AgeBand = A.ADULT) -> DataFrame:
    """One row per cohort patient and item without evidence."""
    flags, positions = latest_item_flags(visits, catalog, band, ("Nombre_Establecimiento",))
    missing = F.array_compact(F.array(*[F.when(~A.has_item(p), F.lit(p)) for p in positions]))
    gaps = flags.select(
        F.col("patient").alias("Numero_Documento_Paciente"),
        F.col("profile.Nombre_Establecimiento").alias("facility"),
        F.explode(missing).alias("position"),
    )
    return gaps.join(catalog, "position").select("Numero_Documento_Paciente", "position", "code", "label", "facility")


def overdue_items(visits: DataFrame, catalog: DataFrame, as_of: dt.date = dt.date(2026, 12, 31), band: A.AgeBand = A.ADULT) -> DataFrame:
    """Items whose latest evidence is more than 365 days before ``as_of``."""
    dates = A.latest_item_dates(A.latest_cohort_records(visits, band), catalog)
    days = F.datediff(F.lit(as_of), F.col("latest"))
    return dates.where(days > 365).select(
        F.col("patient").alias("Numero_Documento_Paciente"), "position", "latest", days.cast("int").alias("days_since")
    )


def progress_by_age(audit: DataFrame) -> DataFrame:
    a = F.col("Avance")
    return audit.groupBy("Anio_Actual_Paciente").agg(
        F.count(F.lit(1)).alias("patients"),
        A.mean_progress(a).alias("mean_progress"),
        F.count_if(a >= 99.9).alias("complete"),
    )


def progress_by_sex_payer(audit: DataFrame) -> DataFrame:
    a = F.col("Avance")
    return audit.groupBy("Genero", "Descripcion_Financiador").agg(
        F.count(F.lit(1)).alias("patients"),
        A.mean_progress(a).alias("mean_progress"),
        F.count_if(a < 50).alias("critical"),
    )


def sampled_progress(visits: DataFrame, catalog: DataFrame, fraction: float = 0.1, seed: int = 17, band: A.AgeBand = A.ADULT) -> DataFrame:
    """Mean progress estimated from a Bernoulli sample of cohort patients.

    The sample is drawn per patient with a hash of the patient key, before any
    matching, so only the sampled patients' records are joined and scored.
    """
    buckets = 1_000_000
    cut = int(round(fraction * buckets))
    patient = F.coalesce(F.col("Numero_Documento_Paciente"), F.lit("None"))
    sampled = visits.where(band.predicate()).where(F.pmod(F.xxhash64(patient, F.lit(seed)), F.lit(buckets)) < cut)
    return latest_scores(sampled, catalog, band).agg(F.count(F.lit(1)).alias("sampled"), F.avg("Avance").alias("mean_progress_est"))


def cohort_patients_by_facility(visits: DataFrame, band: A.AgeBand = A.ADULT) -> DataFrame:
    from ..operators.indicators import patient_counts

    c = patient_counts(
        visits.where(band.predicate()),
        [strip("Nombre_Establecimiento"), "Genero"],
        with_condition=False,
    )
    return c.select(F.col("_k0").alias("facility"), "Genero", "patients", "services")


# -- first-evidence audit ----------------------------------------------------


def first_matches(register: DataFrame, catalog: DataFrame, selection: AuditSelection = AuditSelection(), band: A.AgeBand = A.ADULT) -> DataFrame:
    cohort = A.first_cohort_records(register, band)
    cohort = selection.apply(cohort, date_column="service_date")
    return A.first_matches(cohort, catalog)


def first_audit(register: DataFrame, catalog: DataFrame, selection: AuditSelection = AuditSelection(), band: A.AgeBand = A.ADULT) -> DataFrame:
    """The 45-column first-evidence audit over workbook rows."""
    positions = _positions(catalog)
    wide = A.first_audit_wide(first_matches(register, catalog, selection, band), positions)
    return A.layout_first(wide, positions)


def first_scores(register: DataFrame, catalog: DataFrame, band: A.AgeBand = A.ADULT) -> DataFrame:
    """Items done and progress per document with a match."""
    return A.first_scores(first_matches(register, catalog, band=band), _positions(catalog))


def first_summary(audit: DataFrame) -> DataFrame:
    return A.first_summary(audit)


def first_audit_selected(register: DataFrame, catalog: DataFrame, month: int = 3, band: A.AgeBand = A.ADULT) -> DataFrame:
    """The first-evidence audit restricted to the busiest cohort facility of the
    workbooks and one month of any year; other rows are not evidence."""
    cohort_rows = register.where(band.predicate())
    fac = (
        cohort_rows.select(strip("Nombre_Establecimiento").alias("_facility"))
        .where(F.col("_facility").isNotNull())
        .groupBy("_facility")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("_facility"))
        .limit(1)
        .select("_facility")
    )
    chosen = cohort_rows.join(F.broadcast(fac), strip("Nombre_Establecimiento") == F.col("_facility"), "left_semi")
    return first_audit(chosen, catalog, AuditSelection(months=(month,)), band)


def facility_item_gaps(visits: DataFrame, catalog: DataFrame, band: A.AgeBand = A.ADULT) -> DataFrame:
    """Per profile facility and item: cohort patients still lacking the item."""
    gaps = care_gaps(visits, catalog, band)
    return gaps.groupBy("facility", "position", "code").agg(F.count(F.lit(1)).alias("patients_missing"))


def match_catalog_all(records: DataFrame, catalog: DataFrame, upper_codes: bool) -> DataFrame:
    from ..operators.matching import match_catalog, with_match_keys

    return match_catalog(with_match_keys(records, upper_codes), catalog, how="inner")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over service_records, register_rows and care_items
# ---------------------------------------------------------------------------

_N = 30


def _latest_evidence_sql(where: str = "TRUE") -> str:
    return f"""
cohort AS (
  SELECT *, {sq.audit_patient()} AS patient,
         upper({sq.strip('Codigo_Item')}) AS code_key, coalesce({sq.strip('Valor_Lab')}, '') AS value_key
  FROM service_records WHERE Anio_Actual_Paciente BETWEEN 30 AND 59 AND ({where})),
ev AS (
  SELECT c.patient, k.position, c.Fecha_Atencion, c.row_seq, c.value_key,
         row_number() OVER (PARTITION BY c.patient, k.position ORDER BY c.Fecha_Atencion DESC, c.row_seq) AS rn
  FROM cohort c JOIN care_items k
    ON k.package = 'latest' AND c.code_key = k.code AND (k.required_value IS NULL OR k.required_value = c.value_key)
  WHERE c.Fecha_Atencion IS NOT NULL),
best AS (
  SELECT patient, position, Fecha_Atencion, row_seq,
         CASE WHEN value_key IN ('', 'nan', 'None', 'NaN') THEN {sq.dmy('Fecha_Atencion')}
              ELSE {sq.dmy('Fecha_Atencion')} || ' (' || value_key || ')' END AS cell
  FROM ev WHERE rn = 1),
prof AS (
  SELECT *, row_number() OVER (PARTITION BY patient ORDER BY Fecha_Atencion DESC NULLS FIRST, row_seq) AS rn
  FROM cohort)"""


def _latest_audit_sql(where: str = "TRUE") -> str:
    items = ",\n       ".join(
        f"coalesce(max(CASE WHEN b.position = {p} THEN b.cell END), '❌') AS {item_column(p)}" for p in range(1, _N + 1)
    )
    return f"""
WITH {_latest_evidence_sql(where)}
SELECT {sq.dmy('p.Fecha_Atencion')} AS Fecha_Atencion, p.Lote, p.Num_Pag, p.Num_Reg,
       {sq.strip('p.Nombre_Establecimiento')} AS Nombre_Establecimiento,
       p.patient AS Numero_Documento_Paciente,
       p.Apellido_Paterno_Paciente || ' ' || p.Apellido_Materno_Paciente || ' ' || p.Nombres_Paciente AS Paciente,
       p.Anio_Actual_Paciente, p.Genero, p.Descripcion_Financiador,
       p.Apellido_Paterno_Personal || ' ' || p.Apellido_Materno_Personal || ' ' || p.Nombres_Personal AS Profesional,
       count(b.position)::BIGINT AS Realizados,
       ({_N} - count(b.position))::BIGINT AS Faltan,
       round(100.0 * count(b.position) / {_N}, 1)::DOUBLE AS Avance,
       {items}
FROM prof p LEFT JOIN best b ON b.patient = p.patient
WHERE p.rn = 1
GROUP BY ALL"""


AUDIT_LATEST_SQL = _latest_audit_sql()

AUDIT_LATEST_SELECTED_SQL = _latest_audit_sql(
    f"""{sq.strip('Nombre_Establecimiento')} = (
      SELECT {sq.strip('Nombre_Establecimiento')} FROM service_records
      WHERE Anio_Actual_Paciente BETWEEN 30 AND 59 AND Nombre_Establecimiento IS NOT NULL
      GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    AND month(Fecha_Atencion) = 3"""
)

AUDIT_LATEST_SUMMARY_SQL = f"""
WITH a AS ({AUDIT_LATEST_SQL})
SELECT count(*)::BIGINT AS patients,
       count(*) FILTER (WHERE Avance >= 99.9)::BIGINT AS complete,
       count(*) FILTER (WHERE Avance >= 50 AND Avance < 99.9)::BIGINT AS in_progress,
       count(*) FILTER (WHERE Avance < 50)::BIGINT AS critical,
       {sq.mean_tenths_2dp('Avance')} AS mean_progress,
       CASE WHEN avg(Avance) IS NULL THEN NULL WHEN {sq.mean_tenths_2dp('Avance')} >= 70 THEN 'good'
            WHEN {sq.mean_tenths_2dp('Avance')} >= 40 THEN 'fair' ELSE 'poor' END AS rating
FROM a"""

AUDIT_LATEST_SCORES_SQL = f"""
WITH a AS ({AUDIT_LATEST_SQL})
SELECT Numero_Documento_Paciente, Realizados, Faltan, Avance,
       CASE WHEN Avance >= 99.9 THEN 'complete' WHEN Avance >= 50 THEN 'in progress' ELSE 'critical' END AS band
FROM a"""

AUDIT_RANKING_SQL = f"""
WITH a AS ({AUDIT_LATEST_SQL})
SELECT row_number() OVER (ORDER BY Avance DESC, Numero_Documento_Paciente)::INT AS listing_no,
       Numero_Documento_Paciente, Realizados, Avance
FROM a"""

LATEST_ITEM_EVIDENCE_SQL = f"""
WITH {_latest_evidence_sql()}
SELECT patient AS Numero_Documento_Paciente, position, row_seq, Fecha_Atencion, cell FROM best"""

PATIENT_LATEST_PROFILE_SQL = f"""
WITH prof AS (
  SELECT *, row_number() OVER (
    PARTITION BY Numero_Documento_Paciente ORDER BY Fecha_Atencion DESC NULLS FIRST, row_seq) AS rn
  FROM service_records WHERE Anio_Actual_Paciente BETWEEN 30 AND 59)
SELECT Numero_Documento_Paciente, row_seq, Fecha_Atencion,
       {sq.strip('Nombre_Establecimiento')} AS Nombre_Establecimiento, Genero, Descripcion_Financiador,
       Anio_Actual_Paciente,
       Apellido_Paterno_Paciente || ' ' || Apellido_Materno_Paciente || ' ' || Nombres_Paciente AS Paciente,
       Apellido_Paterno_Personal || ' ' || Apellido_Materno_Personal || ' ' || Nombres_Personal AS Profesional
FROM prof WHERE rn = 1"""

ITEM_COVERAGE_LATEST_SQL = f"""
WITH {_latest_evidence_sql()},
n AS (SELECT count(DISTINCT patient) AS cohort_patients FROM cohort)
SELECT k.position, k.code, k.label, n.cohort_patients::BIGINT AS cohort_patients,
       count(b.patient)::BIGINT AS covered,
       round(count(b.patient) / nullif(n.cohort_patients, 0), 4)::DOUBLE AS coverage
FROM care_items k CROSS JOIN n LEFT JOIN best b ON b.position = k.position
WHERE k.package = 'latest'
GROUP BY k.position, k.code, k.label, n.cohort_patients"""

CARE_GAPS_LATEST_SQL = f"""
WITH {_latest_evidence_sql()}
SELECT p.patient AS Numero_Documento_Paciente, k.position, k.code, k.label,
       {sq.strip('p.Nombre_Establecimiento')} AS facility
FROM prof p CROSS JOIN (SELECT * FROM care_items WHERE package = 'latest') k
WHERE p.rn = 1 AND NOT EXISTS (SELECT 1 FROM best b WHERE b.patient = p.patient AND b.position = k.position)"""

OVERDUE_ITEMS_SQL = f"""
WITH {_latest_evidence_sql()}
SELECT patient AS Numero_Documento_Paciente, position, Fecha_Atencion AS latest,
       (DATE '2026-12-31' - Fecha_Atencion)::INT AS days_since
FROM best WHERE DATE '2026-12-31' - Fecha_Atencion > 365"""

PROGRESS_BY_AGE_SQL = f"""
WITH a AS ({AUDIT_LATEST_SQL})
SELECT Anio_Actual_Paciente, count(*)::BIGINT AS patients, {sq.mean_tenths_2dp('Avance')} AS mean_progress,
       count(*) FILTER (WHERE Avance >= 99.9)::BIGINT AS complete
FROM a GROUP BY 1"""

PROGRESS_BY_SEX_PAYER_SQL = f"""
WITH a AS ({AUDIT_LATEST_SQL})
SELECT Genero, Descripcion_Financiador, count(*)::BIGINT AS patients, {sq.mean_tenths_2dp('Avance')} AS mean_progress,
       count(*) FILTER (WHERE Avance < 50)::BIGINT AS critical
FROM a GROUP BY 1, 2"""

ITEM_COVERAGE_BY_FACILITY_SQL = f"""
WITH {_latest_evidence_sql()},
p AS (SELECT patient, {sq.strip('Nombre_Establecimiento')} AS facility FROM prof WHERE rn = 1),
f AS (SELECT facility, count(*) AS patients FROM p GROUP BY 1)
SELECT f.facility, k.position, f.patients::BIGINT AS patients,
       count(b.patient)::BIGINT AS covered, round(count(b.patient) / f.patients, 4)::DOUBLE AS coverage
FROM f CROSS JOIN (SELECT position FROM care_items WHERE package = 'latest') k
LEFT JOIN p ON p.facility IS NOT DISTINCT FROM f.facility
LEFT JOIN best b ON b.patient = p.patient AND b.position = k.position
GROUP BY f.facility, k.position, f.patients"""

COHORT_PATIENTS_BY_FACILITY_SQL = f"""
SELECT {sq.strip('Nombre_Establecimiento')} AS facility, Genero,
       count(DISTINCT {sq.valid_id()})::BIGINT AS patients, count(*)::BIGINT AS services
FROM service_records WHERE Anio_Actual_Paciente BETWEEN 30 AND 59 GROUP BY 1, 2"""

MATCH_CATALOG_LATEST_SQL = f"""
SELECT s.row_seq, k.position, s.Numero_Documento_Paciente, s.Fecha_Atencion,
       coalesce({sq.strip('s.Valor_Lab')}, '') AS value
FROM service_records s JOIN care_items k
  ON k.package = 'latest' AND upper({sq.strip('s.Codigo_Item')}) = k.code
 AND (k.required_value IS NULL OR k.required_value = coalesce({sq.strip('s.Valor_Lab')}, ''))"""


def _first_matches_sql(where: str = "TRUE") -> str:
    return f"""
fm AS (
  SELECT r.*, k.position, {sq.parse_date_text('r.Fecha_Atencion')} AS service_date,
         coalesce({sq.strip('r.Valor_Lab')}, '') AS value_key
  FROM register_rows r JOIN care_items k
    ON k.package = 'first' AND {sq.strip('r.Codigo_Item')} = k.code
   AND (k.required_value IS NULL OR k.required_value = coalesce({sq.strip('r.Valor_Lab')}, ''))
  WHERE r.Anio_Actual_Paciente BETWEEN 30 AND 59 AND {sq.parse_date_text('r.Fecha_Atencion')} IS NOT NULL AND ({where})),
fe AS (
  SELECT *, row_number() OVER (PARTITION BY Numero_Documento_Paciente, position ORDER BY source_file, sheet_row) AS rn
  FROM fm WHERE Numero_Documento_Paciente IS NOT NULL),
fcell AS (
  SELECT Numero_Documento_Paciente, position, source_file, sheet_row, service_date,
         CASE WHEN value_key = '' THEN {sq.dmy('service_date')} ELSE {sq.dmy('service_date')} || ' (' || value_key || ')' END AS cell
  FROM fe WHERE rn = 1),
lp AS (
  SELECT *, row_number() OVER (PARTITION BY Numero_Documento_Paciente ORDER BY source_file DESC, sheet_row DESC) AS rn
  FROM fm)"""


MATCH_CATALOG_FIRST_SQL = f"""
SELECT r.source_file, r.sheet_row, k.position, r.Numero_Documento_Paciente
FROM register_rows r JOIN care_items k
  ON k.package = 'first' AND {sq.strip('r.Codigo_Item')} = k.code
 AND (k.required_value IS NULL OR k.required_value = coalesce({sq.strip('r.Valor_Lab')}, ''))"""

FIRST_ITEM_EVIDENCE_SQL = f"""
WITH {_first_matches_sql()}
SELECT Numero_Documento_Paciente, position, source_file, sheet_row, service_date, cell FROM fcell"""

PATIENT_LAST_MATCHED_PROFILE_SQL = f"""
WITH {_first_matches_sql()}
SELECT Numero_Documento_Paciente, source_file, sheet_row, Lote, Num_Pag, Num_Reg,
       {sq.strip('Nombre_Establecimiento')} AS Nombre_Establecimiento, Anio_Actual_Paciente, Genero, Descripcion_Financiador
FROM lp WHERE rn = 1"""


def _first_audit_sql(where: str = "TRUE") -> str:
    items = ",\n       ".join(
        f"coalesce(max(CASE WHEN c.position = {p} THEN c.cell END), '❌') AS {item_column(p)}" for p in range(1, _N + 1)
    )
    return f"""
WITH {_first_matches_sql(where)}
SELECT {sq.dmy('p.service_date')} AS Fecha_Atencion, p.Lote, p.Num_Pag, p.Num_Reg,
       {sq.strip('p.Nombre_Establecimiento')} AS Nombre_Establecimiento, p.Numero_Documento_Paciente,
       p.Apellido_Paterno_Paciente, p.Apellido_Materno_Paciente, p.Nombres_Paciente,
       p.Anio_Actual_Paciente, p.Genero, p.Descripcion_Financiador,
       p.Apellido_Paterno_Personal || ' ' || p.Apellido_Materno_Personal || ' ' || p.Nombres_Personal AS Profesional,
       count(c.position)::BIGINT AS Realizados,
       round(100.0 * count(c.position) / {_N}, 1)::DOUBLE AS Avance,
       {items}
FROM lp p LEFT JOIN fcell c ON c.Numero_Documento_Paciente = p.Numero_Documento_Paciente
WHERE p.rn = 1
GROUP BY ALL"""


AUDIT_FIRST_SQL = _first_audit_sql()

AUDIT_FIRST_SUMMARY_SQL = f"""
WITH a AS ({AUDIT_FIRST_SQL})
SELECT count(*)::BIGINT AS patients, count(*) FILTER (WHERE Avance >= 99.9)::BIGINT AS complete,
       {sq.mean_tenths_2dp('Avance')} AS mean_progress
FROM a"""


# -- reports -----------------------------------------------------------------


def report_headers(catalog: DataFrame, progress_header: str) -> dict[str, str]:
    """Report column headers: item columns read 'code' newline 'label'."""
    headers = {item_column(p): f"{code}\n{label}" for p, code, _, label in catalog_items(catalog)}
    headers["Avance"] = progress_header
    return headers


def export_latest_csv(audit: DataFrame, catalog: DataFrame, path: str, read_back: str | None = None) -> str:
    """The latest-evidence audit as a CSV report, by progress then document."""
    from ..sources.reports import write_report_csv

    order = [F.desc("Avance"), F.asc("Numero_Documento_Paciente")]
    return write_report_csv(audit, path, report_headers(catalog, "Avance %"), order, read_back)


def export_first_csv(audit: DataFrame, catalog: DataFrame, path: str, read_back: str | None = None) -> str:
    from ..sources.reports import write_report_csv

    return write_report_csv(audit, path, report_headers(catalog, "%"), read_back=read_back)


def _as_text_sql(source: str, columns: list[str]) -> str:
    cols = ", ".join(f"nullif(CAST(\"{c}\" AS VARCHAR), '') AS \"{c}\"" for c in columns)
    return f"SELECT {cols} FROM ({source})"


_LATEST_COLUMNS = [
    "Fecha_Atencion", "Lote", "Num_Pag", "Num_Reg", "Nombre_Establecimiento", "Numero_Documento_Paciente",
    "Paciente", "Anio_Actual_Paciente", "Genero", "Descripcion_Financiador", "Profesional", "Realizados",
    "Faltan", "Avance",
] + [item_column(p) for p in range(1, _N + 1)]
_FIRST_COLUMNS = [
    "Fecha_Atencion", "Lote", "Num_Pag", "Num_Reg", "Nombre_Establecimiento", "Numero_Documento_Paciente",
    "Apellido_Paterno_Paciente", "Apellido_Materno_Paciente", "Nombres_Paciente", "Anio_Actual_Paciente",
    "Genero", "Descripcion_Financiador", "Profesional", "Realizados", "Avance",
] + [item_column(p) for p in range(1, _N + 1)]

# The reports read back as text: every value as the audit prints it, empty as null.
AUDIT_LATEST_CSV_EXPORT_SQL = _as_text_sql(AUDIT_LATEST_SQL, _LATEST_COLUMNS)
AUDIT_FIRST_CSV_EXPORT_SQL = _as_text_sql(AUDIT_FIRST_SQL, _FIRST_COLUMNS)

CLEAN_RECORDS_SQL = f"""
SELECT row_seq, {sq.strip('Nombre_Establecimiento')} AS Nombre_Establecimiento,
       upper({sq.strip('Codigo_Item')}) AS Codigo_Item, coalesce({sq.strip('Valor_Lab')}, '') AS Valor_Lab,
       Fecha_Atencion, month(Fecha_Atencion)::INT AS Mes_Num,
       ['ENERO','FEBRERO','MARZO','ABRIL','MAYO','JUNIO','JULIO','AGOSTO','SETIEMBRE','OCTUBRE','NOVIEMBRE','DICIEMBRE'][month(Fecha_Atencion)] AS Mes_Nombre
FROM service_records"""

AUDIT_LATEST_ID_LIST_SQL = _latest_audit_sql(
    f"{sq.strip('Numero_Documento_Paciente')} IN ('00000000', '0000000', '1', '12')"
)

AUDIT_FIRST_SELECTED_SQL = _first_audit_sql(
    f"""{sq.strip('r.Nombre_Establecimiento')} = (
      SELECT {sq.strip('Nombre_Establecimiento')} FROM register_rows
      WHERE Anio_Actual_Paciente BETWEEN 30 AND 59 AND Nombre_Establecimiento IS NOT NULL
      GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    AND month({sq.parse_date_text('r.Fecha_Atencion')}) = 3"""
)

FACILITY_ITEM_GAPS_SQL = f"""
SELECT facility, position, code, count(*)::BIGINT AS patients_missing FROM ({CARE_GAPS_LATEST_SQL})
GROUP BY facility, position, code"""

AUDIT_FIRST_ID_PATTERN_SQL = f"SELECT * FROM ({AUDIT_FIRST_SQL}) WHERE regexp_matches(Numero_Documento_Paciente, '00[1-4]')"
