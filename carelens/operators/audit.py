"""Care-package audits: which catalog items each patient received, and when.

Both audits are planned as a single aggregation per patient. Each item is a
``max``/``min`` of an ordering struct, which Spark combines map-side before the
shuffle, so a patient key holding a large share of the rows (the placeholder
document, or the null-ID patient) is reduced on every executor first and never
lands whole in one task. No window, sort or pivot discovery job is needed.

Reports that only count items keep one bit per item instead, which a hash
aggregation combines without carrying any text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import evidence_cell, format_dmy, parse_date_per_row
from ..functions.text import BLANK_VALUES, audit_patient, full_name, strip
from ..schema import item_column
from .matching import match_catalog, with_match_keys

MISSING_MARK = "❌"
STAFF_NAME = ("Apellido_Paterno_Personal", "Apellido_Materno_Personal", "Nombres_Personal")
PATIENT_NAME = ("Apellido_Paterno_Paciente", "Apellido_Materno_Paciente", "Nombres_Paciente")


@dataclass(frozen=True)
class AgeBand:
    """Inclusive band on the patient's current age (``Anio_Actual_Paciente``)."""

    low: int = 30
    high: int = 59

    def predicate(self) -> Column:
        return F.col("Anio_Actual_Paciente").between(self.low, self.high)


ADULT = AgeBand()


def progress(done: Column, n_items: int) -> Column:
    """Share of items done, in percent, rounded to one decimal."""
    return F.round(F.lit(100.0) * done / F.lit(n_items), 1)


def progress_band(avance: Column) -> Column:
    return (
        F.when(avance >= 99.9, "complete").when(avance >= 50, "in progress").otherwise("critical")
    )


def mean_progress(avance: Column) -> Column:
    """Mean of the rounded progress, rounded to two decimals.

    The mean is taken in decimal arithmetic so that halves round up exactly
    instead of depending on the order of a floating-point sum.
    """
    return F.round(F.avg(avance.cast("decimal(6,1)")), 2).cast("double")


def rating(mean_progress: Column) -> Column:
    return (
        F.when(mean_progress.isNull(), F.lit(None).cast("string"))
        .when(mean_progress >= 70, "good")
        .when(mean_progress >= 40, "fair")
        .otherwise("poor")
    )


# ---------------------------------------------------------------------------
# Latest-evidence audit over service records
# ---------------------------------------------------------------------------


def latest_cohort_records(visits: DataFrame, band: AgeBand = ADULT) -> DataFrame:
    """Cohort rows with the audit's patient key and match keys (codes upper-cased)."""
    rows = visits.where(band.predicate()).withColumn(
        "patient", audit_patient("Numero_Documento_Paciente")
    )
    return with_match_keys(rows, upper_codes=True)


PROFILE_COLUMNS = (
    "Fecha_Atencion", "Lote", "Num_Pag", "Num_Reg", "Nombre_Establecimiento", *PATIENT_NAME,
    "Anio_Actual_Paciente", "Genero", "Descripcion_Financiador", *STAFF_NAME,
)


def _latest_profile_struct(columns: tuple[str, ...] = PROFILE_COLUMNS) -> Column:
    # Taken with ``min``: an undated row first (a null date counts as most
    # recent), then the latest date (days negated), then the smallest row_seq.
    # row_seq may be any orderable value, such as (file, row index).
    return F.struct(
        F.col("Fecha_Atencion").isNotNull().alias("k_dated"),
        (-F.unix_date("Fecha_Atencion")).alias("k_age"),
        F.col("row_seq"),
        *[strip(c).alias(c) if c == "Nombre_Establecimiento" else F.col(c) for c in columns],
    )


def joined_name(struct: str, parts: tuple[str, ...]) -> Column:
    """Name parts of a picked row joined by spaces (null if any part is null),
    computed once per patient after the aggregation."""
    return full_name(*[f"{struct}.{p}" for p in parts])


def _latest_evidence_struct() -> Column:
    # Taken with ``min``: the latest dated evidence (days negated), ties to the
    # smallest row_seq.
    return F.struct(
        (-F.unix_date("Fecha_Atencion")).alias("k_age"),
        F.col("row_seq"),
        F.col("Fecha_Atencion"),
        F.col("value_key").alias("value"),
    )


def latest_audit_wide(cohort: DataFrame, catalog: DataFrame, positions: list[int], by: tuple[str, ...] = ("patient",)) -> DataFrame:
    """One row per cohort patient, or per group ``by`` other columns of the cohort: ``profile``
    struct and one evidence struct per position (``e_01`` ...), null where the item has no evidence."""
    m = match_catalog(
        cohort, catalog, how="left", evidence_if=cohort["Fecha_Atencion"].isNotNull()
    ).select(*by, "position", _latest_profile_struct().alias("_profile"), _latest_evidence_struct().alias("_ev"))
    aggs = [F.min("_profile").alias("profile")] + [
        F.expr(f"min(CASE WHEN position = {p} THEN _ev END)").alias(f"e_{p:02d}") for p in positions
    ]
    return m.groupBy(*by).agg(*aggs)


BITS = 63


def item_flags(positions: list[int]) -> list[Column]:
    """Aggregates that set one bit per matched ``position``, 63 positions to a column ``items_<n>``."""
    return [
        F.expr(f"coalesce(bit_or(CASE WHEN position div {BITS} = {n} THEN shiftleft(1L, position % {BITS}) END), 0L)").alias(f"items_{n}")
        for n in sorted({p // BITS for p in positions})
    ]


def has_item(position: int) -> Column:
    return F.getbit(F.col(f"items_{position // BITS}"), F.lit(position % BITS)) == 1


def count_flags(positions: list[int]) -> Column:
    words = sorted({p // BITS for p in positions})
    return F.expr(" + ".join(f"CAST(bit_count(items_{n}) AS BIGINT)" for n in words) or "CAST(0 AS BIGINT)")


def latest_item_flags(cohort: DataFrame, catalog: DataFrame, positions: list[int], profile: tuple[str, ...] = ()) -> DataFrame:
    """One row per cohort patient with the bits of its delivered items and the asked
    columns of its most recent record. Without such columns only numbers are aggregated."""
    m = match_catalog(cohort, catalog, how="left", evidence_if=cohort["Fecha_Atencion"].isNotNull())
    newest = [F.min(_latest_profile_struct(profile)).alias("profile")] if profile else []
    return m.groupBy("patient").agg(*item_flags(positions), *newest)


def count_done(positions: list[int]) -> Column:
    return F.expr(" + ".join(f"CAST(e_{p:02d} IS NOT NULL AS BIGINT)" for p in positions) or "CAST(0 AS BIGINT)")


def _cell_sql(p: int, date_field: str, blanks: tuple[str, ...]) -> str:
    e = f"e_{p:02d}"
    d = f"date_format({e}.{date_field}, 'dd/MM/yyyy')"
    blank = " OR ".join(["{e}.value IS NULL".format(e=e)] + [f"{e}.value = '{b}'" for b in blanks])
    return (
        f"coalesce(CASE WHEN {e} IS NULL THEN NULL WHEN {blank} THEN {d} "
        f"ELSE concat({d}, ' (', {e}.value, ')') END, '{MISSING_MARK}')"
    )


def layout_latest(wide: DataFrame, positions: list[int], n_items: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 44-column audit report: profile, scores, then one text cell per item
    (plus any ``keep`` columns of ``wide``). Evidence values are already trimmed."""
    n = n_items or len(positions)
    done = count_done(positions)
    cells = [F.expr(_cell_sql(p, "Fecha_Atencion", BLANK_VALUES)).alias(item_column(p)) for p in positions]
    return wide.select(
        format_dmy("profile.Fecha_Atencion").alias("Fecha_Atencion"),
        F.col("profile.Lote").alias("Lote"),
        F.col("profile.Num_Pag").alias("Num_Pag"),
        F.col("profile.Num_Reg").alias("Num_Reg"),
        F.col("profile.Nombre_Establecimiento").alias("Nombre_Establecimiento"),
        F.col("patient").alias("Numero_Documento_Paciente"),
        joined_name("profile", PATIENT_NAME).alias("Paciente"),
        F.col("profile.Anio_Actual_Paciente").alias("Anio_Actual_Paciente"),
        F.col("profile.Genero").alias("Genero"),
        F.col("profile.Descripcion_Financiador").alias("Descripcion_Financiador"),
        joined_name("profile", STAFF_NAME).alias("Profesional"),
        done.alias("Realizados"),
        (F.lit(n).cast("long") - done).alias("Faltan"),
        progress(done, n).alias("Avance"),
        *cells,
        *keep,
    )


def latest_scores(patients: DataFrame, done: Column, n_items: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Item counts, progress and band per patient, from the number of items ``done``."""
    avance = progress(done, n_items)
    return patients.select(
        F.col("patient").alias("Numero_Documento_Paciente"),
        done.alias("Realizados"),
        (F.lit(n_items).cast("long") - done).alias("Faltan"),
        avance.alias("Avance"),
        progress_band(avance).alias("band"),
        *keep,
    )


def latest_item_dates(cohort: DataFrame, catalog: DataFrame) -> DataFrame:
    """``patient``, ``position`` and ``latest``, the date of the item's latest evidence."""
    m = match_catalog(cohort, catalog, how="inner", evidence_if=cohort["Fecha_Atencion"].isNotNull())
    return m.groupBy("patient", "position").agg(F.max("Fecha_Atencion").alias("latest"))


def latest_item_evidence(cohort: DataFrame, catalog: DataFrame) -> DataFrame:
    """Long form: one row per cohort patient and item with the latest dated evidence."""
    m = match_catalog(cohort, catalog, how="inner", evidence_if=cohort["Fecha_Atencion"].isNotNull())
    best = m.groupBy("patient", "position").agg(F.min(_latest_evidence_struct()).alias("e"))
    return best.select(
        F.col("patient").alias("Numero_Documento_Paciente"),
        F.col("position"),
        F.col("e.row_seq").alias("row_seq"),
        F.col("e.Fecha_Atencion").alias("Fecha_Atencion"),
        evidence_cell(F.col("e.Fecha_Atencion"), F.col("e.value"), BLANK_VALUES).alias("cell"),
    )


def latest_profile(cohort: DataFrame) -> DataFrame:
    """Most recent cohort row per document as recorded (null dates count as most recent;
    rows without a document are one patient)."""
    best = cohort.groupBy("Numero_Documento_Paciente").agg(F.min(_latest_profile_struct()).alias("p"))
    return best.select(
        "Numero_Documento_Paciente",
        F.col("p.row_seq").alias("row_seq"),
        F.col("p.Fecha_Atencion").alias("Fecha_Atencion"),
        F.col("p.Nombre_Establecimiento").alias("Nombre_Establecimiento"),
        F.col("p.Genero").alias("Genero"),
        F.col("p.Descripcion_Financiador").alias("Descripcion_Financiador"),
        F.col("p.Anio_Actual_Paciente").alias("Anio_Actual_Paciente"),
        joined_name("p", PATIENT_NAME).alias("Paciente"),
        joined_name("p", STAFF_NAME).alias("Profesional"),
    )


def audit_summary(audit: DataFrame) -> DataFrame:
    """Patients, counts per progress band, mean progress (2 decimals) and its rating."""
    a = F.col("Avance")
    s = audit.agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(a >= 99.9).alias("complete"),
        F.count_if((a >= 50) & (a < 99.9)).alias("in_progress"),
        F.count_if(a < 50).alias("critical"),
        mean_progress(a).alias("mean_progress"),
    )
    return s.withColumn("rating", rating(F.col("mean_progress")))


# ---------------------------------------------------------------------------
# First-evidence audit over workbook rows
# ---------------------------------------------------------------------------


def first_cohort_records(register: DataFrame, band: AgeBand = ADULT) -> DataFrame:
    """Cohort workbook rows with the parsed service date and case-kept match keys."""
    rows = register.where(band.predicate()).withColumn(
        "service_date", parse_date_per_row("Fecha_Atencion")
    )
    return with_match_keys(rows, upper_codes=False)


def first_matches(cohort: DataFrame, catalog: DataFrame) -> DataFrame:
    return match_catalog(cohort, catalog, how="inner", evidence_if=cohort["service_date"].isNotNull())


def _first_evidence_struct() -> Column:
    # First row in file order: (source_file, sheet_row).
    return F.struct(
        F.col("source_file"),
        F.col("sheet_row"),
        F.col("service_date"),
        F.col("value_key").alias("value"),
    )


def _last_profile_struct() -> Column:
    return F.struct(
        F.col("source_file"),
        F.col("sheet_row"),
        F.col("service_date"),
        F.col("Lote"),
        F.col("Num_Pag"),
        F.col("Num_Reg"),
        strip("Nombre_Establecimiento").alias("Nombre_Establecimiento"),
        F.col("Apellido_Paterno_Paciente"),
        F.col("Apellido_Materno_Paciente"),
        F.col("Nombres_Paciente"),
        F.col("Anio_Actual_Paciente"),
        F.col("Genero"),
        F.col("Descripcion_Financiador"),
        *[F.col(c) for c in STAFF_NAME],
    )


def first_audit_wide(matches: DataFrame, positions: list[int]) -> DataFrame:
    """One row per raw document with a match: last matched row as profile, first
    match per item. The null-document patient is listed but credited with no item."""
    m = matches.select(
        "Numero_Documento_Paciente", "position", _last_profile_struct().alias("_profile"), _first_evidence_struct().alias("_ev")
    )
    aggs = [F.max("_profile").alias("profile")] + [
        F.expr(f"min(CASE WHEN position = {p} AND Numero_Documento_Paciente IS NOT NULL THEN _ev END)").alias(f"e_{p:02d}")
        for p in positions
    ]
    return m.groupBy("Numero_Documento_Paciente").agg(*aggs)


def first_scores(matches: DataFrame, positions: list[int]) -> DataFrame:
    """Items done and progress per raw document with a match; the null document is credited with no item."""
    flags = matches.groupBy("Numero_Documento_Paciente").agg(*item_flags(positions))
    done = F.when(F.col("Numero_Documento_Paciente").isNull(), 0).otherwise(count_flags(positions))
    return flags.select("Numero_Documento_Paciente", done.alias("Realizados"), progress(done, len(positions)).alias("Avance"))


def layout_first(wide: DataFrame, positions: list[int], n_items: int | None = None) -> DataFrame:
    """The 45-column first-evidence report."""
    n = n_items or len(positions)
    done = count_done(positions)
    cells = [F.expr(_cell_sql(p, "service_date", ("",))).alias(item_column(p)) for p in positions]
    return wide.select(
        format_dmy("profile.service_date").alias("Fecha_Atencion"),
        F.col("profile.Lote").alias("Lote"),
        F.col("profile.Num_Pag").alias("Num_Pag"),
        F.col("profile.Num_Reg").alias("Num_Reg"),
        F.col("profile.Nombre_Establecimiento").alias("Nombre_Establecimiento"),
        F.col("Numero_Documento_Paciente"),
        F.col("profile.Apellido_Paterno_Paciente").alias("Apellido_Paterno_Paciente"),
        F.col("profile.Apellido_Materno_Paciente").alias("Apellido_Materno_Paciente"),
        F.col("profile.Nombres_Paciente").alias("Nombres_Paciente"),
        F.col("profile.Anio_Actual_Paciente").alias("Anio_Actual_Paciente"),
        F.col("profile.Genero").alias("Genero"),
        F.col("profile.Descripcion_Financiador").alias("Descripcion_Financiador"),
        joined_name("profile", STAFF_NAME).alias("Profesional"),
        done.alias("Realizados"),
        progress(done, n).alias("Avance"),
        *cells,
    )


def first_item_evidence(matches: DataFrame) -> DataFrame:
    best = (
        matches.where(F.col("Numero_Documento_Paciente").isNotNull())
        .groupBy("Numero_Documento_Paciente", "position")
        .agg(F.min(_first_evidence_struct()).alias("e"))
    )
    return best.select(
        "Numero_Documento_Paciente",
        "position",
        F.col("e.source_file").alias("source_file"),
        F.col("e.sheet_row").alias("sheet_row"),
        F.col("e.service_date").alias("service_date"),
        evidence_cell(F.col("e.service_date"), F.col("e.value"), ("",)).alias("cell"),
    )


def last_matched_profile(matches: DataFrame) -> DataFrame:
    best = matches.groupBy("Numero_Documento_Paciente").agg(F.max(_last_profile_struct()).alias("p"))
    return best.select(
        "Numero_Documento_Paciente",
        F.col("p.source_file").alias("source_file"),
        F.col("p.sheet_row").alias("sheet_row"),
        F.col("p.Lote").alias("Lote"),
        F.col("p.Num_Pag").alias("Num_Pag"),
        F.col("p.Num_Reg").alias("Num_Reg"),
        F.col("p.Nombre_Establecimiento").alias("Nombre_Establecimiento"),
        F.col("p.Anio_Actual_Paciente").alias("Anio_Actual_Paciente"),
        F.col("p.Genero").alias("Genero"),
        F.col("p.Descripcion_Financiador").alias("Descripcion_Financiador"),
    )


def first_summary(audit: DataFrame) -> DataFrame:
    a = F.col("Avance")
    return audit.agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(a >= 99.9).alias("complete"),
        mean_progress(a).alias("mean_progress"),
    )
