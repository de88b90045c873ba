"""Follow-up of patients over time: retention, audit progress month by month, and
records or items that need correcting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, parse_date_per_row
from ..functions.text import valid_id
from ..operators import audit as A
from ..operators.indicators import condition_flag
from ..operators.matching import match_catalog, with_match_keys
from ..sources.parquet import catalog_items
from . import sqltext as sq


def new_patient_retention(visits: DataFrame) -> DataFrame:
    """How many patients of each starting month have a service in each later month."""
    months = (
        visits.select(valid_id().alias("id"), month_start("Fecha_Atencion").alias("month"))
        .where("id IS NOT NULL AND month IS NOT NULL")
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("id"))
    counts = (
        months.select("month", first.alias("first_month"))
        .groupBy("first_month", F.months_between("month", "first_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("patients"))
    )
    # Every patient is seen in the starting month, so its count is the largest.
    started = F.max("patients").over(Window.partitionBy("first_month"))
    return counts.withColumn("started", started).withColumn("share", F.col("patients") / F.col("started"))


def new_patient_flag_conflicts(visits: DataFrame) -> DataFrame:
    """Records that call a patient new although the patient has an earlier service,
    with the date of the last one before. Documents of zeros only stand for many people."""
    dated = visits.select("row_seq", valid_id().alias("id"), "Fecha_Atencion", condition_flag("N").alias("is_new")).where(
        F.col("Fecha_Atencion").isNotNull() & F.col("id").rlike("[1-9]")
    )
    # One row per patient and day: the window is bounded by the calendar.
    earlier = F.lag("Fecha_Atencion").over(Window.partitionBy("id").orderBy("Fecha_Atencion"))
    days = dated.select("id", "Fecha_Atencion").distinct().withColumn("previous_date", earlier)
    found = dated.where("is_new = 1").join(days.where("previous_date IS NOT NULL"), ["id", "Fecha_Atencion"])
    return found.select("row_seq", "id", "Fecha_Atencion", "previous_date")


def month_end_history(visits: DataFrame, catalog: DataFrame, band: A.AgeBand = A.ADULT) -> DataFrame:
    """The latest-evidence audit as it stood at the end of each month with a cohort record.

    A patient changes the totals only in the months of its first record and of the first evidence
    of each item. Those changes are summed by month and then added up over the calendar.
    """
    n_items = len(catalog_items(catalog))
    cohort = A.latest_cohort_records(visits, band).where(F.col("Fecha_Atencion").isNotNull())
    firsts = (
        match_catalog(cohort, catalog, how="left")
        .groupBy("patient", "position")
        .agg(F.min(month_start("Fecha_Atencion")).alias("month"))
        .groupBy("patient")
        .agg(
            F.min("month").alias("start"),
            F.sort_array(F.collect_list(F.when(F.col("position").isNotNull(), F.col("month")))).alias("items"),
        )
    )

    def change(month, patients, done):
        gain = F.when(done > 0, A.progress(done, n_items) - A.progress(done - 1, n_items)).otherwise(0.0)
        return F.struct(
            month.alias("month"),
            F.lit(patients).alias("patients"),
            (done > 0).cast("int").alias("delivered"),
            (done == n_items).cast("int").alias("complete"),
            gain.cast("decimal(10,1)").alias("progress"),
        )

    changes = F.concat(F.array(change(F.col("start"), 1, F.lit(0))), F.transform("items", lambda m, i: change(m, 0, i + 1)))
    sums = firsts.select(F.inline(changes)).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("patients", "delivered", "complete", "progress")]
    )
    months = cohort.select(month_start("Fecha_Atencion").alias("month")).distinct()
    # One row per calendar month.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = months.join(sums, "month", "left").select(
        "month", *[F.sum(c).over(so_far).alias(c) for c in ("patients", "delivered", "complete", "progress")]
    )
    mean = F.col("progress").cast("double") / F.col("patients")
    return totals.select("month", "patients", "delivered", "complete", mean.alias("mean_progress"))


def audit_gap_recovery(visits: DataFrame, register: DataFrame, catalog: DataFrame, band: A.AgeBand = A.ADULT) -> DataFrame:
    """Package items that the service records lack but the workbooks prove delivered, with the
    row of the latest evidence. Documents are compared without the leading zeros that spreadsheets drop."""

    def matched(rows: DataFrame) -> DataFrame:
        known = rows.where(band.predicate()).withColumn("id", F.regexp_replace(valid_id(), "^0+", "")).where("id != ''")
        keyed = with_match_keys(known, upper_codes=True)
        return match_catalog(keyed, catalog, how="left", evidence_if=keyed["day"].isNotNull())

    recorded = matched(visits.withColumn("day", F.col("Fecha_Atencion"))).groupBy("id").agg(F.collect_set("position").alias("recorded"))
    order = F.struct((-F.unix_date("day")).alias("age"), "source_file", "sheet_row", "day")
    proven = (
        matched(register.withColumn("day", parse_date_per_row("Fecha_Atencion")))
        .where("position IS NOT NULL")
        .groupBy("id", "position")
        .agg(F.min(order).alias("e"))
    )
    return proven.join(recorded, "id").where(~F.array_contains("recorded", F.col("position"))).select(
        "id", "position", F.col("e.day").alias("last_date"), "e.source_file", "e.sheet_row"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_V = sq.valid_id()

NEW_PATIENT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT {_V} AS id, date_trunc('month', Fecha_Atencion)::DATE AS month
           FROM service_records WHERE {_V} IS NOT NULL AND Fecha_Atencion IS NOT NULL),
f AS (SELECT id, min(month) AS first_month FROM m GROUP BY id),
s AS (SELECT first_month, count(*) AS started FROM f GROUP BY 1)
SELECT f.first_month, datediff('month', f.first_month, m.month)::INT AS months_since, count(*)::BIGINT AS patients,
       any_value(s.started)::BIGINT AS started, count(*) / any_value(s.started) AS share
FROM m JOIN f USING (id) JOIN s USING (first_month) GROUP BY 1, 2"""

NEW_PATIENT_FLAG_CONFLICTS_SQL = f"""
WITH r AS (SELECT row_seq, {_V} AS id, Fecha_Atencion, Id_Condicion_Servicio AS c FROM service_records
           WHERE Fecha_Atencion IS NOT NULL AND regexp_matches({_V}, '[1-9]'))
SELECT a.row_seq, a.id, a.Fecha_Atencion, max(b.Fecha_Atencion) AS previous_date
FROM r a JOIN r b ON a.id = b.id AND b.Fecha_Atencion < a.Fecha_Atencion
WHERE upper(a.c) = 'N' GROUP BY 1, 2, 3"""


def _evidence_sql(table: str, day: str) -> str:
    return f"""SELECT t.*, {day} AS day, k.position
  FROM {table} t LEFT JOIN care_items k
    ON k.package = 'latest' AND {day} IS NOT NULL AND upper({sq.strip('t.Codigo_Item')}) = k.code
   AND (k.required_value IS NULL OR k.required_value = {sq.strip('t.Valor_Lab')})
  WHERE t.Anio_Actual_Paciente BETWEEN 30 AND 59"""


AUDIT_MONTH_END_HISTORY_SQL = f"""
WITH e AS ({_evidence_sql('service_records', 't.Fecha_Atencion')}),
months AS (SELECT DISTINCT date_trunc('month', day)::DATE AS month FROM e WHERE day IS NOT NULL),
p AS (SELECT m.month, {sq.audit_patient('e.Numero_Documento_Paciente')} AS patient, count(DISTINCT e.position) AS n
      FROM months m JOIN e ON e.day <= last_day(m.month) GROUP BY 1, 2)
SELECT month, count(*)::BIGINT AS patients, sum(n)::BIGINT AS delivered, count(*) FILTER (WHERE n = 30)::BIGINT AS complete,
       avg(round(100.0 * n / 30, 1))::DOUBLE AS mean_progress
FROM p GROUP BY month"""

_PLAIN_ID = f"ltrim({_V}, '0')"

AUDIT_GAP_RECOVERY_SQL = f"""
WITH s AS (SELECT {_PLAIN_ID} AS id, position FROM ({_evidence_sql('service_records', 't.Fecha_Atencion')})),
w AS (SELECT {_PLAIN_ID} AS id, position, day, source_file, sheet_row,
             row_number() OVER (PARTITION BY {_PLAIN_ID}, position ORDER BY day DESC, source_file, sheet_row) AS rn
      FROM ({_evidence_sql('register_rows', sq.parse_date_text('t.Fecha_Atencion'))}) WHERE position IS NOT NULL)
SELECT id, position, day AS last_date, source_file, sheet_row FROM w
WHERE rn = 1 AND id != '' AND id IN (SELECT id FROM s WHERE id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.id = w.id AND s.position = w.position)"""
