"""Activity over time: monthly indicators, staff workloads, rolling volumes and
per-patient visit sequences.

Sequence reports first reduce the records to distinct (patient, day) or
(facility, day) rows with a hash aggregation, so each window partition is at
most one row per calendar day whatever the number of records behind it; a hot
patient or facility cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.text import clean_code, decode_diagnosis, strip, valid_id
from ..operators.indicators import patient_counts
from . import sqltext as sq

DATE = "Fecha_Atencion"
FACILITY = "Nombre_Establecimiento"


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col(DATE).isNotNull())


def facility_month_activity(df: DataFrame) -> DataFrame:
    c = patient_counts(_dated(df), [strip(FACILITY), month_start(DATE)])
    return c.select(
        F.col("_k0").alias("facility"), F.col("_k1").alias("month"), "services", "patients", "new_patients"
    )


def monthly_capture(df: DataFrame) -> DataFrame:
    c = patient_counts(_dated(df), [month_start(DATE)])
    return c.select(
        F.col("_k0").alias("month"), "services", "patients", "new_patients", "continuing_patients", "capture_ratio"
    )


def staff_patient_counts(df: DataFrame) -> DataFrame:
    """Services, distinct patients, days and facilities per raw staff name. Repeated
    combinations are counted together first, so the distinct counts see each only once."""
    keys = ["Apellido_Paterno_Personal", "Nombres_Personal"]
    seen = df.groupBy(*keys, valid_id().alias("id"), F.col(DATE).alias("day"), strip(FACILITY).alias("facility")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return seen.groupBy(*keys).agg(
        F.sum("n").alias("services"),
        F.count_distinct("id").alias("patients"),
        F.count_distinct("day").alias("days"),
        F.count_distinct("facility").alias("facilities"),
    )


def staff_monthly_workload(df: DataFrame) -> DataFrame:
    c = patient_counts(_dated(df), ["Apellido_Paterno_Personal", "Nombres_Personal", month_start(DATE)], with_condition=False)
    return c.select("Apellido_Paterno_Personal", "Nombres_Personal", F.col("_k2").alias("month"), "services", "patients")


def payer_mix_by_facility(df: DataFrame) -> DataFrame:
    g = df.groupBy(strip(FACILITY).alias("facility"), strip("Descripcion_Financiador").alias("payer")).agg(
        F.count(F.lit(1)).alias("services")
    )
    # One row per (facility, payer): the facility window is bounded by its payers.
    total = F.sum("services").over(Window.partitionBy("facility"))
    return g.withColumn("share", F.round(F.col("services") / total, 4))


def diagnosis_mix_by_facility(df: DataFrame) -> DataFrame:
    return df.groupBy(strip(FACILITY).alias("facility"), decode_diagnosis().alias("label")).agg(
        F.count(F.lit(1)).alias("services")
    )


def _patient_days(df: DataFrame) -> DataFrame:
    return (
        _dated(df)
        .select(valid_id().alias("id"), F.col(DATE).alias("day"))
        .where(F.col("id").isNotNull())
        .distinct()
    )


def patient_visit_span(df: DataFrame) -> DataFrame:
    days = _patient_days(df)
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("id").orderBy("day")))
    return days.withColumn("gap", gap).groupBy("id").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("max_gap"),
    )


def repeat_services_30d(df: DataFrame) -> DataFrame:
    """Per code: deliveries 1 to 30 days after the previous distinct delivery date
    of the same item to the same patient."""
    rows = (
        _dated(df)
        .select(valid_id().alias("id"), clean_code("Codigo_Item").alias("code"), F.col(DATE).alias("day"))
        .where(F.col("id").isNotNull() & F.col("code").isNotNull())
        .distinct()
    )
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("id", "code").orderBy("day")))
    repeats = rows.withColumn("gap", gap).where(F.col("gap").between(1, 30))
    return repeats.groupBy("code").agg(
        F.count(F.lit(1)).alias("repeats"), F.count_distinct("id").alias("patients")
    )


def rolling_30d_facility_services(df: DataFrame) -> DataFrame:
    daily = _dated(df).groupBy(strip(FACILITY).alias("facility"), F.col(DATE).alias("day")).agg(
        F.count(F.lit(1)).alias("services_day")
    )
    day_no = F.datediff("day", F.lit("1970-01-01"))
    w = Window.partitionBy("facility").orderBy(day_no).rangeBetween(-29, 0)
    return daily.withColumn("services_30d", F.sum("services_day").over(w))


def facility_month_over_month(df: DataFrame) -> DataFrame:
    monthly = _dated(df).groupBy(strip(FACILITY).alias("facility"), month_start(DATE).alias("month")).agg(
        F.count(F.lit(1)).alias("services")
    )
    # One row per facility and month: the window is bounded by the calendar.
    w = Window.partitionBy("facility").orderBy("month")
    follows = F.add_months(F.lag("month").over(w), 1) == F.col("month")
    monthly = monthly.withColumn("previous", F.when(follows, F.lag("services").over(w)).otherwise(0))
    previous = F.col("previous")
    change = F.col("services") - previous
    return monthly.select(
        "facility",
        "month",
        "services",
        "previous",
        change.alias("change"),
        F.when(previous != 0, F.round(change / previous, 4)).alias("growth"),
    )


def patient_care_episodes(df: DataFrame, gap_days: int = 7) -> DataFrame:
    """Episodes: maximal runs of a patient's service days at most ``gap_days`` apart.

    The records are reduced once to a row per patient and day, with its services and codes.
    """
    days = (
        _dated(df)
        .select(valid_id().alias("id"), F.col(DATE).alias("day"), clean_code("Codigo_Item").alias("code"))
        .where(F.col("id").isNotNull())
        .groupBy("id", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.collect_set("code").alias("codes"))
    )
    w = Window.partitionBy("id").orderBy("day")
    is_start = F.coalesce(F.datediff("day", F.lag("day").over(w)) > gap_days, F.lit(True)).cast("int")
    episodes = days.withColumn("is_start", is_start).withColumn(
        "episode", F.sum("is_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return episodes.groupBy("id", "episode").agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.sum("n").alias("services"),
        F.size(F.array_distinct(F.flatten(F.collect_list("codes")))).cast("long").alias("codes"),
    ).drop("episode")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_V = sq.valid_id()
_FAC = sq.strip("Nombre_Establecimiento")

FACILITY_MONTH_ACTIVITY_SQL = f"""
SELECT {_FAC} AS facility, date_trunc('month', Fecha_Atencion)::DATE AS month, count(*)::BIGINT AS services,
       count(DISTINCT {_V})::BIGINT AS patients,
       count(DISTINCT CASE WHEN upper(Id_Condicion_Servicio) = 'N' THEN {_V} END)::BIGINT AS new_patients
FROM service_records WHERE Fecha_Atencion IS NOT NULL GROUP BY 1, 2"""

MONTHLY_CAPTURE_SQL = f"""
SELECT date_trunc('month', Fecha_Atencion)::DATE AS month, count(*)::BIGINT AS services,
       count(DISTINCT {_V})::BIGINT AS patients,
       count(DISTINCT CASE WHEN upper(Id_Condicion_Servicio) = 'N' THEN {_V} END)::BIGINT AS new_patients,
       count(DISTINCT CASE WHEN upper(Id_Condicion_Servicio) = 'C' THEN {_V} END)::BIGINT AS continuing_patients,
       coalesce(count(DISTINCT CASE WHEN upper(Id_Condicion_Servicio) = 'N' THEN {_V} END)
                / nullif(count(DISTINCT {_V}), 0), 0.0)::DOUBLE AS capture_ratio
FROM service_records WHERE Fecha_Atencion IS NOT NULL GROUP BY 1"""

STAFF_PATIENT_COUNTS_SQL = f"""
SELECT Apellido_Paterno_Personal, Nombres_Personal, count(*)::BIGINT AS services,
       count(DISTINCT {_V})::BIGINT AS patients, count(DISTINCT Fecha_Atencion)::BIGINT AS days,
       count(DISTINCT {_FAC})::BIGINT AS facilities
FROM service_records GROUP BY 1, 2"""

STAFF_MONTHLY_WORKLOAD_SQL = f"""
SELECT Apellido_Paterno_Personal, Nombres_Personal, date_trunc('month', Fecha_Atencion)::DATE AS month,
       count(*)::BIGINT AS services, count(DISTINCT {_V})::BIGINT AS patients
FROM service_records WHERE Fecha_Atencion IS NOT NULL GROUP BY 1, 2, 3"""

PAYER_MIX_BY_FACILITY_SQL = f"""
WITH g AS (SELECT {_FAC} AS facility, {sq.strip('Descripcion_Financiador')} AS payer, count(*)::BIGINT AS services
           FROM service_records GROUP BY 1, 2)
SELECT facility, payer, services, round(services / sum(services) OVER (PARTITION BY facility), 4)::DOUBLE AS share FROM g"""

DIAGNOSIS_MIX_BY_FACILITY_SQL = f"""
SELECT {_FAC} AS facility,
       CASE upper({sq.strip('Tipo_Diagnostico')})
         WHEN 'D' THEN 'Definitivo' WHEN 'P' THEN 'Presuntivo' WHEN 'R' THEN 'Repetitivo'
         WHEN 'S' THEN 'Sintomático' WHEN 'E' THEN 'Enfermedad crónica'
         ELSE coalesce({sq.strip('Tipo_Diagnostico')}, 'None') END AS label,
       count(*)::BIGINT AS services
FROM service_records GROUP BY 1, 2"""

_PATIENT_DAYS = f"""
pd AS (SELECT DISTINCT {_V} AS id, Fecha_Atencion AS day FROM service_records
       WHERE Fecha_Atencion IS NOT NULL AND {_V} IS NOT NULL)"""

PATIENT_VISIT_SPAN_SQL = f"""
WITH {_PATIENT_DAYS},
g AS (SELECT id, day, day - lag(day) OVER (PARTITION BY id ORDER BY day) AS gap FROM pd)
SELECT id, min(day) AS first_date, max(day) AS last_date, count(*)::BIGINT AS days,
       coalesce(max(gap), 0)::INT AS max_gap
FROM g GROUP BY id"""

REPEAT_SERVICES_30D_SQL = f"""
WITH r AS (SELECT DISTINCT {_V} AS id, upper({sq.strip('Codigo_Item')}) AS code, Fecha_Atencion AS day
           FROM service_records
           WHERE Fecha_Atencion IS NOT NULL AND {_V} IS NOT NULL AND Codigo_Item IS NOT NULL),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY id, code ORDER BY day) AS gap FROM r)
SELECT code, count(*)::BIGINT AS repeats, count(DISTINCT id)::BIGINT AS patients
FROM g WHERE gap BETWEEN 1 AND 30 GROUP BY code"""

ROLLING_30D_FACILITY_SERVICES_SQL = f"""
WITH d AS (SELECT {_FAC} AS facility, Fecha_Atencion AS day, count(*)::BIGINT AS services_day
           FROM service_records WHERE Fecha_Atencion IS NOT NULL GROUP BY 1, 2)
SELECT facility, day, services_day,
       sum(services_day) OVER (PARTITION BY facility ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)::BIGINT AS services_30d
FROM d"""

FACILITY_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (SELECT {_FAC} AS facility, date_trunc('month', Fecha_Atencion)::DATE AS month, count(*)::BIGINT AS services
           FROM service_records WHERE Fecha_Atencion IS NOT NULL GROUP BY 1, 2)
SELECT a.facility, a.month, a.services, coalesce(b.services, 0)::BIGINT AS previous,
       (a.services - coalesce(b.services, 0))::BIGINT AS change,
       CASE WHEN coalesce(b.services, 0) <> 0 THEN round((a.services - b.services) / b.services, 4) END::DOUBLE AS growth
FROM m a LEFT JOIN m b ON a.facility IS NOT DISTINCT FROM b.facility AND b.month = (a.month - INTERVAL 1 MONTH)::DATE"""

PATIENT_CARE_EPISODES_SQL = f"""
WITH {_PATIENT_DAYS},
s AS (SELECT id, day, CASE WHEN day - lag(day) OVER (PARTITION BY id ORDER BY day) <= 7 THEN 0 ELSE 1 END AS is_start FROM pd),
e AS (SELECT id, day, sum(is_start) OVER (PARTITION BY id ORDER BY day ROWS UNBOUNDED PRECEDING) AS episode FROM s),
r AS (SELECT {_V} AS id, Fecha_Atencion AS day, upper({sq.strip('Codigo_Item')}) AS code FROM service_records
      WHERE Fecha_Atencion IS NOT NULL AND {_V} IS NOT NULL)
SELECT r.id, min(r.day) AS start_date, max(r.day) AS end_date, count(*)::BIGINT AS services,
       count(DISTINCT r.code)::BIGINT AS codes
FROM r JOIN e ON r.id = e.id AND r.day = e.day GROUP BY r.id, e.episode"""
