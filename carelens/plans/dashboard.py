"""The service dashboard: indicators, breakdowns, staff workload and patient roster.

Every function takes the service-record DataFrame and returns a DataFrame; the
breakdowns run over the same selected rows as the indicators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_text_to_dmy
from ..functions.text import (
    decode_diagnosis,
    month_name_title,
    roster_id,
    short_label,
    strip,
)
from ..operators.filters import DashboardSelection, base_year, filter_id_list, staff_condition
from ..operators.indicators import distinct_valid_patients, patient_counts
from ..operators.ranking import number_rows, top_groups
from . import sqltext as sq

KPI_COLUMNS = ["services", "patients", "new_patients", "continuing_patients", "capture_ratio"]


def dashboard_kpis(visits: DataFrame, selection: DashboardSelection = DashboardSelection()) -> DataFrame:
    """Services, distinct valid patients, new and continuing patients and the capture ratio."""
    return patient_counts(selection.apply(visits)).select(*KPI_COLUMNS)


def busiest_facility(visits: DataFrame) -> DataFrame:
    """One row: the raw facility with the most rows (ties: smallest name; null excluded)."""
    return (
        visits.where(F.col("Nombre_Establecimiento").isNotNull())
        .groupBy("Nombre_Establecimiento")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("Nombre_Establecimiento"))
        .limit(1)
        .select(F.col("Nombre_Establecimiento").alias("_facility"))
    )


def kpis_for_busiest_facility(visits: DataFrame, codes: tuple[str, ...]) -> DataFrame:
    """Indicators for the busiest facility and the given raw item codes, decided lazily."""
    chosen = visits.where(F.col("Codigo_Item").isin(list(codes))).join(
        F.broadcast(busiest_facility(visits)),
        F.col("Nombre_Establecimiento") == F.col("_facility"),
        "left_semi",
    )
    return dashboard_kpis(chosen)


def top_activities(df: DataFrame, k: int = 6) -> DataFrame:
    t = top_groups(df, "Descripcion_Item", k)
    return t.select("rank", "Descripcion_Item", "Cant", short_label("Descripcion_Item", 22).alias("short_label"))


def top_facilities(df: DataFrame, k: int = 6) -> DataFrame:
    t = top_groups(df, "Nombre_Establecimiento", k)
    return t.select(
        "rank", "Nombre_Establecimiento", "Cant", short_label("Nombre_Establecimiento", 28).alias("short_label")
    )


def top_payers(df: DataFrame, k: int = 6) -> DataFrame:
    """The k largest raw payer groups, then null and 'None' payers removed (ranks kept)."""
    t = top_groups(df, "Descripcion_Financiador", k)
    payer = F.col("Descripcion_Financiador")
    return t.where(payer.isNotNull() & (strip(payer) != "None")).select("rank", "Descripcion_Financiador", "Cant")


def diagnosis_counts(df: DataFrame) -> DataFrame:
    """Rows per raw diagnosis type; the readable label is decoded after grouping."""
    g = df.groupBy("Tipo_Diagnostico").agg(F.count(F.lit(1)).alias("Cant"))
    return g.select("Tipo_Diagnostico", decode_diagnosis("Tipo_Diagnostico").alias("label"), "Cant")


def staff_label() -> Column:
    return strip(
        F.concat_ws(
            " ",
            F.coalesce(strip("Apellido_Paterno_Personal"), F.lit("")),
            F.coalesce(strip("Nombres_Personal"), F.lit("")),
        )
    )


def with_optional_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Adds the columns that the export lacks, as nulls."""
    return df.withColumns({c: F.lit(None).cast("string") for c in columns if c not in df.columns})


def staff_workload_total(df: DataFrame) -> DataFrame:
    """Services per raw (paternal surname, given names) plus a closing grand-total row.
    A missing name column reads as null; without both there is no workload to list."""
    keys = ["Apellido_Paterno_Personal", "Nombres_Personal"]
    if not set(keys) & set(df.columns):
        df = df.where(F.lit(False))
    df = with_optional_columns(df, keys)
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("Total_Atenciones"))
    rows = g.select(*keys, staff_label().alias("label"), "Total_Atenciones", F.lit(False).alias("is_total"))
    total = g.agg(F.sum("Total_Atenciones").alias("Total_Atenciones")).where(
        F.col("Total_Atenciones").isNotNull()
    ).select(
        F.lit("TOTAL GENERAL").alias("Apellido_Paterno_Personal"),
        F.lit("").alias("Nombres_Personal"),
        F.lit("TOTAL GENERAL").alias("label"),
        F.col("Total_Atenciones").cast("long").alias("Total_Atenciones"),
        F.lit(True).alias("is_total"),
    )
    return rows.unionByName(total)


def patient_roster(df: DataFrame) -> DataFrame:
    """One row per all-digit document (Unicode digits, untrimmed) from its first record
    in file order, numbered by document. Missing name or last-period columns read as null."""
    df = with_optional_columns(df, ["Nombres_Paciente", "Apellido_Paterno_Paciente", "Fecha_Ultima_Regla"])
    if df.schema["Fecha_Ultima_Regla"].dataType.typeName().startswith("timestamp"):
        df = df.withColumn("Fecha_Ultima_Regla", F.col("Fecha_Ultima_Regla").cast("date"))
    first = (
        df.withColumn("_doc", roster_id())
        .where(F.col("_doc").isNotNull())
        .groupBy("_doc")
        .agg(
            F.min(
                F.struct("row_seq", "Nombres_Paciente", "Apellido_Paterno_Paciente", "Fecha_Ultima_Regla")
            ).alias("r")
        )
        .select(
            F.col("_doc").alias("Numero_Documento_Paciente"),
            F.col("r.Nombres_Paciente").alias("Nombres_Paciente"),
            F.col("r.Apellido_Paterno_Paciente").alias("Apellido_Paterno_Paciente"),
            iso_text_to_dmy(F.col("r.Fecha_Ultima_Regla")).alias("Fecha_Ultima_Regla"),
        )
    )
    numbered = number_rows(first, [F.asc("Numero_Documento_Paciente")])
    return numbered.select(
        "listing_no", "Numero_Documento_Paciente", "Nombres_Paciente", "Apellido_Paterno_Paciente", "Fecha_Ultima_Regla"
    )


def busiest_staff(df: DataFrame) -> DataFrame:
    """One row (_surname, _given): trimmed names of the raw staff pair with the most rows."""
    keys = ["Apellido_Paterno_Personal", "Nombres_Personal"]
    top = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last(keys[0]), F.asc_nulls_last(keys[1]))
        .limit(1)
    )
    return top.select(
        strip(keys[0]).alias("_surname"), F.coalesce(strip(keys[1]), F.lit("")).alias("_given")
    )


def rows_of_busiest_staff(df: DataFrame) -> DataFrame:
    staff = F.broadcast(busiest_staff(df))
    return df.join(staff, staff_condition(F.col("_surname"), F.col("_given")), "left_semi")


def staff_patient_roster(df: DataFrame) -> DataFrame:
    return patient_roster(rows_of_busiest_staff(df))


def staff_dashboard_kpis(df: DataFrame) -> DataFrame:
    """The dashboard indicators over the rows of the busiest staff member."""
    return dashboard_kpis(rows_of_busiest_staff(df))


def staff_patients(
    df: DataFrame, selection: DashboardSelection, surname: str, given: str = ""
) -> DataFrame:
    """The dashboard's staff drill-down: the selection, one staff member, then the roster."""
    from ..operators.filters import filter_staff

    return patient_roster(filter_staff(selection.apply(df), surname, given))


def roster_size(df: DataFrame) -> DataFrame:
    def count_docs(frame: DataFrame, name: str) -> DataFrame:
        return frame.select(roster_id().alias("_doc")).where(F.col("_doc").isNotNull()).distinct().agg(
            F.count(F.lit(1)).alias(name)
        )

    return count_docs(df, "all_patients").crossJoin(count_docs(rows_of_busiest_staff(df), "staff_patients"))


def registered_patient_count(df: DataFrame) -> DataFrame:
    return distinct_valid_patients(df)


def records_for_id_list(df: DataFrame, text: str) -> DataFrame:
    return filter_id_list(df, text).select("row_seq", strip("Numero_Documento_Paciente").alias("id"))


def dashboard_facets(df: DataFrame) -> DataFrame:
    """Selector choices over the unfiltered table: months, facilities, codes and ages."""
    raw = F.col("raw")
    t = strip(raw)
    plain = F.when(t.rlike(r"\A0*[0-9]{1,2}\z"), t.cast("int"))
    month_value = F.coalesce(month_name_title(F.when(plain.between(1, 12), plain)), raw)
    months = df.select(F.col("Mes").cast("string").alias("raw")).where(raw.isNotNull()).distinct().select(
        F.lit("month").alias("facet"), "raw", month_value.alias("value")
    )

    def plain_facet(name: str, column: str) -> DataFrame:
        c = F.col(column).cast("string")
        return df.select(c.alias("raw")).where(F.col("raw").isNotNull()).distinct().select(
            F.lit(name).alias("facet"), "raw", F.col("raw").alias("value")
        )

    return months.unionByName(plain_facet("facility", "Nombre_Establecimiento")).unionByName(
        plain_facet("code", "Codigo_Item")
    ).unionByName(plain_facet("age", "Edad_Reg"))


def base_year_table(df: DataFrame) -> DataFrame:
    return base_year(df).select(F.col("base_year").cast("int"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the table ``service_records``
# ---------------------------------------------------------------------------

_VID = sq.valid_id()


def _kpi_sql(where: str, source: str = "service_records") -> str:
    return f"""
WITH sel AS (SELECT *, {_VID} AS vid FROM {source} WHERE {where})
SELECT count(*)::BIGINT AS services,
       count(DISTINCT vid)::BIGINT AS patients,
       count(DISTINCT CASE WHEN upper(Id_Condicion_Servicio) = 'N' THEN vid END)::BIGINT AS new_patients,
       count(DISTINCT CASE WHEN upper(Id_Condicion_Servicio) = 'C' THEN vid END)::BIGINT AS continuing_patients,
       coalesce(count(DISTINCT CASE WHEN upper(Id_Condicion_Servicio) = 'N' THEN vid END)
                / nullif(count(DISTINCT vid), 0), 0.0)::DOUBLE AS capture_ratio
FROM sel"""


DASHBOARD_KPIS_SQL = _kpi_sql("TRUE")

DASHBOARD_KPIS_ONE_MONTH_SQL = _kpi_sql(
    f"{sq.strip('CAST(Mes AS VARCHAR)')} IN ('3', '03', '3.0') AND Fecha_Atencion BETWEEN "
    "make_date((SELECT coalesce(min(Anio), 2026) FROM service_records)::INT, 3, 1) AND "
    "last_day(make_date((SELECT coalesce(min(Anio), 2026) FROM service_records)::INT, 3, 1))"
)

DASHBOARD_KPIS_TWO_MONTHS_SQL = _kpi_sql(
    f"{sq.strip('CAST(Mes AS VARCHAR)')} IN ('1', '01', '1.0', '2', '02', '2.0')"
)

DASHBOARD_KPIS_DATE_RANGE_SQL = _kpi_sql(
    f"{sq.strip('CAST(Mes AS VARCHAR)')} IN ('1', '01', '1.0') "
    "AND Fecha_Atencion BETWEEN DATE '2025-01-10' AND DATE '2025-01-20'"
)

DASHBOARD_KPIS_FACILITY_CODE_SQL = _kpi_sql(
    "Codigo_Item IN ('99801', 'Z019') AND Nombre_Establecimiento = ("
    "SELECT Nombre_Establecimiento FROM service_records WHERE Nombre_Establecimiento IS NOT NULL "
    "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
)


def _top_sql(column: str, n: int) -> str:
    t = f"coalesce({sq.strip(column)}, 'None')"
    return f"""
WITH g AS (SELECT {column}, count(*)::BIGINT AS Cant FROM service_records GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY Cant DESC, {column} ASC NULLS LAST)::INT AS rank FROM g)
SELECT rank, {column}, Cant,
       CASE WHEN length({t}) > {n} THEN rtrim(substr({t}, 1, {n - 1})) || '…' ELSE {t} END AS short_label
FROM r WHERE rank <= 6"""


TOP_ACTIVITIES_SQL = _top_sql("Descripcion_Item", 22)
TOP_FACILITIES_SQL = _top_sql("Nombre_Establecimiento", 28)

TOP_PAYERS_SQL = f"""
WITH g AS (SELECT Descripcion_Financiador, count(*)::BIGINT AS Cant FROM service_records GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY Cant DESC, Descripcion_Financiador ASC NULLS LAST)::INT AS rank FROM g)
SELECT rank, Descripcion_Financiador, Cant FROM r
WHERE rank <= 6 AND Descripcion_Financiador IS NOT NULL AND {sq.strip('Descripcion_Financiador')} <> 'None'"""

DIAGNOSIS_COUNTS_SQL = f"""
SELECT Tipo_Diagnostico,
       CASE upper({sq.strip('Tipo_Diagnostico')})
         WHEN 'D' THEN 'Definitivo' WHEN 'P' THEN 'Presuntivo' WHEN 'R' THEN 'Repetitivo'
         WHEN 'S' THEN 'Sintomático' WHEN 'E' THEN 'Enfermedad crónica'
         ELSE coalesce({sq.strip('Tipo_Diagnostico')}, 'None') END AS label,
       count(*)::BIGINT AS Cant
FROM service_records GROUP BY 1"""

STAFF_WORKLOAD_TOTAL_SQL = f"""
SELECT Apellido_Paterno_Personal, Nombres_Personal,
       {sq.strip(f"coalesce({sq.strip('Apellido_Paterno_Personal')}, '') || ' ' || coalesce({sq.strip('Nombres_Personal')}, '')")} AS label,
       count(*)::BIGINT AS Total_Atenciones, FALSE AS is_total
FROM service_records GROUP BY 1, 2
UNION ALL
SELECT 'TOTAL GENERAL', '', 'TOTAL GENERAL', count(*)::BIGINT, TRUE FROM service_records HAVING count(*) > 0"""

_ROSTER_BODY = """
WITH r AS (
  SELECT Numero_Documento_Paciente, Nombres_Paciente, Apellido_Paterno_Paciente, Fecha_Ultima_Regla,
         row_number() OVER (PARTITION BY Numero_Documento_Paciente ORDER BY row_seq) AS rn
  FROM {source} WHERE regexp_matches(Numero_Documento_Paciente, '^\\p{{Nd}}+$'))
SELECT row_number() OVER (ORDER BY Numero_Documento_Paciente)::INT AS listing_no,
       Numero_Documento_Paciente, Nombres_Paciente, Apellido_Paterno_Paciente,
       coalesce(CASE WHEN regexp_matches(Fecha_Ultima_Regla, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                     THEN strftime(try_strptime(Fecha_Ultima_Regla, '%Y-%m-%d'), '%d-%m-%Y') END, '') AS Fecha_Ultima_Regla
FROM r WHERE rn = 1"""

PATIENT_ROSTER_SQL = _ROSTER_BODY.format(source="service_records")

_STAFF_ROWS = f"""(
  SELECT s.* FROM service_records s, (
    SELECT {sq.strip('Apellido_Paterno_Personal')} AS a, coalesce({sq.strip('Nombres_Personal')}, '') AS g
    FROM service_records GROUP BY Apellido_Paterno_Personal, Nombres_Personal
    ORDER BY count(*) DESC, Apellido_Paterno_Personal ASC NULLS LAST, Nombres_Personal ASC NULLS LAST LIMIT 1) b
  WHERE {sq.strip('s.Apellido_Paterno_Personal')} = b.a
    AND (b.g = '' OR coalesce({sq.strip('s.Nombres_Personal')}, '') = b.g))"""

STAFF_PATIENT_ROSTER_SQL = _ROSTER_BODY.format(source=_STAFF_ROWS)

STAFF_DASHBOARD_KPIS_SQL = _kpi_sql("TRUE", f"{_STAFF_ROWS} x")

ROSTER_SIZE_SQL = f"""
SELECT (SELECT count(DISTINCT Numero_Documento_Paciente) FROM service_records
        WHERE regexp_matches(Numero_Documento_Paciente, '^\\p{{Nd}}+$'))::BIGINT AS all_patients,
       (SELECT count(DISTINCT Numero_Documento_Paciente) FROM {_STAFF_ROWS} x
        WHERE regexp_matches(Numero_Documento_Paciente, '^\\p{{Nd}}+$'))::BIGINT AS staff_patients"""

REGISTERED_PATIENT_COUNT_SQL = f"SELECT count(DISTINCT {_VID})::BIGINT AS patients FROM service_records"

RECORDS_FOR_ID_LIST_SQL = f"""
SELECT row_seq, {sq.strip('Numero_Documento_Paciente')} AS id FROM service_records
WHERE {sq.strip('Numero_Documento_Paciente')} IN ('00000000', '0000000', '1', '12')"""

BASE_YEAR_SQL = "SELECT coalesce(min(Anio), 2026)::INT AS base_year FROM service_records"
