"""Workbook exports: typed ingestion, date parsing, searches, freshness, late
entries and reconciliation with the Parquet export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import matching_format_per_row, parse_date_per_row
from ..functions.text import month_name, month_name_upper, month_number_text, strip
from ..operators.filters import choose_date_format, filter_id_pattern_expr, parse_with_chosen_format
from ..schema import RECORD_COLUMNS
from . import sqltext as sq

INGEST_COLUMNS = ["source_file", "sheet_row", "file_modified_at", "service_date", "month_num", "date_ok"] + list(
    RECORD_COLUMNS
)


def typed_register(rows: DataFrame) -> DataFrame:
    """Decoded workbook rows with the parsed service date, month number and a date flag."""
    d = parse_date_per_row("Fecha_Atencion")
    return rows.withColumns(
        {"service_date": d, "month_num": month_number_text("Mes"), "date_ok": d.isNotNull()}
    ).select(*INGEST_COLUMNS)


def parse_dates_column_format(rows: DataFrame) -> DataFrame:
    """Service dates parsed with one style chosen for the whole column."""
    fmt = F.broadcast(choose_date_format(rows, "Fecha_Atencion"))
    return rows.crossJoin(fmt).select(
        "source_file",
        "sheet_row",
        "Fecha_Atencion",
        parse_with_chosen_format(F.col("Fecha_Atencion"), F.col("chosen_format")).alias("service_date"),
        "chosen_format",
    )


def parse_dates_per_row(rows: DataFrame) -> DataFrame:
    return rows.select(
        "source_file",
        "sheet_row",
        "Fecha_Atencion",
        parse_date_per_row("Fecha_Atencion").alias("service_date"),
        matching_format_per_row("Fecha_Atencion").alias("format"),
    )


def id_pattern_records(rows: DataFrame, pattern: str) -> DataFrame:
    return rows.where(filter_id_pattern_expr(pattern)).select("source_file", "sheet_row", "Numero_Documento_Paciente")


def utc_text(ts: Column, fmt: str, spark: SparkSession) -> Column:
    """A timestamp formatted in UTC whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.convert_timezone(F.lit(tz), F.lit("UTC"), ts.cast("timestamp_ntz")), fmt)


def source_freshness(rows: DataFrame) -> DataFrame:
    """Latest modification time of the workbook files as dd/MM/yyyy HH:mm (UTC), or
    'N/D' without rows, and the number of files."""
    spark = rows.sparkSession
    agg = rows.agg(F.max("file_modified_at").alias("t"), F.count_distinct("source_file").alias("files"))
    return agg.select(
        F.coalesce(utc_text(F.col("t"), "dd/MM/yyyy HH:mm", spark), F.lit("N/D")).alias("updated_at"), "files"
    )


def file_month(c: str = "source_file") -> Column:
    """First day of the YYYY-MM folder that names the file's month."""
    ym = F.regexp_extract(F.col(c), r"(?:^|/)([0-9]{4}-[0-9]{2})/", 1)
    return F.when(ym != "", F.try_to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd"))


def late_register_rows(rows: DataFrame) -> DataFrame:
    """Per file: dated rows, rows whose service month precedes the file month, and
    the largest lag in months."""
    d = parse_date_per_row("Fecha_Atencion")
    fm = file_month()
    lag = (F.year(fm) * 12 + F.month(fm)) - (F.year(d) * 12 + F.month(d))
    dated = rows.select("source_file", d.alias("d"), lag.alias("lag")).where(F.col("d").isNotNull())
    return dated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > 0).alias("late"),
        F.greatest(F.coalesce(F.max("lag"), F.lit(0)), F.lit(0)).cast("int").alias("max_months_late"),
    )


def register_export_reconciliation(visits: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows per trimmed facility and service month in each source, full outer matched."""
    fac = strip("Nombre_Establecimiento")
    export = (
        visits.where(F.col("Fecha_Atencion").isNotNull())
        .groupBy(fac.alias("facility"), F.trunc("Fecha_Atencion", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("export_rows"))
    )
    d = parse_date_per_row("Fecha_Atencion")
    reg = (
        rows.select(fac.alias("r_facility"), F.trunc(d, "month").alias("r_month"))
        .where(F.col("r_month").isNotNull())
        .groupBy("r_facility", "r_month")
        .agg(F.count(F.lit(1)).alias("register_rows"))
    )
    j = export.join(
        reg, F.col("facility").eqNullSafe(F.col("r_facility")) & (F.col("month") == F.col("r_month")), "full_outer"
    )
    e = F.coalesce(F.col("export_rows"), F.lit(0)).cast("long")
    r = F.coalesce(F.col("register_rows"), F.lit(0)).cast("long")
    both_null = F.col("export_rows").isNull()
    return j.select(
        F.when(both_null, F.col("r_facility")).otherwise(F.col("facility")).alias("facility"),
        F.coalesce(F.col("month"), F.col("r_month")).alias("month"),
        e.alias("export_rows"),
        r.alias("register_rows"),
        (e - r).alias("difference"),
    )


def month_choices(register: DataFrame) -> DataFrame:
    """Calendar months of the workbook rows with their names; one null row stands for undated rows."""
    m = F.month(parse_date_per_row("Fecha_Atencion"))
    return register.select(m.alias("month_num")).distinct().select("month_num", month_name(F.col("month_num"), "first").alias("month_name"))


def audit_facets(visits: DataFrame, default_text: str) -> DataFrame:
    """Month and facility choices of the audit pages, with a default-selection flag."""
    m = F.month("Fecha_Atencion")
    months = visits.select(m.alias("month_num"), month_name_upper(m).alias("value")).distinct().select(
        F.lit("month").alias("facet"), "month_num", "value", F.lit(False).alias("is_default")
    )
    raw = visits.select(F.col("Nombre_Establecimiento").alias("raw")).distinct()
    value = F.coalesce(strip("raw"), F.lit("None"))
    facilities = raw.select(
        F.lit("facility").alias("facet"),
        F.lit(None).cast("int").alias("month_num"),
        value.alias("value"),
        value.contains(default_text).alias("is_default"),
    )
    return months.unionByName(facilities)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_D = sq.parse_date_text("Fecha_Atencion")


def _month_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '^0*([1-9]|1[0-2])(\\.0+)?$') "
        f"THEN CAST(regexp_extract({expr}, '^([0-9]+)', 1) AS INT) END"
    )


REGISTER_INGEST_SQL = f"""
SELECT source_file, sheet_row, file_modified_at, {_D} AS service_date,
       {_month_sql(sq.strip('Mes'))} AS month_num, {_D} IS NOT NULL AS date_ok,
       {', '.join(RECORD_COLUMNS)}
FROM register_rows"""

PARSE_DATES_PER_ROW_SQL = f"""
SELECT source_file, sheet_row, Fecha_Atencion, {_D} AS service_date,
  CASE WHEN {_D} IS NULL THEN NULL
       WHEN regexp_matches(substr(Fecha_Atencion, 1, 10), '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
            AND try_strptime(substr(Fecha_Atencion, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
       WHEN regexp_matches(substr(Fecha_Atencion, 1, 10), '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
            AND try_strptime(substr(Fecha_Atencion, 1, 10), '%d/%m/%Y') IS NOT NULL THEN 'dd/MM/yyyy'
       ELSE 'dd-MM-yyyy' END AS format
FROM register_rows"""

ID_PATTERN_RECORDS_SQL = """
SELECT source_file, sheet_row, Numero_Documento_Paciente FROM register_rows
WHERE regexp_matches(Numero_Documento_Paciente, '^0{3}[1-9]')"""

SOURCE_FRESHNESS_SQL = """
SELECT coalesce(strftime(timezone('UTC', max(file_modified_at)), '%d/%m/%Y %H:%M'), 'N/D') AS updated_at,
       count(DISTINCT source_file)::BIGINT AS files
FROM register_rows"""

LATE_REGISTER_ROWS_SQL = f"""
WITH d AS (
  SELECT source_file, {_D} AS d,
         CAST(regexp_extract(source_file, '(^|/)([0-9]{{4}})-([0-9]{{2}})/', 2) AS INT) * 12
       + CAST(regexp_extract(source_file, '(^|/)([0-9]{{4}})-([0-9]{{2}})/', 3) AS INT) AS fm
  FROM register_rows)
SELECT source_file, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE fm - (year(d) * 12 + month(d)) > 0)::BIGINT AS late,
       greatest(coalesce(max(fm - (year(d) * 12 + month(d))), 0), 0)::INT AS max_months_late
FROM d WHERE d IS NOT NULL GROUP BY source_file"""

REGISTER_EXPORT_RECONCILIATION_SQL = f"""
WITH e AS (SELECT {sq.strip('Nombre_Establecimiento')} AS facility, date_trunc('month', Fecha_Atencion)::DATE AS month,
                  count(*) AS n FROM service_records WHERE Fecha_Atencion IS NOT NULL GROUP BY 1, 2),
r AS (SELECT {sq.strip('Nombre_Establecimiento')} AS facility, date_trunc('month', {_D})::DATE AS month,
             count(*) AS n FROM register_rows WHERE {_D} IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(e.facility, r.facility) AS facility, coalesce(e.month, r.month) AS month,
       coalesce(e.n, 0)::BIGINT AS export_rows, coalesce(r.n, 0)::BIGINT AS register_rows,
       (coalesce(e.n, 0) - coalesce(r.n, 0))::BIGINT AS difference
FROM e FULL OUTER JOIN r ON e.facility IS NOT DISTINCT FROM r.facility AND e.month = r.month"""

AUDIT_FACETS_SQL = f"""
SELECT DISTINCT 'month' AS facet, month(Fecha_Atencion)::INT AS month_num,
       ['ENERO','FEBRERO','MARZO','ABRIL','MAYO','JUNIO','JULIO','AGOSTO','SETIEMBRE','OCTUBRE','NOVIEMBRE','DICIEMBRE'][month(Fecha_Atencion)] AS value,
       FALSE AS is_default
FROM service_records
UNION ALL
SELECT 'facility', NULL::INT, coalesce({sq.strip('raw')}, 'None'),
       contains(coalesce({sq.strip('raw')}, 'None'), 'CENTRO DE SALUD')
FROM (SELECT DISTINCT Nombre_Establecimiento AS raw FROM service_records)"""

DASHBOARD_FACETS_SQL = f"""
SELECT 'month' AS facet, raw,
  coalesce(CASE WHEN regexp_matches({sq.strip('raw')}, '^0*[0-9]{{1,2}}$') AND CAST({sq.strip('raw')} AS INT) BETWEEN 1 AND 12
      THEN ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Setiembre','Octubre','Noviembre','Diciembre'][CAST({sq.strip('raw')} AS INT)] END, raw) AS value
FROM (SELECT DISTINCT CAST(Mes AS VARCHAR) AS raw FROM service_records WHERE Mes IS NOT NULL)
UNION ALL SELECT DISTINCT 'facility', Nombre_Establecimiento, Nombre_Establecimiento FROM service_records WHERE Nombre_Establecimiento IS NOT NULL
UNION ALL SELECT DISTINCT 'code', Codigo_Item, Codigo_Item FROM service_records WHERE Codigo_Item IS NOT NULL
UNION ALL SELECT DISTINCT 'age', CAST(Edad_Reg AS VARCHAR), CAST(Edad_Reg AS VARCHAR) FROM service_records WHERE Edad_Reg IS NOT NULL"""


def ingest_workbook_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Reads every workbook export below ``folder`` with the declared schema, adds
    the parsed date and month, writes the typed rows as Parquet to ``output`` and
    returns the written table."""
    from ..sources.workbooks import read_workbooks

    typed_register(read_workbooks(spark, folder)).write.parquet(output)
    return spark.read.parquet(output)

PARSE_DATES_COLUMN_FORMAT_SQL = f"""
WITH h AS (SELECT source_file, sheet_row, Fecha_Atencion, substr(Fecha_Atencion, 1, 10) AS t FROM register_rows),
p AS (
  SELECT *,
    CASE WHEN regexp_matches(t, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN try_strptime(t, '%Y-%m-%d')::DATE END AS d1,
    CASE WHEN regexp_matches(t, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN try_strptime(t, '%d/%m/%Y')::DATE END AS d2,
    CASE WHEN regexp_matches(t, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$') THEN try_strptime(t, '%d-%m-%Y')::DATE END AS d3
  FROM h),
c AS (
  SELECT CASE WHEN count(d1) > 0 THEN 'yyyy-MM-dd' WHEN count(d2) > 0 THEN 'dd/MM/yyyy'
              WHEN count(d3) > 0 THEN 'dd-MM-yyyy' END AS chosen_format FROM p)
SELECT source_file, sheet_row, Fecha_Atencion,
       CASE c.chosen_format WHEN 'yyyy-MM-dd' THEN d1 WHEN 'dd/MM/yyyy' THEN d2 WHEN 'dd-MM-yyyy' THEN d3 END AS service_date,
       c.chosen_format
FROM p CROSS JOIN c"""

REGISTER_MONTH_CHOICES_SQL = f"""
SELECT DISTINCT month({_D})::INT AS month_num,
       (['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre',
         'Diciembre'])[month({_D})] AS month_name
FROM register_rows"""
