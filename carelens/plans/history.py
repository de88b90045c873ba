"""One care history per patient from the service records and the workbook exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date_per_row
from ..functions.text import BLANK_VALUES, clean_code, strip, valid_id
from ..sources.snapshots import Snapshots
from . import sqltext as sq

SERVICE = ("id", "service_date", "facility", "code", "value")


def _services(rows: DataFrame, date: Column, sheet: Column) -> DataFrame:
    """Dated rows of patients with a number, reduced to what tells one service from another."""
    value = strip("Valor_Lab")
    services = rows.select(
        # Spreadsheets drop leading zeros, so both sources are compared without them.
        F.regexp_replace(valid_id(), r"\A0+", "").alias("id"),
        date.alias("service_date"),
        strip("Nombre_Establecimiento").alias("facility"),
        clean_code("Codigo_Item").alias("code"),
        F.when(~value.isin(*BLANK_VALUES), value).alias("value"),
        sheet.alias("sheet"),
    )
    return services.where("id <> '' AND service_date IS NOT NULL")


def merged_care_history(records: DataFrame, register: DataFrame) -> DataFrame:
    """One row per service with its number of rows in either source; a sheet row saved twice counts once.

    The placeholder document has no digits left without its zeros, so no patient gathers the rows
    of many, and repeated rows are counted before the shuffle.
    """
    place = F.struct("source_file", "sheet_row")
    exported = _services(records, F.col("Fecha_Atencion"), F.lit(None).cast("struct<source_file:string,sheet_row:int>"))
    sheets = _services(register, parse_date_per_row("Fecha_Atencion"), place)
    return exported.unionByName(sheets).groupBy(*SERVICE).agg(
        F.count_if(F.col("sheet").isNull()).alias("export_rows"),
        F.count_distinct("sheet").alias("workbook_rows"),
    )


def publish_care_history(records: DataFrame, register: DataFrame, output: str) -> DataFrame:
    """Writes the history as a table, which a later run replaces as a whole; returns it."""
    table = Snapshots(records.sparkSession, output)
    table.write(merged_care_history(records, register))
    return table.read()


def _keys_sql(date: str) -> str:
    value = sq.strip("Valor_Lab")
    return f"""regexp_replace({sq.valid_id()}, '^0+', '') AS id, {date} AS service_date,
    {sq.strip('Nombre_Establecimiento')} AS facility, upper({sq.strip('Codigo_Item')}) AS code,
    CASE WHEN {value} NOT IN ('', 'nan', 'None', 'NaN') THEN {value} END AS value"""


#: Reference SQL (DuckDB).
MERGED_CARE_HISTORY_SQL = f"""
WITH sheets AS (SELECT DISTINCT ON (source_file, sheet_row) * FROM register_rows),
s AS (
  SELECT {_keys_sql('Fecha_Atencion')}, 1 AS exported, 0 AS sheet FROM service_records
  UNION ALL
  SELECT {_keys_sql(sq.parse_date_text('Fecha_Atencion'))}, 0, 1 FROM sheets)
SELECT id, service_date, facility, code, value, sum(exported)::BIGINT AS export_rows, sum(sheet)::BIGINT AS workbook_rows
FROM s WHERE id <> '' AND service_date IS NOT NULL GROUP BY ALL"""
