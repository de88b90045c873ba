"""From the workbook exports to the service table that the dashboard reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date_per_row
from ..functions.text import strip
from ..schema import RECORD_COLUMNS
from ..sources.snapshots import Snapshots
from . import sqltext as sq

FILE_ORDER = ("source_file", "sheet_row")
#: Digits of a document number.
DOCUMENT_DIGITS = 8


def restored_document(c: str = "Numero_Documento_Paciente") -> Column:
    """The document with the leading zeros that spreadsheets drop; texts other than 1 to 7 digits stay as they are."""
    text = strip(c)
    return F.when(text.rlike(rf"\A[0-9]{{1,{DOCUMENT_DIGITS - 1}}}\z"), F.lpad(text, DOCUMENT_DIGITS, "0")).otherwise(F.col(c))


def each_row_once(register: DataFrame) -> DataFrame:
    """Sheet rows in file order, one of each.

    Rows are range-partitioned by their place in the files, so copies of a row meet in one partition
    and the order costs no further shuffle.
    """
    return register.repartitionByRange(*FILE_ORDER).dropDuplicates(list(FILE_ORDER)).sortWithinPartitions(*FILE_ORDER)


def service_table(register: DataFrame) -> DataFrame:
    """The dated sheet rows as service records, with a ``row_seq`` that ascends in file order."""
    date = parse_date_per_row("Fecha_Atencion")
    rows = each_row_once(register.where(date.isNotNull()).withColumn("Fecha_Atencion", date))
    changed = {
        "Anio": F.year("Fecha_Atencion"),
        "Mes": F.month("Fecha_Atencion").cast("string"),
        "Numero_Documento_Paciente": restored_document(),
    }
    records = [changed[c].alias(c) if c in changed else F.col(c) for c in RECORD_COLUMNS]
    # Ids that grow from partition to partition and within each.
    return rows.select(F.monotonically_increasing_id().alias("row_seq"), *FILE_ORDER, *records)


def undated_rows(register: DataFrame) -> DataFrame:
    """The sheet rows without a valid service date, as they stand in the files."""
    return each_row_once(register.where(parse_date_per_row("Fecha_Atencion").isNull())).select(*FILE_ORDER, *RECORD_COLUMNS)


def publish_service_table(register: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Writes the service table, divided by service month, and the undated rows, each under ``output``.

    Every sheet row lands in exactly one of the two. A later run replaces both as a whole; until its
    service table is complete, readers get the one before.
    """
    spark = register.sparkSession
    undated, services = Snapshots(spark, f"{output}/undated"), Snapshots(spark, f"{output}/services")
    undated.write(undated_rows(register))
    services.write(service_table(register).withColumn("service_month", F.date_format("Fecha_Atencion", "yyyy-MM")), ("service_month",))
    return services.read().drop("service_month"), undated.read()


#: Reference SQL (DuckDB); the published ``row_seq`` may be any numbers in file order.
SERVICE_TABLE_SQL = f"""
WITH r AS (SELECT DISTINCT ON (source_file, sheet_row) *, {sq.parse_date_text('Fecha_Atencion')} AS d FROM register_rows)
SELECT row_number() OVER (ORDER BY source_file, sheet_row) AS row_seq, source_file, sheet_row, d AS Fecha_Atencion,
  year(d)::INTEGER AS Anio, month(d)::VARCHAR AS Mes,
  {', '.join(f"CASE WHEN regexp_matches({sq.strip(c)}, '^[0-9]{{1,7}}$') THEN lpad({sq.strip(c)}, 8, '0') ELSE {c} END AS {c}" if c == 'Numero_Documento_Paciente' else c for c in RECORD_COLUMNS[3:])}
FROM r WHERE d IS NOT NULL"""
