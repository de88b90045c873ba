"""Data-quality reports over the service table: copies, column profile, document
problems and the codes and values the care packages see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import BLANK_VALUES, clean_code, clean_value, is_ascii_digits, is_unicode_digits, strip
from ..operators.indicators import patient_counts
from ..schema import RECORD_COLUMNS
from . import sqltext as sq


def record_digest(columns: tuple[str, ...]) -> Column:
    """The SHA-256 of a record: each value follows its length, and a null has a mark instead, so
    different records never give the same text."""
    parts = [F.coalesce(F.concat(F.octet_length(F.col(c).cast("string")), F.lit(":"), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def duplicate_records(
    df: DataFrame, columns: tuple[str, ...] = RECORD_COLUMNS, fingerprint: Column | None = None
) -> DataFrame:
    """Groups of rows equal in every record column (nulls equal), with their row_seq span.

    Rows are grouped by the digest of their record, so only that and ``row_seq`` are shuffled, however
    many rows have copies. Rows with different values of ``fingerprint`` are kept apart as well.
    """
    keys = {"_digest": record_digest(columns)} | ({} if fingerprint is None else {"_fingerprint": fingerprint})
    g = df.select("row_seq", *(key.alias(name) for name, key in keys.items())).groupBy(*keys).agg(
        F.min("row_seq").alias("first_row_seq"),
        F.count(F.lit(1)).alias("copies"),
        F.max("row_seq").alias("last_row_seq"),
    )
    return g.where(F.col("copies") >= 2).select("first_row_seq", "copies", "last_row_seq")


def column_quality_profile(df: DataFrame, columns: tuple[str, ...] = RECORD_COLUMNS) -> DataFrame:
    """Per column: rows, nulls, blank texts and distinct values.

    The table is unfolded to (column, value) pairs and aggregated twice; this
    avoids one distinct aggregation per column over the whole table.
    """
    present = [c for c in columns if c in df.columns]
    text_cols = {c for c in present if isinstance(df.schema[c].dataType, StringType)}
    pairs = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).cast("string").alias("value"),
                    F.lit(c in text_cols).alias("is_text"),
                )
                for c in present
            ]
        )
    )
    per_value = df.select(pairs).groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    # Every column has a line, also without rows.
    none = df.sparkSession.createDataFrame([(c, None, False, 0) for c in columns], "column_name string, value string, is_text boolean, n long")
    per_value = per_value.unionByName(none)
    blank = F.col("is_text") & F.col("value").isNotNull() & strip("value").isin(*BLANK_VALUES)
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("long").alias("blanks"),
        F.count("value").alias("distinct_values"),
    )


def id_issue(c: str = "Numero_Documento_Paciente"):
    raw = F.col(c)
    t = strip(raw)
    return (
        F.when(raw.isNull(), "null")
        .when(t.rlike(r"\A0+\z"), "placeholder")
        .when((raw != t) & is_ascii_digits(t), "padded")
        .when(is_unicode_digits(t) & ~is_ascii_digits(t), "non_ascii_digits")
        .when(~is_ascii_digits(t), "not_digits")
        .otherwise("valid")
    )


def patient_id_issues(df: DataFrame) -> DataFrame:
    """Rows and distinct raw documents per problem class (null counts as one value)."""
    per_value = df.groupBy(id_issue().alias("issue"), F.col("Numero_Documento_Paciente").alias("raw")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_value.groupBy("issue").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_values")
    )


def _catalog_codes(catalog_all: DataFrame) -> DataFrame:
    return catalog_all.select(strip("code").alias("code")).distinct()


def codes_outside_packages(df: DataFrame, catalog_all: DataFrame) -> DataFrame:
    coded = df.withColumn("code", clean_code("Codigo_Item")).where(F.col("code").isNotNull())
    outside = coded.join(_catalog_codes(catalog_all), "code", "left_anti")
    return patient_counts(outside, ["code"], with_condition=False).select("code", "services", "patients")


def code_value_profile(df: DataFrame, catalog_all: DataFrame) -> DataFrame:
    """Rows per package code and trimmed value, with whether each package accepts it."""
    coded = df.select(clean_code("Codigo_Item").alias("code"), clean_value("Valor_Lab").alias("value"))
    counts = coded.join(_catalog_codes(catalog_all), "code", "left_semi").groupBy("code", "value").agg(
        F.count(F.lit(1)).alias("services")
    )
    rules = catalog_all.select(
        strip("code").alias("r_code"), F.col("package").alias("r_package"), F.col("required_value").alias("r_req")
    )
    accepts = F.col("r_req").isNull() | (F.col("r_req") == F.col("value"))
    joined = counts.join(rules, F.col("code") == F.col("r_code"), "left")
    return joined.groupBy("code", "value", "services").agg(
        F.coalesce(F.max((F.col("r_package") == "latest") & accepts), F.lit(False)).alias("accepted_latest"),
        F.coalesce(F.max((F.col("r_package") == "first") & accepts), F.lit(False)).alias("accepted_first"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

DUPLICATE_RECORDS_SQL = f"""
SELECT min(row_seq) AS first_row_seq, count(*)::BIGINT AS copies, max(row_seq) AS last_row_seq
FROM service_records GROUP BY {', '.join(RECORD_COLUMNS)} HAVING count(*) >= 2"""

_TEXT_COLUMNS = [
    c for c in RECORD_COLUMNS if c not in ("Fecha_Atencion", "Anio", "Edad_Reg", "Anio_Actual_Paciente", "Num_Pag", "Num_Reg")
]

COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls,
       {f"count(*) FILTER (WHERE {sq.strip(c)} IN ('', 'nan', 'None', 'NaN'))::BIGINT" if c in _TEXT_COLUMNS else "0::BIGINT"} AS blanks,
       count(DISTINCT {c})::BIGINT AS distinct_values FROM service_records"""
    for c in RECORD_COLUMNS
)

PATIENT_ID_ISSUES_SQL = f"""
WITH c AS (
  SELECT Numero_Documento_Paciente AS raw,
    CASE WHEN Numero_Documento_Paciente IS NULL THEN 'null'
         WHEN regexp_matches({sq.strip('Numero_Documento_Paciente')}, '^0+$') THEN 'placeholder'
         WHEN Numero_Documento_Paciente <> {sq.strip('Numero_Documento_Paciente')}
              AND regexp_matches({sq.strip('Numero_Documento_Paciente')}, '^[0-9]+$') THEN 'padded'
         WHEN regexp_matches({sq.strip('Numero_Documento_Paciente')}, '^\\p{{Nd}}+$')
              AND NOT regexp_matches({sq.strip('Numero_Documento_Paciente')}, '^[0-9]+$') THEN 'non_ascii_digits'
         WHEN NOT regexp_matches({sq.strip('Numero_Documento_Paciente')}, '^[0-9]+$') THEN 'not_digits'
         ELSE 'valid' END AS issue
  FROM service_records)
SELECT issue, count(*)::BIGINT AS rows,
       (count(DISTINCT raw) + max(CASE WHEN raw IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values
FROM c GROUP BY issue"""

CODES_OUTSIDE_PACKAGES_SQL = f"""
SELECT upper({sq.strip('Codigo_Item')}) AS code, count(*)::BIGINT AS services,
       count(DISTINCT {sq.valid_id()})::BIGINT AS patients
FROM service_records
WHERE Codigo_Item IS NOT NULL AND upper({sq.strip('Codigo_Item')}) NOT IN (SELECT code FROM care_items)
GROUP BY 1"""

CODE_VALUE_PROFILE_SQL = f"""
WITH g AS (
  SELECT upper({sq.strip('Codigo_Item')}) AS code, coalesce({sq.strip('Valor_Lab')}, '') AS value, count(*)::BIGINT AS services
  FROM service_records WHERE upper({sq.strip('Codigo_Item')}) IN (SELECT code FROM care_items) GROUP BY 1, 2)
SELECT code, value, services,
  EXISTS (SELECT 1 FROM care_items k WHERE k.package = 'latest' AND k.code = g.code
          AND (k.required_value IS NULL OR k.required_value = g.value)) AS accepted_latest,
  EXISTS (SELECT 1 FROM care_items k WHERE k.package = 'first' AND k.code = g.code
          AND (k.required_value IS NULL OR k.required_value = g.value)) AS accepted_first
FROM g"""
