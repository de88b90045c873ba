"""Patients behind service records without a usable document number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip, valid_id
from . import sqltext as sq

DOCUMENT = "Numero_Documento_Paciente"
PERSON = ("Apellido_Paterno_Paciente", "Apellido_Materno_Paciente", "Nombres_Paciente", "Genero")
AGE = "Anio_Actual_Paciente"


def is_unidentified() -> Column:
    """The document is missing, blank or a placeholder of zeros."""
    return F.coalesce(strip(DOCUMENT).rlike(r"\A0*\z"), F.lit(True))


def person() -> Column:
    """Names and sex, trimmed and in upper case; null when one is missing, as it then agrees with nobody."""
    parts = [F.upper(strip(c)) for c in PERSON]
    known = F.lit(True)
    for p in parts:
        known = known & (F.coalesce(p, F.lit("")) != "")
    return F.when(known, F.struct(*[p.alias(c) for p, c in zip(parts, PERSON)]))


def known_people(records: DataFrame) -> DataFrame:
    """Per person and age: how many documents have a record of that person at most one year apart, and the smallest.

    Each document is entered under the ages that it may answer to, so finding the candidates of a
    record is a join on equal values that never lists them.
    """
    age = F.col(AGE).cast("long")
    known = records.where(~is_unidentified()).select(person().alias("person"), valid_id().alias("id"), F.explode(F.array(age - 1, age, age + 1)).alias("age"))
    known = known.where("person IS NOT NULL AND id IS NOT NULL AND age IS NOT NULL").distinct()
    return known.groupBy("person", "age").agg(F.count(F.lit(1)).alias("candidates"), F.min("id").alias("id"))


def with_candidates(records: DataFrame) -> DataFrame:
    """The unidentified records with their number of ``candidates`` and, where there is only one, its document as ``found_id``."""
    rows = records.where(is_unidentified()).withColumns({"person": person(), "age": F.col(AGE).cast("long")})
    comparable = F.col("person").isNotNull() & F.col("age").isNotNull()
    # Records that agree with nobody stay out of the join, where they would all meet in one partition.
    matched = rows.where(comparable).join(known_people(records), ["person", "age"], "left")
    found = matched.unionByName(rows.where(~comparable), allowMissingColumns=True)
    return found.select(
        *records.columns, F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), F.when(F.col("candidates") == 1, F.col("id")).alias("found_id")
    )


def fill_missing_documents(records: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Writes the service table with the found documents filled in, and all else unchanged, under ``output``.

    Returns that table and the report, one row per unidentified record. Identified records are
    copied without a shuffle.
    """
    spark = records.sparkSession
    with_candidates(records).write.parquet(f"{output}/unidentified")
    matches = spark.read.parquet(f"{output}/unidentified")
    filled = matches.withColumn(DOCUMENT, F.coalesce("found_id", DOCUMENT)).select(*records.columns)
    records.where(~is_unidentified()).unionByName(filled).write.parquet(f"{output}/service_records")
    return spark.read.parquet(f"{output}/service_records"), matches.select("row_seq", "candidates", F.col("found_id").alias("id"))


_PERSON_SQL = ", ".join(f"nullif(upper({sq.strip(c)}), '') AS k{i}" for i, c in enumerate(PERSON))

#: Reference SQL (DuckDB).
MISSING_DOCUMENT_MATCHES_SQL = f"""
WITH r AS (SELECT row_seq, {sq.strip(DOCUMENT)} AS id, {_PERSON_SQL}, {AGE}::BIGINT AS age FROM service_records),
known AS (SELECT DISTINCT id, k0, k1, k2, k3, age FROM r WHERE regexp_matches(id, '^[0-9]+$') AND NOT regexp_matches(id, '^0+$')),
missing AS (SELECT * FROM r WHERE id IS NULL OR regexp_matches(id, '^0*$'))
SELECT row_seq, count(DISTINCT known.id) AS candidates, CASE WHEN count(DISTINCT known.id) = 1 THEN min(known.id) END AS id
FROM missing LEFT JOIN known ON missing.k0 = known.k0 AND missing.k1 = known.k1 AND missing.k2 = known.k2 AND missing.k3 = known.k3
  AND missing.age BETWEEN known.age - 1 AND known.age + 1
GROUP BY row_seq"""
