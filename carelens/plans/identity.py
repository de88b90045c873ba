"""Patient identity across document variants, and item codes learned from
activity descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_code, strip
from . import sqltext as sq

PLACEHOLDER_DOCUMENT = "00000000"


def identity_key(c: str = "raw_id") -> Column:
    """Trimmed document without leading ASCII letters and leading zeros, when the
    rest is one or more ASCII digits; else null (the document links to nothing)."""
    rest = F.regexp_replace(F.regexp_replace(strip(c), r"\A[A-Za-z]+", ""), r"\A0+", "")
    return F.when(rest.rlike(r"\A[0-9]+\z"), rest)


def patient_identity_links(*tables: DataFrame) -> DataFrame:
    """One row per distinct raw document of the tables (placeholder excluded) with
    the smallest document of its linked group and the group size.

    Documents are linked when their identity keys are equal, so the groups are
    the classes of that key; documents without a key stand alone.
    """
    nodes = None
    for t in tables:
        n = t.select(F.col("Numero_Documento_Paciente").alias("raw_id"))
        nodes = n if nodes is None else nodes.unionByName(n)
    nodes = nodes.where(F.col("raw_id").isNotNull() & (F.col("raw_id") != PLACEHOLDER_DOCUMENT)).distinct()
    keyed = nodes.withColumn("_key", F.coalesce(identity_key(), F.concat(F.lit("\u0000"), F.col("raw_id"))))
    # A key class holds the spelling variants of one document: small by nature.
    w = Window.partitionBy("_key")
    return keyed.select(
        "raw_id",
        F.min("raw_id").over(w).alias("patient_key"),
        F.count(F.lit(1)).over(w).alias("group_size"),
    )


def description_key(c: str = "Descripcion_Item") -> Column:
    return F.upper(strip(c))


def learn_codes(df: DataFrame) -> DataFrame:
    """Per normalized description: the most frequent normalized code (ties: smallest),
    its support and its share of the description's coded rows."""
    coded = df.select(description_key().alias("description"), clean_code("Codigo_Item").alias("code")).where(
        F.col("description").isNotNull() & F.col("code").isNotNull() & (F.col("code") != "")
    )
    counts = coded.groupBy("description", "code").agg(F.count(F.lit(1)).alias("n"))
    # One row per (description, code) pair: the window is bounded by the codes of one description.
    w = Window.partitionBy("description")
    ranked = counts.withColumn(
        "rk", F.row_number().over(w.orderBy(F.desc("n"), F.asc("code")))
    ).withColumn("coded_rows", F.sum("n").over(w))
    return ranked.where(F.col("rk") == 1).select(
        "description",
        F.col("code").alias("learned_code"),
        F.col("n").alias("support"),
        F.round(F.col("n") / F.col("coded_rows"), 4).alias("confidence"),
    )


def fill_codes(df: DataFrame, learned: DataFrame) -> DataFrame:
    """Every record with its code filled: the recorded code when present, else the
    code learned from its description, else null.

    Only the records without a code are joined to the learned table, so the bulk
    of the rows (and any very frequent description among them) is never shuffled
    for the fill.
    """
    recorded = clean_code("Codigo_Item")
    has_code = recorded.isNotNull() & (recorded != "")
    rows = df.select("row_seq", "Descripcion_Item", "Codigo_Item")
    coded = rows.where(has_code).select(
        "row_seq",
        "Descripcion_Item",
        "Codigo_Item",
        recorded.alias("filled_code"),
        F.lit("recorded").alias("code_source"),
        F.lit(None).cast("double").alias("confidence"),
    )
    missing = rows.where(~has_code | recorded.isNull()).withColumn("description", description_key())
    # Records without a description match nothing and would all meet in one partition of the join.
    described = missing.where("description IS NOT NULL").join(learned, "description", "left")
    filled = described.unionByName(missing.where("description IS NULL"), allowMissingColumns=True).select(
        "row_seq",
        "Descripcion_Item",
        "Codigo_Item",
        F.col("learned_code").alias("filled_code"),
        F.when(F.col("learned_code").isNotNull(), "learned").otherwise("unknown").alias("code_source"),
        F.col("confidence"),
    )
    return coded.unionByName(filled)


def code_from_description(df: DataFrame) -> DataFrame:
    return fill_codes(df, learn_codes(df))


PATIENT_IDENTITY_LINKS_SQL = f"""
WITH n AS (
  SELECT DISTINCT Numero_Documento_Paciente AS raw_id FROM (
    SELECT Numero_Documento_Paciente FROM service_records UNION ALL SELECT Numero_Documento_Paciente FROM register_rows)
  WHERE Numero_Documento_Paciente IS NOT NULL AND Numero_Documento_Paciente <> '00000000'),
k AS (
  SELECT raw_id, regexp_replace(regexp_replace({sq.strip('raw_id')}, '^[A-Za-z]+', ''), '^0+', '') AS rest FROM n),
g AS (SELECT raw_id, CASE WHEN regexp_matches(rest, '^[0-9]+$') THEN rest ELSE chr(0) || raw_id END AS key FROM k)
SELECT raw_id, min(raw_id) OVER (PARTITION BY key) AS patient_key, count(*) OVER (PARTITION BY key)::BIGINT AS group_size
FROM g"""
