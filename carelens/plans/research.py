"""A service table that can leave the organisation: pseudonyms, no names, no recognizable patients."""

from __future__ import annotations

import hashlib
import hmac
import os
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.text import clean_code, strip, valid_id
from ..sources.snapshots import Snapshots
from . import sqltext as sq

SECRET_VARIABLE = "CARELENS_PSEUDONYM_SECRET"
#: A patient is shown only among at least this many with the same facility, sex and age group.
SMALLEST_GROUP = 5
GROUP = ("facility", "sex", "age_from")


def pseudonym_secret() -> bytes:
    """The secret from the environment. Without one, a new secret is drawn for this run, whose
    pseudonyms then can't be linked to those of any other extract."""
    return os.environ.get(SECRET_VARIABLE, "").encode() or secrets.token_bytes(32)


def pseudonym(document: str, secret: bytes) -> Column:
    """HMAC-SHA-256 of the document. It runs in Python because a literal secret of a built-in
    function would show in query plans and event logs."""

    def digests(documents: pd.Series) -> pd.Series:
        return documents.map(lambda d: hmac.new(secret, d.encode(), hashlib.sha256).hexdigest())

    return F.pandas_udf(digests, "string")(document)


def _patient_rows(records: DataFrame) -> DataFrame:
    """Dated records of patients with a number other than the placeholder of zeros."""
    return records.withColumn("id", valid_id()).where(~F.col("id").rlike(r"\A0+\z") & F.col("Fecha_Atencion").isNotNull())


def shareable_patients(records: DataFrame, smallest_group: int = SMALLEST_GROUP) -> DataFrame:
    """Patients with the facility, sex and age group of their latest record, without those in small groups."""
    latest_first = F.struct(-F.unix_date("Fecha_Atencion"), "row_seq")
    profile = F.struct(
        strip("Nombre_Establecimiento").alias("facility"),
        F.upper(strip("Genero")).alias("sex"),
        (F.floor(F.col("Anio_Actual_Paciente") / 10) * 10).cast("int").alias("age_from"),
    )
    patients = _patient_rows(records).groupBy("id").agg(F.min_by(profile, latest_first).alias("profile")).select("id", "profile.*")
    large = patients.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("patients")).where(F.col("patients") >= smallest_group).alias("large")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"large.{c}")) for c in GROUP]
    return patients.alias("p").join(large, same, "left_semi")


def research_extract(records: DataFrame, secret: bytes, smallest_group: int = SMALLEST_GROUP) -> DataFrame:
    """One row per dated service of a patient in a large enough group.

    Rows are spread and sorted by what they show: in the order of the join, their places would
    still follow the documents.
    """
    patients = shareable_patients(records, smallest_group).withColumn("patient", pseudonym("id", secret))
    services = _patient_rows(records).select("id", month_start("Fecha_Atencion").alias("month"), clean_code("Codigo_Item").alias("code"))
    shown = ["patient", *GROUP, "month", "code"]
    return services.join(patients, "id").select(*shown).repartition(*shown).sortWithinPartitions(*shown)


def publish_research_extract(records: DataFrame, secret: bytes, output: str) -> DataFrame:
    """Writes the extract as a table, which a later run replaces as a whole; returns it."""
    table = Snapshots(records.sparkSession, output)
    table.write(research_extract(records, secret))
    return table.read()


#: Reference SQL (DuckDB), with the document in place of the pseudonym.
RESEARCH_EXTRACT_SQL = f"""
WITH r AS (
  SELECT {sq.valid_id()} AS id, row_seq, Fecha_Atencion AS d, {sq.strip('Nombre_Establecimiento')} AS facility,
    upper({sq.strip('Genero')}) AS sex, (floor(Anio_Actual_Paciente / 10.0) * 10)::INTEGER AS age_from, upper({sq.strip('Codigo_Item')}) AS code
  FROM service_records WHERE Fecha_Atencion IS NOT NULL),
p AS (SELECT DISTINCT ON (id) id, facility, sex, age_from FROM r WHERE NOT regexp_matches(id, '^0+$') ORDER BY id, d DESC, row_seq),
k AS (SELECT *, count(*) OVER (PARTITION BY facility, sex, age_from) AS n FROM p)
SELECT id AS patient, k.facility, k.sex, k.age_from, date_trunc('month', d)::DATE AS month, code FROM r JOIN k USING (id) WHERE n >= {SMALLEST_GROUP}"""
