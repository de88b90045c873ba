"""Service and patient counts.

Distinct-patient counts are planned as two hash aggregations: first to one row
per (group, patient) with the row count and flags, then to one row per group.
Both levels combine map-side, so a hot patient or facility is reduced before it
is shuffled, and several distinct counts need no ``Expand`` of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import valid_id


def condition_flag(code: str) -> Column:
    """The upper-cased, untrimmed service condition equals ``code`` ('N' new, 'C' continuing)."""
    return (F.upper(F.col("Id_Condicion_Servicio")) == code).cast("int")


def patient_counts(df: DataFrame, keys: list[str | Column] | None = None, with_condition: bool = True) -> DataFrame:
    """Per group: services (rows), patients (distinct valid IDs) and, optionally,
    new and continuing patients and the capture ratio. With no keys, one row."""
    keys = keys or []
    key_names = []
    key_cols = []
    for i, k in enumerate(keys):
        if isinstance(k, str):
            key_names.append(k)
            key_cols.append(F.col(k))
        else:
            name = f"_k{i}"
            key_names.append(name)
            key_cols.append(k.alias(name))
    per_patient_aggs = [F.count(F.lit(1)).alias("_rows")]
    if with_condition:
        per_patient_aggs += [F.max(condition_flag("N")).alias("_n"), F.max(condition_flag("C")).alias("_c")]
    per_patient = df.select(*key_cols, valid_id().alias("_id"), "Id_Condicion_Servicio").groupBy(
        *key_names, "_id"
    ).agg(*per_patient_aggs)
    return counts_of_patients(per_patient, key_names, with_condition)


def counts_of_patients(per_patient: DataFrame, keys: list[str], with_condition: bool = True) -> DataFrame:
    """The same counts from one row per group and patient: ``_id``, ``_rows`` and the flags ``_n`` and ``_c``."""
    has_id = F.col("_id").isNotNull()
    aggs = [
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("services"),
        F.count("_id").alias("patients"),
    ]
    if with_condition:
        aggs += [
            F.count_if(has_id & (F.col("_n") == 1)).alias("new_patients"),
            F.count_if(has_id & (F.col("_c") == 1)).alias("continuing_patients"),
        ]
    grouped = per_patient.groupBy(*keys).agg(*aggs) if keys else per_patient.agg(*aggs)
    if with_condition:
        grouped = grouped.withColumn("capture_ratio", capture_ratio(F.col("new_patients"), F.col("patients")))
    return grouped


def capture_ratio(new: Column, patients: Column) -> Column:
    return F.coalesce(F.try_divide(new.cast("double"), patients.cast("double")), F.lit(0.0))


def distinct_valid_patients(df: DataFrame) -> DataFrame:
    """One row: distinct valid patient documents over the whole table."""
    return df.select(valid_id().alias("_id")).where(F.col("_id").isNotNull()).distinct().agg(
        F.count(F.lit(1)).alias("patients")
    )
