"""Which patients are likely to return in the coming quarter, learned from the quarters before it."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import valid_id

FEATURES = ("days_a_year", "since_last")
#: Quarters before the start whose outcome the model learns from.
TRAINING_QUARTERS = 2
#: How far the features look back.
HISTORY_DAYS = 730


def snapshots(records: DataFrame, start: dt.date, quarters: int = TRAINING_QUARTERS) -> DataFrame:
    """Patients as they stood before the quarter from ``start`` and before each training quarter.

    ``quarters_back`` is 0 for the quarter to forecast. Features count visit days, not rows.
    ``returned`` tells if the patient came in the quarter.
    """
    visits = records.select(valid_id().alias("id"), F.col("Fecha_Atencion").alias("day")).where(r"id NOT RLIKE '\\A0+\\z' AND day IS NOT NULL").distinct()
    day = F.col("day")
    taken = []
    for back in range(quarters + 1):
        begin, end = F.add_months(F.lit(start), -3 * back), F.add_months(F.lit(start), 3 - 3 * back)
        before, earliest = day < begin, F.date_sub(begin, HISTORY_DAYS)
        taken.append(
            F.struct(
                F.lit(back).alias("quarters_back"),
                F.bool_or(before).alias("seen"),
                F.count_if(before & (day >= earliest)).alias("days"),
                F.least(F.date_diff(begin, F.max(F.when(before, day))), F.lit(HISTORY_DAYS)).alias("since_last"),
                F.least(F.date_diff(begin, F.min(F.when(before, day))), F.lit(HISTORY_DAYS)).alias("since_first"),
                F.coalesce(F.bool_or((day >= begin) & (day < end)), F.lit(False)).alias("returned"),
            )
        )
    per_patient = visits.groupBy("id").agg(F.array(*taken).alias("taken"))
    return per_patient.select("id", F.inline("taken")).where("seen").drop("seen")


def with_yearly_days(rows: DataFrame) -> DataFrame:
    """Adds the visit days a year. The records reach back less far from earlier quarters, so the days
    are divided by the time that each quarter's history covers."""
    covered = rows.groupBy("quarters_back").agg(F.max("since_first").alias("covered"))
    return rows.join(F.broadcast(covered), "quarters_back").withColumn("days_a_year", F.col("days") * 365 / F.col("covered"))


def _scores(history: DataFrame, patients: DataFrame) -> DataFrame:
    """``patients`` with the probability that a model of ``history`` gives them.

    Where all or none of the history returned, there is nothing to tell patients apart: everyone gets
    the share who returned, drawn towards one half by two imagined patients.
    """
    seen, returned = history.agg(F.count(F.lit(1)), F.count_if("returned")).first()
    if returned in (0, seen):
        return patients.withColumn("score", F.lit((returned + 1) / (seen + 2)))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def prepared(rows: DataFrame) -> DataFrame:
        logs: dict[str, Column] = {c: F.log1p(F.col(c).cast("double")) for c in FEATURES}
        return assembler.transform(rows.withColumns({**logs, "label": F.col("returned").cast("double")}))

    model = LogisticRegression(regParam=1e-3).fit(prepared(history))
    # Sums of a distributed fit differ in their last digits with the order of the partitions.
    return model.transform(prepared(patients)).withColumn("score", F.round(vector_to_array("probability")[1], 6))


def return_forecast(records: DataFrame, start: dt.date, output: str) -> DataFrame:
    """One row per patient seen before ``start``: the estimated probability of a return within three months,
    and whether the records show one. Nothing from ``start`` on influences a score.

    The snapshots are written under ``output`` first, as fitting reads them many times.
    """
    spark = records.sparkSession
    snapshots(records, start).write.parquet(f"{output}/snapshots")
    rows = with_yearly_days(spark.read.parquet(f"{output}/snapshots"))
    return _scores(rows.where("quarters_back > 0"), rows.where("quarters_back = 0")).select("id", "score", "returned")
