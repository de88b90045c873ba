"""Fast estimates for very large exports: sketches instead of exact distinct
counts and sorts, with the error bounds stated per function."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.text import clean_code, strip, valid_id

# Relative standard deviation of the HyperLogLog++ sketches: estimates stay
# within 5% of the exact count with a wide margin.
HLL_RSD = 0.01


def approx_patients_by_facility(df: DataFrame) -> DataFrame:
    """Exact services and an HyperLogLog++ estimate of distinct valid patients per facility."""
    return df.groupBy(strip("Nombre_Establecimiento").alias("facility")).agg(
        F.count(F.lit(1)).alias("services"),
        F.approx_count_distinct(valid_id(), HLL_RSD).alias("patients_est"),
    )


def approx_monthly_patients(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("Fecha_Atencion").isNotNull())
        .groupBy(month_start("Fecha_Atencion").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("services"),
            F.approx_count_distinct(valid_id(), HLL_RSD).alias("patients_est"),
        )
    )


def frequent_codes(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Codes above ``share`` of all rows with their estimated counts, found in one pass.

    A frequent-items sketch follows up to 10,000 codes per task; with more different codes a
    count may be off by 0.03% of the rows, and codes that near the threshold are listed.
    """
    error = 0.0003
    found = df.select(clean_code("Codigo_Item").alias("code")).agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(code, {int(1 / (share - error)) + 1}, 10000)").alias("top")
    )
    return (
        found.select("total", F.inline("top"))
        .where(F.col("item").isNotNull() & (F.col("count") > F.col("total") * (share - error)))
        .select(F.col("item").alias("code"), F.col("count").alias("services_est"))
    )


def approx_age_quartiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of current age per facility from a quantile sketch (rank error 1/accuracy)."""
    q = F.percentile_approx("Anio_Actual_Paciente", [0.25, 0.5, 0.75], accuracy)
    g = (
        df.where(F.col("Anio_Actual_Paciente").isNotNull())
        .groupBy(strip("Nombre_Establecimiento").alias("facility"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    )
    return g.select(
        "facility",
        "rows",
        F.col("q")[0].cast("int").alias("q1"),
        F.col("q")[1].cast("int").alias("median"),
        F.col("q")[2].cast("int").alias("q3"),
    )
