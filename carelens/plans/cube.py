"""The dashboard's indicators for every choice of facility, item code and month, computed ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip, valid_id
from ..operators.filters import base_year
from ..operators.indicators import condition_flag, counts_of_patients
from ..sources.snapshots import Snapshots
from . import sqltext as sq

CHOICES = ("facility", "item", "month")

# Records behind one task that counts patients, so that its memory doesn't grow with the table.
RECORDS_PER_TASK = 250_000


def selectable_month(date: str = "Fecha_Atencion") -> Column:
    """The one month whose selection takes the record, else null: ``Mes`` must name the month of the
    service date, and that date must lie in ``base_year``."""
    month, text = F.month(date), strip(F.col("Mes").cast("string"))
    number = month.cast("string")
    named = (text == number) | (text == F.lpad(number, 2, "0")) | (text == F.concat(number, F.lit(".0")))
    return F.when(named & (F.year(date) == F.col("base_year")), month)


def dashboard_cube(records: DataFrame) -> DataFrame:
    """One row per choice that selects any record; null means that nothing is chosen.

    Records are first reduced to one row per facility, item, month and patient, so busy facilities and
    the placeholder document have shrunk by then. These rows are dealt out by patient, and only within
    a task are they multiplied by the eight ways to leave choices open. Rows without a valid document
    count no patient and are spread over the tasks. Null facilities and items count where none is chosen.
    """
    rows = records.crossJoin(F.broadcast(base_year(records))).select(
        F.col("Nombre_Establecimiento").alias("facility"),
        F.col("Codigo_Item").alias("item"),
        selectable_month().alias("month"),
        valid_id().alias("_id"),
        condition_flag("N").alias("new"),
        condition_flag("C").alias("continuing"),
    )
    seen = rows.groupBy(*CHOICES, "_id").agg(F.count(F.lit(1)).alias("n"), F.max("new").alias("new"), F.max("continuing").alias("continuing"))
    n_tasks = max(records.sparkSession.sparkContext.defaultParallelism, -(-records.count() // RECORDS_PER_TASK))
    dealt = seen.withColumn("_spread", F.when(F.col("_id").isNull(), F.hash(*CHOICES))).repartition(n_tasks, "_id", "_spread")
    opened = dealt.withColumn("_chosen", F.explode(F.array(*map(F.lit, range(2 ** len(CHOICES))))))
    chosen = {c: F.getbit("_chosen", F.lit(i)) == 1 for i, c in enumerate(CHOICES)}
    for c in CHOICES:
        opened = opened.where(~chosen[c] | F.col(c).isNotNull())
    opened = opened.withColumns({c: F.when(chosen[c], F.col(c)) for c in CHOICES})
    per_patient = opened.groupBy(*CHOICES, "_id", "_spread").agg(F.sum("n").alias("_rows"), F.max("new").alias("_n"), F.max("continuing").alias("_c"))
    return counts_of_patients(per_patient, list(CHOICES))


def write_cube(records: DataFrame, output: str) -> DataFrame:
    """Writes the cube as a table in the order of its choices, so that a look-up reads few row groups.
    A later run replaces it as a whole."""
    table = Snapshots(records.sparkSession, output)
    table.write(dashboard_cube(records).repartitionByRange(*CHOICES).sortWithinPartitions(*CHOICES))
    return table.read()


def look_up(cube: DataFrame, facility: str | None = None, item: str | None = None, month: int | None = None) -> DataFrame:
    """The indicators of one choice, without a scan of the records; no row where it selects nothing."""
    for name, value in zip(CHOICES, (facility, item, month)):
        cube = cube.where(F.col(name).isNull() if value is None else F.col(name) == value)
    return cube.drop(*CHOICES)


#: Reference SQL (DuckDB).
DASHBOARD_CUBE_SQL = f"""
WITH b AS (SELECT coalesce(min(Anio), 2026) AS y FROM service_records),
r AS (
  SELECT Nombre_Establecimiento AS facility, Codigo_Item AS item, {sq.valid_id()} AS id, upper(Id_Condicion_Servicio) AS condition,
    CASE WHEN year(Fecha_Atencion) = y AND {sq.strip('Mes')} IN (
      month(Fecha_Atencion)::VARCHAR, lpad(month(Fecha_Atencion)::VARCHAR, 2, '0'), month(Fecha_Atencion) || '.0')
      THEN month(Fecha_Atencion)::INTEGER END AS month
  FROM service_records, b)
SELECT facility, item, month, count(*) AS services, count(DISTINCT id) AS patients,
  count(DISTINCT id) FILTER (WHERE condition = 'N') AS new_patients,
  count(DISTINCT id) FILTER (WHERE condition = 'C') AS continuing_patients,
  coalesce(new_patients / nullif(patients, 0), 0)::DOUBLE AS capture_ratio
FROM r GROUP BY CUBE (facility, item, month)
HAVING (grouping(facility) = 1 OR facility IS NOT NULL) AND (grouping(item) = 1 OR item IS NOT NULL)
  AND (grouping(month) = 1 OR month IS NOT NULL) AND count(*) > 0"""
