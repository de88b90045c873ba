"""Inputs and selections that the jobs refuse, and tables without rows."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from carelens import jobs
from carelens.operators.filters import DashboardSelection
from carelens.plans.quality import column_quality_profile
from carelens.schema import RECORD_COLUMNS
from carelens.sources.parquet import read_register_rows


def test_dates_outside_the_base_year_are_refused(spark, sf0001):
    visits = jobs.visits(spark, sf0001)
    year = jobs.base_year(spark, sf0001).first()[0]
    inside = DashboardSelection(months=(3,), start=dt.date(year, 3, 5), end=dt.date(year, 3, 20))
    assert inside.apply(visits).count() == visits.where(f"Fecha_Atencion BETWEEN '{year}-03-05' AND '{year}-03-20' AND int(double(trim(Mes))) = 3").count() > 0
    for bounds in ({"start": dt.date(year + 1, 3, 5)}, {"end": dt.date(year + 1, 3, 5)}, {"start": dt.date(year + 1, 3, 5), "end": dt.date(year + 1, 3, 9)}):
        with pytest.raises(PySparkException, match="outside the base year"):
            DashboardSelection(months=(3,), **bounds).apply(visits).collect()


def test_workbook_rows_need_the_declared_schema(spark, sf0001, tmp_path):
    rows = jobs.register(spark, sf0001).limit(5)
    rows.drop("Lote").write.parquet(str(tmp_path / "missing"))
    rows.withColumn("Anio", F.col("Anio").cast("string")).write.parquet(str(tmp_path / "wrong"))
    with pytest.raises(ValueError, match="Lote"):
        read_register_rows(spark, str(tmp_path / "missing"))
    with pytest.raises(TypeError, match="Anio is string, not int"):
        read_register_rows(spark, str(tmp_path / "wrong"))


def test_profile_of_an_empty_table_has_every_column(spark, sf0001):
    profile = column_quality_profile(jobs.visits(spark, sf0001).limit(0)).collect()
    assert {tuple(r) for r in profile} == {(c, 0, 0, 0, 0) for c in RECORD_COLUMNS}
