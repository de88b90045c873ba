"""Rows that are easily lost or merged: late files, padded headers, repeated catalog rows, equal fingerprints."""

import os
import time

from pyspark.sql import functions as F

from carelens.operators.audit import latest_cohort_records, latest_profile
from carelens.operators.filters import filter_staff
from carelens.plans.quality import duplicate_records
from carelens.sources.parquet import read_catalog
from carelens.streaming.jobs import record_stream


def _count(spark, folder, checkpoint, name):
    query = record_stream(spark, folder).writeStream.format("parquet").option("path", name).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(name)


def test_old_files_and_padded_headers_are_streamed(spark, tmp_path):
    folder, out, log = (str(tmp_path / n) for n in ("in", "out", "log"))
    spark.range(5).select(F.col("id").alias(" row_seq ")).coalesce(1).write.parquet(folder)
    assert _count(spark, folder, log, out).count() == 5
    spark.range(5, 8).select(F.col("id").alias(" row_seq ")).coalesce(1).write.mode("append").parquet(folder)
    newest = max((p for p in os.scandir(folder) if p.name.endswith(".parquet")), key=lambda p: p.stat().st_mtime_ns)
    old = time.time() - 30 * 86400
    os.utime(newest.path, (old, old))
    got = _count(spark, folder, log, out)
    assert got.columns == ["row_seq"]
    assert sorted(r.row_seq for r in got.collect()) == list(range(8))


def test_repeated_catalog_rows_hide_no_item(spark, tmp_path):
    one = spark.createDataFrame([("latest", i, f"C{i}", None, f"Item {i}") for i in range(1, 31)], "package string, position int, code string, required_value string, label string")
    one.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(300)))).drop("n").orderBy("position").coalesce(1).write.parquet(str(tmp_path / "items"))
    assert read_catalog(spark, str(tmp_path / "items"), "latest").count() == 30


def test_equal_fingerprints_merge_no_records(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, None, "a"), (3, "a", None), (4, "b", "c")], "row_seq long, x string, y string")
    got = duplicate_records(rows, ("x", "y"), fingerprint=F.lit(1)).collect()
    assert [tuple(r) for r in got] == [(1, 2, 3)]


def test_copies_are_found_without_shuffling_records(spark):
    rows = spark.createDataFrame([(1, "a", "1:b"), (2, "a1:1", "b"), (3, "-", None), (4, None, "-"), (5, "", None), (6, None, ""), (7, "a", "1:b")], "row_seq long, x string, y string")
    found = duplicate_records(rows, ("x", "y"))
    assert [tuple(r) for r in found.collect()] == [(1, 2, 7)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and plan.count("HashAggregate(keys=[_digest") == 2


def test_profile_keeps_the_missing_document(spark, odd_dir):
    cohort = latest_cohort_records(spark.read.parquet(f"{odd_dir}/service_records.parquet"))
    documents = [r[0] for r in latest_profile(cohort).select("Numero_Documento_Paciente").collect()]
    expected = {r[0] for r in cohort.select("Numero_Documento_Paciente").distinct().collect()}
    assert len(documents) == len(expected) and set(documents) == expected


def test_staff_filter_uses_the_columns_there_are(spark):
    rows = spark.createDataFrame([("Ana ",), ("Eva",)], "Nombres_Personal string")
    assert [r[0] for r in filter_staff(rows, "Soto", "Ana").collect()] == ["Ana "]
