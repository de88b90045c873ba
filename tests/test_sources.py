"""Reading exports: header trimming, name collisions, missing paths and catalogs."""

import os
import tempfile

import pytest

from carelens.sources.parquet import read_catalog, read_visits, trim_headers


def test_padded_headers_are_trimmed(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-src-"), "t.parquet")
    spark.createDataFrame([(1, "001")], "`row_seq ` long, ` Numero_Documento_Paciente` string").write.parquet(path)
    assert read_visits(spark, path).columns == ["row_seq", "Numero_Documento_Paciente"]


def test_headers_that_collide_are_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "`Mes` int, `Mes ` int")
    with pytest.raises(ValueError, match="both become"):
        trim_headers(df)


def test_missing_export_fails(spark):
    with pytest.raises(Exception):
        read_visits(spark, os.path.join(tempfile.mkdtemp(prefix="run-src-"), "absent.parquet")).count()


def test_catalog_is_one_package_ordered_by_position(spark, sf0001):
    cat = read_catalog(spark, f"{sf0001}/care_items.parquet", "first").collect()
    assert [r.position for r in cat] == list(range(1, 31))
    assert {r.code for r in cat if r.required_value in ("VARONES", "MUJERES")} == {"96150.01"}


def test_catalogs_of_any_size(spark):
    from carelens.plans import audits
    from fixture_rows import edge_visits

    path = os.path.join(tempfile.mkdtemp(prefix="run-src-"), "items.parquet")
    rows = [(f"package {k}", p, f"C{p}", None, f"item {p}") for k in range(3) for p in range(1, 101)]
    rows += [("package 1", 130, "99801", "1", "told")] * 300
    spark.createDataFrame(rows, "package string, position int, code string, required_value string, label string").write.parquet(path)
    cat = read_catalog(spark, path, "package 1")
    assert cat.count() == 101
    done = {r.Numero_Documento_Paciente: r.Realizados for r in audits.latest_scores(edge_visits(spark), cat).collect()}
    assert done["001"] == 1 and sum(done.values()) == 1
    audit = {r.Numero_Documento_Paciente: r for r in audits.latest_audit(edge_visits(spark), cat).collect()}
    assert audit["001"].Realizados == 1 and audit["001"].item_130 == "05/01/2026 (1)"


def test_exports_without_a_sequence_use_file_order(spark, sf0001):
    from pyspark.sql import functions as F

    from carelens.plans import audits
    from helpers import rows_of, sort_key

    folder = os.path.join(tempfile.mkdtemp(prefix="run-src-"), "records")
    full = read_visits(spark, f"{sf0001}/service_records.parquet")
    full.repartitionByRange(3, "row_seq").sortWithinPartitions("row_seq").drop("row_seq").write.parquet(folder)
    bare = read_visits(spark, folder)
    assert bare.schema["row_seq"].dataType.typeName() == "struct"
    cat = read_catalog(spark, f"{sf0001}/care_items.parquet", "latest")
    a = sorted(rows_of(audits.latest_audit(full, cat)), key=sort_key)
    b = sorted(rows_of(audits.latest_audit(bare, cat)), key=sort_key)
    assert a == b
    assert bare.agg(F.count_distinct("row_seq")).first()[0] == full.count()
