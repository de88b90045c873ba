"""Parquet sources: service records, workbook rows already decoded, the care catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.text import strip as strip_expr
from ..schema import REGISTER_SCHEMA


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around every column name; two names that become equal are an error."""
    names = [n.strip() for n in df.columns]
    seen: dict[str, str] = {}
    for raw, clean in zip(df.columns, names):
        if clean in seen:
            raise ValueError(f"columns {seen[clean]!r} and {raw!r} both become {clean!r}")
        seen[clean] = raw
    return df.toDF(*names) if names != df.columns else df


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns: {', '.join(missing)}")
    return df


def with_file_order(df: DataFrame) -> DataFrame:
    """Adds ``row_seq`` as (file path, row index within the file) when the export
    has no register sequence of its own: an orderable stand-in for file order
    that does not depend on how the files are split into partitions."""
    if any(c.strip() == "row_seq" for c in df.columns):
        return df
    return df.withColumn(
        "row_seq", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    )


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """Service records from Parquet with trimmed headers. A missing path fails the job."""
    return trim_headers(with_file_order(spark.read.parquet(path)))


def require_schema(df: DataFrame, schema: StructType, what: str) -> DataFrame:
    """Fails unless ``df`` has every column of the schema with its type."""
    require_columns(df, schema.fieldNames(), what)
    wrong = [f"{f.name} is {df.schema[f.name].dataType.simpleString()}, not {f.dataType.simpleString()}" for f in schema if df.schema[f.name].dataType != f.dataType]
    if wrong:
        raise TypeError(f"{what}: {'; '.join(wrong)}")
    return df


def read_register_rows(spark: SparkSession, path: str) -> DataFrame:
    """Workbook rows already decoded to Parquet (one row per sheet row), of the declared schema."""
    return require_schema(trim_headers(spark.read.parquet(path)), REGISTER_SCHEMA, path)


def read_catalog(spark: SparkSession, path: str, package: str) -> DataFrame:
    """Items of one care package, as (position, code, required_value, label), in order.

    Repeated rows count once. A package becomes columns of a report, so it is read once and kept
    as a local table, whose size Spark knows when it plans the joins with it.
    """
    cat = require_columns(spark.read.parquet(path), ["package", "position", "code", "required_value", "label"], path)
    items = (
        cat.where(F.col("package") == package)
        .groupBy("position")
        .agg(F.min(F.struct(strip_expr("code").alias("code"), "required_value", "label")).alias("item"))
        .select("position", "item.*")
    )
    return spark.createDataFrame(items.toArrow().sort_by("position"))


def catalog_items(catalog: DataFrame) -> list[tuple[int, str, str | None, str]]:
    """The items of one package in order, for a report with a column per item."""
    rows = catalog.select("position", "code", "required_value", "label").collect()
    return sorted((tuple(r) for r in rows), key=lambda item: item[0])
