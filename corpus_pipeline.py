"""Corpus pipeline: from raw documents to packed training windows.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)``, works on all documents
that the step before kept and returns those that it keeps; the last returns the packed pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import read_table
from carelens.llm.line_dedup import remove_shared_lines
from carelens.llm.mixing import mixed_documents
from carelens.llm.near_dedup import without_near_duplicates
from carelens.llm.packing import pack_documents
from carelens.llm.quality_classifier import score_quality
from carelens.session import work_dir


def others(docs: DataFrame) -> list[Column]:
    """The columns besides the text, which a stage carries along under one name so that none clashes with its own."""
    return [F.col(f"`{c}`") for c in docs.columns if c != "text"]


def restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, unchanged."""
    rows = docs.select("doc_id", "text", F.struct(*others(docs)).alias("others"))
    return restored(score_quality(rows, read_table(spark, folder, "labels")).where("predicted = 1"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more sources share; those of which nothing is left go."""
    rows = docs.select("doc_id", "source", "text", F.struct(*others(docs)).alias("others"))
    cleaned = restored(remove_shared_lines(rows).where("not coalesce(emptied, false)"), docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with 80 % of their five-word shingles in common."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in 4096-token windows, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder. Each result is written to the session's
    checkpoint folder and read again, so a stage never repeats the ones before it."""
    docs, base = read_table(spark, folder, "documents"), work_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
