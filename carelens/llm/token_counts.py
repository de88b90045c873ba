"""Token counts of whole documents."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import read_table, ship_package
from carelens.llm.tokens import share_tokenizer, worker_table


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document, in one pass without a shuffle.

    Counts equal ``len(Tokenizer.encode(text, add_special_tokens=False))`` for a tokenizer that
    drops white space. A null text counts as empty; repeated rows and null ids stay as they are;
    other columns are ignored; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    spec = share_tokenizer(docs, tokenizer_file, "count")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_table(spec)
        for batch in batches:
            n_tokens = pa.array([table.of(t.as_py()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = texts.mapInArrow(counted, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document with the word-level vocabulary of ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
