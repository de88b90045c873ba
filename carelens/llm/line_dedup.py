"""Removal of lines that many sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import join_skewed, let, read_table, saved, words_of

#: Registers of a sketch as a power of two, and the estimate's distance from the truth in all but a few of 10,000 cases.
SKETCH_BITS, SKETCH_ERROR = 10, 0.13


def line_keys(text: Column) -> Column:
    """A 128-bit key for every line of a text, equal for lines that differ only in case and spacing; null for blank lines."""
    words = lambda line: words_of(F.lower(line))
    return F.transform(F.split(text, "\n"), lambda line: let(F.array_join(words(line), " "), lambda s: F.when(s != "", F.unhex(F.md5(s)))))


def remove_shared_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """The documents without the lines that stand on ``min_sites`` sources or more, but for each line's first occurrence.

    Every line's sources are counted by a HyperLogLog sketch that merges as the line's rows meet, so
    a line on every page costs no more than a rare one. Where the estimate lies too near the limit
    to decide, the sources are counted exactly. The first occurrence (smallest ``doc_id``, then line
    number) stays, so no content leaves the corpus.

    All columns are kept; ``removed_lines`` is added, and ``emptied``: words were removed and none is
    left. A null text stays null. A null source is a source of its own; null ids come first. Rows
    that share an id keep a line of which each holds the first occurrence. An empty table gives no
    rows.
    """
    # The sketch ignores empty strings.
    site = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    text_key = F.xxhash64("text")
    keyed = saved(docs.select("doc_id", text_key.alias("text_key"), site.alias("site"), line_keys(F.col("text")).alias("keys")))
    lines = keyed.select("doc_id", "text_key", "site", F.posexplode("keys").alias("line_no", "key")).where("key is not null")

    repeated = saved(
        lines.groupBy("key")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
            F.min(F.struct("doc_id", "line_no")).alias("first"),
            F.count("*").alias("n_rows"),
        )
        .where(F.col("n_rows") >= min_sites)
    )
    total = keyed.agg(F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()[0]
    low, high = (F.col("sites") >= min_sites * (1 - SKETCH_ERROR)), (F.col("sites") > min_sites * (1 + SKETCH_ERROR))
    exact = (
        join_skewed(lines.select("key", "site"), repeated, ["key"], "n_rows", total, low & ~high)
        .groupBy("key", "site").count()
        .groupBy("key").agg((F.count("*") >= min_sites).alias("spread"))
    )
    judged = saved(repeated.join(exact, "key", "left").withColumn("shared", high | F.coalesce("spread", F.lit(False))))
    removed = join_skewed(lines, judged.select("key", "first", "n_rows", "shared"), ["key"], "n_rows", total, F.col("shared"))
    again = ~F.struct("doc_id", "line_no").eqNullSafe(F.col("first"))
    removed = (
        removed.where(again)
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"))
        .agg(F.collect_set("line_no").alias("removed"))
    )
    rows = docs.select(F.struct("*").alias("doc"), text_key.alias("text_key"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text"))
    left = F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(F.array_join(left, "\n"))
    n_removed = F.coalesce(F.size("removed"), F.lit(0))
    joined = rows.join(removed, same, "left").select("doc", text.alias("text"), F.when(F.col("removed").isNull(), 0).otherwise(n_removed).alias("n"))
    emptied = (F.col("n") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return joined.select(F.col("doc").withField("text", F.col("text")).withField("removed_lines", F.col("n")).withField("emptied", emptied).alias("doc")).select("doc.*")


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return remove_shared_lines(read_table(spark, folder, "documents"))
