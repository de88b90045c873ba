"""Rule-based quality filter with line frequencies per host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import join_skewed, let, read_table, saved, words_of

SYMBOLS = "#*$%&|<>"


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that stands twice or more in the text, first ones included."""

    def in_order(windows: Column) -> Column:
        """(window, position), equal windows side by side."""
        return F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(pairs: Column) -> Column:
        repeated = F.filter(pairs, lambda p, k: (p.h == F.get(pairs, k - 1).h) | (p.h == F.get(pairs, k + 1).h))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda p: F.array(p.i, p.i + 1, p.i + 2)))))

    def counted(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(in_order(windows), covered))

    hashed = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(let(hashed, counted))


def text_measures(text: Column) -> Column:
    """Struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n_dup_lines = let(lines, lambda l: F.size(l) - F.size(F.array_distinct(l)))

    def measured(words: Column) -> Column:
        chars = let(F.array_join(words, ""), lambda s: F.struct(F.length(s).alias("all"), F.length(F.translate(s, SYMBOLS, "")).alias("plain")))
        return let(
            chars,
            lambda c: F.struct(
                F.size(words).cast("long").alias("n_words"),
                c["all"].cast("long").alias("word_chars"),
                (c["all"] - c["plain"]).cast("long").alias("n_symbols"),
                n_dup_lines.cast("long").alias("n_dup_lines"),
                repeated_words(words).cast("long").alias("n_repeat_words"),
            ),
        )

    return let(words_of(text), measured)


def hashed_lines(text: Column) -> Column:
    """(hash, words, number) of each line with a word; case, spacing and the digits in a line don't matter."""
    plain = lambda line: words_of(F.translate(F.lower(line), "123456789", "000000000"))
    entry = lambda words, i: F.struct(F.xxhash64(F.array_join(words, " ")).alias("line"), F.size(words).alias("n_words"), i.alias("line_no"))
    return F.filter(F.transform(F.split(text, "\n"), lambda line, i: let(plain(line), lambda words: entry(words, i))), lambda e: e.n_words > 0)


def judge_documents(docs: DataFrame, max_documents: int = 50, min_left: float = 0.2) -> DataFrame:
    """Every document's text without its host's boilerplate, measures of the whole text, and whether it is worth keeping.

    A document fails the base rules (``base_failed``) with fewer than 50 words, or when over half of
    its words lie in repeated three-word windows. Of the others, those are rejected that are depleted
    without their host's boilerplate: lines that stand in more than ``max_documents`` different texts
    of the same source are taken out of ``text``, and less than ``min_left`` of the words remain. Copies of one
    text count once, so a copied document is not boilerplate by itself.

    A null text stays null and has no words; a null source is a source of its own; repeated rows are judged alike;
    other columns are ignored; an empty table gives no rows.
    """
    site = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select("doc_id", "text", site.alias("site"), F.xxhash64("text").alias("text_key"))
    keyed = saved(rows.select("doc_id", "site", "text_key", hashed_lines(F.coalesce("text", F.lit(""))).alias("lines")))
    each_once = F.array_distinct(F.transform("lines", lambda e: e.line))
    repeated = saved(
        keyed.select("site", "text_key", F.explode(each_once).alias("line"))
        .groupBy("site", "line", "text_key").agg(F.count("*").alias("n_rows"))
        .groupBy("site", "line").agg(F.count("*").alias("n_texts"), F.sum("n_rows").alias("n_rows"))
        .where(F.col("n_rows") > max_documents)
    )
    total = keyed.agg(F.coalesce(F.sum(F.size("lines")), F.lit(0))).first()[0]
    lines = keyed.select("doc_id", "site", "text_key", F.inline("lines"))
    boilerplate = (
        join_skewed(lines, repeated, ["site", "line"], "n_rows", total, F.col("n_texts") > max_documents)
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("site").alias("of_site"), F.col("text_key").alias("of_text"))
        .agg(F.collect_set(F.struct("line_no", "n_words")).alias("removed"))
        .select("of_doc", "of_site", "of_text", F.col("removed.line_no").alias("removed"), F.aggregate("removed", F.lit(0).cast("long"), lambda n, e: n + e.n_words).alias("boilerplate_words"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("site") == F.col("of_site")) & (F.col("text_key") == F.col("of_text"))
    rest = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("removed", i))
    m = F.col("m")
    base_failed = (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)
    left = m.n_words - F.coalesce("boilerplate_words", F.lit(0))
    return rows.withColumn("m", text_measures(F.col("text"))).join(boilerplate, same, "left").select(
        "doc_id",
        "m.*",
        base_failed.alias("base_failed"),
        (~base_failed & (left >= min_left * m.n_words)).alias("kept"),
        F.coalesce("boilerplate_words", F.lit(0)).alias("boilerplate_words"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"),
    )


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judge_documents(read_table(spark, folder, "documents")).drop("text")
