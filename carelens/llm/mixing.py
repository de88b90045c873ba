"""Mixing sources to target weights."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.common import WORD, read_table, saved

#: Document hashes have 60 bits, refined 12 at a time.
HASH_BITS, STEP_BITS = 60, 12


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """The words each source should give: ``total`` times all words, shared by weight.

    Sources take the weights in turn, by code point, null last. No target exceeds ``most`` times its
    source's words; what is above is shared again among the others until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    while open_sources := [s for s in order if s not in targets]:
        unit = (total * sum(sizes.values()) - sum(targets.values())) / sum(weight[s] for s in open_sources)
        above = [s for s in open_sources if unit * weight[s] > most * sizes[s]]
        targets |= {s: most * sizes[s] for s in above} if above else {s: unit * weight[s] for s in open_sources}
    return targets


class Budget(NamedTuple):
    """Documents of a source with a hash in (``above``, threshold] and at most ``largest`` words may fill ``words``."""

    words: float
    above: int
    largest: int


def hash_thresholds(sized: DataFrame, budgets: dict[str | None, Budget]) -> dict[str | None, tuple[int, int]]:
    """Per source, the highest hash up to which its documents fit the budget, and their words.

    A histogram of words by the first hash bits finds the bucket in which the budget ends; only that
    bucket is then divided by the next bits, until one hash is left in it. Nothing is sorted but the
    at most 4096 sums of a source.
    """
    spark = sized.sparkSession
    found: dict[str | None, tuple[int, int]] = {}
    # Per source: the bits fixed so far, and the words below them.
    at = {s: (0, 0) for s in budgets}
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        if not at:
            break
        rows = [(s, prefix, taken, *budgets[s]) for s, (prefix, taken) in at.items()]
        state = spark.createDataFrame(rows, "of string, prefix long, taken long, budget double, above long, largest long")
        bucket = F.shiftright("hash", shift)
        sums = (
            sized.join(F.broadcast(state), F.col("source").eqNullSafe(F.col("of")))
            .where((F.shiftright(bucket, STEP_BITS) == F.col("prefix")) & (F.col("hash") > F.col("above")) & (F.col("size") <= F.col("largest")))
            .groupBy("of", "taken", "budget", bucket.alias("bucket"))
            .agg(F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        )
        upto = F.col("taken") + F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        ends = (
            sums.withColumn("upto", upto)
            .groupBy("of", "taken")
            .agg(
                F.max(F.when(F.col("upto") <= F.col("budget"), F.struct("upto", "high"))).alias("fits"),
                F.min(F.when(F.col("upto") > F.col("budget"), F.struct("bucket", "low", "high"))).alias("edge"),
            )
        )
        after = {}
        for r in ends.collect():
            below = r.fits.upto if r.fits else r.taken
            if r.fits:
                found[r.of] = (r.fits.high, r.fits.upto)
            if r.edge and r.edge.low < r.edge.high:
                after[r.of] = (r.edge.bucket, below)
        at = after
    return found


def sized_documents(docs: DataFrame) -> DataFrame:
    """The documents with their words (``size``), source as text and hash, which depends on id and text alone."""
    return docs.withColumns(
        {
            "source": F.col("source").cast("string"),
            "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
            "hash": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS),
        }
    )


def plan_mix(sized: DataFrame, weights: Sequence[float], total: float, most: float, rounds: int) -> DataFrame:
    """One row per source: its words, its target, how often all its documents enter, and which enter once more."""
    sizes = {r.source: r.words for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = source_targets(sizes, weights, total, most)
    whole = {s: int(targets[s] // n) if n else 0 for s, n in sizes.items()}
    left = {s: targets[s] - whole[s] * n for s, n in sizes.items()}
    budgets = {s: Budget(words, -1, int(words)) for s, words in left.items() if words >= 1}
    picks: dict[str | None, list[tuple[int, int, int]]] = {s: [] for s in sizes}
    for _ in range(rounds):
        found = hash_thresholds(sized, budgets) if budgets else {}
        after = {}
        for s, budget in budgets.items():
            threshold, words = found.get(s, (budget.above, 0))
            picks[s].append((budget.above, threshold, budget.largest))
            rest = budget.words - words
            if rest >= 1 and rest > 0.001 * targets[s]:
                after[s] = Budget(rest, threshold, int(rest))
        budgets = after
    return sized.sparkSession.createDataFrame(
        [(s, sizes[s], float(targets[s]), whole[s], picks[s]) for s in sizes],
        "of string, source_size long, target double, whole int, picks array<struct<above: long, upto: long, largest: long>>",
    )


def with_times(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds the plan's columns and ``times``, how often the mix takes each document."""
    again = F.exists("picks", lambda p: (F.col("hash") > p.above) & (F.col("hash") <= p.upto) & (F.col("size") <= p.largest))
    same_source = F.col("source").eqNullSafe(F.col("of"))
    return sized.join(F.broadcast(plan), same_source).withColumn("times", F.col("whole") + again.cast("int"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most: float = 2.0, rounds: int = 4) -> DataFrame:
    """How often each document enters a mix in which every source has its target share of words.

    Returns ``doc_id``, ``size`` (words of the text), ``source_size``, ``target`` (both of its source),
    ``taken``, the words that the mix takes, a multiple of the size, and ``source``. A source with a
    target of 1.4 times its words gives all documents once and those with a hash up to a threshold
    again; a larger budget keeps what a smaller one took. What a long document at the threshold
    leaves free is filled by shorter ones in up to ``rounds`` passes.

    The hash depends on id and text alone, so runs agree; repeated rows are taken or left together.
    A null text has no words; a null source is a source of its own; other columns are ignored; an
    empty table gives no rows. The driver holds one row per source.
    """
    sized = saved(sized_documents(docs.select("doc_id", "source", "text")).drop("text"))
    mixed = with_times(sized, plan_mix(sized, weights, total, most, rounds))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most: float = 2.0, rounds: int = 4) -> DataFrame:
    """The documents of the mix, all columns, each as many times as ``mix_sources`` takes it; nothing is shuffled."""
    narrow = docs.select("doc_id", "source", "text")
    plan = plan_mix(saved(sized_documents(narrow).drop("text")), weights, total, most, rounds)
    rows = sized_documents(docs.select("doc_id", "source", "text", F.struct("*").alias("doc")))
    copies = F.explode(F.array_repeat(F.lit(True), F.col("times")))
    return with_times(rows, plan).select("doc", copies).select("doc.*")


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all documents by the default weights takes of each."""
    return mix_sources(read_table(spark, folder, "documents"))
