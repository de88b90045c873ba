"""How far the word use of each source lies from every other source of its language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.common import join_skewed, read_table, saved, ship_package
from carelens.llm.groups import block_pairs

#: A to Z in lower case; every other ASCII character becomes a space.
LETTERS = bytes(b if 0x61 <= b < 0x7B or b > 0x7F else b + 32 if 0x41 <= b < 0x5B else 32 for b in range(256))
#: Frequencies are counted in parts of this.
SCALE = 1_000_000_000
#: Entries of a task's counts before it hands them on.
HELD_TERMS = 500_000


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the documents ``n_docs`` that hold it.

    Each group also has a row with the empty term, which counts its documents. Tasks add up their own
    documents first, so a frequent term costs a task one row for each group.
    """
    ship_package(docs.sparkSession)
    types = {"lang": pa.string(), "source": pa.string(), "term": pa.binary(), "n": pa.int64(), "n_docs": pa.int64()}

    def handed_on(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, n_docs) in groups.items():
            terms = list(n_docs)
            columns = [[lang] * len(terms), [source] * len(terms), terms, [n[t] for t in terms], [n_docs[t] for t in terms]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))
        groups.clear()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                n, n_docs = groups.setdefault((lang, source), (Counter(), Counter()))
                before = len(n_docs)
                terms = text.as_py().translate(LETTERS).split()
                n.update(terms)
                n_docs.update(set(terms))
                n_docs[b""] += 1
                held += len(n_docs) - before
                if held >= HELD_TERMS:
                    yield from handed_on(groups)
                    held = 0
        yield from handed_on(groups)

    part = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    texts = docs.select(part("lang"), part("source"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = texts.mapInArrow(counted, "lang string, source string, term binary, n long, n_docs long").withColumn("term", F.col("term").cast("string"))
    return counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """The counts of terms in at least ``min_docs`` documents of their language, and of the empty term.

    Adds ``lang_n``, the term's occurrences in the language, ``leads``, true on one row of each term,
    and a signature (``sign``, ``sign2``): terms with the same count in every source have the same.
    """
    of_term = Window.partitionBy("lang", "term")
    sign = lambda i: F.bit_xor(F.xxhash64(F.lit(i), "source", "n")).over(of_term)
    counts = count_terms(docs).withColumns(
        {
            "lang_docs": F.sum("n_docs").over(of_term), "lang_n": F.sum("n").over(of_term),
            "leads": F.col("source") == F.min("source").over(of_term), "sign": sign(1), "sign2": sign(2),
        }
    )
    return counts.where((F.col("lang_docs") >= min_docs) | (F.col("term") == "")).drop("lang_docs", "n_docs")


def frequency(n: Column, total: Column) -> Column:
    """One more than a term's share of ``total``, in parts of ``SCALE``, each term counted once more than seen; exact at any size."""
    return 1 + F.call_function("div", SCALE * (n + 1).cast("decimal(20,0)"), total.cast("decimal(20,0)"))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


class RunLengthColumns:
    """The counts of several sources over a part of the vocabulary, as run-length columns.

    ``counts`` has a row for each class of terms with equal counts and a column for each source;
    ``lengths`` says how many terms a class has. Rows are put in an order that keeps equal counts
    together, the columns with the fewest different counts first.
    """

    def __init__(self, counts: np.ndarray, lengths: np.ndarray, totals: list[int]):
        varied = np.argsort([len(np.unique(c)) for c in counts.T], kind="stable")
        order = np.lexsort(counts.T[varied[::-1]])
        counts, self.upto = counts[order], np.concatenate([[0], np.cumsum(lengths[order])])
        self.starts, self.values = [], []
        for column, total in zip(counts.T, totals):
            starts = np.flatnonzero(np.diff(column, prepend=-1))
            distinct, place = np.unique(column[starts], return_inverse=True)
            # Python's numbers have no largest one. Without terms a total may be 0, and no share counts.
            shares = np.array([1 + SCALE * (int(n) + 1) // max(total, 1) for n in distinct], np.int64)
            self.starts.append(starts)
            self.values.append(shares[place])

    def differences(self, a: int, b: int) -> tuple[int, int]:
        """The sums of ``f`` over all terms, from ``a`` to ``b`` and back: ``f`` of each common run times its length."""
        starts = np.union1d(self.starts[a], self.starts[b])
        length = np.diff(self.upto[starts], append=self.upto[-1])
        p, q = (self.values[i][np.searchsorted(self.starts[i], starts, "right") - 1] for i in (a, b))
        square = (p - q) * (p - q)
        return int((square // q * length).sum()), int((square // p * length).sum())


def pair_divergence(kept: DataFrame, totals: DataFrame, unit_rows: int, unit_sources: int) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value`` for all pairs of sources of a language.

    Terms with equal counts are one row of a common length. The vocabulary is dealt out by signature
    in parts of about ``unit_rows`` rows, and the sources of a language in blocks of about
    ``unit_sources``; each part and pair of blocks is a unit of work of bounded size.
    """
    spark = kept.sparkSession
    classes = saved(kept.where("term <> ''").groupBy("lang", "sign", "sign2", "source", "n").agg(F.count("*").alias("length")))
    parts = F.lit(classes.count() // unit_rows + 1)
    most = totals.groupBy("lang").count().agg(F.coalesce(F.max("count"), F.lit(1))).first()[0]
    blocks = F.lit(-(-most // unit_sources)).cast("int")
    # Every unit also needs its sources that have none of its terms, and the number of terms that none of its sources has.
    sizes = kept.where("leads and term <> ''").groupBy("lang", F.pmod("sign", parts).alias("part")).agg(F.count("*").alias("size"))
    sources = totals.select("lang", "source", "total", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")).join(sizes, ["lang", "part"], "left")
    zero = F.lit(0).cast("long")
    sources = sources.withColumns({"size": F.coalesce("size", zero), **dict.fromkeys(("sign", "sign2", "n", "length"), zero)})
    rows = classes.withColumns({"part": F.pmod("sign", parts), "total": zero, "size": zero}).unionByName(sources)
    units = block_pairs(rows, "source", blocks)

    def compared(unit: pd.DataFrame) -> pd.DataFrame:
        given = unit[unit["length"] == 0].sort_values("source")
        names, block = given["source"].to_numpy(), given["block"].to_numpy()
        terms = unit[unit["length"] > 0]
        row = terms.groupby(["sign", "sign2"]).ngroup().to_numpy()
        n_classes = int(row.max(initial=-1)) + 1
        # The last row is for terms of other sources alone.
        counts, lengths = np.zeros((n_classes + 1, len(names)), np.int64), np.zeros(n_classes + 1, np.int64)
        counts[row, np.searchsorted(names, terms["source"])] = terms["n"]
        lengths[row] = terms["length"]
        lengths[-1] = given["size"].iloc[0] - lengths.sum()
        columns = RunLengthColumns(counts, lengths, [int(t) for t in given["total"]])
        one_block = unit["low"].iloc[0] == unit["high"].iloc[0]
        found = []
        for a, b in combinations(range(len(names)), 2):
            if one_block or block[a] != block[b]:
                there, back = columns.differences(a, b)
                found += [(given["lang"].iloc[0], names[a], names[b], there), (given["lang"].iloc[0], names[b], names[a], back)]
        return pd.DataFrame(found, columns=["lang", "source", "item", "value"])

    keys = ["lang", "part", "low", "high"]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = units.repartition(partitions, *keys).groupBy(*keys).applyInPandas(compared, "lang string, source string, item string, value long")
    return pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, unit_rows: int = 50_000, unit_sources: int = 64) -> DataFrame:
    """Ranks, for every (``lang``, ``source``), the other sources by divergence and the terms that set it apart.

    Terms are runs of letters, A to Z in lower case, in at least ``min_docs`` documents of the language.
    ``value`` of part ``pair`` sums (p - q)² / q over them, p being the term's frequency in the source
    and q in the other one (``item``). Part ``term`` has the same value for each term (``item``) that
    the source uses more often than its language as a whole, up to ``top_terms`` of them.
    ``rank`` counts from 1 by falling value, then by item. Everything is in whole numbers, so runs agree.

    A null text, language or source counts as an empty one. Repeated rows are documents of their own; other columns
    are ignored; an empty table gives no rows. A source without terms has pairs only, and a language with one source none.
    """
    kept = saved(kept_terms(docs, min_docs))
    is_term = F.col("term") != ""
    own = kept.groupBy("lang", "source").agg(
        F.sum(F.when(is_term, F.col("n")).otherwise(0)).alias("words"),
        F.count_if(is_term & F.col("leads")).alias("leading"),
        F.count("*").alias("n_rows"),
    )
    of_lang = Window.partitionBy("lang")
    size = F.sum("leading").over(of_lang)
    totals = saved(own.select("lang", "source", "n_rows", (F.col("words") + size).alias("total"), (F.sum("words").over(of_lang) + size).alias("lang_total")))

    terms = join_skewed(kept.where(is_term), totals, ["lang", "source"], "n_rows", kept.count())
    p, q = frequency(F.col("n"), F.col("total")), frequency(F.col("lang_n"), F.col("lang_total"))
    terms = terms.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    terms = terms.select("lang", "source", "item", divergence(F.col("p"), F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    pairs = pair_divergence(kept, totals, unit_rows, unit_sources)
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top_terms))


def divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Source audit of all ``documents``."""
    return audit_sources(read_table(spark, folder, "documents"))
