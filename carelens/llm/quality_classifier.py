"""Quality classifier: a sparse ensemble of rules over text statistics, compiled to column expressions."""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import let, read_table, saved, words_of
from carelens.llm.labels import fold, labelled_sample

STATISTICS = [
    "n_words", "word_length", "distinct_words", "repeated_neighbours", "distinct_lines",
    "odd_symbols", "exclamations", "capitals", "digits",
]


def text_statistics(text: Column) -> Column:
    """Struct of the ``STATISTICS`` of a text: its number of words, then shares of its words, lines or characters."""

    def measured(words: Column) -> Column:
        n, joined = F.greatest(F.size(words), F.lit(1)), F.array_join(words, "")
        neighbours = F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1)))

        def of_chars(chars: Column) -> Column:
            share = lambda pattern: F.regexp_count(chars, F.lit(pattern)) / F.greatest(F.length(chars), F.lit(1))
            return F.struct(
                F.size(words).cast("double").alias("n_words"),
                (F.length(chars) / n).alias("word_length"),
                (F.size(F.array_distinct(words)) / n).alias("distinct_words"),
                (F.size(neighbours) / n).alias("repeated_neighbours"),
                let(F.split(text, "\n"), lambda lines: F.size(F.array_distinct(lines)) / F.size(lines)).alias("distinct_lines"),
                share(r"[^\p{L}\p{N}.,;:!?'\"()-]").alias("odd_symbols"),
                share("!").alias("exclamations"),
                share(r"\p{Lu}").alias("capitals"),
                share(r"\p{N}").alias("digits"),
            )

        return let(joined, of_chars)

    text = F.coalesce(text, F.lit(""))
    return let(words_of(text), measured)


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def column(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def tree_rules(description: str) -> list[Rule]:
    """Every path from a root to a node of the trees that ``toDebugString`` describes, as a conjunction."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, Condition]] = []
    for indent, feature, sign, threshold in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        path = [p for p in path if p[0] < len(indent)]
        path.append((len(indent), Condition(STATISTICS[int(feature)], sign == ">", float(threshold))))
        rules[tuple(sorted({c for _, c in path}))] = None
    return list(rules)


class RuleModel(NamedTuple):
    """Logistic weights of conjunctive rules."""

    intercept: float
    weights: list[tuple[Rule, float]]

    def score(self, statistics: Column) -> Column:
        """The probability of label 1 as one expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            holds = F.lit(True)
            for condition in rule:
                holds = holds & condition.column(statistics)
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(sample: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fits the ensemble to rows of ``statistics`` and ``label``.

    Shallow trees propose the rules; a logistic regression with a lasso penalty keeps the few that
    matter. When the labels don't hold both values, the model has no rules: the score is the only
    label, or 1 without labels, as nothing then speaks against a document. Where no statistic tells
    the labels apart, the score is the share of label 1.
    """
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel(-20.0 if 0 in counts else 20.0, [])
    flat = sample.select("label", "statistics.*")
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(flat)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", subsamplingRate=0.7, seed=7).fit(vectors)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleModel(math.log(counts[1] / counts[0]), [])
    model = RuleModel(0.0, [(r, 1.0) for r in rules])
    holds = []
    for rule, _ in model.weights:
        column = F.lit(True)
        for condition in rule:
            column = column & condition.column(F.struct(*STATISTICS))
        holds.append(column.cast("double"))
    facts = flat.select("label", *(h.alias(f"r{i}") for i, h in enumerate(holds)))
    facts = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(facts).select("label", "features").cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(facts)
    facts.unpersist()
    return RuleModel(float(lasso.intercept), [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w])


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, folds: int = 4, held_fold: int = 2, sample_rows: int = 20_000) -> DataFrame:
    """Adds ``held_out``, ``score`` (probability of quality label 1) and ``predicted`` to the documents' columns.

    The model learns from up to ``sample_rows`` labelled documents, none from the held-out fold
    (CRC-32 of the id, modulo ``folds``). Scores depend on the text alone; a null text is scored as
    an empty one. A null id is never held out; repeated rows are scored alike, and count as often in the
    sample. Columns of the added names are replaced; an empty table gives no rows. A very long text is read whole,
    by one task.
    """
    held_out = F.coalesce(fold(F.col("doc_id"), folds) == held_fold, F.lit(False))
    sample = saved(
        labelled_sample(docs, labels, "quality", ~held_out, sample_rows).select("doc_id", "label", text_statistics(F.col("text")).alias("statistics"))
    )
    model = fit_rules(sample)
    score = let(text_statistics(F.col("text")), model.score)
    return docs.withColumns({"held_out": held_out, "score": score}).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")
