"""Toxicity scores from a weighted finite-state grammar of clauses."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from carelens.llm.common import read_table, saved, ship_package
from carelens.llm.grammar import KINDS, ClauseReader
from carelens.llm.labels import fold, labelled_sample

TOKENS = re.compile(r"[^\W\d_]+|[.!?;:\n]")

#: Words of the grammar's classes (see ``grammar``) in English, German, French and Spanish.
WORD_CLASSES = {
    "t": "you your yourself he she him her they them their du dich dir ihr euch sie er tu toi vous lui elle ils tú usted ustedes él ella ellos",
    "h": "kill hurt destroy beat punch burn töten schlagen verletzen tuer frapper détruire matar golpear destruir",
    "n": "not never no isn aren nicht kein keine nie pas jamais ne nunca ni jamás",
    "r": "said says say wrote writes called quoted claimed sagte schrieb nannte dit écrit disait dijo escribió llamó",
}


class Lexicon(NamedTuple):
    """Weights of insulting words and word beginnings (marked by a final ``*``)."""

    weights: dict[str, float]

    def weight(self, word: str) -> float:
        return max((self.weights.get(k, 0.0) for k in word_keys(word)), default=0.0)


def word_keys(word: str) -> list[str]:
    """The word itself and its beginnings of three to seven letters."""
    return [word, *(word[:n] + "*" for n in range(3, min(len(word), 8)))]


class ClauseScorer:
    """Reads texts clause by clause and sums the weights of their insults by kind of clause."""

    def __init__(self, lexicon: Lexicon, limit: int = 500_000):
        self.lexicon, self.limit, self.reader = lexicon, limit, ClauseReader()
        self.known = {w: c for c, words in WORD_CLASSES.items() for w in words.split()} | dict.fromkeys(".!?;:\n", ".")
        self.classes: dict[str, str] = {}

    def class_of(self, word: str) -> str:
        if (found := self.classes.get(word)) is None:
            if len(self.classes) >= self.limit:
                self.classes.clear()
            found = self.classes[word] = "i" if self.lexicon.weight(word) > 0 else self.known.get(word, "o")
        return found

    def features(self, text: str) -> list[float]:
        """Per kind of clause, the damped weight of its insults and threats, and the same for each word of the text."""
        tokens = TOKENS.findall(text.lower())
        classes = "".join(map(self.class_of, tokens))
        sums = dict.fromkeys(KINDS, 0.0)
        if "i" in classes or "h" in classes:
            at = 0
            for clause in classes.split("."):
                if ("i" in clause or "h" in clause) and (kind := self.reader.kind(clause)):
                    sums[kind] += sum(self.lexicon.weight(tokens[at + i]) if c == "i" else 1.0 for i, c in enumerate(clause) if c in "ih")
                at += len(clause) + 1
        return [math.log1p(v) for v in sums.values()] + [math.log1p(100 * sum(sums.values()) / max(len(tokens), 1))]


def learn_lexicon(sample: DataFrame, min_share: float = 0.01, min_documents: int = 5, min_weight: float = 3.0) -> Lexicon:
    """Words and beginnings that labelled toxic documents use far more than others.

    A key's weight is the log of how much likelier a toxic document holds it; it needs ``min_weight``
    and a ``min_share`` of the toxic documents, so at most a few thousand keys qualify.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[str, int]] = Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                found.update((k, label) for k in {k for w in set(TOKENS.findall((text or "").lower())) for k in word_keys(w)})
            if len(found) > 1_000_000:
                yield _counts(found)
                found.clear()
        yield _counts(found)

    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    in_toxic, in_clean = (F.coalesce(F.sum(F.when(F.col("label") == v, F.col("n"))), F.lit(0)) for v in (1, 0))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    keys = (
        sample.select("text", "label").mapInArrow(counted, "key string, label int, n long")
        .groupBy("key").agg(in_toxic.alias("toxic"), in_clean.alias("clean"))
        .where(F.col("toxic") >= max(min_documents, min_share * toxic))
        .select("key", weight.alias("weight")).where(F.col("weight") >= min_weight)
    )
    return Lexicon({r.key: r.weight for r in keys.collect()})


def _counts(found: Counter) -> pa.RecordBatch:
    keys, labels = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(labels, pa.int32()), pa.array(found.values(), pa.int64())], ["key", "label", "n"])


def fit_weights(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 40) -> np.ndarray:
    """Logistic weights (the last is the intercept) by Newton's method with a small ridge penalty."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    ridge = penalty * len(x) * np.diag([1.0] * features.shape[1] + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(len(weights)), x.T @ (p - labels) + ridge @ weights)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, folds: int = 5, held_fold: int = 0, sample_rows: int = 20_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (probability of toxic label 1) and ``predicted`` of every document.

    A clause is scored as a whole: an insult or threat counts by whether it is aimed at someone,
    negated or reported. The insults and the weights of the kinds are learned from up to
    ``sample_rows`` labelled documents, none from the held-out fold (CRC-32 of the id, modulo
    ``folds``). Scores depend on the text alone; a null text is scored as an empty one. A null id is
    never held out; repeated rows are scored alike; other columns are ignored; an empty table gives
    no rows. Without labels of both values the score is the only label, or 0. Texts are read whole
    and each clause once, so time grows with the words even in one endless clause.
    """
    spark = docs.sparkSession
    ship_package(spark)
    held_out: Column = F.coalesce(fold(F.col("doc_id"), folds) == held_fold, F.lit(False))
    sample = saved(labelled_sample(docs, labels, "toxic", ~held_out, sample_rows))
    lexicon = learn_lexicon(sample)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ClauseScorer(lexicon)
        for batch in batches:
            rows = [scorer.features(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch["label"]], ["features", "label"])

    rows = sample.select("text", "label").mapInArrow(featured, "features array<double>, label int").collect()
    known = np.array([r.label for r in rows], float)
    if len(set(known)) == 2:
        weights = fit_weights(np.array([r.features for r in rows]), known)
    else:
        weights = np.array([0.0] * (len(KINDS) + 1) + [20.0 if 1 in known else -20.0])

    id_type = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(id_type)), ("score", pa.float64())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ClauseScorer(lexicon)
        for batch in batches:
            totals = [float(np.dot(scorer.features(t.as_py() or ""), weights[:-1]) + weights[-1]) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([1 / (1 + math.exp(-max(-30.0, min(30.0, t)))) for t in totals], pa.float64())], schema=schema)

    scores = docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {id_type.simpleString()}, score double")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
