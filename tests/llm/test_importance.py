"""Importance of documents against a plain version that hashes every run of words by itself."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from carelens.llm.importance import draw_documents, rank_by_importance

SCHEMA = "doc_id long, text string, weight string, rank int, score double"


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["Alpha", "beta", "GAMMA", "été", "İx", "7", "a1", "漢字", "x" * 300, "delta", "eps"]
    marks = [" ", ", ", "\n", "--", "_", "\t.\r"]
    texts = ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.choice([1, 2, 5, 25, 60]))) for _ in range(200)]
    return [*texts, None, "", " .,", texts[0], "word " * 50_000]


def plain(texts: dict[int, str | None], target: list[str | None], percent: int) -> set[tuple]:
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    found = {i: features(t) for i, t in texts.items()}
    own, other = Counter(b for _, f in found.values() for b in f), Counter(b for t in target for b in features(t)[1])
    gain = lambda b: math.floor(1000 * math.log((other[b] + 1) * (own.total() + 10_000) / ((own[b] + 1) * (other.total() + 10_000))))
    gains = {b: gain(b) for b in own}
    scores = {}
    for i, (_, f) in found.items():
        share = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        scores[i] = sum(gains[b] for b in f) + math.floor(-1000 * math.log(-math.log(share)))
    eligible = sorted((i for i, (n, _) in found.items() if n >= 20), key=lambda i: (-scores[i], i))
    rank = {i: r for r, i in enumerate(eligible[: percent * len(eligible) // 100], 1)}
    return {(i, len(f), sum(gains[b] for b in f), scores[i], rank.get(i)) for i, (_, f) in found.items()}


def test_scores_and_ranks_match_a_plain_version(spark):
    texts = dict(enumerate(made_up_texts()))
    target = ["alpha beta gamma", "été 7", None]
    docs = spark.createDataFrame([(i, t, "w", 1, 0.5) for i, t in texts.items()], SCHEMA).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 60):
        ranked = rank_by_importance(docs, wanted, percent).collect()
        assert {(r.doc_id, r.n_features, r.weight, r.score, r.rank) for r in ranked} == plain(texts, target, percent)
    drawn = draw_documents(docs, wanted, 60)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in ranked if r.rank}


def test_odd_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    twice = [(None, "no id " * 30, None, None, None), (4, "same row " * 30, None, None, None), (4, "same row " * 30, None, None, None)]
    docs = spark.createDataFrame(twice, SCHEMA)
    ranked = rank_by_importance(docs, nothing, 100).collect()
    assert sorted(r.rank for r in ranked) == [1, 2, 3] and len({r.score for r in ranked if r.doc_id == 4}) == 1
    assert rank_by_importance(nothing, docs).count() == 0
    assert draw_documents(docs, docs, 100).count() == 3
