"""Near-duplicate groups against brute force, and what is compared with what."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm.near_dedup import linked_groups, near_duplicates, without_near_duplicates


def made_up_copies(seed: int = 2) -> list[str]:
    """Unrelated texts, and copies with one to twenty changed words of some."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    texts = []
    for i in range(60):
        own = rng.choices(words, k=rng.choice([4, 30, 120, 200]))
        texts.append(" ".join(own))
        for _ in range(rng.choice([0, 0, 1, 3, 12])):
            copy = list(own)
            for at in rng.sample(range(len(own)), min(len(own), rng.randint(1, 8))):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


def plain_groups(texts: list[str], size: int, percent: int) -> list[int]:
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("size, percent, unit_shingles", [(5, 80, 500_000), (3, 85, 3_000)])
def test_groups_match_brute_force(spark, size, percent, unit_shingles):
    texts = made_up_copies()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, size, percent, unit_shingles).collect()}
    expected = plain_groups(texts, size, percent)
    assert [got[i] for i in range(len(texts))] == expected and len(set(expected)) < len(texts)


def test_sets_chained_by_others_stay_apart():
    near = np.arange(100)
    sets = [near, near + 1, near + 500, near + 501, np.concatenate([near[:50], near[:50] + 500])]
    one_block = np.zeros(5, int)
    assert linked_groups(sets, one_block, np.arange(5), 80).tolist() == [0, 0, 2, 2, 4]
    # Known groups are joined by one link, and sets of the same block are not compared.
    assert linked_groups(sets, one_block, np.array([0, 1, 2, 3, 1]), 80).tolist() == [0, 0, 2, 2, 0]
    assert linked_groups(sets, np.array([0, 0, 1, 0, 0]), np.arange(5), 80).tolist() == [0, 1, 2, 2, 4]


def test_user_columns_stay(spark):
    names = ["dropped_id", "dropped_text", "id", "text_key", "doc", "node"]
    docs = spark.createDataFrame([(1, "a b c", *names), (2, "a b c", *names), (3, None, *names)], f"doc_id long, text string, {', '.join(f'{n} string' for n in names)}")
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(tuple(r) for r in left.collect()) == [(1, "a b c", *names), (3, None, *names)]


def test_a_text_of_a_million_words(spark):
    long = F.concat(F.repeat(F.lit("one two three "), 333_000), F.col("id").cast("string"))
    docs = spark.range(2).select(F.col("id").alias("doc_id"), long.alias("text"))
    assert {r.doc_id: r.n_shingles for r in near_duplicates(docs).collect()} == {0: 4, 1: 4}
