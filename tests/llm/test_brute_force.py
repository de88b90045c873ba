"""Corpus operations against plain Python over a whole table with added odd rows, and on a very long text."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carelens.llm.fingerprints import fingerprint_documents
from carelens.llm.licenses import scan_licenses
from carelens.llm.line_dedup import remove_shared_lines
from carelens.llm.mixing import mix_sources
from carelens.llm.near_dedup import near_duplicates
from carelens.llm.packing import pack_documents
from carelens.llm.quality_rules import judge_documents
from carelens.llm.token_counts import count_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark, sf001):
    # Made up for the test: blank, missing and repetitive texts, a missing source and lines that differ in case, spacing and digits.
    texts = [None, "", "\n \t\n", "Same  line 7\nsame LINE 7\n\nown", "same line 7", "a b c d a b c # $x\n" * 30, " ".join("abcdefg" * 9), "É 漢字 🙂| x"]
    odd = [(10**9 + i, text, (None, "s1", "s2")[i % 3]) for i, text in enumerate(texts)]
    table = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source")
    return table.unionByName(spark.createDataFrame(odd, SCHEMA)).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return sorted(docs.collect(), key=lambda r: r.doc_id)


def lower(text: str) -> str:
    return " ".join(WORD.findall(text.lower()))


@pytest.mark.parametrize("min_sites", [3, 10])
def test_shared_lines(docs, rows, min_sites):
    sites, first = defaultdict(set), {}
    for r in rows:
        for i, line in enumerate((r.text or "").split("\n")):
            if lower(line):
                sites[lower(line)].add(r.source)
                first.setdefault(lower(line), (r.doc_id, i))
    expected = {}
    for r in rows:
        lines = enumerate((r.text or "").split("\n"))
        left = [line for i, line in lines if len(sites[lower(line)]) < min_sites or first[lower(line)] == (r.doc_id, i)]
        expected[r.doc_id] = None if r.text is None else "\n".join(left)
    got = {r.doc_id: r.text for r in remove_shared_lines(docs, min_sites).collect()}
    assert got == expected
    assert got != {r.doc_id: r.text for r in rows}


def test_quality_rules(docs, rows):
    def line_key(line):
        return re.sub("[1-9]", "0", lower(line))

    texts_with = defaultdict(set)
    for r in rows:
        for line in (r.text or "").split("\n"):
            texts_with[r.source, line_key(line)].add(r.text)
    expected = {}
    for r in rows:
        text = r.text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        boilerplate = sum(len(WORD.findall(line)) for line in lines if len(texts_with[r.source, line_key(line)]) > 3)
        expected[r.doc_id] = (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            failed, not failed and len(words) - boilerplate >= 0.2 * len(words), boilerplate,
        )
    got = {r.doc_id: tuple(r)[1:9] for r in judge_documents(docs, max_documents=3).collect()}
    assert got == expected
    assert any(e[-1] for e in expected.values())


def test_mix_sizes_and_targets(docs, rows):
    sizes = {r.doc_id: len(WORD.findall(r.text or "")) for r in rows}
    words = Counter()
    for r in rows:
        words[r.source] += sizes[r.doc_id]
    # Shares by weight; what exceeds twice a source's words is shared again among the others.
    order = sorted(words, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(words.values())
    while over := {s for s in free if left * weight[s] / sum(weight[o] for o in free) > 2 * words[s]}:
        target |= {s: 2 * words[s] for s in over}
        free -= over
        left = 1.5 * sum(words.values()) - sum(target.values())
    target |= {s: left * weight[s] / sum(weight[o] for o in free) for s in free}
    taken, largest = Counter(), Counter()
    for r in mix_sources(docs).collect():
        assert (r.size, r.source_size) == (sizes[r.doc_id], words[r.source]) and r.target == pytest.approx(target[r.source])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    # A source of few documents can miss its target by what one of them holds, but never exceeds it.
    assert all(0 <= target[s] - taken[s] < max(largest[s], 1) for s in order)


def test_edited_texts(docs, rows):
    texts = [r.text or "" for r in rows]
    expected = {}
    for i, r in enumerate(rows):
        cut = len(texts[i]) // 4
        edited = texts[i][: len(texts[i]) - cut] + texts[(i + 1) % len(texts)][:cut]
        expected[r.doc_id] = (len(texts[i]), hashlib.sha256(edited.encode()).hexdigest())
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in fingerprint_documents(docs).collect()} == expected


def test_a_text_of_a_million_words(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(1_000_000)), lambda i: F.concat(F.lit("w"), i, F.when(i % 20 == 0, "\n").otherwise("")))
    long = spark.range(1).select(F.lit(1).cast("long").alias("doc_id"), F.array_join(words, " ").alias("text"), F.lit("a").alias("source"))
    docs = long.unionByName(spark.createDataFrame([(2, "w1 w2 w3", "b")], SCHEMA)).cache()
    tokens = {r.doc_id: r.n_tokens for r in count_tokens(docs, VOCABULARY).collect()}
    packed = pack_documents(docs, VOCABULARY).groupBy("doc_id").agg(F.sum("length")).collect()
    assert {doc_id: n - 1 for doc_id, n in packed} == tokens and tokens[1] > 1_000_000
    assert {r.doc_id: r.n_shingles for r in near_duplicates(docs).collect()} == {1: 999_996, 2: 1}
    assert {r.doc_id: r.n_words for r in judge_documents(docs).collect()} == {1: 1_000_000, 2: 3}
    assert {r.doc_id: r.size for r in mix_sources(docs).collect()} == {1: 1_000_000, 2: 3}
    assert {r.doc_id: r.removed_lines for r in remove_shared_lines(docs, 2).collect()} == {1: 0, 2: 0}
    assert [r.license for r in scan_licenses(docs).collect()] == [None, None]
