"""Corpus operations against plain Python on small made-up documents, odd rows included."""

import os
import random
import zlib
from array import array
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carelens.llm.fingerprints import NEAR_BITS, count_near, fingerprint, fingerprint_documents, fingerprint_report
from carelens.llm.licenses import LICENSE_TEXTS, scan_licenses
from carelens.llm.line_dedup import remove_shared_lines
from carelens.llm.mixing import mix_sources, source_targets
from carelens.llm.near_dedup import near_duplicates, without_near_duplicates
from carelens.llm.packing import pack_documents
from carelens.llm.quality_classifier import score_quality
from carelens.llm.quality_rules import judge_documents
from carelens.llm.token_counts import count_tokens
from carelens.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, hash string, `key` int"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "ter", "un", "sha") for b in ("do", "ri", "ne", "val", "sto", "")]
    plain = [" ".join(rng.choices(words, k=n)) + "." for n in (3, 40, 90, 150, 300, 5000)]
    copy = plain[3].split()
    copy[70] = "changed"
    odd = [None, "", " \n\t", "It's 3 <|endoftext|> 漢字 x y É İstanbul 🙂 don't", "one", "THE the\nthe THE"]
    return [*plain, " ".join(copy), plain[2], *odd]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en", f"s{i % 4}" if i % 5 else None, 0, 1, "x", 2) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[1], (None, "no id here", None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_and_packing_follow_the_library(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = defaultdict(list)
    for r in docs.collect():
        ids[r.doc_id].append(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
    for r in count_tokens(docs, VOCABULARY).collect():
        assert r.n_tokens == len(ids[r.doc_id][0])
    windows, tokens = defaultdict(list), 0
    for r in pack_documents(docs, VOCABULARY, width=1024).collect():
        piece = (ids[r.doc_id][0] + [2])[r.start : r.start + r.length]
        assert (len(piece), zlib.crc32(array("I", piece).tobytes())) == (r.length, r.ids_crc32)
        assert array("I", piece).tobytes() == r.ids
        windows[r.sequence_id].append((r.offset, r.length))
        tokens += r.length
    assert tokens == sum(len(i) + 1 for same in ids.values() for i in same)
    for pieces in windows.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0


def test_near_duplicates_match_brute_force(docs):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()

    rows = [(r.doc_id, shingles(r.text)) for r in docs.where("doc_id is not null").collect()]
    got = {r.doc_id: r for r in near_duplicates(docs, 3, 85).collect()}
    for doc_id, own in rows:
        linked = {doc_id} | {o for o, s in rows if own and 100 * len(own & s) >= 85 * len(own | s)}
        assert (got[doc_id].n_shingles, got[doc_id].component_id) == (len(own), min(linked))
    assert got[None].component_id is None and got[None].kept
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {k for k, r in got.items() if r.kept}


def test_line_dedup_keeps_the_first_copy(spark):
    rows = [(i, f"Own line {i}\n  SHARED   line\nlast {i % 2}", f"s{i}") for i in range(6)]
    got = remove_shared_lines(spark.createDataFrame([*rows, (9, None, None)], "doc_id long, text string, source string"), min_sites=4)
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts == {i: t if i == 0 else f"Own line {i}\nlast {i % 2}" for i, t, _ in rows} | {9: None}


def test_a_null_source_counts_as_a_source(spark):
    rows = [(1, "shared line\nmine", "a"), (2, "shared line\nyours", None)]
    got = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=2)
    assert {r.doc_id: r.text for r in got.collect()} == {1: rows[0][1], 2: "yours"}


def test_mix_comes_near_its_targets(spark, docs):
    assert source_targets({"a": 100, "b": 100, None: 200}) == {"a": 200, "b": 200, None: 200}
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    taken = mix_sources(many).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 0.005 * r.target for r in taken)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in mix_sources(docs).collect())


def test_fingerprints(spark, docs):
    rows = fingerprint_documents(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.near_edited > r.near_next for r in rows if r.n_chars > 400)
    prints = ["0" * 32, "0" * 31 + "7", "0" * 31 + "f", "f" * 32]
    near = count_near(spark.createDataFrame([(p,) for p in prints], "fingerprint string")).collect()
    assert {r.fingerprint: r.links for r in near} == {prints[0]: 1, prints[1]: 2, prints[2]: 1}


def test_edited_copies_are_linked(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    texts = []
    for _ in range(300):
        own = rng.choices(words, k=200)
        edited = list(own)
        for at in (20, 90, 160):
            edited[at] = "edited"
        texts += [" ".join(own), " ".join(edited)]
    prints = [fingerprint(t).tobytes() for t in texts]
    apart = lambda a, b: (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    expected = {p.hex(): sum(apart(p, o) <= NEAR_BITS for o in prints) - 1 for p in prints}
    assert all(expected.values())
    table = spark.createDataFrame([(p,) for p in expected], "fingerprint string")
    for unit_rows in (4096, 50):
        assert {r.fingerprint: r.links for r in count_near(table, NEAR_BITS, unit_rows=unit_rows).collect()} == expected
    # The bounded search may miss a few of the farthest pairs.
    found = {r.fingerprint: r.links for r in count_near(table, NEAR_BITS, 0.99, per_key=4).collect()}
    assert all(n <= expected[p] for p, n in found.items()) and sum(found.values()) >= 0.97 * sum(expected.values())


def test_report_counts_every_link(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    texts = []
    for n_edits in [*range(8, 20)] * 60:
        own = rng.choices(words, k=200)
        edited = list(own)
        for at in rng.sample(range(200), n_edits):
            edited[at] = "edited"
        texts += [" ".join(own), " ".join(edited)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = fingerprint_report(spark, str(tmp_path)).collect()
    prints = {int(r.fingerprint, 16) for r in rows}
    assert {r.doc_id: r.links for r in rows} == {r.doc_id: sum((int(r.fingerprint, 16) ^ p).bit_count() <= NEAR_BITS for p in prints) - 1 for r in rows}


def test_licenses(spark):
    mit = LICENSE_TEXTS["MIT"].replace("\n", " ").upper().replace("SUBLICENSE", "sub-licence")
    rows = [(1, "Copyright (c) 2020 Ann Example\n\n" + mit), (2, mit + " and more"), (3, None), (4, "Story.\nReleased under the MIT Licence\nEnd.")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.license, r.notices) for r in got} == {1: ("MIT", ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, ["MIT"])}


def test_unmodified_license_files(spark):
    # The holders are made up for the test.
    holders = ["Copyright (c) 2020 Ann Example", "(c) Ann Example 2020", "© 2020 Ann Example", "Copyright 2019-2020 The Example Authors. All rights reserved."]
    files = [("MIT", f"{title}\n\n{holder}\n\n{LICENSE_TEXTS['MIT']}\n") for title in ("MIT License", "The MIT License (MIT)") for holder in holders]
    files += [(name, text) for name, text in LICENSE_TEXTS.items()]
    bsd = LICENSE_TEXTS["BSD-3-Clause"].replace("the University", "Example Inc.").replace("THE REGENTS", "THE COPYRIGHT HOLDERS")
    files += [("BSD-3-Clause", "BSD 3-Clause License\n\n" + bsd), ("Apache-2.0", LICENSE_TEXTS["Apache-2.0"].partition("   APPENDIX")[0])]
    lines = [
        ("MIT", "// SPDX-License-Identifier: MIT"), ("GPL-3.0", "# SPDX-License-Identifier: GPL-3.0-or-later"),
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'), ("MIT", "MIT License"),
    ]
    rows = [(i, text) for i, (_, text) in enumerate(files)] + [(1000 + i, f"Some words.\n{line}\nMore words.") for i, (_, line) in enumerate(lines)]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].license for i in range(len(files))] == [name for name, _ in files]
    assert [(got[1000 + i].license, got[1000 + i].notices) for i in range(len(lines))] == [(None, [name]) for name, _ in lines]


def test_quality_rules_count_repeated_windows(docs):
    for r in judge_documents(docs).collect():
        assert r.base_failed or r.n_words >= 50
    text = "a b c d a b c e"
    row = judge_documents(docs.limit(1).withColumn("text", F.lit(text))).first()
    assert (row.n_words, row.word_chars, row.n_repeat_words, row.kept) == (8, 8, 6, False)


def test_boilerplate_leaves_the_text(spark):
    own = [" ".join(name + k for k in "abcdefgh" * 8) for name in ("an", "bo", "cy", "di", "ed")]
    rows = [(i, f"Menu  Home {i}\n{text}\n\nlast", "a") for i, text in enumerate(own)] + [(9, "Menu Home 1\nlast", "b"), (10, None, "a")]
    table = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string")
    got = judge_documents(table, max_documents=4).collect()
    assert len(got) == len(rows) + 1
    expected = {i: f"{text}\n" for i, text in enumerate(own)} | {9: rows[5][1], 10: None}
    assert all(r.text == expected[r.doc_id] and len((r.text or "").split()) == r.n_words - r.boilerplate_words for r in got)


@pytest.mark.parametrize("score, label, floor", [(score_quality, "quality", 0.95), (score_toxicity, "toxic", 0.9)])
def test_classifiers_on_held_out_documents(spark, sf01, score, label, floor):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    scored = score(spark.read.parquet(f"{sf01}/documents.parquet"), labels)
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= floor


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        count_tokens(nothing, VOCABULARY), pack_documents(nothing, VOCABULARY), near_duplicates(nothing), remove_shared_lines(nothing), mix_sources(nothing),
        fingerprint_documents(nothing), scan_licenses(nothing), judge_documents(nothing), score_quality(nothing, labels), score_toxicity(nothing, labels),
    ]
    assert [r.count() for r in results] == [0] * len(results)
