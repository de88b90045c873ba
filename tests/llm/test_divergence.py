"""The source audit against a plain version that goes through every term of every pair."""

import random
import re
from collections import Counter, defaultdict

import pytest

from carelens.llm.divergence import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, n long, total string, part int, term string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(4)
    words = [a + b for a in ("Ka", "lo", "É", "ß", "ter") for b in ("do", "ri", "漢", "", "x")]
    text = lambda: " ".join(rng.choice(words) + rng.choice(["", "1", ",", "-"]) for _ in range(rng.choice([1, 4, 30])))
    rows = [(text(), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", "B", None, "é"])) for _ in range(300)]
    # A hot source, a source without terms, languages with one source or without a term in three documents.
    rows += [("hot lo lo", "en", "hot")] * 200 + [("1 2 3", "en", "empty"), (None, "en", "none"), ("ka ka ka", "xx", "one"), ("ka", "yy", "one"), ("lo", "yy", "two")]
    return [(i, *r, 1, "x", 2, "y") for i, r in enumerate(rows)]


def plain(rows: list[tuple], top: int) -> set[tuple]:
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = set()
    for lang, in_docs in held.items():
        kept = [t for t, n in in_docs.items() if n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        own = {s: c for (l, s), c in groups.items() if l == lang}
        p = {s: shares(c) for s, c in own.items()}
        q = shares(sum(own.values(), Counter()))
        apart = lambda a, b, t: (a[t] - b[t]) ** 2 // b[t]
        for s in own:
            parts = {
                "pair": [(-sum(apart(p[s], p[o], t) for t in kept), o.encode()) for o in own if o != s],
                "term": [(-apart(p[s], q, t), t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]],
            }
            for part, values in parts.items():
                for rank, (value, item) in enumerate(sorted(values)[: top if part == "term" else None], 1):
                    found.add((lang, s, part, item.decode(), -value, rank))
    return found


@pytest.mark.parametrize("unit_rows, unit_sources, top", [(50_000, 64, 200), (20, 3, 5)])
def test_audit_matches_a_plain_version(spark, unit_rows, unit_sources, top):
    rows = made_up_rows()
    found = audit_sources(spark.createDataFrame(rows, SCHEMA), 3, top, unit_rows, unit_sources).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain(rows, top)


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_text_and_repeated_rows(spark):
    rows = [(1, "word other " * 100_000, "en", "a", None, None, None, None)] * 3 + [(2, "word", "en", "b", None, None, None, None)]
    assert {tuple(r) for r in audit_sources(spark.createDataFrame(rows, SCHEMA)).collect()} == plain(rows, 200)
