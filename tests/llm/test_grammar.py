"""The composed grammar against a plain search for each of its patterns."""

import random
import re
import time

from carelens.llm.grammar import KINDS, ClauseReader
from carelens.llm.toxicity import ClauseScorer, Lexicon

THREAT = "(?:t[on]{0,3}h|h[on]{0,3}t)"
ABUSE = f"(?:i|{THREAT})"
PLAIN = (f"r.*{ABUSE}", f"n[ot]{{0,2}}{ABUSE}", f"t[onr]{{0,4}}i|i[onr]{{0,4}}t|{THREAT}", ABUSE)


def test_kinds_match_a_plain_search():
    rng, reader = random.Random(1), ClauseReader()
    seen = set()
    for _ in range(20_000):
        clause = "".join(rng.choices("ihtnro", (1, 1, 1, 1, 0.3, 4), k=rng.randint(0, 14)))
        expected = next((k for k, p in zip(KINDS, PLAIN) if re.search(p, clause)), None)
        assert reader.kind(clause) == expected, clause
        seen.add(expected)
    assert seen == {*KINDS, None}


def test_an_endless_clause_takes_time_in_proportion():
    scorer = ClauseScorer(Lexicon({"badword": 2.0}))
    text = "badword " + "said kill not " * 100_000
    began = time.monotonic()
    features = scorer.features(text)
    assert time.monotonic() - began < 10 and max(features) > 0
    assert scorer.features("you badword") != scorer.features("not a badword") != scorer.features("they said badword")
