"""A finite-state grammar of abusive clauses over the classes of their words.

Small transducers for insults, threats, their targets, negation and reported speech are composed
into one machine. It reads a clause once, however long, and tells its kind; the weights of
the words on the way add up to the clause's weight.

Word classes: i insult, h harm done to someone, t target, n negation, r reported speech, o any other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

#: The first kind that a clause matches is its own.
KINDS = ("reported", "negated", "targeted", "plain")


class Net:
    """States joined by arcs that read a word class, and by free ones."""

    def __init__(self) -> None:
        self.arcs: list[dict[str, set[int]]] = []
        self.free: list[set[int]] = []

    def state(self) -> int:
        self.arcs.append(defaultdict(set))
        self.free.append(set())
        return len(self.arcs) - 1

    def reached(self, states: set[int]) -> frozenset[int]:
        """The states and all that free arcs lead to."""
        found, todo = set(), list(states)
        while todo:
            state = todo.pop()
            if state not in found:
                found.add(state)
                todo += self.free[state]
        return frozenset(found)


#: A pattern extends a net from a state on and returns the state in which it has matched.
Pattern = Callable[[Net, int], int]


def word(classes: str) -> Pattern:
    def build(net: Net, start: int) -> int:
        end = net.state()
        for c in classes:
            net.arcs[start][c].add(end)
        return end

    return build


def gap(classes: str, most: int | None = None) -> Pattern:
    """Up to ``most`` words of the classes, or any number."""

    def build(net: Net, start: int) -> int:
        at, end = net.state(), net.state()
        net.free[start].add(at)
        net.free[at].add(end)
        if most is None:
            for c in classes:
                net.arcs[at][c].add(at)
        for _ in range(most or 0):
            at = word(classes)(net, at)
            net.free[at].add(end)
        return end

    return build


def chain(*parts: Pattern) -> Pattern:
    def build(net: Net, start: int) -> int:
        for part in parts:
            start = part(net, start)
        return start

    return build


def either(*parts: Pattern) -> Pattern:
    def build(net: Net, start: int) -> int:
        end = net.state()
        for part in parts:
            net.free[part(net, start)].add(end)
        return end

    return build


INSULT = word("i")
THREAT = either(chain(word("t"), gap("on", 3), word("h")), chain(word("h"), gap("on", 3), word("t")))
ABUSE = either(INSULT, THREAT)
TARGETED = either(chain(word("t"), gap("onr", 4), INSULT), chain(INSULT, gap("onr", 4), word("t")), THREAT)
NEGATED = chain(word("n"), gap("ot", 2), ABUSE)
REPORTED = chain(word("r"), gap("ihtnro"), ABUSE)


class ClauseReader:
    """All patterns as one deterministic machine, whose states are built when first entered.

    A state is the set of places that the patterns may have got to, and the best kind matched so far.
    """

    def __init__(self) -> None:
        self.net = Net()
        self.start = self.net.state()
        self.ends = [pattern(self.net, self.start) for pattern in (REPORTED, NEGATED, TARGETED, ABUSE)]
        self.numbers: dict[tuple[frozenset[int], int], int] = {}
        self.states: list[tuple[frozenset[int], int]] = []
        self.steps: list[dict[str, int]] = []
        self.first = self._number(self.net.reached({self.start}), len(KINDS))

    def _number(self, places: frozenset[int], kind: int) -> int:
        state = (places, kind) if kind else (frozenset(), 0)  # nothing beats the first kind
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        return self.numbers[state]

    def _step(self, number: int, c: str) -> int:
        places, kind = self.states[number]
        after = self.net.reached({self.start}.union(*(self.net.arcs[p].get(c, ()) for p in places)))
        found = min([kind, *(i for i, end in enumerate(self.ends) if end in after)])
        self.steps[number][c] = self._number(after, found)
        return self.steps[number][c]

    def kind(self, clause: str) -> str | None:
        """The kind of a clause, given as one letter per word; None without abuse."""
        steps, at = self.steps, self.first
        for c in clause:
            following = steps[at].get(c)
            at = self._step(at, c) if following is None else following
        found = self.states[at][1]
        return KINDS[found] if found < len(KINDS) else None
