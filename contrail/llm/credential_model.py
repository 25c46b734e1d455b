"""A probabilistic automaton of credential formats, inferred from examples.

The examples form a prefix tree with counts.  States whose outgoing symbols
have statistically equal shares (Hoeffding bound) are merged, so what repeats
at any length becomes a loop and what is fixed stays fixed.  The automaton then
says how likely a string is as a credential, whatever format it has.
"""

from __future__ import annotations

import math
import re
from collections import Counter

#: Characters of one kind are one symbol; marks stand for themselves.
_KINDS = str.maketrans(
    {**dict.fromkeys("abcdef", "a"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"),
     **dict.fromkeys("ABCDEF", "A"), **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "G"), **dict.fromkeys("0123456789", "0")}
)
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])", re.S)


class _State:
    __slots__ = ("n", "ends", "seen", "next")

    def __init__(self):
        self.n, self.ends, self.seen, self.next = 0, 0, Counter(), {}


def _differ(part_a: int, a: int, part_b: int, b: int, bound: float) -> bool:
    return abs(part_a / a - part_b / b) > bound * (a**-0.5 + b**-0.5)


def _compatible(a: _State, b: _State, bound: float) -> bool:
    """Whether two states, and those that the same symbols lead to, may be one."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        if _differ(a.ends, a.n, b.ends, b.n, bound) or any(_differ(a.seen[s], a.n, b.seen[s], b.n, bound) for s in a.seen.keys() | b.seen.keys()):
            return False
        pairs += [(a.next[s], b.next[s]) for s in a.next.keys() & b.next.keys()]
    return True


def _fold(into: _State, tree: _State) -> None:
    pairs = [(into, tree)]
    while pairs:
        a, b = pairs.pop()
        a.n, a.ends = a.n + b.n, a.ends + b.ends
        a.seen.update(b.seen)
        for s, below in b.next.items():
            if s in a.next:
                pairs.append((a.next[s], below))
            else:
                a.next[s] = below


class CredentialModel:
    """Scores strings by the mean log-likelihood of their symbols; an empty model accepts nothing.

    ``alpha`` is the chance of keeping two equal states apart.  A string is
    taken for a credential if it mixes letters and digits and scores no lower
    than all but the least likely ``tail`` of the examples.  One of under
    ``short`` characters must also be as long as the shortest example: a few
    characters alone fit many formats.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05, tail: float = 0.02, short: int = 16):
        examples = [e for e in examples if _MIXED.match(e)]
        self.shortest = min([short, *map(len, examples)])
        start = _State()
        for e in examples:
            at = start
            for s in e.translate(_KINDS):
                at.n += 1
                at.seen[s] += 1
                at = at.next.setdefault(s, _State())
            at.n += 1
            at.ends += 1
        bound = math.sqrt(0.5 * math.log(2 / alpha))
        kept, open_ = [start], [(start, s) for s in sorted(start.next)]
        while open_:
            above, s = open_.pop(0)
            new = above.next[s]
            if any(new is k for k in kept):
                continue
            same = next((k for k in kept if _compatible(k, new, bound)), None)
            if same is None:
                kept.append(new)
                open_ += [(new, x) for x in sorted(new.next)]
            else:
                above.next[s] = same
                _fold(same, new)
                # What was folded in may lead to states that are still trees.
                open_ += [(k, x) for k in kept for x in sorted(k.next) if not any(k.next[x] is j for j in kept) and (k, x) not in open_]
        number = {id(k): i for i, k in enumerate(kept)}
        self.steps = [{s: (number[id(to)], math.log(k.seen[s] / k.n)) for s, to in k.next.items()} for k in kept]
        scores = sorted(self.score(e) for e in examples)
        self.least = scores[int(tail * len(scores))] if scores else math.inf

    def score(self, text: str) -> float:
        """Mean log-likelihood a symbol; minus infinity for an impossible or empty string."""
        state, total = 0, 0.0
        for s in text.translate(_KINDS):
            if s not in self.steps[state]:
                return -math.inf
            state, gain = self.steps[state][s]
            total += gain
        return total / len(text) if text else -math.inf

    def accepts(self, text: str) -> bool:
        return len(text) >= self.shortest and bool(_MIXED.match(text)) and self.score(text) >= self.least
