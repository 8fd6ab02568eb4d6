"""Learn what strings of one format look like, as a probabilistic automaton.

The examples form a prefix tree whose states count how often each symbol follows.
States with compatible counts are merged, from the start outwards, so the tree folds
into a small machine with loops. Two states are compatible if their shares, and those
of all states behind them, differ by no more than chance allows. The machine then gives
any string a likelihood.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field


@dataclass
class _State:
    count: int = 0
    stops: int = 0
    #: Symbol to the next state, and how often it was taken.
    steps: dict[str, list] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Log-probabilities of stopping and of each symbol, per state."""

    stop: list[float]
    steps: list[dict[str, tuple[int, float]]]
    #: Log-probability of a symbol that no example had at a state.
    unseen: list[float]

    def likelihood(self, text: str) -> float:
        """Natural logarithm of the probability of exactly ``text``."""
        state, total = 0, 0.0
        for symbol in text:
            following, chance = self.steps[state].get(symbol, (state, self.unseen[state]))
            total += chance
            state = following
        return total + self.stop[state]


def _prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for text in examples:
        state = root
        state.count += 1
        for symbol in text:
            step = state.steps.setdefault(symbol, [_State(), 0])
            step[1] += 1
            state = step[0]
            state.count += 1
        state.stops += 1
    return root


def _compatible(old: _State, new: _State, confidence: float) -> bool:
    """Whether chance explains how ``new``, a tree, differs from ``old``."""
    width = math.sqrt(0.5 * math.log(2 / confidence))
    open_pairs = [(old, new)]
    while open_pairs:
        a, b = open_pairs.pop()
        allowed = width * (a.count**-0.5 + b.count**-0.5)
        if abs(a.stops / a.count - b.stops / b.count) > allowed:
            return False
        for symbol in {**a.steps, **b.steps}:
            left, right = a.steps.get(symbol), b.steps.get(symbol)
            shares = (left[1] / a.count if left else 0.0), (right[1] / b.count if right else 0.0)
            if abs(shares[0] - shares[1]) > allowed:
                return False
            if left and right:
                open_pairs.append((left[0], right[0]))
    return True


def _fold(old: _State, new: _State) -> None:
    """Add the counts of the tree ``new`` to ``old`` and what lies behind it."""
    open_pairs = [(old, new)]
    while open_pairs:
        a, b = open_pairs.pop()
        a.count += b.count
        a.stops += b.stops
        for symbol, (behind, taken) in b.steps.items():
            if symbol in a.steps:
                a.steps[symbol][1] += taken
                open_pairs.append((a.steps[symbol][0], behind))
            else:
                a.steps[symbol] = [behind, taken]


def learn_automaton(examples: Iterable[str], confidence: float = 0.01) -> Automaton:
    """The merged automaton of ``examples``; the same examples in any order give the same one.

    A smaller ``confidence`` merges more. Without examples every string is as good as impossible.
    """
    root = _prefix_tree(sorted(examples))
    kept = [root]
    place = {id(root): 0}
    while True:
        edges = [(state, symbol) for state in kept for symbol in sorted(state.steps)
                 if id(state.steps[symbol][0]) not in place]
        if not edges:
            break
        # The best known state first: what follows is judged against it.
        state, symbol = max(edges, key=lambda e: e[0].steps[e[1]][0].count)
        new = state.steps[symbol][0]
        match = next((old for old in kept if _compatible(old, new, confidence)), None)
        if match is None:
            place[id(new)] = len(kept)
            kept.append(new)
        else:
            state.steps[symbol][0] = match
            _fold(match, new)

    def log(part: float, state: _State) -> float:
        return math.log((part + 0.1) / (state.count + 10))

    return Automaton(
        [log(s.stops, s) for s in kept],
        [{symbol: (place[id(behind)], log(taken, s)) for symbol, (behind, taken) in s.steps.items()} for s in kept],
        [log(0, s) for s in kept])
