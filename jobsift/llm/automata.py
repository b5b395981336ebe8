"""Probabilistic automata learned from example strings by state merging.

The examples form a prefix tree with counts. States whose continuations agree within
the Hoeffding bound are merged, breadth first, until the rest are pairwise different.
The merged automaton generalises the format of the examples: a string's likelihood
is the product of the transition and stop probabilities along its path.
"""

from __future__ import annotations

import math
from collections.abc import Iterable


class FormatAutomaton:
    """A deterministic automaton with counts on its transitions and stops."""

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.used: list[dict[str, int]] = [{}]
        self.stop = [0]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        for example in examples:
            self._add(example)
        self._merge_states()

    def _add(self, example: str) -> None:
        state = 0
        for symbol in example:
            self.used[state][symbol] = self.used[state].get(symbol, 0) + 1
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.next)
                self.next.append({})
                self.used.append({})
                self.stop.append(0)
            state = self.next[state][symbol]
        self.stop[state] += 1

    def _visits(self, state: int) -> int:
        return self.stop[state] + sum(self.used[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        """Whether the stop and transition rates of both states, and of what follows, may be the same."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self._visits(a), self._visits(b)
            if not n or not m:
                continue
            slack = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            pairs = [(self.stop[a], self.stop[b])]
            pairs += [(self.used[a].get(s, 0), self.used[b].get(s, 0)) for s in self.used[a].keys() | self.used[b].keys()]
            if any(abs(x / n - y / m) > slack for x, y in pairs):
                return False
            todo += [(t, self.next[b][s]) for s, t in self.next[a].items() if s in self.next[b]]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the states its strings reach from ``into``."""
        todo = [(into, tree)]
        while todo:
            into, tree = todo.pop()
            self.stop[into] += self.stop[tree]
            for symbol, n in self.used[tree].items():
                self.used[into][symbol] = self.used[into].get(symbol, 0) + n
                if symbol in self.next[into]:
                    todo.append((self.next[into][symbol], self.next[tree][symbol]))
                else:
                    self.next[into][symbol] = self.next[tree][symbol]

    def _merge_states(self) -> None:
        settled, position = [0], 0
        while position < len(settled):
            state = settled[position]
            for symbol in sorted(self.next[state]):
                child = self.next[state][symbol]
                if child in settled:
                    continue
                twin = next((s for s in settled if self._compatible(s, child)), None)
                if twin is None:
                    settled.append(child)
                else:
                    self.next[state][symbol] = twin
                    self._fold(twin, child)
                    position = -1  # folding may have given settled states new children
                    break
            position += 1

    def score(self, text: str) -> float:
        """Mean log-likelihood of each symbol and the stop; minus infinity off the automaton."""
        state, total = 0, 0.0
        for symbol in text:
            n = self.used[state].get(symbol, 0)
            if not n:
                return -math.inf
            total += math.log(n / self._visits(state))
            state = self.next[state][symbol]
        if not self.stop[state]:
            return -math.inf
        return (total + math.log(self.stop[state] / self._visits(state))) / (len(text) + 1)
