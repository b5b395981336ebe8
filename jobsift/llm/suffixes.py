"""Linear-time suffix arrays by grouping suffixes with equal Lyndon prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes of an integer sequence in lexicographic order.

    Suffixes start out grouped by their first symbol. Groups are taken from the
    greatest down. Each member points to the nearest earlier position in a smaller
    group; positions pointed to by equally many members of the same group move to a new
    group just above their own, the more pointers the higher. In the end a group holds
    the suffixes with one Lyndon prefix. A second pass goes through the order from the
    smallest suffix up and puts the suffixes whose Lyndon prefix ends there into the
    next free place of their group. Nothing is renamed or sorted recursively.
    """
    n = len(symbols) + 1  # with an end mark smaller than every symbol
    if n == 1:
        return np.zeros(0, np.int64)
    values, rank = np.unique(symbols, return_inverse=True)
    sizes = np.bincount(rank, minlength=len(values))
    begins = 1 + np.concatenate([[0], np.cumsum(sizes)])
    group = [*begins[rank].tolist(), 0]  # a group is named by its first place in the result
    by_symbol = np.split(np.argsort(rank, kind="stable"), (begins[1:-1] - 1).tolist())
    members = {int(b): m.tolist() for b, m in zip(begins, by_symbol)}
    members[0] = [n - 1]
    end_of = {int(a): int(b) for a, b in zip(begins, begins[1:])} | {0: 1}
    start_of = {b: a for a, b in end_of.items()}
    previous = [-1] * n
    end = n
    while end:
        start = start_of[end]
        pointers: dict[int, int] = {}
        for i in members.pop(start):
            if group[i] != start:
                continue
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                pointers[j] = pointers.get(j, 0) + 1
        moving: dict[tuple[int, int], list[int]] = {}
        for j, count in pointers.items():
            moving.setdefault((count, group[j]), []).append(j)
        for (_, old), positions in sorted(moving.items(), reverse=True) if len(moving) > 1 else moving.items():
            top = end_of[old]
            new = top - len(positions)
            if new == old:
                continue
            end_of[old], start_of[new], end_of[new], start_of[top] = new, old, top, new
            positions.sort()
            members[new] = positions
            for j in positions:
                group[j] = new
        end = start
    result, free, placed = [-1] * n, list(range(n)), bytearray(n)
    result[0] = n - 1
    placed[n - 1] = 1
    for place in range(n):
        j = result[place] - 1
        while j >= 0 and not placed[j]:
            at = free[group[j]]
            free[group[j]] = at + 1
            result[at] = j
            placed[j] = 1
            j = previous[j]
    return np.array(result[1:], np.int64)
