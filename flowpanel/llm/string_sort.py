"""Distributed merge sort of equally long byte strings that uses common prefixes.

Every task sorts its own strings into a run and front-codes it: a string is
stored as the length of the prefix it shares with its predecessor and the rest.
Runs are cut at sampled splitters, so the strings of one range meet in one
task, which combines them with a loser tree. The tree keeps for every run how
long a prefix its next string shares with the last one that came out. The
longer prefix wins without looking at a letter, and equal ones are compared
from their end on, so no known prefix is compared again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sorted_order(strings: np.ndarray) -> np.ndarray:
    """Order that sorts the rows of a matrix of bytes."""
    return np.argsort(_as_items(strings), kind="stable")


def _as_items(strings: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}")[:, 0]


def cut(strings: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """First row of every range but the first, for sorted ``strings`` and ``splitters``."""
    if not len(splitters):
        return np.zeros(0, np.int64)
    return np.searchsorted(_as_items(strings), _as_items(splitters))


def front_coded(strings: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Length of the prefix that each sorted string shares with the one before, and all the rests."""
    n, width = strings.shape
    shared = np.zeros(n, np.uint16)
    differs = strings[1:] != strings[:-1]
    shared[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    return shared, strings[np.arange(width) >= shared[:, None]].tobytes()


def merge_runs(runs: Sequence[tuple[np.ndarray, bytes]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs of strings of ``width`` bytes.

    Returns, for every string in sorted order, its place in the joined runs
    and the length of the prefix that it shares with the string before it.
    """
    k = len(runs)
    shared = [run[0].tolist() for run in runs]
    rests = [run[1] for run in runs]
    sizes = [len(s) for s in shared]
    starts = np.concatenate([[0], np.cumsum(sizes)]).tolist()
    read = [width if n else 0 for n in sizes]  # bytes of the rests used so far
    at = [0] * k
    heads = [rest[:width] for rest in rests]
    known = [0 if n else -1 for n in sizes]  # prefix shared with the last string out; -1 for a finished run
    losers = [-1] * k

    def wins(a: int, b: int) -> bool:
        """True if the head of run ``a`` comes before that of ``b``; tells the loser its prefix."""
        p, q = known[a], known[b]
        if p != q:
            return p > q
        if p < 0:
            return True
        x, y = heads[a], heads[b]
        if x == y:
            known[b] = width
            return True
        difference = int.from_bytes(x[p:], "big") ^ int.from_bytes(y[p:], "big")
        p = width - (difference.bit_length() + 7) // 8
        if x[p] < y[p]:
            known[b] = p
            return True
        known[a] = p
        return False

    winner = 0
    for leaf in range(k):
        winner, node = leaf, (leaf + k) >> 1
        while node and losers[node] >= 0:
            other = losers[node]
            if not wins(winner, other):
                losers[node], winner = winner, other
            node >>= 1
        if node:
            losers[node] = winner

    order, prefixes = [], []
    for _ in range(starts[-1]):
        i = at[winner]
        order.append(starts[winner] + i)
        prefixes.append(known[winner])
        i += 1
        at[winner] = i
        if i < sizes[winner]:
            p = shared[winner][i]
            if p < width:
                begin = read[winner]
                read[winner] = end = begin + width - p
                heads[winner] = heads[winner][:p] + rests[winner][begin:end]
            known[winner] = p
        else:
            known[winner] = -1
        node = (winner + k) >> 1
        while node:
            other = losers[node]
            p, q = known[winner], known[other]
            if p < q or (p == q and not wins(winner, other)):
                losers[node], winner = winner, other
            node >>= 1
    return np.array(order, np.int64), np.array(prefixes, np.int64)
