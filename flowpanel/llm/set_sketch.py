"""SetSketch: registers that summarise sets for similarity search.

Every register keeps the minimum of an exponential variate over the elements,
truncated to an exponentially spaced integer scale. Registers of a union are
the larger of each pair, so sketches merge; the more similar two sets are, the
more of their registers agree, so bands of registers find similar sets; and
from the registers that agree, exceed and fall short the similarity follows by
maximum likelihood.
"""

from __future__ import annotations

import numpy as np

# Spacing of the register scale, its offset for tiny sets, and the largest value.
BASE = 1.001
RATE = 20.0
LARGEST = (1 << 16) - 1

_COLUMNS = 4096


class SetSketcher:
    """Sketches of ``registers`` registers; the same seed gives comparable ones."""

    def __init__(self, registers: int, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(0, 1 << 31, (registers, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.shifts = rng.integers(0, 1 << 32, (registers, 1), np.uint32)

    def registers(self, hashes: np.ndarray) -> np.ndarray:
        """Registers of a non-empty set of 64-bit element hashes, as unsigned 16-bit integers."""
        elements = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), (1 << 32) - 1, np.uint32)
        for at in range(0, len(elements), _COLUMNS):
            variates = self.factors * elements[at : at + _COLUMNS]
            variates += self.shifts
            np.minimum(least, variates.min(axis=1), out=least)
        exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
        scaled = np.floor(1 - np.log(exponential) / np.log(BASE))
        return np.clip(scaled, 0, LARGEST).astype(np.uint16)


def merged(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Registers of the union of two sketched sets."""
    return np.maximum(first, second)


def _exceeds(share: np.ndarray) -> np.ndarray:
    """Chance that one set's register exceeds the other's, by its share of own elements."""
    return -np.log1p(-np.clip(share, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def log_likelihoods(
    first: np.ndarray, second: np.ndarray, first_size: np.ndarray, second_size: np.ndarray,
    similarities: np.ndarray,
) -> np.ndarray:
    """Log likelihood of each Jaccard similarity (columns) for each pair of sketches (rows).

    Similarities that the two set sizes rule out get minus infinity.
    """
    above = (first > second).sum(axis=1)[:, None]
    below = (first < second).sum(axis=1)[:, None]
    equal = first.shape[1] - above - below
    u = (first_size / (first_size + second_size))[:, None]
    own_first, own_second = u - (1 - u) * similarities, (1 - u) - u * similarities
    p, q = _exceeds(own_first), _exceeds(own_second)
    tiny = 1e-12
    out = above * np.log(p + tiny) + below * np.log(q + tiny)
    out = out + equal * np.log(np.clip(1 - p - q, tiny, 1))
    return np.where((own_first < -1e-9) | (own_second < -1e-9), -np.inf, out)


def may_reach(
    first: np.ndarray, second: np.ndarray, first_size: np.ndarray, second_size: np.ndarray,
    threshold: float, doubt: float = 16.0,
) -> np.ndarray:
    """Which pairs may have a Jaccard similarity of ``threshold`` or more.

    A pair is ruled out by its sizes, or if some smaller similarity explains
    its registers better by a factor of ``exp(doubt)``.
    """
    grid = np.linspace(0, 1, 101)
    reaching = np.linspace(threshold, 1, 31)
    best = log_likelihoods(first, second, first_size, second_size, grid).max(axis=1)
    best_reaching = log_likelihoods(first, second, first_size, second_size, reaching).max(axis=1)
    return np.isfinite(best_reaching) & (best_reaching >= best - doubt)
