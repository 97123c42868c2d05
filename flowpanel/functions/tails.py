"""Tail probabilities of Student's t and the F distribution."""

from __future__ import annotations

import math

import numpy as np

_NODES = 40_000


def _beta_share(a: float, b: float, log_x: float) -> float:
    """Share of the integral of u^(a-1) (1-u)^(b-1) over 0 to 1 that lies below x.

    With u = x exp(-s), the part below x is an integral over s from 0 to
    infinity of a function that falls off exponentially. It is summed at
    evenly spaced values of t with s = exp(t - exp(-t)), which converges fast
    even where the function is infinite at s = 0.
    """
    if log_x >= 0:
        return 1.0
    if log_x == -math.inf:
        return 0.0
    t = np.linspace(-6.0, math.log(800 / min(a, 1.0)), _NODES)
    s = np.exp(t - np.exp(-t))
    logs = a * (log_x - s) + (b - 1) * np.log(-np.expm1(log_x - s)) + np.log(s * (1 + np.exp(-t)))
    log_total = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return min(float(np.exp(logs - log_total).sum() * (t[1] - t[0])), 1.0)


def f_upper_p(f: float, df_between: float, df_within: float) -> float:
    """Probability that an F variable exceeds ``f``."""
    if math.isnan(f):
        return math.nan
    if f <= 0:
        return 1.0
    return _beta_share(df_within / 2, df_between / 2, -math.log1p(f * df_between / df_within))


def student_t_two_sided_p(t: float, df: float) -> float:
    """Probability that a t variable is further from zero than ``t``."""
    return f_upper_p(t * t, 1, df)
