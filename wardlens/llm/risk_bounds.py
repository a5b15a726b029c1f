"""Exact binomial tests that certify a low error rate (Angelopoulos et al., 2021)."""

import math
from collections.abc import Iterable
from itertools import takewhile

import numpy as np

_BISECTION_STEPS = 50


def binomial_cdf(errors: int, trials: int, rate: float) -> float:
    """Return P(X <= `errors`) for X ~ Binomial(`trials`, `rate`), with `rate` between 0 and 1."""
    counts = np.arange(errors)
    log_ratios = np.log((trials - counts) / (counts + 1) * rate / (1 - rate))
    log_pmf = trials * math.log1p(-rate) + np.append(0, np.cumsum(log_ratios))
    return min(1.0, float(np.exp(log_pmf).sum()))


def clopper_pearson_upper_bound(errors: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound on the error rate at confidence 1 - `alpha`."""
    if errors >= trials:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        if binomial_cdf(errors, trials, mid) <= alpha:
            high = mid
        else:
            low = mid
    return high


def count_certified_candidates(
    error_counts: Iterable[int], trials: int, max_rate: float, alpha: float
) -> int:
    """Count the leading candidates certified to have an error rate of at most `max_rate`.

    Uses fixed-sequence testing, which stops at the first failure. If the order is independent of
    `error_counts`, the family-wise error rate is at most `alpha` for any number of candidates.
    """
    passing = takewhile(
        lambda count: binomial_cdf(count, trials, max_rate) <= alpha, error_counts
    )
    return sum(1 for _ in passing)
