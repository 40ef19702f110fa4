"""Binomial quantiles, used by similarity searches to derive how many hash values must match."""

import math
from itertools import accumulate


def binomial_quantile(n: int, p: float, quantile: float) -> int:
    """Return the smallest `k` such that P(X <= k) >= `quantile`, where X ~ Binomial(n, p)."""
    pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
    return next((k for k, cdf in enumerate(accumulate(pmf)) if cdf >= quantile), n)
