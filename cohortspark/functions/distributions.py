"""Tail probabilities for test statistics, vectorised over NumPy arrays.

Private helpers used inside Spark tasks (pandas UDFs and grouped fits);
they replace a statistics library that the runtime does not ship.  The
incomplete beta and gamma functions use the classic continued-fraction and
series expansions (Lentz's method), accurate to about 1e-14.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_LOG_SQRT_2PI = 0.5 * math.log(2.0 * math.pi)
_EPS = 1e-15
_TINY = 1e-300


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x is None or a is None or b is None or math.isnan(x) or a <= 0 or b <= 0:
        return math.nan
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if a is None or x is None or math.isnan(x) or a <= 0:
        return math.nan
    if x <= 0:
        return 1.0
    lg = math.lgamma(a)
    if x < a + 1.0:
        ap, s, delta = a, 1.0 / a, 1.0 / a
        for _ in range(100_000):
            ap += 1.0
            delta *= x / ap
            s += delta
            if abs(delta) < abs(s) * _EPS:
                break
        return max(0.0, 1.0 - s * math.exp(-x + a * math.log(x) - lg))
    b = x + 1.0 - a
    c, d = 1.0 / _TINY, 1.0 / b
    h = d
    for i in range(1, 100_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - lg) * h


def _vec(fn, *arrays):
    arrs = np.broadcast_arrays(*[np.asarray(a, dtype=float) for a in arrays])
    out = np.full(arrs[0].shape, np.nan)
    flat = [a.ravel() for a in arrs]
    res = out.ravel()
    for i in range(res.size):
        vals = [f[i] for f in flat]
        if any(math.isnan(v) for v in vals):
            continue
        res[i] = fn(*vals)
    return res.reshape(arrs[0].shape)


def norm_sf(x) -> np.ndarray:
    """Upper tail of the standard normal."""
    return _vec(lambda v: 0.5 * math.erfc(v / math.sqrt(2.0)), x)


def norm_two_sided_p(z) -> np.ndarray:
    return _vec(lambda v: math.erfc(abs(v) / math.sqrt(2.0)), z)


def _log_norm_sf(x: float) -> float:
    if x < 30.0:
        return math.log(0.5 * math.erfc(x / math.sqrt(2.0)))
    x2 = x * x
    series = 1.0 - 1.0 / x2 + 3.0 / x2 ** 2 - 15.0 / x2 ** 3 + 105.0 / x2 ** 4
    return -0.5 * x2 - math.log(x) - _LOG_SQRT_2PI + math.log(series)


def norm_two_sided_log10p(z) -> np.ndarray:
    """−log10 of the two-sided normal p, without underflow for large |z|."""
    return _vec(lambda v: -(math.log(2.0) + _log_norm_sf(abs(v))) / math.log(10.0), z)


def t_two_sided_p(t, df) -> np.ndarray:
    """Two-sided p of Student's t with ``df`` degrees of freedom."""
    def one(tv, d):
        if d <= 0:
            return math.nan
        if math.isinf(tv):
            return 0.0
        return betainc(d / 2.0, 0.5, d / (d + tv * tv))
    return _vec(one, t, df)


def chi2_sf(x, k) -> np.ndarray:
    """Upper tail of the chi-square distribution with ``k`` degrees of freedom."""
    return _vec(lambda v, d: gammaincc(d / 2.0, v / 2.0) if d > 0 else math.nan, x, k)


def f_sf(f, d1, d2) -> np.ndarray:
    """Upper tail of the F distribution."""
    def one(v, a, b):
        if a <= 0 or b <= 0:
            return math.nan
        if v <= 0:
            return 1.0
        return betainc(b / 2.0, a / 2.0, b / (b + a * v))
    return _vec(one, f, d1, d2)


def _lchoose(n: float, k: float) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def hypergeom_upper(k, set_size, n_draws, universe) -> np.ndarray:
    """P(X >= k) for X hypergeometric: ``n_draws`` from ``universe`` items of
    which ``set_size`` are marked."""
    def one(kk, K, n, N):
        kk, K, n, N = int(kk), int(K), int(n), int(N)
        hi = min(K, n)
        lo = max(kk, 0, n - (N - K))
        if lo > hi:
            return 0.0 if kk > hi else 1.0
        denom = _lchoose(N, n)
        terms = [_lchoose(K, x) + _lchoose(N - K, n - x) - denom for x in range(lo, hi + 1)]
        m = max(terms)
        return min(1.0, math.exp(m) * sum(math.exp(t - m) for t in terms))
    return _vec(one, k, set_size, n_draws, universe)


def norm_ppf_scalar(p: float) -> float:
    """Inverse standard normal CDF of one probability."""
    return NormalDist().inv_cdf(p)
