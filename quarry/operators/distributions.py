"""Tail probabilities and quantiles of the t, F, chi-square and studentized
range distributions.

These are small numeric helpers applied to already-aggregated rows (one row
per test, or per pair of groups) inside pandas UDFs; Spark does the data
reduction.  The incomplete beta and gamma functions use the standard
continued-fraction and series expansions; the studentized range uses
Gauss-Legendre quadrature of its defining double integral.
"""

from __future__ import annotations

import math

import numpy as np

_EPS = 1e-15
_TINY = 1e-300


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10000):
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
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def gammaincc(a: float, x: float) -> float:
    """Regularized upper incomplete gamma function Q(a, x)."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        ap, s, delta = a, 1.0 / a, 1.0 / a
        for _ in range(100000):
            ap += 1.0
            delta *= x / ap
            s += delta
            if abs(delta) < abs(s) * _EPS:
                break
        return 1.0 - s * math.exp(-x + a * math.log(x) - math.lgamma(a))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = d if abs(d) > _TINY else _TINY
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return float("nan")
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    p = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - p if t > 0 else p


def t_quantile(p: float, df: float) -> float:
    """Inverse of ``t_cdf`` by bisection (monotone, so exact to tolerance)."""
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-12:
            break
    return 0.5 * (lo + hi)


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    if f is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_upper_tail(x: float, df: float) -> float:
    """P(X >= x) for chi-square with ``df`` degrees of freedom."""
    if x is None or math.isnan(x) or df <= 0:
        return float("nan")
    return gammaincc(df / 2.0, x / 2.0)


_erfc = np.frompyfunc(math.erfc, 1, 1)


def _phi_cdf(z: np.ndarray) -> np.ndarray:
    return 0.5 * _erfc(-z / math.sqrt(2.0)).astype(float)


_GL_X, _GL_W = np.polynomial.legendre.leggauss(96)


def _range_cdf(w: np.ndarray, k: int) -> np.ndarray:
    """P(range of k standard normals <= w), for an array of w."""
    # The integrand lives where both z and z - w are within 8.5 sd.
    a, b = -8.5, 8.5
    z = 0.5 * (b - a) * _GL_X + 0.5 * (a + b)
    dens = np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    wz = np.maximum(np.asarray(w, dtype=float), 0.0)[:, None]
    inner = np.clip(_phi_cdf(z[None, :] + wz) - _phi_cdf(z)[None, :], 0.0, 1.0) ** (k - 1)
    out = k * 0.5 * (b - a) * (inner * (_GL_W * dens)[None, :]).sum(axis=1)
    return np.clip(out, 0.0, 1.0)


def ptukey(q: float, k: int, df: float) -> float:
    """CDF of the studentized range for ``k`` groups and ``df`` degrees of
    freedom: the range CDF at q*s averaged over the density of s, where
    s^2 is chi-square(df)/df."""
    if q is None or math.isnan(q) or q <= 0:
        return 0.0
    if k < 2 or df <= 0:
        return float("nan")
    spread = 12.0 / math.sqrt(2.0 * df)
    lo, hi = max(0.0, 1.0 - spread), 1.0 + spread
    # Composite rule: a few panels keep the s density well resolved.
    edges = np.linspace(lo, hi, 9)
    total = 0.0
    log_c = 0.5 * df * math.log(df) - math.lgamma(df / 2.0) - (df / 2.0 - 1.0) * math.log(2.0)
    for a, b in zip(edges[:-1], edges[1:]):
        s = 0.5 * (b - a) * _GL_X + 0.5 * (a + b)
        s = s[s > 0]
        wts = _GL_W[-len(s):] if len(s) < len(_GL_W) else _GL_W
        log_f = log_c + (df - 1.0) * np.log(s) - 0.5 * df * s * s
        total += 0.5 * (b - a) * float(np.sum(wts * np.exp(log_f) * _range_cdf(q * s, k)))
    return min(max(total, 0.0), 1.0)


def qtukey(p: float, k: int, df: float) -> float:
    """Quantile of the studentized range by bisection on ``ptukey``."""
    lo, hi = 0.0, 1.0
    while ptukey(hi, k, df) < p:
        hi *= 2.0
        if hi > 1e4:
            return float("nan")
    for _ in range(60):
        mid = 0.5 * (lo + hi)
        if ptukey(mid, k, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-9:
            break
    return 0.5 * (lo + hi)
