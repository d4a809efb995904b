"""Tail probabilities and quantiles of the t, F and normal distributions.

These are evaluated only on aggregated rows (one per group, term or test), never per input row of a
large table. The kernels are vectorised NumPy; the ``*_udf`` wrappers are Arrow-batched pandas UDFs.

The regularised incomplete beta function uses the continued fraction DLMF 8.17.22; tails follow the
textbook identities:

- two-sided t:   I(v / (v + t^2); v/2, 1/2)
- F upper tail:  I(d2 / (d2 + d1 F); d2/2, d1/2)
- two-sided normal: erfc(|z| / sqrt 2)
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_lgamma = np.frompyfunc(math.lgamma, 1, 1)
_erfc = np.frompyfunc(math.erfc, 1, 1)


def _continued_fraction(partial, depth: int = 32):
    """1 / (1 + partial(1) / (1 + partial(2) / ...)), from the inside out.

    The depth doubles until the value no longer changes.
    """
    before = None
    while True:
        tail = 1.0
        for k in range(depth, 0, -1):
            tail = 1.0 + partial(k) / tail
        if before is not None and np.allclose(tail, before, rtol=1e-15, atol=0.0, equal_nan=True):
            return 1.0 / tail
        before, depth = tail, 2 * depth


def _beta_fraction(a, b, x):
    def partial(k: int):
        m = k // 2
        top = -(a + m) * (a + b + m) if k % 2 else m * (b - m)
        return top * x / ((a + k - 1) * (a + k))

    return _continued_fraction(partial)


def betainc(a, b, x):
    """Regularised incomplete beta I_x(a, b), elementwise; NaN where an input is NaN or invalid."""
    a, b, x = np.broadcast_arrays(*(np.asarray(v, dtype=float) for v in (a, b, x)))
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    if not ok.any():
        return out
    a, b, x = a[ok], b[ok], x[ok]
    res = np.empty(x.shape)
    edge0 = x == 0
    edge1 = x == 1
    inner = ~(edge0 | edge1)
    res[edge0] = 0.0
    res[edge1] = 1.0
    if inner.any():
        ai, bi, xi = a[inner], b[inner], x[inner]
        lbt = (
            _lgamma(ai + bi).astype(float)
            - _lgamma(ai).astype(float)
            - _lgamma(bi).astype(float)
            + ai * np.log(xi)
            + bi * np.log1p(-xi)
        )
        bt = np.exp(lbt)
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        r = np.empty(xi.shape)
        if direct.any():
            r[direct] = bt[direct] * _beta_fraction(ai[direct], bi[direct], xi[direct]) / ai[direct]
        flip = ~direct
        if flip.any():
            r[flip] = 1.0 - bt[flip] * _beta_fraction(bi[flip], ai[flip], 1.0 - xi[flip]) / bi[flip]
        res[inner] = np.clip(r, 0.0, 1.0)
    out[ok] = res
    return out


def t_two_sided(t, df):
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    with np.errstate(invalid="ignore", divide="ignore"):
        x = df / (df + t * t)
        p = betainc(df / 2.0, np.full_like(x, 0.5), x)
    p = np.where(np.isinf(t) & (df > 0), 0.0, p)
    return p


def f_upper(f, d1, d2):
    """Upper-tail probability of the F distribution with (d1, d2) degrees of freedom."""
    f = np.asarray(f, dtype=float)
    d1 = np.asarray(d1, dtype=float)
    d2 = np.asarray(d2, dtype=float)
    with np.errstate(invalid="ignore", divide="ignore"):
        x = d2 / (d2 + d1 * f)
        p = betainc(d2 / 2.0, d1 / 2.0, x)
    return np.where(f < 0, np.nan, p)


def normal_two_sided(z):
    """Two-sided p-value of a standard normal statistic."""
    z = np.asarray(z, dtype=float)
    out = np.full(z.shape, np.nan)
    ok = ~np.isnan(z)
    out[ok] = _erfc(np.abs(z[ok]) / math.sqrt(2.0)).astype(float)
    return out


_STD_NORMAL = NormalDist()


def normal_quantile(p):
    """Standard normal quantile; NaN outside (0, 1)."""
    p = np.asarray(p, dtype=float)
    out = np.full(p.shape, np.nan)
    ok = (p > 0) & (p < 1)
    out[ok] = [_STD_NORMAL.inv_cdf(v) for v in p[ok]]
    return out


def t_quantile(prob: float, df):
    """Quantile of Student's t at ``prob`` (> 0.5) by bisection on the two-sided tail.

    Computed once per distinct df; 64 halvings of [0, 1000] reach double precision.
    """
    df = np.asarray(df, dtype=float)
    uniq, inverse = np.unique(df, return_inverse=True)
    return _t_quantile_distinct(prob, uniq)[inverse].reshape(df.shape)


def _t_quantile_distinct(prob: float, df: np.ndarray) -> np.ndarray:
    target = 2.0 * (1.0 - prob)
    lo = np.zeros(df.shape)
    hi = np.full(df.shape, 1e3)
    ok = df > 0
    for _ in range(64):
        mid = 0.5 * (lo + hi)
        p = t_two_sided(mid, np.where(ok, df, 1.0))
        too_small = p > target
        lo = np.where(too_small, mid, lo)
        hi = np.where(too_small, hi, mid)
    return np.where(ok, 0.5 * (lo + hi), np.nan)


def _series(values) -> pd.Series:
    return pd.Series(np.asarray(values, dtype=float)).replace([np.inf, -np.inf], np.nan)


@F.pandas_udf(DoubleType())
def t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    """Spark column: two-sided Student p-value."""
    return _series(t_two_sided(t.astype(float).to_numpy(), df.astype(float).to_numpy()))


@F.pandas_udf(DoubleType())
def f_upper_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    """Spark column: upper-tail F probability."""
    return _series(f_upper(f.astype(float).to_numpy(), d1.astype(float).to_numpy(), d2.astype(float).to_numpy()))


@F.pandas_udf(DoubleType())
def normal_two_sided_udf(z: pd.Series) -> pd.Series:
    """Spark column: two-sided normal p-value."""
    return _series(normal_two_sided(z.astype(float).to_numpy()))


@F.pandas_udf(DoubleType())
def normal_quantile_udf(p: pd.Series) -> pd.Series:
    """Spark column: standard normal quantile."""
    return _series(normal_quantile(p.astype(float).to_numpy()))


@F.pandas_udf(DoubleType())
def t_quantile_975_udf(df: pd.Series) -> pd.Series:
    """Spark column: 0.975 quantile of Student's t (for 95% intervals)."""
    return _series(t_quantile(0.975, df.astype(float).to_numpy()))
