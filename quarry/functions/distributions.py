"""Upper-tail probabilities of the chi-square, F and t distributions.

Test statistics are computed by Spark aggregations; their p-values come from the
regularised incomplete gamma and beta functions, evaluated in Arrow batches by
pandas UDFs over the (small) result tables.  The series and continued-fraction
evaluations follow the standard textbook forms.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 10000


def _gamma_series(a: float, x: float) -> float:
    """Regularised lower incomplete gamma P(a, x) by its series (x < a + 1)."""
    term = 1.0 / a
    total = term
    ap = a
    for _ in range(_MAX_ITER):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_cf(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by its continued fraction (x >= a + 1)."""
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        return 1.0 - _gamma_series(a, x)
    return _gamma_cf(a, x)


def _beta_cf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = _TINY if abs(d) < _TINY else d
    d = 1.0 / d
    h = d
    for m in range(1, _MAX_ITER):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def beta_i(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    bt = math.exp(lbt)
    if x < (a + 1.0) / (a + b + 2.0):
        return bt * _beta_cf(a, b, x) / a
    return 1.0 - bt * _beta_cf(b, a, 1.0 - x) / b


def chi2_sf(stat: float, dof: float) -> float:
    """P(X >= stat) for X ~ chi-square(dof)."""
    if stat is None or dof is None or math.isnan(stat) or dof <= 0:
        return float("nan")
    return gamma_q(dof / 2.0, stat / 2.0)


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(X >= f) for X ~ F(d1, d2)."""
    if f is None or d1 is None or d2 is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if math.isinf(f):
        return 0.0
    if f <= 0:
        return 1.0
    return beta_i(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def t_two_sided(t: float, dof: float) -> float:
    """P(|T| >= |t|) for T ~ Student t(dof)."""
    if t is None or dof is None or math.isnan(t) or dof <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return beta_i(dof / 2.0, 0.5, dof / (dof + t * t))


def _vectorised(fn, *series: pd.Series) -> pd.Series:
    out = []
    for vals in zip(*series):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
            out.append(None)
        else:
            r = fn(*[float(v) for v in vals])
            out.append(None if isinstance(r, float) and math.isnan(r) else r)
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def _chi2_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return _vectorised(chi2_sf, stat, dof)


@F.pandas_udf(DoubleType())
def _f_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _vectorised(f_sf, f, d1, d2)


@F.pandas_udf(DoubleType())
def _t_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return _vectorised(t_two_sided, t, dof)


def chi2_p(stat: Column, dof: Column) -> Column:
    """Upper-tail chi-square p-value column."""
    return _chi2_udf(stat.cast("double"), dof.cast("double"))


def f_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail F p-value column."""
    return _f_udf(f.cast("double"), d1.cast("double"), d2.cast("double"))


def t_p(t: Column, dof: Column) -> Column:
    """Two-sided Student t p-value column."""
    return _t_udf(t.cast("double"), dof.cast("double"))


def corr_p(r: Column, n: Column) -> Column:
    """Two-sided p-value of a correlation r over n rows (t with n - 2 degrees).

    |r| = 1 gives 0; NULL r gives NULL.
    """
    t = r * F.sqrt(F.try_divide((n - 2).cast("double"), 1 - r * r))
    return F.when(r.isNull(), F.lit(None)).when(F.abs(r) >= 1.0, F.lit(0.0)).otherwise(t_p(t, n - 2))


__all__ = ["beta_i", "gamma_q", "chi2_sf", "f_sf", "t_two_sided", "chi2_p", "f_p", "t_p", "corr_p"]
