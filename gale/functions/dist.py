"""Tail probabilities of test statistics, evaluated on aggregated rows (one per series and test).

Spark has no chi-square or Kolmogorov tail function; these small helpers run inside Arrow
batches of already-aggregated rows, never on raw rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x), by series below a + 1 and continued fraction above."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return min(1.0, math.exp(-x + a * math.log(x) - gln) * h)


def chi2_sf(x: float, df: float) -> float:
    """Upper tail of the chi-square distribution with ``df`` degrees of freedom."""
    if x is None or df is None or math.isnan(x) or df <= 0:
        return float("nan")
    return _gamma_q(df / 2.0, x / 2.0)


def kolmogorov_q(lam: float) -> float:
    """``Q(λ) = 2 Σ_{j≥1} (-1)^(j-1) exp(-2 j² λ²)``, capped to [0, 1]."""
    if lam is None or math.isnan(lam):
        return float("nan")
    if lam < 1e-3:
        return 1.0
    total = 0.0
    for j in range(1, 200):
        term = 2.0 * (-1) ** (j - 1) * math.exp(-2.0 * j * j * lam * lam)
        total += term
        if abs(term) < 1e-18:
            break
    return min(1.0, max(0.0, total))


@F.pandas_udf(DoubleType())
def chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) or pd.isna(b) else chi2_sf(float(a), float(b)) for a, b in zip(x, df)],
                     dtype="float64")


@F.pandas_udf(DoubleType())
def kolmogorov_q_udf(lam: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(v) else kolmogorov_q(float(v)) for v in lam], dtype="float64")
