import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gale.operators.adf import adf_test, default_max_lag, mackinnon_p


def brute(y):
    """Direct OLS version of the same procedure (common sample for AIC, refit on the lag's own sample)."""
    n = len(y)
    m = default_max_lag(n)
    dy = np.diff(y)

    def design(p, start):
        rows = range(start, n)
        x = [[y[t - 1], *[dy[t - 1 - j] for j in range(1, p + 1)], 1.0] for t in rows]
        return np.array(x), np.array([dy[t - 1] for t in rows])

    best = None
    for p in range(m + 1):
        x, target = design(p, m + 1)
        beta, *_ = np.linalg.lstsq(x, target, rcond=None)
        ssr = float(((target - x @ beta) ** 2).sum())
        k = len(target)
        aic = -2 * (-k / 2 * (math.log(2 * math.pi) + math.log(ssr / k) + 1)) + 2 * x.shape[1]
        if best is None or aic < best[0]:
            best = (aic, p)
    p = best[1]
    x, target = design(p, p + 1)
    beta, *_ = np.linalg.lstsq(x, target, rcond=None)
    resid = target - x @ beta
    s2 = resid @ resid / (len(target) - x.shape[1])
    se = math.sqrt(s2 * np.linalg.inv(x.T @ x)[0, 0])
    return p, beta[0] / se


def test_adf_matches_direct_ols(spark):
    rng = np.random.default_rng(2)
    series = {"walk": np.cumsum(rng.normal(0, 1, 400)), "ar": np.zeros(500)}
    for t in range(1, 500):
        series["ar"][t] = 0.5 * series["ar"][t - 1] + rng.normal()
    rows = [(k, i, float(v)) for k, ys in series.items() for i, v in enumerate(ys)]
    df = spark.createDataFrame(rows, "area_code string, h int, y double").withColumn(
        "ts", F.timestamp_seconds(F.col("h") * 3600)).repartition(5)
    got = {r.area_code: r for r in adf_test(df, "y").collect()}
    for k, ys in series.items():
        lag, stat = brute(ys)
        assert got[k].used_lag == lag
        assert got[k].adf_stat == pytest.approx(stat, rel=1e-7)
    assert got["ar"].stationary and got["ar"].p_value < 0.01
    assert not got["walk"].stationary


def test_mackinnon_is_continuous_at_tau_star():
    assert mackinnon_p(-1.6100001) == pytest.approx(mackinnon_p(-1.6099999), abs=2e-3)
    assert mackinnon_p(-2.86) == pytest.approx(0.05, abs=0.01)
