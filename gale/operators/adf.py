"""Augmented Dickey-Fuller test per series, with a constant and the lag chosen by AIC.

Lagged differences come from a window over each series; each Arrow batch then adds its rows'
cross-products into partial Gram matrices, which a Spark shuffle sums per series and sample
bucket. The regressions for every candidate lag are small solves on those summed matrices, so
no series is ever gathered into one task as rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gale.session import cut_lineage, make_importable


# MacKinnon (1994) p-value approximation, constant-only regression, one variable: tau bounds and
# the normal-quantile polynomials below and above tau_star (coefficients of 1, t, t², t³).
TAU_STAR, TAU_MIN, TAU_MAX = -1.61, -18.83, 2.74
SMALL_P = (2.1659, 1.4412, 0.038269)
LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
# MacKinnon (2010) critical values for the constant-only case: b0 + b1/T + b2/T² + b3/T³.
CRITICAL = {"1%": (-3.43035, -6.5393, -16.786, -79.433), "5%": (-2.86154, -2.8903, -4.234, -40.040),
            "10%": (-2.56677, -1.5384, -2.809, 0.0)}


def mackinnon_p(t: float) -> float:
    if t > TAU_MAX:
        return 1.0
    if t < TAU_MIN:
        return 0.0
    poly = SMALL_P if t <= TAU_STAR else LARGE_P
    z = sum(c * t ** i for i, c in enumerate(poly))
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def default_max_lag(n: int) -> int:
    """``ceil(12 (n / 100)^(1/4))``, at most ``n // 2 - 2``."""
    return max(0, min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2))


def _fit(g: np.ndarray, cols: list[int], nobs: int):
    xx = g[np.ix_(cols, cols)]
    xy = g[cols, 0]
    beta = np.linalg.solve(xx, xy)
    ssr = float(g[0, 0] - beta @ xy)
    return beta, ssr, xx


def _no_statistic(key: str, n: int) -> pd.DataFrame:
    """A series that never changes, or is too short for its lags, has no statistic."""
    return pd.DataFrame([{"area_code": key, "rows": n, "used_lag": None, "nobs": None, "adf_stat": None, "p_value": None,
                          "crit_1pct": None, "crit_5pct": None, "crit_10pct": None, "stationary": None}])


def _solve_area(pdf: pd.DataFrame, width: int, alpha: float) -> pd.DataFrame:
    key = pdf["area_code"].iloc[0]
    n = int(pdf["_n"].iloc[0])
    m = int(pdf["_m"].iloc[0])
    grams = {}
    for b, grp in pdf.groupby("bucket"):
        g = np.zeros((width, width))
        g[grp["i"].to_numpy(), grp["j"].to_numpy()] = grp["v"].to_numpy()
        grams[int(b)] = g + np.triu(g, 1).T
    common = grams.get(0, np.zeros((width, width)))
    const = width - 1
    best = None
    nobs_c = n - m - 1
    for p in range(m + 1):
        cols = [1, *range(2, 2 + p), const]
        beta, ssr, _ = _fit(common, cols, nobs_c)
        llf = -nobs_c / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs_c) + 1)
        aic = -2 * llf + 2 * len(cols)
        if best is None or aic < best[0]:
            best = (aic, p)
    lag = best[1]
    g = common + sum((grams.get(t, 0) for t in range(lag + 1, m + 1)), np.zeros((width, width)))
    nobs = n - lag - 1
    cols = [1, *range(2, 2 + lag), const]
    beta, ssr, xx = _fit(g, cols, nobs)
    sigma2 = ssr / (nobs - len(cols))
    stat = float(beta[0] / math.sqrt(sigma2 * np.linalg.inv(xx)[0, 0]))
    pv = mackinnon_p(stat)
    crit = {k: b0 + b1 / nobs + b2 / nobs ** 2 + b3 / nobs ** 3 for k, (b0, b1, b2, b3) in CRITICAL.items()}
    return pd.DataFrame([{"area_code": key, "rows": n, "used_lag": lag, "nobs": nobs, "adf_stat": stat, "p_value": pv,
                          "crit_1pct": crit["1%"], "crit_5pct": crit["5%"], "crit_10pct": crit["10%"],
                          "stationary": pv < alpha}])


def _solve_or_none(pdf: pd.DataFrame, width: int, alpha: float) -> pd.DataFrame:
    # Differences of a constant series are all zero: entry (0, 0) holds the sum of their squares.
    moves = pdf.loc[(pdf["i"] == 0) & (pdf["j"] == 0), "v"].sum()
    if moves > 0:
        try:
            return _solve_area(pdf, width, alpha)
        except (np.linalg.LinAlgError, ZeroDivisionError, ValueError):
            pass
    return _no_statistic(pdf["area_code"].iloc[0], int(pdf["_n"].iloc[0]))


def adf_test(df: DataFrame, value: str, alpha: float = 0.05) -> DataFrame:
    """ADF statistic, chosen lag, p-value and critical values of ``value`` per area, in time order."""
    make_importable(df.sparkSession)
    w = Window.partitionBy("area_code").orderBy("ts")
    # Read twice: for the longest series, which sets the number of lags, and for the test.
    base = cut_lineage(df.where(F.col(value).isNotNull()).select("area_code", "ts", F.col(value).cast("double").alias("y")))
    base = base.withColumn("t", F.row_number().over(w) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("area_code")))
    sizes = base.groupBy("area_code").agg(F.first("_n").alias("_n"))
    width_lag = default_max_lag(int(sizes.agg(F.max("_n")).first()[0] or 0))
    m = F.least(F.ceil(F.lit(12.0) * F.pow(F.col("_n") / 100.0, 0.25)), F.floor(F.col("_n") / 2) - 2).cast("int")
    d = base.withColumn("_m", m).withColumn("dy", F.col("y") - F.lag("y").over(w))
    lags = [F.coalesce(F.lag("dy", j).over(w), F.lit(0.0)) for j in range(1, width_lag + 1)]
    z = F.array(F.col("dy"), F.lag("y").over(w), *lags, F.lit(1.0))
    rows = d.select("area_code", "t", "_n", "_m", z.alias("z")).where((F.col("t") >= 1) & (F.col("_m") >= 0))
    rows = rows.withColumn("bucket", F.when(F.col("t") >= F.col("_m") + 1, 0).otherwise(F.col("t")))
    width = width_lag + 3

    def grams(batches):
        for pdf in batches:
            out = []
            for (a, b, n, mm), grp in pdf.groupby(["area_code", "bucket", "_n", "_m"]):
                zz = np.vstack(grp["z"].to_numpy())
                g = zz.T @ zz
                i, j = np.triu_indices(width)
                out.append(pd.DataFrame({"area_code": a, "bucket": b, "_n": n, "_m": mm, "i": i, "j": j, "v": g[i, j]}))
            if out:
                yield pd.concat(out, ignore_index=True)

    partial = rows.select("area_code", "bucket", "_n", "_m", "z").mapInPandas(
        grams, "area_code string, bucket int, _n long, _m int, i long, j long, v double")
    summed = partial.groupBy("area_code", "bucket", "_n", "_m", "i", "j").agg(F.sum("v").alias("v"))
    schema = ("area_code string, rows long, used_lag int, nobs long, adf_stat double, p_value double, "
              "crit_1pct double, crit_5pct double, crit_10pct double, stationary boolean")
    return summed.groupBy("area_code").applyInPandas(lambda pdf: _solve_or_none(pdf, width, alpha), schema)
