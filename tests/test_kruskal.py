import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gale.functions.dist import chi2_sf
from gale.operators.stats import kruskal_wallis, spearman


def brute_h(values, groups):
    v = np.asarray(values, float)
    order = np.argsort(v, kind="mergesort")
    ranks = np.empty(len(v))
    sv = v[order]
    i = 0
    while i < len(v):
        j = i
        while j + 1 < len(v) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    n = len(v)
    h0 = 12 / (n * (n + 1)) * sum(ranks[groups == g].sum() ** 2 / (groups == g).sum() for g in np.unique(groups)) - 3 * (n + 1)
    _, t = np.unique(v, return_counts=True)
    return h0 / (1 - (t ** 3 - t).sum() / (n ** 3 - n)), len(np.unique(groups)) - 1


def test_kruskal_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(4)
    vals = np.round(rng.normal(0, 1, 200), 1)
    quarters = rng.integers(1, 5, 200)
    vals[quarters == 3] += 0.5
    rows = [("S", dt.datetime(2024, 3 * int(q) - 2, 1) + dt.timedelta(hours=i), float(v))
            for i, (v, q) in enumerate(zip(vals, quarters))]
    rows += [("C", dt.datetime(2024, 1, 1), 1.0), ("C", dt.datetime(2024, 5, 1), 1.0)]  # all equal: no H
    rows += [("O", dt.datetime(2024, 1, 1), 1.0), ("O", dt.datetime(2024, 1, 2), 2.0)]  # one group: no row
    df = spark.createDataFrame(rows, "area_code string, ts timestamp, y double")
    got = {r.area_code: r for r in kruskal_wallis(df, ["area_code"], "y", F.quarter("ts")).collect()}
    h, d = brute_h(vals, quarters)
    assert got["S"].h == pytest.approx(h, rel=1e-9) and got["S"].df == d
    assert got["S"].p_value == pytest.approx(chi2_sf(h, d), rel=1e-9)
    assert got["C"].h is None and got["C"].p_value is None
    assert "O" not in got


def test_spearman_ties_average_rank(spark):
    a = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0]
    b = [2.0, 1.0, 4.0, 3.0, 3.0, 9.0]
    df = spark.createDataFrame([("S", dt.datetime(2024, 1, 1, i), x, y) for i, (x, y) in enumerate(zip(a, b))],
                               "area_code string, ts timestamp, a double, b double")
    r = spearman(df, ["area_code"], "a", "b").first()

    def avg_rank(x):
        x = np.asarray(x)
        return np.array([(x < v).sum() + ((x == v).sum() + 1) / 2 for v in x])
    assert r.rho == pytest.approx(np.corrcoef(avg_rank(a), avg_rank(b))[0, 1], rel=1e-12)
