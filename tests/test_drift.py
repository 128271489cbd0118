import math
from collections import Counter

import numpy as np
import pytest

from gale.functions.dist import chi2_sf, kolmogorov_q
from gale.operators.drift import dataset_drift, feature_drift


def brute(ref, cur, small=1000, few=5):
    ref, cur = np.array(ref, float), np.array(cur, float)
    nr, nc = len(ref), len(cur)
    vals = np.unique(np.concatenate([ref, cur]))
    fr = np.array([(ref <= v).sum() / nr for v in vals])
    fc = np.array([(cur <= v).sum() / nc for v in vals])
    distinct = len(np.unique(ref))
    if nr <= small and distinct > few:
        d = np.abs(fr - fc).max()
        m = math.sqrt(nr * nc / (nr + nc))
        return "ks", d, kolmogorov_q((m + 0.12 + 0.11 / m) * d)
    if nr <= small:
        cr, cc = Counter(ref), Counter(cur)
        chi = 0.0
        for v in vals:
            o1, o2 = cr.get(v, 0), cc.get(v, 0)
            e1, e2 = (o1 + o2) * nr / (nr + nc), (o1 + o2) * nc / (nr + nc)
            chi += (o1 - e1) ** 2 / e1 + (o2 - e2) ** 2 / e2
        return "chi_square", chi, 1.0 if len(vals) == 1 else chi2_sf(chi, len(vals) - 1)
    if distinct > few:
        w1 = sum(abs(fr[i] - fc[i]) * (vals[i + 1] - vals[i]) for i in range(len(vals) - 1))
        return "wasserstein", w1 / ref.std(), None
    cr, cc = Counter(ref), Counter(cur)
    p = np.array([cr.get(v, 0) / nr for v in vals])
    q = np.array([cc.get(v, 0) / nc for v in vals])
    mm = (p + q) / 2
    js = 0.5 * sum(a * math.log2(a / b) for a, b in zip(p, mm) if a > 0) + 0.5 * sum(
        a * math.log2(a / b) for a, b in zip(q, mm) if a > 0)
    return "jensen_shannon", math.sqrt(js), None


def test_feature_drift_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    cases = {
        "ks_shift": (rng.normal(0, 1, 300).round(2), rng.normal(0.4, 1, 200).round(2)),
        "chi_few": (rng.integers(0, 3, 400), rng.integers(0, 4, 150)),
        "chi_one_value": ([5.0] * 20, [5.0] * 10),
        "wasserstein": (rng.normal(10, 2, 1500).round(1), rng.normal(10.5, 2, 300).round(1)),
        "js_few": (rng.integers(0, 4, 1200), rng.integers(1, 5, 500)),
        "ties": ([1.0, 1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 6.0], [6.0, 6.0, 7.0, 1.0]),
    }
    ref_rows, cur_rows = [], []
    for name, (r, c) in cases.items():
        ref_rows += [(name, float(v)) for v in r]
        cur_rows += [(name, float(v)) for v in c]
    ref_rows.append(("ks_shift", None))  # a missing value is left out
    ref = spark.createDataFrame(ref_rows, "area_code string, x double")
    cur = spark.createDataFrame(cur_rows, "area_code string, x double")
    got = {r.area_code: r for r in feature_drift(ref, cur, ["area_code"], ["x"]).collect()}
    assert set(got) == set(cases)
    for name, (r, c) in cases.items():
        method, stat, p = brute(r, c)
        row = got[name]
        assert row.method == method, name
        assert row.n_ref == len(r) and row.n_cur == len(c)
        assert math.isclose(row.statistic, stat, rel_tol=1e-9, abs_tol=1e-12), (name, row.statistic, stat)
        if p is None:
            assert row.p_value is None
            assert row.drifted == (stat >= 0.1)
        else:
            assert math.isclose(row.p_value, p, rel_tol=1e-9, abs_tol=1e-12), (name, row.p_value, p)
            assert row.drifted == (p < 0.05)


def test_dataset_drift_share(spark):
    rows = [("A", f"f{i}", i < 5) for i in range(9)] + [("B", f"f{i}", i < 4) for i in range(9)]
    df = spark.createDataFrame(rows, "area_code string, feature string, drifted boolean")
    got = {r.area_code: r for r in dataset_drift(df, ["area_code"]).collect()}
    assert got["A"].drift and got["A"].drifted_features == 5
    assert not got["B"].drift
    assert got["B"].drifted_share == pytest.approx(4 / 9)
