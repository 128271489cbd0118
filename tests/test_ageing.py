import numpy as np
import pytest
from conftest import data_root

from gale.functions.features import FEATURES
from gale.plans.ageing import model_ageing
from gale.plans.gold import feature_table


def test_equals_a_model_fitted_anew_for_every_month(spark):
    root = data_root("sf0.01")
    rows = feature_table(spark, root).toPandas().dropna(subset=FEATURES)
    rows["month"] = (rows.ts - np.timedelta64(3, "h")).dt.strftime("%Y-%m")
    found = model_ageing(spark, root).toPandas().set_index(["area_code", "cutoff_month", "month"])
    seen = 0
    for area, own in rows.groupby("area_code"):
        months = sorted(own.month.unique())
        for i, cutoff in enumerate(months[1:], 1):
            train = own[own.month < cutoff]
            x = np.column_stack([train[FEATURES].to_numpy(float), np.ones(len(train))])
            w = np.linalg.solve(x.T @ x + np.diag([1.0] * 9 + [0.0]), x.T @ train.target_fc.to_numpy(float))
            for age, month in enumerate(months[i:]):
                part, r = own[own.month == month], found.loc[(area, cutoff, month)]
                error = np.abs(part.wind_generation_mw - (part[FEATURES].to_numpy(float) @ w[:9] + w[9]) * part.capacity_mw).mean()
                assert (r.age_months, r.train_rows, r["rows"]) == (age, len(train), len(part))
                assert r.mae_mw == pytest.approx(error, rel=1e-6)
                assert r.delta_nmae_pct == pytest.approx(r.nmae_pct - found.loc[(area, month, month)].nmae_pct, abs=1e-12)
                seen += 1
    assert seen == len(found) > 0
