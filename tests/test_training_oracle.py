import pytest

from conftest import data_root
from oracle import compare, duck
from gale.plans import training as tr

CASES = [
    (tr.temporal_split_bounds, tr.TEMPORAL_SPLIT_BOUNDS_SQL, ["area_code"]),
    (tr.train_oot_datasets, tr.TRAIN_OOT_DATASETS_SQL, ["area_code", "ts"]),
    (tr.expanding_folds, tr.EXPANDING_FOLDS_SQL, ["area_code", "fold"]),
    (tr.latest_model_version, tr.LATEST_MODEL_VERSION_SQL, ["model_name"]),
    (tr.forecast_metrics, tr.FORECAST_METRICS_SQL, ["area_code"]),
    (tr.promotion_gate, tr.PROMOTION_GATE_SQL, ["area_code"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, query, sql, keys):
    root = data_root(sf)
    compare(query(spark, root), duck(root), sql, keys)
