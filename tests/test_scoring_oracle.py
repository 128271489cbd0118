import pytest

from conftest import data_root
from oracle import compare, duck
from gale.plans import scoring as sc
from gale.sources import forecast

CASES = [
    (sc.request_validation, sc.REQUEST_VALIDATION_SQL, ["batch_id"]),
    (sc.score_batch, sc.SCORE_BATCH_SQL, ["request_id"]),
    (forecast.forecast_flatten, forecast.FORECAST_FLATTEN_SQL, ["forecast_id", "ts"]),
    (sc.forecast_next_day, sc.FORECAST_NEXT_DAY_SQL, ["area_code"]),
    (sc.prediction_parity, sc.PREDICTION_PARITY_SQL, ["area_code"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, query, sql, keys):
    root = data_root(sf)
    compare(query(spark, root), duck(root), sql, keys)
