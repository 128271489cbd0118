import pytest

from conftest import data_root
from oracle import compare, duck
from gale.plans import quality as qu

CASES = [
    (qu.capacity_reconciliation, qu.CAPACITY_RECONCILIATION_SQL, ["state", "edition"]),
    (qu.forecast_weather_error, qu.FORECAST_WEATHER_ERROR_SQL, ["area_code", "lead_hour"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, query, sql, keys):
    root = data_root(sf)
    assert compare(query(spark, root), duck(root), sql, keys) > 0
