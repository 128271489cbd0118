import pytest

from conftest import data_root
from oracle import compare, duck
from gale.plans import monitoring as mo

CASES = [
    (mo.partial_snapshot, mo.PARTIAL_SNAPSHOT_SQL, ["area_code", "ts"]),
    (mo.hourly_comparison, mo.HOURLY_COMPARISON_SQL, ["area_code", "ts"]),
    (mo.daily_comparison, mo.DAILY_COMPARISON_SQL, ["area_code", "local_day"]),
    (mo.performance_drift, mo.PERFORMANCE_DRIFT_SQL, ["area_code"]),
    (mo.distribution_profile, mo.DISTRIBUTION_PROFILE_SQL, ["area_code", "window", "feature"]),
    (mo.direction_circular_stats, mo.DIRECTION_CIRCULAR_STATS_SQL, ["area_code", "window"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, query, sql, keys):
    root = data_root(sf)
    compare(query(spark, root), duck(root), sql, keys)
