import pytest

from conftest import data_root
from oracle import compare, duck
from gale.plans import exploration as ex

CASES = [
    (ex.column_profile, ex.COLUMN_PROFILE_SQL, ["area_code", "column"]),
    (ex.pearson_matrix, ex.PEARSON_MATRIX_SQL, ["area_code", "column_a", "column_b"]),
    (ex.spearman_rank_corr, ex.SPEARMAN_RANK_CORR_SQL, ["area_code"]),
    (ex.diurnal_profile, ex.DIURNAL_PROFILE_SQL, ["area_code", "hour"]),
    (ex.seasonal_pivot, ex.SEASONAL_PIVOT_SQL, ["area_code", "year"]),
    (ex.seasonal_profile, ex.SEASONAL_PROFILE_SQL, ["area_code", "year", "month"]),
    (ex.season_labels, ex.SEASON_LABELS_SQL, ["area_code", "ts"]),
    (ex.local_period_labels, ex.LOCAL_PERIOD_LABELS_SQL, ["area_code", "ts"]),
    (ex.gap_runs, ex.GAP_RUNS_SQL, ["area_code", "gap_start"]),
    (ex.window_description, ex.WINDOW_DESCRIPTION_SQL, ["area_code", "month"]),
    (ex.month_closed_check, ex.MONTH_CLOSED_CHECK_SQL, ["area_code", "month"]),
    (ex.repeatable_sample, ex.REPEATABLE_SAMPLE_SQL, ["area_code", "ts"]),
    (ex.snapshot_audit, ex.SNAPSHOT_AUDIT_SQL, ["area_code"]),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, query, sql, keys):
    root = data_root(sf)
    compare(query(spark, root), duck(root), sql, keys)
