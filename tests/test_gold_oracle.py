import pytest

from conftest import data_root
from oracle import compare, duck
from gale.plans import gold
from gale.sources import capacity, readings, weather

CASES = [
    (readings.hourly_rollup, readings.HOURLY_ROLLUP_SQL, ["area_code", "ts"]),
    (readings.incomplete_hour_report, readings.INCOMPLETE_HOUR_REPORT_SQL, ["area_code", "month"]),
    (readings.readings_batch_merge, readings.READINGS_BATCH_MERGE_SQL, ["ceg", "din_instante"]),
    (weather.weather_landing, weather.WEATHER_LANDING_SQL, ["area_code", "ts"]),
    (capacity.checkpoint_validate, capacity.CHECKPOINT_VALIDATE_SQL, ["state", "rule"]),
    (capacity.capacity_events_ingest, capacity.CAPACITY_EVENTS_SQL, ["record_id"]),
    (capacity.capacity_event_totals, capacity.CAPACITY_EVENT_TOTALS_SQL, ["state"]),
    (gold.capacity_asof, gold.CAPACITY_ASOF_SQL, ["area_code", "ts"]),
    (gold.feature_table, gold.FEATURE_TABLE_SQL, ["area_code", "ts"]),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf, query, sql, keys):
    root = data_root(sf)
    n = compare(query(spark, root), duck(root), sql, keys)
    assert n > 0
