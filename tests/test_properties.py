import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_root
from gale.plans.gold import add_features
from gale.sources import readings
from gale.sources.readings import complete_rollup, wind_readings
from gale.sources.tables import load


@settings(max_examples=5, deadline=None)
@given(speeds=st.lists(st.floats(0, 40, allow_nan=False), min_size=4, max_size=30),
       gaps=st.lists(st.integers(0, 5), min_size=30, max_size=30), cut=st.integers(1, 3))
def test_future_rows_never_change_past_features(spark, speeds, gaps, cut):
    t, rows = dt.datetime(2026, 1, 1), []
    for s, g in zip(speeds, gaps):
        t += dt.timedelta(hours=1 + g)
        rows.append(("BA", t, float(s), 20.0))
    df = spark.createDataFrame(rows, "area_code string, ts timestamp, wind_speed_100m double, temperature_2m double")
    keep = rows[: max(1, len(rows) - cut)]
    past = spark.createDataFrame(keep, df.schema)
    full = {r.ts: r for r in add_features(df).collect()}
    for r in add_features(past).collect():
        assert r.asDict() == full[r.ts].asDict()


def test_rollup_ignores_row_order_and_partitioning(spark):
    root = data_root("sf0.001")
    raw = load(spark, root, "plant_readings", readings.READING_COLUMNS)
    areas = load(spark, root, "areas")
    one = complete_rollup(wind_readings(raw, areas))
    shuffled = raw.repartition(13).orderBy(F.rand(7)).repartition(5)
    two = complete_rollup(wind_readings(shuffled, areas))
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_adding_an_area_leaves_others_alone(spark):
    root = data_root("sf0.001")
    raw = load(spark, root, "plant_readings", readings.READING_COLUMNS)
    areas = load(spark, root, "areas")
    first = areas.orderBy("area_code").limit(1)
    only = complete_rollup(wind_readings(raw, first))
    every = complete_rollup(wind_readings(raw, areas)).join(first.select("area_code"), "area_code", "left_semi")
    assert only.count() > 0
    assert only.exceptAll(every).count() == 0 and every.exceptAll(only).count() == 0
