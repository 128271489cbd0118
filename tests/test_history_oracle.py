import datetime as dt

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from gale.operators.registry import LinearModel
from gale.operators.runs import latest_run, read_run
from gale.plans import history as hi
from gale.plans import monitoring as mo
from gale.plans import plants as pl
from gale.plans import ramps as ra


def test_later_truth_leaves_earlier_reviews_alone(spark, scratch_dir):
    # Made-up hours of one area: two local days from 2026-10-01, whose truth lands hour by hour.
    start = dt.datetime(2026, 10, 1, 3)
    rows = [("A", start + dt.timedelta(hours=h), (start + dt.timedelta(hours=h - 3)).date(), 10.0 + h, 100.0, h != 5, start + dt.timedelta(hours=2 * h + 1))
            for h in range(48)]
    table = spark.createDataFrame(rows, "area_code string, ts timestamp, local_day date, absolute_error_mw double, capacity_mw double, truth_valid boolean, landed timestamp")

    def reviews(late):
        landed = table.select("area_code", "ts", F.when(F.col("ts") >= F.lit(late), F.lit(None)).otherwise(F.col("landed")).alias("landed"))
        return {r["review_day"].day: r for r in hi.replay_reviews(table.drop("landed"), landed, 20.0, "2026-10-02", "2026-10-06").collect()}

    whole = reviews(dt.datetime(2027, 1, 1))
    assert {d: (r["hours"], r["valid_hours"]) for d, r in whole.items()} == {2: (24, 11), 3: (48, 23), 4: (48, 35), 5: (48, 47), 6: (48, 47)}
    assert [whole[d]["complete_days"] for d in range(2, 7)] == [0, 0, 0, 1, 1] and not whole[2]["drift"]
    assert whole[2]["current_nmae_pct"] == pytest.approx(sum(10 + h for h in range(12) if h != 5) / 11)
    partly = reviews(start + dt.timedelta(hours=24))  # the second day's truth never lands
    assert partly[2] == whole[2] and partly[3] == whole[3] and partly[5]["valid_hours"] == 23


def test_last_review_is_found_and_equals_performance_drift(spark, scratch_dir):
    root = data_root("sf0.01")
    hi.monitoring_history_job(spark, root, scratch_dir, last="2027-01-01")
    assert latest_run(spark, scratch_dir, "reviews") == "review-2027-01-01"
    last = {r["area_code"]: r for r in read_run(spark, scratch_dir, "reviews").collect()}
    now = {r["area_code"]: r for r in mo.performance_drift(spark, root).collect()}
    assert last.keys() == now.keys()
    for area, r in now.items():
        assert (last[area]["hours"], last[area]["valid_hours"], last[area]["status"]) == (r["rows"], r["valid_rows"], r["status"])
        assert last[area]["current_nmae_pct"] == pytest.approx(r["current_nmae_pct"], rel=1e-12) and last[area]["drift"] == r["drift"]


def test_champion_is_carried_through_versions(spark):
    rows = spark.createDataFrame([("A", float(x), float(x), 10.0) for x in range(1, 9)], "area_code string, x double, wind_generation_mw double, capacity_mw double")
    rows = rows.withColumn("y", F.lit(1.0))

    def model(number, weight, features=("x", "y")):
        return LinearModel(number, "m", number, features, (weight, 0.0)[: len(features)], 0.0)

    models = [model(1, 0.2), model(2, 0.3), model(3, 0.15), model(4, 0.15), model(5, 0.1501, ("x",)), model(6, 0.1)]
    got = {r["challenger_id"]: (r["champion_id"], r["reason"]) for r in hi.replay_promotions(rows, models[::-1]).collect()}
    assert got == {1: (None, "FIRST_CHAMPION"), 2: (1, "REJECTED"), 3: (1, "MAE_IMPROVED_SAME_OOT"), 4: (3, "REJECTED"),
                   5: (3, "PARSIMONY_WITHIN_NMAE_TOLERANCE_SAME_OOT"), 6: (5, "MAE_IMPROVED_SAME_OOT")}


def test_ramps_are_runs_that_meet_within_the_slack(spark):
    # Made-up series: one observed rise over hours 3 to 5, met by a forecast two hours later, and a false fall.
    observed = [0, 0, 0, .3, .5, .7, .7, .7, .7, .7, .7, .7, .7, .7]
    predicted = [0, 0, 0, 0, 0, 0, 0, .3, .3, .3, .3, .0, .0, .0]
    rows = [("A", dt.datetime(2026, 9, 1) + dt.timedelta(hours=h), float(o), float(p)) for h, (o, p) in enumerate(zip(observed, predicted))]
    table = spark.createDataFrame(rows, "area_code string, ts timestamp, observed double, predicted double")
    got = {r["direction"]: tuple(r)[2:] for r in ra.compare_ramps(table, ["area_code"]).collect()}
    assert got == {"up": (1, 1, 1, 0, 0, 1.0), "down": (0, 1, 0, 0, 1, None)}


def test_plants_that_the_registry_does_not_know(spark):
    root = data_root("sf0.01")
    unknown = {r["ceg"] for r in pl.plants_without_capacity(spark, root).collect()}
    assert not unknown & {r["ceg"] for r in pl.plant_performance(spark, root).collect()}
