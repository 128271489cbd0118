"""Rows that are rare in landed tables: huge readings, missing features, unequal histories, empty reruns."""

import datetime as dt

import pytest
from conftest import data_root

from gale.functions.text import decimal_comma_as_point
from gale.operators import periods
from gale.operators.adf import adf_test
from gale.plans import gold, scoring

START = dt.datetime(2026, 1, 1, 3)


def hours(n, start=START):
    return [start + dt.timedelta(hours=i) for i in range(n)]


def test_reading_above_a_billion_is_a_value(spark):
    row = spark.createDataFrame([("1234567890123,5",)], "v string").select(decimal_comma_as_point("v").cast("double")).first()
    assert row[0] == 1234567890123.5


def test_repeated_hour_does_not_hide_a_gap(spark):
    month = hours(31 * 24)
    whole = spark.createDataFrame([("A", t) for t in month], "area_code string, ts timestamp")
    assert periods.describe_months(whole, ["area_code"]).first()["status"] == "COMPLETE_MONTH"
    swapped = spark.createDataFrame([("A", t) for t in [*month[:99], month[98], *month[100:]]], "area_code string, ts timestamp")
    found = periods.describe_months(swapped, ["area_code"]).first()
    assert (found["status"], found["missing_hours"]) == ("PARTIAL_WINDOW", 1)


def test_constant_series_has_no_statistic_and_others_do(spark):
    rows = [("A", t, 5.0) for t in hours(200)] + [("B", t, float((i * 7919) % 101)) for i, t in enumerate(hours(200))]
    found = {r["area_code"]: r for r in adf_test(spark.createDataFrame(rows, "area_code string, ts timestamp, y double"), "y").collect()}
    assert found["A"]["adf_stat"] is None and found["B"]["stationary"]


def test_forecast_without_hours_left_keeps_its_row(spark):
    found = scoring.forecast_next_day(spark, data_root("sf0.001"), as_of="2027-01-01 00:00:00").collect()
    assert found and all(r["hours"] == 0 and r["energy_gwh"] is None and r["forecast_id"] is not None for r in found)


def test_month_without_rows_replaces_the_old_one(spark, scratch_dir):
    rows = spark.createDataFrame([("A", t) for t in hours(5)], "area_code string, ts timestamp")
    for part, left in ((rows, 5), (rows.limit(2), 2), (rows.limit(0), 0)):
        gold.replace_month(part, f"{scratch_dir}/gold", "2026-01")
        assert spark.read.parquet(f"{scratch_dir}/gold").count() == left


def test_snapshot_without_marker_is_refused(spark, scratch_dir):
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch_dir}/snap")
    with pytest.raises(ValueError, match="not a complete snapshot"):
        gold.read_snapshot(spark, f"{scratch_dir}/snap")
