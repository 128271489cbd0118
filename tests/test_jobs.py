import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from gale.plans import gold, monitoring
from gale.sources.capacity import load_checkpoints


def test_ensure_features_keeps_stored_or_rebuilds(spark):
    root = data_root("sf0.001")
    g = gold.feature_table(spark, root)
    cps = load_checkpoints(spark, root)
    assert gold.ensure_features(g, cps) is g
    weather_only = g.select("area_code", "ts", "temperature_2m", "wind_speed_100m", "wind_direction_100m",
                            "wind_generation_mw")
    rebuilt = gold.ensure_features(weather_only, cps)
    assert rebuilt.exceptAll(g).count() == 0 and g.exceptAll(rebuilt).count() == 0


def test_partial_snapshot_job_writes_and_audits(spark, scratch_dir):
    root = data_root("sf0.01")
    report = monitoring.partial_snapshot_job(spark, root, scratch_dir, today=dt.date(2026, 10, 15))
    assert report["rows"] == monitoring.partial_snapshot(spark, root).count() > 0
    assert report["path"].endswith("partial_2026-10-01_2026-10-14")
    assert {a["area_code"] for a in report["audit"]}
    snap = spark.read.parquet(report["path"])
    assert snap.where(F.col("wind_generation_mw").isNull() != F.col("target_fc").isNull()).count() == 0


@pytest.mark.parametrize("start,end", [("2026-10-05", "2026-10-04"), ("2026-09-30", "2026-10-02"), ("2026-10-01", "2026-10-15")])
def test_partial_days_are_ordered_in_one_month_and_over(start, end):
    monitoring.check_days("2026-10-01", "2026-10-14", dt.date(2026, 10, 15))
    with pytest.raises(ValueError):
        monitoring.check_days(start, end, dt.date(2026, 10, 15))


def test_monitoring_run_writes_and_reconciles(spark, scratch_dir):
    root = data_root("sf0.01")
    run = monitoring.monitoring_run(spark, root, "run-test")
    base = monitoring.write_monitoring_run(run, scratch_dir, "run-test")
    model = monitoring._model(spark, root)
    checks = monitoring.reconcile_stored_run(spark, base, "run-test", model).collect()
    assert checks and all(c.ok for c in checks), [c for c in checks if not c.ok][:5]
    other = monitoring.reconcile_stored_run(spark, base, "run-test", replace(model, model_id=-1, oot_nmae_pct=0.0)).collect()
    assert {c.check for c in other if not c.ok} == {"model_id", "baseline_nmae_pct"}
    assert sorted(map(tuple, monitoring.read_summary(spark, base).collect())) == sorted(map(tuple, run["summary"].collect()))
    figures = monitoring.diagnosis_job(spark, root, base, "run-test")
    assert {r.report for r in figures.select("report").distinct().collect()} == set(monitoring.DIAGNOSIS)
    mae = figures.where("report = 'daily' and window = 'current' and measure = 'mae_mw'").collect()
    daily = {(r.area_code, str(r.local_day)): r.mae_mw for r in run["daily"].collect()}
    assert {(r.area_code, r.subject): r.value for r in mae} == daily


def test_merged_readings_rerun_gives_same_table(spark, scratch_dir):
    from gale.sources import readings
    root = data_root("sf0.001")
    merged = readings.readings_batch_merge(spark, root)
    path = f"{scratch_dir}/merged"
    readings.write_merged_readings(merged, path)
    readings.write_merged_readings(merged, path)
    back = spark.read.parquet(path).drop("month")
    assert back.count() == merged.count()
    assert back.exceptAll(merged.select(*back.columns)).count() == 0
