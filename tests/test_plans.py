"""Physical-plan checks: row-level paths stay JVM-side, windows are partitioned, scans are pruned."""

import re

import pytest

from conftest import data_root
from pyspark.sql import functions as F

from gale.plans import exploration, gold, monitoring, scoring, training
from gale.sources import readings

QUERIES = [readings.hourly_rollup, gold.feature_table, scoring.score_batch, monitoring.daily_comparison,
           exploration.snapshot_audit, gold.ingest_month]


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_on_row_paths_and_partitioned_windows(spark, capsys, query):
    text = plan_text(query(spark, data_root("sf0.001")), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, node
    windows = re.findall(r"\(\d+\) Window\s*\nInput \[.*\]\s*\nArguments: (.*)", text)
    assert windows or query is readings.hourly_rollup
    for args in windows:
        assert ", [], [" not in args, args


def test_readings_scan_reads_only_used_columns(spark, capsys):
    text = plan_text(readings.hourly_rollup(spark, data_root("sf0.001")), capsys)
    schemas = [s for s in re.findall(r"ReadSchema: (struct<.*>)", text) if "din_instante" in s]
    assert schemas
    for s in schemas:
        assert "nom_usina" not in s and "id_subsistema" not in s


def test_monthly_ingestion_bounds_reach_the_scans(spark, capsys):
    text = plan_text(gold.ingest_month(spark, data_root("sf0.001"), 2026, 9), capsys)
    pushed = " ".join(re.findall(r"PushedFilters: \[(.*)\]", text))
    assert "GreaterThanOrEqual(din_instante" in pushed and "LessThan(din_instante" in pushed
    assert "GreaterThan(end" in pushed and "LessThan(start" in pushed


def readings_scans(df, capsys) -> int:
    return len([s for s in re.findall(r"ReadSchema: (struct<.*>)", plan_text(df, capsys)) if "din_instante" in s])


def test_a_temporal_split_builds_the_gold_table_once(spark, capsys):
    root = data_root("sf0.001")
    assert readings_scans(training.forecast_metrics(spark, root), capsys) == 1
    assert readings_scans(training.expanding_folds(spark, root), capsys) == 1


def test_monitoring_windows_build_each_side_once(spark, capsys):
    root = data_root("sf0.001")
    for query in (monitoring.distribution_profile, monitoring.distribution_profile_approx, monitoring.direction_circular_stats):
        assert readings_scans(query(spark, root), capsys) == 1


def test_diagnosis_of_a_stored_run_reads_no_readings(spark, capsys, tmp_path):
    root = data_root("sf0.001")
    path = monitoring.write_monitoring_run(monitoring.monitoring_run(spark, root), str(tmp_path), monitoring.EXECUTION_ID)
    for table in monitoring.diagnose(spark, root, path).values():
        assert readings_scans(table, capsys) == 0


def test_backfill_reads_its_hourly_tables_from_storage(spark, capsys):
    assert readings_scans(gold.historical_backfill(spark, data_root("sf0.001")), capsys) == 0


def test_readings_are_brought_together_once_before_copies_are_resolved(spark, capsys):
    text = plan_text(readings.hourly_rollup(spark, data_root("sf0.001")), capsys)
    shuffled = re.findall(r"hashpartitioning\((.*?)\)", text)
    assert [keys for keys in shuffled if "din_instante" in keys]
    assert not [keys for keys in shuffled if "ceg" in keys]


def test_tasks_of_the_readings_step_follow_the_number_of_readings(spark, monkeypatch):
    table = readings.load_readings(spark, data_root("sf0.001"))
    areas = spark.read.parquet(f"{data_root('sf0.001')}/areas.parquet")
    monkeypatch.setattr(readings, "TASK_READINGS", 500)
    copies = readings.first_copies(table, areas, (readings.WIND_TYPE,))
    assert copies.rdd.getNumPartitions() >= table.count() / 500 > 8


def test_tasks_scan_few_readings_however_well_they_compress(spark, scratch_dir, monkeypatch):
    # Made-up readings of 40 plants, in one file with many row groups.
    rows = spark.range(40_000).select(
        F.date_format(F.timestamp_seconds(F.lit(1_780_000_000) + F.floor(F.col("id") / 40) * 3600), "yyyy-MM-dd HH:00:00").alias("din_instante"),
        F.lit("AREA").alias("nom_estado"), F.lit(readings.WIND_TYPE).alias("nom_tipousina"), F.concat(F.lit("EOL."), F.col("id") % 40).alias("ceg"),
        F.lit("1,5").alias("val_geracao"), F.lit("2026-06").alias("arquivo_mes"), F.lit("2026-07-01").cast("timestamp").alias("dat_carga"))
    rows.coalesce(1).write.option("parquet.block.size", 1024).option("parquet.page.size.row.check.min", 100).parquet(f"{scratch_dir}/readings")
    landed = spark.read.parquet(f"{scratch_dir}/readings")
    areas = spark.createDataFrame([("A", "AREA")], "area_code string, nom_estado string")
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    monkeypatch.setattr(readings, "SCAN_BYTES", 4096)
    try:
        spark.conf.set(name, "128m")
        hourly = readings.rollup_readings(landed, areas)
        assert spark.read.parquet(f"{scratch_dir}/readings").rdd.getNumPartitions() > 4
        assert {(r["wind_generation_mw"], r["plants"]) for r in hourly.collect()} == {(60.0, 40)} and hourly.count() == 1000
        spark.conf.set(name, "1k")
        readings.rollup_readings(landed, areas)
        assert spark.conf.get(name) == "1k"  # a session that asks for less keeps it
    finally:
        spark.conf.set(name, before)
