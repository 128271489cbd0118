from pyspark.sql import functions as F

import pytest

from conftest import data_root
from oracle import compare, duck
from gale.plans import gold


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(gold.ingest_month, gold.INGEST_MONTH_SQL),
                                       (gold.historical_backfill, gold.HISTORICAL_BACKFILL_SQL)],
                         ids=["ingest_month", "historical_backfill"])
def test_ingestion_matches_duckdb(spark, sf, query, sql):
    root = data_root(sf)
    compare(query(spark, root), duck(root), sql, ["area_code", "ts"])


def test_ingest_month_replaces_and_rejects(spark, scratch_dir):
    root = data_root("sf0.01")
    rows, rejected = gold.ingest_month_rows(spark, root, 2026, 9)
    got = rows.toPandas()
    assert len(got) > 0
    assert set(got.columns) == set(gold.GOLD_COLUMNS)
    # every kept hour is in the local month, and no rejected area leaks through
    assert got.ts.min() >= __import__("pandas").Timestamp("2026-09-01 03:00:00")
    assert got.ts.max() < __import__("pandas").Timestamp("2026-10-01 03:00:00")
    bad = {r.area_code for r in rejected.collect()}
    assert not bad & set(got.area_code)
    path = f"{scratch_dir}/gold"
    gold.ingest_month_job(spark, root, path, 2026, 9)
    gold.ingest_month_job(spark, root, path, 2026, 9)
    again = spark.read.parquet(path)
    assert again.count() == len(got)
    assert again.select("area_code", "ts").distinct().count() == len(got)


def test_ingest_month_starts_cold(spark):
    root = data_root("sf0.01")
    rows = gold.ingest_month(spark, root, 2026, 9)
    first = rows.groupBy("area_code").agg(F.min("ts").alias("t")).join(rows, "area_code").where(F.col("ts") == F.col("t"))
    for r in first.collect():
        assert r.wind_speed_roll_mean_3h == r.wind_speed_100m


def test_backfill_matches_feature_table_over_range(spark, scratch_dir):
    root = data_root("sf0.01")
    rows, rejected = gold.backfill_rows(spark, root)
    months = gold.landed_months(spark, root)[:-1]
    full = gold.feature_table(spark, root)
    kept = [r.area_code for r in rows.select("area_code").distinct().collect()]
    from gale.functions.timecols import local_month
    expected = full.where(local_month("ts").isin(*months) & F.col("area_code").isin(*kept))
    assert rows.exceptAll(expected).count() == 0
    assert expected.exceptAll(rows).count() == 0
    out = gold.backfill_job(spark, root, scratch_dir, "gold_backfill")
    snap = gold.read_snapshot(spark, out["snapshot"])
    assert snap.count() == rows.count()
