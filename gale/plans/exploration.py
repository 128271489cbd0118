"""Exploratory and audit queries over the gold table, one series per area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.functions.features import NUMERIC_GOLD
from gale.operators import audit, periods, sampling, stats
from gale.operators.audit import audit_sql, gap_runs_sql
from gale.operators.periods import MONTH_CLOSED_CHECK_SQL
from gale.operators.windows import gap_runs as _gap_runs
from gale.plans.gold import FEATURE_TABLE_SQL, feature_table
from gale.sources import capacity, readings
from gale.sources.tables import load

KEYS = ["area_code"]


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of each numeric gold column per area."""
    return stats.column_profile(feature_table(spark, root), KEYS, NUMERIC_GOLD)


def pearson_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric gold columns per area."""
    return stats.pearson_matrix(feature_table(spark, root), KEYS, NUMERIC_GOLD)


def spearman_rank_corr(spark: SparkSession, root: str) -> DataFrame:
    """Spearman correlation of wind speed and generation per area."""
    return stats.spearman(feature_table(spark, root), KEYS, "wind_speed_100m", "wind_generation_mw")


def diurnal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean wind and generation by UTC hour per area."""
    return stats.diurnal_profile(feature_table(spark, root), KEYS)


def seasonal_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Year by quarter mean and sample std of generation per area."""
    return stats.seasonal_pivot(feature_table(spark, root), KEYS)


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means and quarterly generation quartiles per area."""
    return stats.seasonal_profile(feature_table(spark, root), KEYS)


def kruskal_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Kruskal-Wallis test of generation across UTC quarters per area."""
    return stats.kruskal_wallis(feature_table(spark, root), KEYS, "wind_generation_mw", F.quarter("ts"))


def season_labels(spark: SparkSession, root: str) -> DataFrame:
    """Calendar season columns of each gold row."""
    g = feature_table(spark, root).select("area_code", "ts")
    return periods.add_season(g)


def local_period_labels(spark: SparkSession, root: str) -> DataFrame:
    """Local day and month of each gold row with the month's UTC bounds."""
    return periods.add_local_period(feature_table(spark, root).select("area_code", "ts"))


def gap_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing hours inside each area's gold series."""
    return _gap_runs(feature_table(spark, root).select("area_code", "ts"), KEYS)


def window_description(spark: SparkSession, root: str) -> DataFrame:
    """Rows, bounds, missing hours and completeness of each area's gold rows per local month."""
    return periods.describe_months(feature_table(spark, root).select("area_code", "ts"), KEYS)


def snapshot_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit summary of each area's gold rows."""
    return audit.audit_gold(feature_table(spark, root), capacity.load_checkpoints(spark, root), KEYS)


def month_closed_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each area's hourly generation reaches the last local hour of each month."""
    return periods.month_closure(readings.hourly_rollup(spark, root), KEYS)


def repeatable_sample(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable sample of up to 1000 gold rows per area."""
    return sampling.repeatable_sample(feature_table(spark, root), KEYS, n=1000, seed=42)


# DuckDB statements of the same results, over the landed tables registered as views.
_G = f"WITH g AS ({FEATURE_TABLE_SQL})"
_NUM = ", ".join(NUMERIC_GOLD)

COLUMN_PROFILE_SQL = f"""{_G}, l AS (
  SELECT area_code, ts, "column", value FROM (SELECT area_code, ts, {_NUM} FROM g)
  UNPIVOT INCLUDE NULLS (value FOR "column" IN ({_NUM})))
SELECT area_code, "column", min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS rows,
       count(*) - count(value) AS nulls, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM l GROUP BY area_code, "column"
"""

PEARSON_MATRIX_SQL = f"""{_G}, l AS (
  SELECT area_code, ts, "column", value FROM (SELECT area_code, ts, {_NUM} FROM g)
  UNPIVOT INCLUDE NULLS (value FOR "column" IN ({_NUM}))),
p AS (
  SELECT a.area_code, a."column" AS column_a, b."column" AS column_b,
         CASE WHEN count(*) >= 2 AND var_pop(a.value) > 0 AND var_pop(b.value) > 0
              THEN corr(a.value, b.value) END AS r
  FROM l a JOIN l b ON a.area_code = b.area_code AND a.ts = b.ts
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL
  GROUP BY ALL),
full_pairs AS (
  SELECT s.area_code, ca."column" AS column_a, cb."column" AS column_b
  FROM (SELECT DISTINCT area_code FROM g) s, (SELECT DISTINCT "column" FROM l) ca, (SELECT DISTINCT "column" FROM l) cb),
j AS (SELECT f.*, p.r FROM full_pairs f LEFT JOIN p USING (area_code, column_a, column_b))
SELECT area_code, column_a, column_b, r,
       CASE WHEN column_b = 'target_fc' AND column_a <> 'target_fc' THEN
         rank() OVER (PARTITION BY area_code, (column_b = 'target_fc' AND column_a <> 'target_fc')
                      ORDER BY r DESC NULLS LAST) END::INTEGER AS target_rank
FROM j
"""

SPEARMAN_RANK_CORR_SQL = f"""{_G}, b AS (
  SELECT area_code, rank() OVER (PARTITION BY area_code ORDER BY wind_speed_100m)
           + (count(*) OVER (PARTITION BY area_code, wind_speed_100m) - 1) / 2.0 AS ra,
         rank() OVER (PARTITION BY area_code ORDER BY wind_generation_mw)
           + (count(*) OVER (PARTITION BY area_code, wind_generation_mw) - 1) / 2.0 AS rb
  FROM g WHERE wind_speed_100m IS NOT NULL AND wind_generation_mw IS NOT NULL)
SELECT area_code, count(*) AS rows,
       CASE WHEN var_pop(ra) > 0 AND var_pop(rb) > 0 THEN corr(ra, rb) END AS rho
FROM b GROUP BY area_code
"""

DIURNAL_PROFILE_SQL = f"""{_G}, h AS (
  SELECT area_code, hour(ts)::INTEGER AS hour, count(*) AS rows, avg(wind_speed_100m) AS mean_wind_speed,
         avg(wind_generation_mw) AS mean_generation_mw FROM g GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY area_code ORDER BY mean_generation_mw DESC NULLS LAST)::INTEGER
       AS generation_rank FROM h
"""

SEASONAL_PIVOT_SQL = f"""{_G}
SELECT area_code, year(ts)::INTEGER AS year,
  {", ".join(f"avg(wind_generation_mw) FILTER (WHERE quarter(ts) = {q}) AS q{q}_mean, "
             f"stddev_samp(wind_generation_mw) FILTER (WHERE quarter(ts) = {q}) AS q{q}_std" for q in (1, 2, 3, 4))}
FROM g GROUP BY ALL
"""

SEASONAL_PROFILE_SQL = f"""{_G}, q AS (
  SELECT area_code, year(ts) AS year, quarter(ts) AS quarter,
         quantile_cont(wind_generation_mw, 0.25) AS q25, quantile_cont(wind_generation_mw, 0.5) AS q50,
         quantile_cont(wind_generation_mw, 0.75) AS q75 FROM g GROUP BY ALL),
m AS (
  SELECT area_code, year(ts) AS year, month(ts) AS month, quarter(ts) AS quarter, count(*) AS rows,
         avg(wind_generation_mw) AS mean_generation_mw, avg(wind_speed_100m) AS mean_wind_speed
  FROM g GROUP BY ALL)
SELECT m.area_code, m.year::INTEGER AS year, m.month::INTEGER AS month, m.rows, m.mean_generation_mw,
       m.mean_wind_speed, m.month IN (8, 9, 10, 11) AS high_wind_season, q.q25, q.q50, q.q75
FROM m LEFT JOIN q USING (area_code, year, quarter)
"""

SEASON_LABELS_SQL = f"""{_G}
SELECT area_code, ts, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, quarter(ts)::INTEGER AS quarter,
       year(ts)::VARCHAR || '-Q' || quarter(ts)::VARCHAR AS year_quarter,
       month(ts) IN (8, 9, 10, 11) AS high_wind_season
FROM g
"""

LOCAL_PERIOD_LABELS_SQL = f"""{_G}
SELECT area_code, ts, (ts - INTERVAL 3 HOUR)::DATE AS local_day, strftime(ts - INTERVAL 3 HOUR, '%Y-%m') AS local_month,
       date_trunc('month', ts - INTERVAL 3 HOUR) + INTERVAL 3 HOUR AS month_start,
       date_trunc('month', ts - INTERVAL 3 HOUR) + INTERVAL 1 MONTH + INTERVAL 3 HOUR AS month_end
FROM g
"""

GAP_RUNS_SQL = gap_runs_sql(FEATURE_TABLE_SQL)

WINDOW_DESCRIPTION_SQL = f"""{_G}, m AS (
  SELECT area_code, strftime(ts - INTERVAL 3 HOUR, '%Y-%m') AS month, count(*) AS rows, min(ts) AS start_ts,
         max(ts) AS end_ts, min(date_trunc('month', ts - INTERVAL 3 HOUR) + INTERVAL 3 HOUR) AS ms
  FROM g GROUP BY ALL)
SELECT area_code, month, rows, start_ts, end_ts,
       ((epoch(end_ts) - epoch(start_ts)) / 3600 + 1 - rows)::BIGINT AS missing_hours,
       CASE WHEN start_ts = ms AND end_ts = ms + INTERVAL 1 MONTH - INTERVAL 1 HOUR
                 AND (epoch(end_ts) - epoch(start_ts)) / 3600 + 1 - rows = 0
            THEN 'COMPLETE_MONTH' ELSE 'PARTIAL_WINDOW' END AS status
FROM m
"""


REPEATABLE_SAMPLE_SQL = f"""{_G}, h AS (
  SELECT area_code, ts, md5('42|' || area_code || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S')) AS h FROM g)
SELECT area_code, ts, sample_rank::INTEGER AS sample_rank FROM (
  SELECT area_code, ts, row_number() OVER (PARTITION BY area_code ORDER BY h, ts) AS sample_rank FROM h)
WHERE sample_rank <= 1000
"""

SNAPSHOT_AUDIT_SQL = audit_sql(FEATURE_TABLE_SQL)


def adf_stationarity(spark: SparkSession, root: str) -> DataFrame:
    """Augmented Dickey-Fuller test of hourly generation per area (constant, AIC lag, 0.05)."""
    from gale.operators.adf import adf_test
    return adf_test(feature_table(spark, root), "wind_generation_mw")
