"""Audit of gold rows before they are written or trained on: one summary row per series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gale.functions.features import FEATURES, capacity_factor
from gale.operators.asof import asof_join
from gale.operators.windows import gap_runs
from gale.sources.capacity import CAPACITY_INTERVALS_SQL, capacity_intervals


def audit_gold(gold: DataFrame, checkpoints: DataFrame, keys: list[str] | None = None,
               tolerance: float = 1e-12) -> DataFrame:
    """Summary and pass/fail per series.

    Fails on a repeated hour, a NULL feature, capacity or target, negative generation,
    non-positive capacity, a target outside [0, 1] or off its reconstruction, a row before the
    first checkpoint, or capacity unequal to the as-of value. Gaps are reported, never failed.
    """
    keys = keys or ["area_code"]
    iv = capacity_intervals(checkpoints)
    checked = _with_asof(gold, iv)
    recon = capacity_factor()
    diff = F.abs(F.col("target_fc") - recon)
    null_any = F.lit(False)
    for c in [*FEATURES, "capacity_mw", "target_fc"]:
        null_any = null_any | F.col(c).isNull()
    per = checked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count_distinct("ts").alias("_distinct"),
        F.count_if(null_any).alias("_nulls"),
        F.count_if(F.col("wind_generation_mw") < 0).alias("_neg"),
        F.count_if(F.col("capacity_mw") <= 0).alias("_cap"),
        F.count_if((F.col("target_fc") < 0) | (F.col("target_fc") > 1)).alias("_range"),
        F.max(diff).alias("max_target_reconstruction_diff"),
        F.count_if(~F.col("_covered")).alias("_uncovered"),
        F.count_if(F.col("_asof_cap").isNull() | (F.col("_asof_cap") != F.col("capacity_mw"))).alias("_capdiff"),
        F.min("_first_available").alias("first_capacity_date"),
        F.max_by("capacity_mw", "ts").alias("last_capacity_mw"),
        F.min("target_fc").alias("target_fc_min"), F.max("target_fc").alias("target_fc_max"))
    gaps = gap_runs(gold.select(*keys, "ts").distinct(), keys).groupBy(*keys).agg(
        F.sum("missing_hours").alias("missing_timestamps"), F.count(F.lit(1)).alias("gap_count"))
    out = per.join(gaps, keys, "left")
    passed = ((F.col("rows") == F.col("_distinct")) & (F.col("_nulls") == 0) & (F.col("_neg") == 0)
              & (F.col("_cap") == 0) & (F.col("_range") == 0) & (F.col("_uncovered") == 0) & (F.col("_capdiff") == 0)
              & F.coalesce(F.col("max_target_reconstruction_diff") <= tolerance, F.lit(False)))
    return out.select(
        *keys, passed.alias("passed"), "rows", "start_ts", "end_ts",
        F.coalesce("missing_timestamps", F.lit(0)).cast("long").alias("missing_timestamps"),
        F.coalesce("gap_count", F.lit(0)).cast("long").alias("gap_count"),
        F.lit(len(FEATURES)).alias("feature_count"), "first_capacity_date", "last_capacity_mw",
        "target_fc_min", "target_fc_max", "max_target_reconstruction_diff")


def _with_asof(gold: DataFrame, intervals: DataFrame) -> DataFrame:
    """Gold rows with the as-of capacity, coverage and the series' first availability beside them."""
    iv = intervals.select("state", "valid_from", "valid_to", F.col("capacity_mw").alias("_asof_cap"))
    joined = asof_join(gold, iv, values=("_asof_cap",)).withColumnRenamed("covered", "_covered")
    first = intervals.groupBy("state").agg(F.min("available_from").alias("_first_available"))
    return joined.join(first, joined.area_code == first.state, "left").drop("state")


# DuckDB statements of the audit and its gap runs over any gold statement.
def gap_runs_sql(gold_sql: str) -> str:
    """DuckDB gap runs of any gold statement."""
    return f"""WITH g AS ({gold_sql}), l AS (
  SELECT area_code, ts, lag(ts) OVER (PARTITION BY area_code ORDER BY ts) AS prev FROM g)
SELECT area_code, prev + INTERVAL 1 HOUR AS gap_start, ts - INTERVAL 1 HOUR AS gap_end,
       ((epoch(ts) - epoch(prev)) / 3600 - 1)::BIGINT AS missing_hours
FROM l WHERE prev IS NOT NULL AND ts - prev > INTERVAL 1 HOUR
"""


def audit_sql(gold_sql: str) -> str:
    """DuckDB audit summary of any gold statement."""
    return f"""WITH g AS ({gold_sql}), iv AS ({CAPACITY_INTERVALS_SQL}),
a AS (SELECT g.*, iv.capacity_mw AS asof_cap, iv.state IS NOT NULL AS covered FROM g LEFT JOIN iv
      ON g.area_code = iv.state AND g.ts >= iv.valid_from AND (iv.valid_to IS NULL OR g.ts < iv.valid_to)),
f AS (SELECT state, min(available_from) AS first_capacity_date FROM iv GROUP BY state),
gp AS ({gap_runs_sql(gold_sql)}),
gs AS (SELECT area_code, sum(missing_hours) AS missing_timestamps, count(*) AS gap_count FROM gp GROUP BY area_code),
s AS (
  SELECT area_code, count(*) AS rows, min(ts) AS start_ts, max(ts) AS end_ts, count(DISTINCT ts) AS d,
    count(*) FILTER (WHERE temperature_2m IS NULL OR wind_speed_100m IS NULL OR wind_direction_100m IS NULL
      OR wind_temp_ratio IS NULL OR hour_sin IS NULL OR hour_cos IS NULL OR month_sin IS NULL OR month_cos IS NULL
      OR wind_speed_roll_mean_3h IS NULL OR capacity_mw IS NULL OR target_fc IS NULL) AS nulls,
    count(*) FILTER (WHERE wind_generation_mw < 0) AS neg, count(*) FILTER (WHERE capacity_mw <= 0) AS cap,
    count(*) FILTER (WHERE target_fc < 0 OR target_fc > 1) AS rng,
    max(abs(target_fc - CASE WHEN capacity_mw = 0 THEN NULL
                             ELSE least(greatest(wind_generation_mw / capacity_mw, 0), 1) END)) AS md,
    count(*) FILTER (WHERE NOT covered) AS unc,
    count(*) FILTER (WHERE asof_cap IS NULL OR asof_cap <> capacity_mw) AS capdiff,
    arg_max(capacity_mw, ts) AS last_capacity_mw, min(target_fc) AS target_fc_min, max(target_fc) AS target_fc_max
  FROM a GROUP BY area_code)
SELECT s.area_code,
  (s.rows = s.d AND nulls = 0 AND neg = 0 AND cap = 0 AND rng = 0 AND unc = 0 AND capdiff = 0
   AND coalesce(md <= 1e-12, false)) AS passed,
  s.rows, s.start_ts, s.end_ts, coalesce(gs.missing_timestamps, 0)::BIGINT AS missing_timestamps,
  coalesce(gs.gap_count, 0)::BIGINT AS gap_count, 9 AS feature_count, f.first_capacity_date, s.last_capacity_mw,
  s.target_fc_min, s.target_fc_max, s.md AS max_target_reconstruction_diff
FROM s LEFT JOIN gs USING (area_code) LEFT JOIN f ON s.area_code = f.state
"""
