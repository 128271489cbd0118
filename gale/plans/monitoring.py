"""Monitoring: partial snapshots with context hours, model-versus-truth comparisons, drift and the
retrain decision, plus the monitoring and diagnostic jobs that write a run.

Scoring happens once per run; hourly and daily comparisons, performance drift and
reconciliation are all aggregates of that one scored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gale.functions.features import FEATURES, GOLD_COLUMNS, capacity_factor
from gale.functions.timecols import LOCAL_TZ, READINGS_OFFSET, local_day
from gale.operators import drift, periods, stats
from gale.operators.asof import asof_join
from gale.operators.metrics import finite
from gale.operators.registry import LinearModel, require_model
from gale.plans.gold import add_features, ensure_features
from gale.plans.training import oot_rows
from gale.sources import readings, weather
from gale.session import cut_lineage, run_folder
from gale.sources.capacity import CHECKPOINT_VALIDATE_SQL, capacity_intervals, load_checkpoints, valid_states
from gale.sources.tables import load

KEYS = ["area_code"]
MODEL_NAME = "wind_fc_stack"
START_DAY, END_DAY = "2026-10-01", "2026-10-14"
EXECUTION_ID = "monitoring-2026-10-01_2026-10-14"


def window_bounds(start_day: str, end_day: str, offset: str = READINGS_OFFSET) -> tuple[F.Column, F.Column]:
    """UTC instants of local midnight starting ``start_day`` and ending after ``end_day``."""
    nxt = (dt.date.fromisoformat(end_day) + dt.timedelta(days=1)).isoformat()
    to_ts = lambda d: F.to_timestamp(F.lit(f"{d} 00:00:00{offset}"), "yyyy-MM-dd HH:mm:ssXXX")
    return to_ts(start_day), to_ts(nxt)


def build_partial(weather_hourly: DataFrame, hourly: DataFrame | None, checkpoints: DataFrame,
                  start_day: str = START_DAY, end_day: str = END_DAY, context_hours: int = 2) -> DataFrame:
    """Features over the window plus ``context_hours`` before it, built before truth is joined.

    Areas missing a context hour or with an uncovered window hour are left out; the context
    hours are dropped after the rolling mean has seen them; truth joins one-to-one, left.
    """
    ws, we = window_bounds(start_day, end_day)
    lo = ws - F.make_dt_interval(F.lit(0), F.lit(context_hours))
    rows = weather_hourly.where((F.col("ts") >= lo) & (F.col("ts") < we))
    ctx = rows.where(F.col("ts") < ws).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") == context_hours).select(*KEYS)
    rows = rows.join(ctx, KEYS, "left_semi")
    feats = add_features(rows)
    cap = asof_join(feats, capacity_intervals(checkpoints), values=("capacity_mw",)).where(F.col("ts") >= ws)
    covered = cap.groupBy(*KEYS).agg(F.bool_and("covered").alias("_ok")).where(F.col("_ok")).select(*KEYS)
    cap = cap.join(covered, KEYS, "left_semi")
    if hourly is None:
        out = cap.withColumn("wind_generation_mw", F.lit(None).cast("double"))
    else:
        out = cap.join(hourly.select(*KEYS, "ts", "wind_generation_mw"), [*KEYS, "ts"], "left")
    return out.withColumn("target_fc", capacity_factor()).select(*GOLD_COLUMNS)


def check_days(start_day: str, end_day: str, today: dt.date | None = None) -> None:
    """Refuse a reversed range, one that crosses months and, given ``today``, one with unfinished days."""
    start, end = dt.date.fromisoformat(start_day), dt.date.fromisoformat(end_day)
    if start > end:
        raise ValueError(f"{start_day} comes after {end_day}")
    if (start.year, start.month) != (end.year, end.month):
        raise ValueError(f"{start_day} and {end_day} lie in different months")
    if today is not None and end >= today:
        raise ValueError(f"{end_day} is not over yet")


def partial_snapshot(spark: SparkSession, root: str, start_day: str = START_DAY, end_day: str = END_DAY,
                     weather_only: bool = False) -> DataFrame:
    """Whole local days of one month with context-fed features and truth where present.

    Areas whose checkpoints break a rule are left out."""
    check_days(start_day, end_day)
    since, until = local_day_range(start_day, end_day, context_hours=2)
    hourly = None if weather_only else readings.hourly_rollup(spark, root, f"{start_day} 00:00:00", until[1])
    w = weather.weather_landing(spark, root, since[0], until[0])
    checkpoints = load_checkpoints(spark, root)
    ok = valid_states(checkpoints, load(spark, root, "areas")).withColumnRenamed("state", "area_code")
    return build_partial(w.join(ok, KEYS, "left_semi"), hourly, checkpoints, start_day, end_day)


def local_day_range(start_day: str, end_day: str, context_hours: int = 0, offset_hours: int = -3):
    """``((since_epoch, since_text), (until_epoch, until_text))`` of the local days, with context hours before."""
    first = dt.datetime.fromisoformat(f"{start_day}T00:00:00") - dt.timedelta(hours=context_hours)
    last = dt.datetime.fromisoformat(f"{end_day}T00:00:00") + dt.timedelta(days=1)
    to_epoch = lambda t: int((t - dt.timedelta(hours=offset_hours) - dt.datetime(1970, 1, 1)).total_seconds())
    text = lambda t: t.strftime("%Y-%m-%d %H:%M:%S")
    return (to_epoch(first), text(first)), (to_epoch(last), text(last))


def compare_hourly(partial: DataFrame, model: LinearModel, execution_id: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Predicted MW beside observed truth per hour; areas with a non-finite prediction are left out."""
    scored = partial.dropna(subset=KEYS).withColumn("p", model.raw())
    scored = scored.withColumn("_ok", F.bool_and(finite(F.col("p"))).over(Window.partitionBy(*KEYS))).where("_ok")
    cap_ok = finite(F.col("capacity_mw")) & (F.col("capacity_mw") > 0)
    valid = cap_ok & finite(F.col("wind_generation_mw")) & (F.col("wind_generation_mw") >= 0)
    pred = F.when(cap_ok, F.col("p") * F.col("capacity_mw"))
    obs = F.when(valid, F.col("wind_generation_mw"))
    return scored.select(
        F.lit(execution_id).alias("execution_id"), F.lit(model.version).cast("int").alias("model_version"),
        *KEYS, "ts", local_day("ts", tz).alias("local_day"), pred.alias("predicted_mw"), obs.alias("observed_mw"),
        "capacity_mw", F.coalesce(valid, F.lit(False)).alias("truth_valid"), (pred - obs).alias("error_mw"),
        F.abs(pred - obs).alias("absolute_error_mw"))


def compare_daily(hourly_cmp: DataFrame, expected_hours: int = 24) -> DataFrame:
    """Per area and local day: hours, valid hours, status, MAE, nMAE over the day's largest capacity, bias."""
    v = F.col("truth_valid")
    per = hourly_cmp.groupBy(*KEYS, "local_day").agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(v).alias("valid_hours"),
        F.avg(F.when(v, F.col("absolute_error_mw"))).alias("mae_mw"),
        F.max(F.when(v, F.col("capacity_mw"))).alias("max_capacity_mw"),
        F.avg(F.when(v, F.col("error_mw"))).alias("bias_mw"))
    status = (F.when(F.col("valid_hours") == 0, "NO_TRUTH").when(F.col("valid_hours") == expected_hours, "COMPLETE_DAY")
              .otherwise("PARTIAL_TRUTH"))
    return per.select(*KEYS, "local_day", "hours", "valid_hours", F.lit(expected_hours).alias("expected_hours"),
                      status.alias("status"), "mae_mw", "max_capacity_mw",
                      (F.lit(100.0) * F.try_divide(F.col("mae_mw"), F.col("max_capacity_mw"))).alias("nmae_pct"), "bias_mw")


def compare_performance(hourly_cmp: DataFrame, baseline_nmae_pct: float | None, threshold_pp: float = 2.0) -> DataFrame:
    """Monitored nMAE on valid hours against the model's stored OOT nMAE."""
    v = F.col("truth_valid")
    per = hourly_cmp.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(v).alias("valid_rows"),
        F.avg(F.when(v, F.col("absolute_error_mw"))).alias("_mae"), F.max(F.when(v, F.col("capacity_mw"))).alias("_cap"))
    status = (F.when(F.col("valid_rows") == F.col("rows"), "AVAILABLE").when(F.col("valid_rows") == 0, "UNAVAILABLE_GROUND_TRUTH")
              .otherwise("PARTIAL_GROUND_TRUTH"))
    cur = F.when(F.col("valid_rows") > 0, F.lit(100.0) * F.try_divide(F.col("_mae"), F.col("_cap")))
    base = F.lit(baseline_nmae_pct).cast("double")
    return per.select(*KEYS, "rows", "valid_rows", status.alias("status"), cur.alias("current_nmae_pct"),
                      base.alias("baseline_nmae_pct"), (cur - base).alias("delta_pp"),
                      ((cur - base) >= threshold_pp).alias("drift"))


def _model(spark: SparkSession, root: str, name: str = MODEL_NAME, version: int | None = None) -> LinearModel:
    return require_model(load(spark, root, "model_versions"), name, version, alias="champion")


def hourly_comparison(spark: SparkSession, root: str, execution_id: str = EXECUTION_ID) -> DataFrame:
    """Per monitored hour: champion's predicted MW, observed truth, validity and error."""
    return compare_hourly(partial_snapshot(spark, root), _model(spark, root), execution_id)


def daily_comparison(spark: SparkSession, root: str, execution_id: str = EXECUTION_ID) -> DataFrame:
    """Per area and local day of the monitored window: hours, valid hours, status and errors."""
    return compare_daily(hourly_comparison(spark, root, execution_id))


def performance_drift(spark: SparkSession, root: str, threshold_pp: float = 2.0) -> DataFrame:
    """Each area's monitored nMAE against the champion's stored OOT nMAE."""
    m = _model(spark, root)
    return compare_performance(compare_hourly(partial_snapshot(spark, root), m, EXECUTION_ID), m.oot_nmae_pct, threshold_pp)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift verdict per area and feature: monitored window against the OOT reference month."""
    return drift.feature_drift(oot_rows(spark, root), partial_snapshot(spark, root), KEYS, FEATURES)


def dataset_drift(spark: SparkSession, root: str, share: float = 0.5) -> DataFrame:
    """Count and share of drifted features per area."""
    return drift.dataset_drift(feature_drift(spark, root), KEYS, share)


def decide_retrain(partial: DataFrame, data_drift: DataFrame, performance: DataFrame, model: LinearModel,
                   requested: bool = True) -> DataFrame:
    """Eligible = a complete local month with full truth; retrain = requested, eligible, either drift,
    and a window that starts after the model's training end."""
    months = periods.describe_months(partial.select(*KEYS, "ts"), KEYS)
    win = months.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_m"), F.first("status").alias("_s"),
                                    F.min("start_ts").alias("_first"))
    status = F.when((F.col("_m") == 1) & (F.col("_s") == "COMPLETE_MONTH"), "COMPLETE_MONTH").otherwise("PARTIAL_WINDOW")
    trained_to = F.lit(model.trained_to).cast("timestamp") if model.trained_to else F.lit(None).cast("timestamp")
    out = win.select(*KEYS, status.alias("window_status"),
                     F.coalesce(F.col("_first") <= trained_to, F.lit(False)).alias("overlap_error"))
    out = (out.join(performance.select(*KEYS, F.col("status").alias("_ps"), F.col("drift").alias("_pd")), KEYS, "left")
           .join(data_drift.select(*KEYS, F.col("drift").alias("_dd")), KEYS, "left"))
    eligible = (F.col("window_status") == "COMPLETE_MONTH") & F.coalesce(F.col("_ps") == "AVAILABLE", F.lit(False))
    dd = F.coalesce(F.col("_dd"), F.lit(False))
    pdr = F.coalesce(F.col("_pd"), F.lit(False))
    return out.select(*KEYS, "window_status", "overlap_error", eligible.alias("eligible"), dd.alias("data_drift"),
                      pdr.alias("performance_drift"), F.lit(requested).alias("requested"),
                      (F.lit(requested) & eligible & (dd | pdr) & ~F.col("overlap_error")).alias("retrain"))


def retrain_decision(spark: SparkSession, root: str, requested: bool = True) -> DataFrame:
    """Whether monitoring triggers retraining, per area."""
    m = _model(spark, root)
    part = partial_snapshot(spark, root)
    perf = compare_performance(compare_hourly(part, m, EXECUTION_ID), m.oot_nmae_pct)
    dd = drift.dataset_drift(drift.feature_drift(oot_rows(spark, root), part, KEYS, FEATURES), KEYS)
    return decide_retrain(part, dd, perf, m, requested)


def monitoring_windows(reference: DataFrame, current: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Reference rows, current rows and one window per local day of the current rows, labelled ``window``."""
    r = reference.select(*KEYS, "ts", *FEATURES, F.lit("reference").alias("window"))
    day = F.date_format(local_day("ts", tz), "yyyy-MM-dd")
    c = current.select(*KEYS, "ts", *FEATURES, F.explode(F.array(F.lit("current"), day)).alias("window"))
    return r.unionByName(c)


def distribution_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact distribution of each feature per area for reference, current and each current day."""
    w = monitoring_windows(oot_rows(spark, root), partial_snapshot(spark, root))
    return stats.distribution_profile(w, KEYS, FEATURES, exact=True)


def distribution_profile_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """The same profile with approximate percentiles, for very long series."""
    w = monitoring_windows(oot_rows(spark, root), partial_snapshot(spark, root))
    return stats.distribution_profile(w, KEYS, FEATURES, exact=False, accuracy=accuracy)


def direction_circular_stats(spark: SparkSession, root: str) -> DataFrame:
    """Circular mean direction and concentration per area and window."""
    w = monitoring_windows(oot_rows(spark, root), partial_snapshot(spark, root))
    return stats.circular_stats(w, KEYS)


# DuckDB statements of the same results, over the landed tables registered as views.
def _partial_sql(start_day: str = START_DAY, end_day: str = END_DAY) -> str:
    from gale.sources.capacity import CAPACITY_INTERVALS_SQL
    nxt = (dt.date.fromisoformat(end_day) + dt.timedelta(days=1)).isoformat()
    ws = f"(TIMESTAMP '{start_day} 00:00:00' + INTERVAL 3 HOUR)"
    we = f"(TIMESTAMP '{nxt} 00:00:00' + INTERVAL 3 HOUR)"
    return f"""WITH r AS (SELECT * FROM ({weather.WEATHER_LANDING_SQL}) WHERE ts >= {ws} - INTERVAL 2 HOUR AND ts < {we}
  AND area_code IN (SELECT state FROM ({CHECKPOINT_VALIDATE_SQL}) GROUP BY state HAVING sum(violations) = 0)),
ctx AS (SELECT area_code FROM r WHERE ts < {ws} GROUP BY area_code HAVING count(*) = 2),
f AS (SELECT r.*,
  CASE WHEN temperature_2m + 0.1 = 0 THEN NULL ELSE wind_speed_100m / (temperature_2m + 0.1) END AS wind_temp_ratio,
  sin(2 * pi() * hour(ts) / 24.0) AS hour_sin, cos(2 * pi() * hour(ts) / 24.0) AS hour_cos,
  sin(2 * pi() * month(ts) / 12.0) AS month_sin, cos(2 * pi() * month(ts) / 12.0) AS month_cos,
  avg(wind_speed_100m) OVER (PARTITION BY area_code ORDER BY epoch_us(ts)
                             RANGE BETWEEN 10799999999 PRECEDING AND CURRENT ROW) AS wind_speed_roll_mean_3h
  FROM r WHERE area_code IN (SELECT area_code FROM ctx)),
c AS (SELECT f.*, iv.capacity_mw, iv.state IS NOT NULL AS covered FROM f LEFT JOIN ({CAPACITY_INTERVALS_SQL}) iv
      ON f.area_code = iv.state AND f.ts >= iv.valid_from AND (iv.valid_to IS NULL OR f.ts < iv.valid_to)
      WHERE f.ts >= {ws}),
ok AS (SELECT area_code FROM c GROUP BY area_code HAVING bool_and(covered))
SELECT c.area_code, c.ts, temperature_2m, wind_speed_100m, wind_direction_100m, h.wind_generation_mw, capacity_mw,
  CASE WHEN capacity_mw = 0 OR h.wind_generation_mw IS NULL THEN NULL
       ELSE least(greatest(h.wind_generation_mw / capacity_mw, 0), 1) END AS target_fc,
  wind_temp_ratio, hour_sin, hour_cos, month_sin, month_cos, wind_speed_roll_mean_3h
FROM c LEFT JOIN ({readings.HOURLY_ROLLUP_SQL}) h USING (area_code, ts)
WHERE c.area_code IN (SELECT area_code FROM ok)"""


PARTIAL_SNAPSHOT_SQL = _partial_sql()


def _hourly_sql(execution_id: str = EXECUTION_ID) -> str:
    from gale.operators.registry import model_sql, raw_sql
    return f"""WITH g AS ({PARTIAL_SNAPSHOT_SQL}), m AS ({model_sql(MODEL_NAME, alias='champion')}),
s AS (SELECT g.*, {raw_sql('m', 'g')} AS p, m.version AS mv FROM g, m),
ok AS (SELECT area_code FROM s GROUP BY area_code HAVING bool_and(coalesce(isfinite(p), false))),
v AS (SELECT *, coalesce(isfinite(capacity_mw) AND capacity_mw > 0, false) AS cap_ok,
             coalesce(isfinite(capacity_mw) AND capacity_mw > 0 AND isfinite(wind_generation_mw)
                      AND wind_generation_mw >= 0, false) AS truth_valid
      FROM s WHERE area_code IN (SELECT area_code FROM ok)),
o AS (SELECT *, CASE WHEN cap_ok THEN p * capacity_mw END AS predicted_mw,
             CASE WHEN truth_valid THEN wind_generation_mw END AS observed_mw FROM v)
SELECT '{execution_id}' AS execution_id, mv::INTEGER AS model_version, area_code, ts,
       (ts - INTERVAL 3 HOUR)::DATE AS local_day, predicted_mw, observed_mw, capacity_mw, truth_valid,
       predicted_mw - observed_mw AS error_mw, abs(predicted_mw - observed_mw) AS absolute_error_mw
FROM o"""


HOURLY_COMPARISON_SQL = _hourly_sql()

DAILY_COMPARISON_SQL = f"""WITH h AS ({HOURLY_COMPARISON_SQL})
SELECT area_code, local_day, count(*) AS hours, count(*) FILTER (WHERE truth_valid) AS valid_hours,
       24 AS expected_hours,
       CASE WHEN count(*) FILTER (WHERE truth_valid) = 0 THEN 'NO_TRUTH'
            WHEN count(*) FILTER (WHERE truth_valid) = 24 THEN 'COMPLETE_DAY' ELSE 'PARTIAL_TRUTH' END AS status,
       avg(absolute_error_mw) FILTER (WHERE truth_valid) AS mae_mw,
       max(capacity_mw) FILTER (WHERE truth_valid) AS max_capacity_mw,
       100 * avg(absolute_error_mw) FILTER (WHERE truth_valid) / max(capacity_mw) FILTER (WHERE truth_valid) AS nmae_pct,
       avg(error_mw) FILTER (WHERE truth_valid) AS bias_mw
FROM h GROUP BY area_code, local_day
"""


def _performance_sql(threshold_pp: float = 2.0) -> str:
    from gale.operators.registry import model_sql
    return f"""WITH h AS ({HOURLY_COMPARISON_SQL}), m AS ({model_sql(MODEL_NAME, alias='champion')}),
a AS (SELECT area_code, count(*) AS rows, count(*) FILTER (WHERE truth_valid) AS valid_rows,
             CASE WHEN count(*) FILTER (WHERE truth_valid) > 0 THEN
               100 * avg(absolute_error_mw) FILTER (WHERE truth_valid) / max(capacity_mw) FILTER (WHERE truth_valid) END
               AS current_nmae_pct
      FROM h GROUP BY area_code)
SELECT area_code, rows, valid_rows,
       CASE WHEN valid_rows = rows THEN 'AVAILABLE' WHEN valid_rows = 0 THEN 'UNAVAILABLE_GROUND_TRUTH'
            ELSE 'PARTIAL_GROUND_TRUTH' END AS status,
       current_nmae_pct, m.oot_nmae_pct AS baseline_nmae_pct, current_nmae_pct - m.oot_nmae_pct AS delta_pp,
       current_nmae_pct - m.oot_nmae_pct >= {threshold_pp} AS drift
FROM a, m"""


PERFORMANCE_DRIFT_SQL = _performance_sql()


def _windows_sql() -> str:
    from gale.plans.training import TRAIN_OOT_DATASETS_SQL
    feats = ", ".join(FEATURES)
    return f"""WITH r AS (SELECT * FROM ({TRAIN_OOT_DATASETS_SQL}) WHERE split = 'OOT'), c AS ({PARTIAL_SNAPSHOT_SQL})
SELECT area_code, ts, {feats}, 'reference' AS "window" FROM r
UNION ALL SELECT area_code, ts, {feats}, 'current' AS "window" FROM c
UNION ALL SELECT area_code, ts, {feats}, strftime(ts - INTERVAL 3 HOUR, '%Y-%m-%d') AS "window" FROM c"""


DISTRIBUTION_PROFILE_SQL = f"""WITH w AS ({_windows_sql()}),
l AS (SELECT area_code, "window", feature, value FROM (SELECT area_code, "window", {", ".join(FEATURES)} FROM w)
      UNPIVOT (value FOR feature IN ({", ".join(FEATURES)})))
SELECT area_code, "window", feature, count(*) AS count, avg(value) AS mean,
       quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.9) AS p90
FROM l WHERE value IS NOT NULL GROUP BY area_code, "window", feature
"""

DIRECTION_CIRCULAR_STATS_SQL = f"""WITH w AS ({_windows_sql()}),
a AS (SELECT area_code, "window", count(*) AS count, avg(sin(radians(wind_direction_100m))) AS s,
             avg(cos(radians(wind_direction_100m))) AS c
      FROM w WHERE wind_direction_100m IS NOT NULL GROUP BY area_code, "window")
SELECT area_code, "window", count,
       CASE WHEN sqrt(s * s + c * c) > 1e-12 THEN
         degrees(atan2(s, c)) - 360.0 * floor(degrees(atan2(s, c)) / 360.0) END AS mean_direction,
       sqrt(s * s + c * c) AS concentration
FROM a
"""


# --- monitoring and diagnostic jobs -------------------------------------------------------

def monitoring_run(spark: SparkSession, root: str, execution_id: str = EXECUTION_ID, start_day: str = START_DAY,
                   end_day: str = END_DAY, requested: bool = True, name: str = MODEL_NAME,
                   version: int | None = None, current: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every table of one monitoring run, scoring the window once.

    ``current`` may hold the window's rows, such as a stored partial snapshot; their features are kept if they have them.
    The model is pinned once; data drift, hourly and daily comparison, performance drift and the
    retrain decision all derive from the same cached partial snapshot and scored table. The reference month and the
    drift verdicts are worked out once, since each needs the whole history of readings.
    """
    model = require_model(load(spark, root, "model_versions"), name, version, alias="champion")
    rows = partial_snapshot(spark, root, start_day, end_day) if current is None else current
    part = ensure_features(rows, load_checkpoints(spark, root)).cache()
    reference = cut_lineage(oot_rows(spark, root))
    fd = cut_lineage(drift.feature_drift(reference, part, KEYS, FEATURES))
    dd = drift.dataset_drift(fd, KEYS)
    hourly = compare_hourly(part, model, execution_id).cache()
    daily = compare_daily(hourly)
    perf = compare_performance(hourly, model.oot_nmae_pct)
    decision = decide_retrain(part, dd, perf, model, requested)
    bounds = part.groupBy(*KEYS).agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    summary = (decision
               .join(perf.select(*KEYS, "rows", "valid_rows", F.col("status").alias("truth_status"),
                                 "current_nmae_pct", "baseline_nmae_pct", "delta_pp"), KEYS, "left")
               .join(dd.select(*KEYS, "drifted_features", "drifted_share"), KEYS, "left")
               .join(bounds, KEYS, "left")
               .select(F.lit(execution_id).alias("execution_id"), F.lit(model.model_id).alias("model_id"),
                       F.lit(model.version).alias("model_version"), *KEYS, "start_ts", "end_ts", "rows", "valid_rows",
                       "window_status", "truth_status", "drifted_features", "drifted_share", "data_drift",
                       "current_nmae_pct", "baseline_nmae_pct", "delta_pp", "performance_drift", "overlap_error",
                       "eligible", "requested", "retrain"))
    return {"reference": reference, "features": part, "feature_drift": fd, "dataset_drift": dd, "hourly": hourly, "daily": daily, "performance": perf,
            "summary": summary}


def batch_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """Run monitoring and store the run; one summary row per area: window, drift, performance and the retrain decision."""
    return read_summary(spark, write_monitoring_run(monitoring_run(spark, root), run_folder(spark, "monitoring"), EXECUTION_ID))


def write_monitoring_run(run: dict[str, DataFrame], out: str, execution_id: str) -> str:
    """Write a run under ``out/execution_id``: features of both windows and drift first, then hourly and daily tables (Parquet and
    CSV), and the summary last, so a summary never exists without its tables. A run is written once:
    an existing run folder is an error."""
    base = f"{out}/{execution_id}"
    for name in ("reference", "features", "feature_drift"):
        run[name].write.mode("errorifexists").parquet(f"{base}/{name}")
    for name in ("hourly", "daily"):
        run[name].write.mode("errorifexists").parquet(f"{base}/{name}")
        run[name].write.mode("errorifexists").option("header", True).csv(f"{base}/{name}_csv")
    run["summary"].coalesce(1).write.mode("errorifexists").json(f"{base}/summary")
    return base


SUMMARY_SCHEMA = """execution_id string, model_id long, model_version int, area_code string, start_ts timestamp, end_ts timestamp, rows long,
valid_rows long, window_status string, truth_status string, drifted_features long, drifted_share double, data_drift boolean,
current_nmae_pct double, baseline_nmae_pct double, delta_pp double, performance_drift boolean, overlap_error boolean,
eligible boolean, requested boolean, retrain boolean"""


def read_summary(spark: SparkSession, run_path: str) -> DataFrame:
    """The summary of a stored run."""
    return spark.read.schema(SUMMARY_SCHEMA).json(f"{run_path}/summary")


def reconcile(summary: DataFrame, hourly: DataFrame, execution_id: str, model: LinearModel,
              tolerance: float = 1e-6) -> DataFrame:
    """Recompute a run's counts, range, truth coverage and nMAE from its hourly table and check them against the
    summary record, and so its execution, its model's id and version and that model's registered baseline nMAE;
    one row per area and check."""
    model_version = model.version
    v = F.col("truth_valid")
    re = hourly.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("r_rows"), F.count_if(v).alias("r_valid"), F.min("ts").alias("r_start"),
        F.max("ts").alias("r_end"),
        (F.lit(100.0) * F.try_divide(F.avg(F.when(v, F.col("absolute_error_mw"))),
                                     F.max(F.when(v, F.col("capacity_mw"))))).alias("r_nmae"),
        F.bool_and(F.col("execution_id") == execution_id).alias("r_exec"),
        F.bool_and(F.col("model_version") == model_version).alias("r_model"))
    j = summary.join(re, KEYS, "full")

    def close(recorded: str, again: F.Column) -> F.Column:
        return F.coalesce(F.abs(F.col(recorded) - again) <= tolerance, F.col(recorded).isNull() & again.isNull())

    baseline = F.lit(model.oot_nmae_pct).cast("double")
    checks = [
        ("rows", F.col("rows").cast("string"), F.col("r_rows").cast("string"), F.col("rows") == F.col("r_rows")),
        ("valid_rows", F.col("valid_rows").cast("string"), F.col("r_valid").cast("string"),
         F.col("valid_rows") == F.col("r_valid")),
        ("start_ts", F.col("start_ts").cast("string"), F.col("r_start").cast("string"), F.col("start_ts") == F.col("r_start")),
        ("end_ts", F.col("end_ts").cast("string"), F.col("r_end").cast("string"), F.col("end_ts") == F.col("r_end")),
        ("current_nmae_pct", F.col("current_nmae_pct").cast("string"), F.col("r_nmae").cast("string"), close("current_nmae_pct", F.col("r_nmae"))),
        ("baseline_nmae_pct", F.col("baseline_nmae_pct").cast("string"), baseline.cast("string"), close("baseline_nmae_pct", baseline)),
        ("execution_id", F.col("execution_id"), F.lit(execution_id), F.col("r_exec") & (F.col("execution_id") == execution_id)),
        ("model_id", F.col("model_id").cast("string"), F.lit(str(model.model_id)), F.col("model_id") == model.model_id),
        ("model_version", F.col("model_version").cast("string"), F.lit(str(model_version)),
         F.col("r_model") & (F.col("model_version") == model_version)),
    ]
    rows = F.array(*[F.struct(F.lit(n).alias("check"), a.alias("recorded"), b.alias("recomputed"),
                              F.coalesce(ok, F.lit(False)).alias("ok")) for n, a, b, ok in checks])
    return j.select(*KEYS, F.inline(rows))


def run_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Write a monitoring run and reconcile its stored summary with its stored hourly table."""
    model = _model(spark, root)
    path = write_monitoring_run(monitoring_run(spark, root), run_folder(spark, "monitoring"), EXECUTION_ID)
    return reconcile_stored_run(spark, path, EXECUTION_ID, model)


def reconcile_stored_run(spark: SparkSession, run_path: str, execution_id: str, model: LinearModel) -> DataFrame:
    """Reconcile a run written by :func:`write_monitoring_run`."""
    return reconcile(read_summary(spark, run_path), spark.read.parquet(f"{run_path}/hourly"), execution_id, model)


def diagnose(spark: SparkSession, root: str, run_path: str, execution_id: str = EXECUTION_ID) -> dict[str, DataFrame]:
    """Diagnostic tables of a stored run: daily errors on the reference and monitored windows, distribution profiles,
    circular direction statistics and the reconciliation. The run's own tables are read, not computed again."""
    summary = read_summary(spark, run_path)
    version = summary.agg(F.max("model_version")).first()[0]
    model = _model(spark, root, version=version)
    reference = spark.read.parquet(f"{run_path}/reference")
    ref_daily = compare_daily(compare_hourly(reference.select(*GOLD_COLUMNS), model, execution_id))
    daily = (ref_daily.withColumn("window", F.lit("reference"))
             .unionByName(spark.read.parquet(f"{run_path}/daily").withColumn("window", F.lit("current"))))
    windows = monitoring_windows(reference, spark.read.parquet(f"{run_path}/features"))
    return {"daily": daily,
            "distribution": stats.distribution_profile(windows, KEYS, FEATURES, exact=True),
            "direction": stats.circular_stats(windows, KEYS),
            "reconciliation": reconcile_stored_run(spark, run_path, execution_id, model)}


# What names a row of each diagnostic table, beside its area and window.
DIAGNOSIS = {"daily": "local_day", "distribution": "feature", "direction": None, "reconciliation": "check"}


def diagnosis_job(spark: SparkSession, root: str, run_path: str, execution_id: str = EXECUTION_ID) -> DataFrame:
    """Write the diagnostic tables of a stored run beside it, and return all their figures as one long table."""
    out = None
    for name, table in diagnose(spark, root, run_path, execution_id).items():
        path = f"{run_path}/diagnosis/{name}"
        table.write.mode("errorifexists").parquet(path)
        stored, subject = spark.read.parquet(path), DIAGNOSIS[name]
        measures = [c for c, t in stored.dtypes if t in ("int", "bigint", "double", "boolean") and c not in KEYS]
        figures = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures]))
        window = F.col("window") if "window" in stored.columns else F.lit("current")
        part = stored.select(*KEYS, F.lit(name).alias("report"), window.alias("window"), (F.col(subject).cast("string") if subject else F.lit("wind_direction_100m")).alias("subject"),
                             figures.alias("f")).select(*KEYS, "report", "window", "subject", "f.*")
        out = part if out is None else out.unionByName(part)
    return out


def diagnose_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """Store a monitoring run and diagnose it: every figure of the four diagnostic tables, by report, window and subject."""
    path = write_monitoring_run(monitoring_run(spark, root), run_folder(spark, "monitoring"), EXECUTION_ID)
    return diagnosis_job(spark, root, path)


def partial_snapshot_job(spark: SparkSession, root: str, out: str, start_day: str = START_DAY,
                         end_day: str = END_DAY, weather_only: bool = False, today: dt.date | None = None) -> dict:
    """Audit the rows of the partial snapshot that have truth, then write the areas that did not fail
    under the date range, and report the others as ``dropped``. ``today`` defaults to the local date."""
    from gale.operators.audit import audit_gold
    check_days(start_day, end_day, today or dt.datetime.now(dt.timezone(dt.timedelta(hours=-3))).date())
    rows = partial_snapshot(spark, root, start_day, end_day, weather_only).cache()
    audit = audit_gold(rows.where(F.col("wind_generation_mw").isNotNull()), load_checkpoints(spark, root), KEYS).cache()
    path = f"{out}/partial_{start_day}_{end_day}"
    rows.join(audit.where(~F.col("passed")).select(*KEYS), KEYS, "left_anti").write.mode("errorifexists").parquet(path)
    kept = spark.read.parquet(path)
    dropped = load(spark, root, "areas").select(*KEYS).join(kept, KEYS, "left_anti")
    report = {"path": path, "rows": kept.count(), "audit": [r.asDict() for r in audit.collect()],
              "dropped": sorted(r.area_code for r in dropped.collect())}
    rows.unpersist()
    audit.unpersist()
    return report
