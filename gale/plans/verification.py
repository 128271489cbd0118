"""Forecasts as issued, held against what was observed later.

Issued predictions have two time axes, the issue and the hour that they are for. They are written once,
with the model that made them, and every later comparison reads them from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.operators.registry import LinearModel, require_model
from gale.plans.scoring import MODEL_NAME, _scored_sql, score_rows
from gale.session import run_folder
from gale.sources import readings
from gale.sources.capacity import CHECKPOINT_VALIDATE_SQL, capacity_intervals, load_checkpoints, valid_states
from gale.sources.forecast import FORECAST_FLATTEN_SQL, flatten_forecasts
from gale.sources.tables import load

BASELINE_HOURS = 168


def issued_predictions(payloads: DataFrame, model: LinearModel, checkpoints: DataFrame) -> DataFrame:
    """Every hour of every forecast with the megawatts that ``model`` makes of it, its issue and its lead.

    Of payloads of one area and issue time, the one with the highest id counts. A payload is scored by itself.
    """
    last = payloads.groupBy("area_code", "issued_at").agg(F.max("forecast_id").alias("forecast_id")).select("forecast_id")
    rows = flatten_forecasts(payloads.join(last, "forecast_id", "left_semi"))
    scored = score_rows(rows, model, capacity_intervals(checkpoints), ["forecast_id"])
    lead = ((F.unix_seconds("ts") - F.unix_seconds("issued_at")) / 3600).alias("lead_hours")
    return scored.select("forecast_id", "area_code", "issued_at", "ts", "lead_day", lead, F.lit(model.model_id).alias("model_id"),
                         F.lit(model.version).cast("int").alias("model_version"), "capacity_mw", "predicted_fc", "predicted_mw")


def with_earlier(hourly: DataFrame, hours: int = BASELINE_HOURS) -> DataFrame:
    """``observed_mw`` of each hour and ``baseline_mw``, the same series so many hours before, in one aggregate."""
    later = F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(hours))
    none = F.lit(None).cast("double")
    both = F.array(F.struct(F.col("ts").alias("ts"), F.col("wind_generation_mw").alias("observed_mw"), none.alias("baseline_mw")),
                   F.struct(later.alias("ts"), none.alias("observed_mw"), F.col("wind_generation_mw").alias("baseline_mw")))
    return (hourly.select("area_code", F.inline(both)).groupBy("area_code", "ts")
            .agg(F.max("observed_mw").alias("observed_mw"), F.max("baseline_mw").alias("baseline_mw")))


def verify(issued: DataFrame, observed: DataFrame) -> DataFrame:
    """Errors of issued predictions per area and lead day, beside those of the baseline.

    An hour counts if prediction, observation and baseline exist, the last two are not negative and capacity is positive.
    """
    rows = issued.join(observed, ["area_code", "ts"]).where(
        F.col("predicted_mw").isNotNull() & (F.col("observed_mw") >= 0) & (F.col("baseline_mw") >= 0) & (F.col("capacity_mw") > 0))
    error = F.col("predicted_mw") - F.col("observed_mw")
    per = rows.groupBy("area_code", "lead_day").agg(
        F.count(F.lit(1)).alias("hours"), F.avg(F.abs(error)).alias("mae_mw"), F.avg(error).alias("bias_mw"),
        F.max("capacity_mw").alias("most"), F.avg(F.abs(F.col("baseline_mw") - F.col("observed_mw"))).alias("baseline_mae_mw"))
    return per.select("area_code", "lead_day", "hours", "mae_mw", "bias_mw", (F.lit(100.0) * F.col("mae_mw") / F.col("most")).alias("nmae_pct"),
                      "baseline_mae_mw", (F.lit(1.0) - F.try_divide(F.col("mae_mw"), F.col("baseline_mae_mw"))).alias("skill"))


def verification_job(spark: SparkSession, root: str, out: str, name: str = MODEL_NAME, version: int | None = None) -> dict[str, str]:
    """Write every issued prediction and its verification under the new folder ``out``; return their paths.

    Areas whose checkpoints break a rule are left out. Readings are read only for the hours that forecasts cover.
    """
    model = require_model(load(spark, root, "model_versions"), name, version, alias="champion")
    checkpoints = load_checkpoints(spark, root)
    good = valid_states(checkpoints, load(spark, root, "areas")).withColumnRenamed("state", "area_code")
    payloads = load(spark, root, "forecast_payloads").join(good, "area_code", "left_semi")
    paths = {n: f"{out}/{n}" for n in ("predictions", "verification")}
    issued_predictions(payloads, model, checkpoints).write.parquet(paths["predictions"])
    issued = spark.read.parquet(paths["predictions"])
    first, last = issued.agg(F.min(F.unix_seconds("ts")), F.max(F.unix_seconds("ts"))).first()

    def wall(seconds: int, hours: int) -> str:
        """The readings' clock (UTC-3) so many hours after an instant."""
        return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds, hours=hours - 3)).strftime("%Y-%m-%d %H:%M:%S")

    hourly = readings.hourly_rollup(spark, root, wall(first or 0, -BASELINE_HOURS), wall(last or 0, 1))
    verify(issued, with_earlier(hourly)).write.parquet(paths["verification"])
    return paths


def day_ahead_verification(spark: SparkSession, root: str) -> DataFrame:
    """Per area and lead day, how well the champion's forecasts, as issued, met the generation observed later."""
    return spark.read.parquet(verification_job(spark, root, run_folder(spark, "verification"))["verification"])


def _verification_sql() -> str:
    from gale.operators.registry import model_sql
    rows = f"""SELECT f.*, i.first_day, i.zone, (timezone(i.zone, timezone('UTC', f.ts)))::DATE - i.first_day + 1 AS lead_day FROM ({FORECAST_FLATTEN_SQL}) f
JOIN (SELECT forecast_id, timezone AS zone, hourly.time[1][1:10]::DATE AS first_day,
             row_number() OVER (PARTITION BY area_code, issued_at ORDER BY forecast_id DESC) AS place FROM forecast_payloads) i
  USING (forecast_id) WHERE place = 1"""
    return f"""WITH s AS ({_scored_sql(rows, "forecast_id", model_sql(MODEL_NAME, alias="champion"))}), h AS ({readings.HOURLY_ROLLUP_SQL}),
j AS (SELECT s.*, o.wind_generation_mw AS observed_mw, b.wind_generation_mw AS baseline_mw
      FROM s JOIN h o ON o.area_code = s.area_code AND o.ts = s.ts
      JOIN h b ON b.area_code = s.area_code AND b.ts = s.ts - INTERVAL {BASELINE_HOURS} HOUR
      WHERE predicted_mw IS NOT NULL AND o.wind_generation_mw >= 0 AND b.wind_generation_mw >= 0 AND capacity_mw > 0
        AND s.area_code IN (SELECT state FROM ({CHECKPOINT_VALIDATE_SQL}) GROUP BY state HAVING sum(violations) = 0)),
a AS (SELECT area_code, lead_day::INTEGER AS lead_day, count(*) AS hours, avg(abs(predicted_mw - observed_mw)) AS mae_mw,
             avg(predicted_mw - observed_mw) AS bias_mw, max(capacity_mw) AS most, avg(abs(baseline_mw - observed_mw)) AS baseline_mae_mw
      FROM j GROUP BY ALL)
SELECT area_code, lead_day, hours, mae_mw, bias_mw, 100 * mae_mw / most AS nmae_pct, baseline_mae_mw,
       1 - mae_mw / nullif(baseline_mae_mw, 0) AS skill FROM a"""


# DuckDB statement of the same result, over the landed tables registered as views.
DAY_AHEAD_VERIFICATION_SQL = _verification_sql()
