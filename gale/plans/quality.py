"""Data-quality views across sources: registry capacity against published checkpoints, and
day-ahead weather forecasts against the observed weather that later landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gale.sources import capacity, weather
from gale.sources.forecast import FORECAST_FLATTEN_SQL, forecast_flatten


def reconcile_capacity(events: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Per checkpoint: registry megawatts commissioned up to its reference date against the published value.

    Events and checkpoints are merged into one date-ordered stream per state and a running sum is
    read off at each checkpoint, so no event is paired with every checkpoint.
    """
    cp = capacity.clean_checkpoints(checkpoints).select(
        "state", "edition", "reference_date", F.col("capacity_mw").alias("published_mw"))
    ev = events.select("state", F.col("effective_date").alias("d"), F.col("capacity_added_mw").alias("mw"),
                       F.lit(0).alias("kind"), F.lit(None).cast("long").alias("edition"),
                       F.lit(None).cast("double").alias("published_mw"))
    marks = cp.select("state", F.col("reference_date").alias("d"), F.lit(0.0).alias("mw"), F.lit(1).alias("kind"),
                      "edition", "published_mw")
    w = Window.partitionBy("state").orderBy("d", "kind", "edition").rowsBetween(Window.unboundedPreceding, 0)
    both = ev.unionByName(marks).withColumn("registry_mw", F.sum("mw").over(w)).withColumn(
        "registry_units", F.sum(1 - F.col("kind")).over(w))
    out = both.where(F.col("kind") == 1).select(
        "state", "edition", F.col("d").alias("reference_date"), "published_mw", "registry_mw",
        F.col("registry_units").cast("long").alias("registry_units"))
    return out.withColumn("diff_mw", F.col("published_mw") - F.col("registry_mw")).withColumn(
        "coverage_pct", F.lit(100.0) * F.try_divide(F.col("registry_mw"), F.col("published_mw")))


def capacity_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Registry capacity cumulated to each published checkpoint, with the gap in MW and percent."""
    return reconcile_capacity(capacity.capacity_events_ingest(spark, root), capacity.load_checkpoints(spark, root))


def forecast_errors(forecasts: DataFrame, observed: DataFrame) -> DataFrame:
    """Per area and lead hour: matched hours, MAE and bias of forecast wind speed, MAE of temperature.

    Of payloads landed twice for one issue time, the highest id is kept.
    """
    latest = forecasts.groupBy("area_code", "issued_at").agg(F.max("forecast_id").alias("forecast_id"))
    f = forecasts.join(latest, ["area_code", "issued_at", "forecast_id"], "left_semi")
    lead = F.floor((F.unix_seconds("ts") - F.unix_seconds("issued_at")) / 3600).cast("int")
    f = f.withColumn("lead_hour", lead).where(F.col("lead_hour") >= 0)
    obs = observed.select("area_code", "ts", F.col("wind_speed_100m").alias("obs_speed"),
                          F.col("temperature_2m").alias("obs_temp"))
    j = f.join(obs, ["area_code", "ts"])
    e = F.col("wind_speed_100m") - F.col("obs_speed")
    return j.groupBy("area_code", "lead_hour").agg(
        F.count(F.lit(1)).alias("hours"), F.count(e).alias("speed_pairs"), F.avg(F.abs(e)).alias("speed_mae"),
        F.avg(e).alias("speed_bias"), F.avg(F.abs(F.col("temperature_2m") - F.col("obs_temp"))).alias("temperature_mae"))


def forecast_weather_error(spark: SparkSession, root: str) -> DataFrame:
    """Day-ahead forecast error of wind speed and temperature by lead hour, against landed weather."""
    return forecast_errors(forecast_flatten(spark, root), weather.weather_landing(spark, root))


# DuckDB statements of the same results, over the landed tables registered as views.
CAPACITY_RECONCILIATION_SQL = f"""
WITH ev AS ({capacity.CAPACITY_EVENTS_SQL}),
cp AS (SELECT DISTINCT state, edition, reference_date, capacity_mw FROM (SELECT DISTINCT * FROM capacity_checkpoints)),
s AS (SELECT state, effective_date AS d, capacity_added_mw AS mw, 0 AS kind, NULL::BIGINT AS edition,
             NULL::DOUBLE AS published_mw FROM ev
      UNION ALL SELECT state, reference_date, 0.0, 1, edition, capacity_mw FROM cp),
r AS (SELECT *, sum(mw) OVER (PARTITION BY state ORDER BY d, kind, edition ROWS UNBOUNDED PRECEDING) AS registry_mw,
             sum(1 - kind) OVER (PARTITION BY state ORDER BY d, kind, edition ROWS UNBOUNDED PRECEDING) AS registry_units
      FROM s)
SELECT state, edition, d AS reference_date, published_mw, registry_mw, registry_units::BIGINT AS registry_units,
       published_mw - registry_mw AS diff_mw,
       CASE WHEN published_mw = 0 THEN NULL ELSE 100.0 * registry_mw / published_mw END AS coverage_pct
FROM r WHERE kind = 1
"""

FORECAST_WEATHER_ERROR_SQL = f"""
WITH f AS ({FORECAST_FLATTEN_SQL}),
l AS (SELECT area_code, issued_at, max(forecast_id) AS forecast_id FROM f GROUP BY ALL),
k AS (SELECT f.*, floor((epoch(f.ts) - epoch(f.issued_at)) / 3600)::INTEGER AS lead_hour
      FROM f JOIN l USING (area_code, issued_at, forecast_id)),
j AS (SELECT k.*, o.wind_speed_100m AS obs_speed, o.temperature_2m AS obs_temp
      FROM k JOIN ({weather.WEATHER_LANDING_SQL}) o USING (area_code, ts) WHERE lead_hour >= 0)
SELECT area_code, lead_hour, count(*) AS hours, count(wind_speed_100m - obs_speed) AS speed_pairs,
       avg(abs(wind_speed_100m - obs_speed)) AS speed_mae, avg(wind_speed_100m - obs_speed) AS speed_bias,
       avg(abs(temperature_2m - obs_temp)) AS temperature_mae
FROM j GROUP BY area_code, lead_hour
"""
