"""Landed day-ahead forecast payloads: local wall-clock arrays to hourly UTC rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.sources.tables import load
from gale.sources.weather import WEATHER_VALUES


def flatten_forecasts(payloads: DataFrame) -> DataFrame:
    """One row per forecast element; a payload whose arrays differ in length is rejected whole.

    ``hourly.time`` holds ``YYYY-MM-DDTHH:MM`` in the payload's own zone; it becomes a UTC instant, and
    ``lead_day`` counts its local days from 1, the day of the payload's first hour.
    """
    n = F.size("hourly.time")
    whole = payloads.where((F.size("hourly.wind_speed_100m") == n) & (F.size("hourly.wind_direction_100m") == n)
                           & (F.size("hourly.temperature_2m") == n))
    rows = whole.select("forecast_id", "area_code", "issued_at", "timezone", F.try_to_date(F.try_element_at("hourly.time", F.lit(1)).substr(1, 10)).alias("first_day"), F.inline(F.arrays_zip(
        F.col("hourly.time").alias("time"), *[F.col(f"hourly.{c}").alias(c) for c in WEATHER_VALUES])))
    local = F.try_to_timestamp(F.col("time"), F.lit("yyyy-MM-dd'T'HH:mm"))
    return rows.select("forecast_id", "area_code", "issued_at", F.to_utc_timestamp(local, F.col("timezone")).alias("ts"),
                       *WEATHER_VALUES, (F.datediff(F.to_date(local), F.col("first_day")) + 1).alias("lead_day"))


def forecast_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Hourly UTC forecast rows per area and issue."""
    return flatten_forecasts(load(spark, root, "forecast_payloads")).drop("lead_day")


# DuckDB statement of the flattened forecasts (zone names resolved by DuckDB's time-zone support).
FORECAST_FLATTEN_SQL = """
SELECT forecast_id, area_code, timezone('UTC', issued_at) AS issued_at,
       timezone('UTC', timezone(tz, strptime(hourly.time[i + 1], '%Y-%m-%dT%H:%M'))) AS ts,
       hourly.temperature_2m[i + 1] AS temperature_2m, hourly.wind_speed_100m[i + 1] AS wind_speed_100m,
       hourly.wind_direction_100m[i + 1] AS wind_direction_100m
FROM (SELECT *, timezone AS tz, unnest(range(len(hourly.time))) AS i FROM forecast_payloads
      WHERE len(hourly.time) = len(hourly.wind_speed_100m) AND len(hourly.time) = len(hourly.wind_direction_100m)
        AND len(hourly.time) = len(hourly.temperature_2m))
"""
