"""Landed hourly weather responses: flatten, choose the latest payload per hour, apply the weather contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.sources.tables import load

WEATHER_VALUES = ("temperature_2m", "wind_speed_100m", "wind_direction_100m")

# Weather contract: inclusive bounds of each value (degrees C, m/s, degrees).
WEATHER_BOUNDS = {
    "temperature_2m": (-50.0, 60.0),
    "wind_speed_100m": (0.0, 200.0),
    "wind_direction_100m": (0.0, 360.0),
}


def is_whole(payloads: DataFrame) -> F.Column:
    """Each array holds exactly one element per interval of ``[start, end)``."""
    span = F.col("end") - F.col("start")
    checks = [F.size(c).cast("long") * F.col("interval") == span for c in WEATHER_VALUES]
    return F.coalesce(checks[0] & checks[1] & checks[2], F.lit(False))


def flatten_payloads(payloads: DataFrame, keys: tuple[str, ...] = ("area_code",)) -> DataFrame:
    """One row per element of every whole payload: ``ts = start + i * interval`` (UTC)."""
    whole = payloads.where(is_whole(payloads))
    exploded = whole.select(
        *keys, "payload_id", "fetched_at", "start", "interval",
        F.posexplode(F.arrays_zip(*WEATHER_VALUES)).alias("i", "v"))
    return exploded.select(
        *keys, "payload_id", "fetched_at",
        F.timestamp_seconds(F.col("start") + F.col("i") * F.col("interval")).alias("ts"),
        *[F.col(f"v.{c}").alias(c) for c in WEATHER_VALUES])


def latest_hours(flat: DataFrame, keys: tuple[str, ...] = ("area_code",)) -> DataFrame:
    """Per series and hour, the values of the payload fetched last (then the highest id).

    An earlier payload is never a fallback, even when the chosen hour later fails the contract.
    """
    best = F.max(F.struct("fetched_at", "payload_id", *WEATHER_VALUES)).alias("_b")
    return (flat.groupBy(*keys, "ts").agg(best)
            .select(*keys, "ts", "_b.payload_id", *[F.col(f"_b.{c}").alias(c) for c in WEATHER_VALUES]))


def weather_violations() -> F.Column:
    """Names of the weather rules an hour breaks (empty when it is valid)."""
    rules = []
    for c, (lo, hi) in WEATHER_BOUNDS.items():
        rules.append(F.when(F.col(c).isNull(), F.lit(f"{c}_null")))
        rules.append(F.when(~F.col(c).between(lo, hi), F.lit(f"{c}_range")))
    return F.filter(F.array(*rules), lambda r: r.isNotNull())


def land_weather(payloads: DataFrame, keys: tuple[str, ...] = ("area_code",)) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``(hourly, quarantined_hours, ragged_payloads)``."""
    chosen = latest_hours(flatten_payloads(payloads, keys), keys).withColumn("violations", weather_violations())
    good = chosen.where(F.size("violations") == 0).select(*keys, "ts", *WEATHER_VALUES)
    bad = chosen.where(F.size("violations") > 0)
    ragged = payloads.where(~is_whole(payloads)).select(*keys, "payload_id", "start", "end", "interval", "fetched_at")
    return good, bad, ragged


PAYLOAD_COLUMNS = ["payload_id", "area_code", "start", "end", "interval", "fetched_at", *WEATHER_VALUES]


def load_payloads(spark: SparkSession, root: str, since_epoch: int | None = None,
                  until_epoch: int | None = None) -> DataFrame:
    """Payloads overlapping ``[since_epoch, until_epoch)``; the bounds on ``start``/``end`` reach the scan.

    Every payload holding an hour of the range is kept, so the latest-fetch choice per hour is
    the same as over the whole table.
    """
    df = load(spark, root, "weather_payloads", PAYLOAD_COLUMNS)
    if since_epoch is not None:
        df = df.where(F.col("end") > since_epoch)
    if until_epoch is not None:
        df = df.where(F.col("start") < until_epoch)
    return df


def weather_landing(spark: SparkSession, root: str, since_epoch: int | None = None,
                    until_epoch: int | None = None) -> DataFrame:
    """Validated hourly weather per area (optionally only hours in ``[since_epoch, until_epoch)``)."""
    good = land_weather(load_payloads(spark, root, since_epoch, until_epoch))[0]
    if since_epoch is not None:
        good = good.where(F.col("ts") >= F.timestamp_seconds(F.lit(since_epoch)))
    if until_epoch is not None:
        good = good.where(F.col("ts") < F.timestamp_seconds(F.lit(until_epoch)))
    return good


def write_weather(spark: SparkSession, root: str, out: str) -> dict:
    """Write the hourly weather table and both quarantines under a new folder ``out``; return their row counts."""
    good, bad, ragged = land_weather(load(spark, root, "weather_payloads", PAYLOAD_COLUMNS))
    good.write.mode("errorifexists").parquet(f"{out}/weather_hourly")
    bad.write.mode("errorifexists").parquet(f"{out}/weather_quarantine_hours")
    ragged.write.mode("errorifexists").parquet(f"{out}/weather_quarantine_payloads")
    read = spark.read.parquet
    return {name: read(f"{out}/{name}").count()
            for name in ("weather_hourly", "weather_quarantine_hours", "weather_quarantine_payloads")}


# DuckDB statement of the validated hourly weather, over the landed tables registered as views.
WEATHER_LANDING_SQL = """
SELECT area_code, ts, temperature_2m, wind_speed_100m, wind_direction_100m FROM (
  SELECT area_code, make_timestamp((start + i * "interval")::BIGINT * 1000000) AS ts,
         temperature_2m[i + 1] AS temperature_2m, wind_speed_100m[i + 1] AS wind_speed_100m,
         wind_direction_100m[i + 1] AS wind_direction_100m,
         row_number() OVER (PARTITION BY area_code, start + i * "interval"
                            ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM (SELECT *, unnest(range(len(wind_speed_100m))) AS i FROM weather_payloads
        WHERE len(temperature_2m) * "interval" = "end" - start
          AND len(wind_speed_100m) * "interval" = "end" - start
          AND len(wind_direction_100m) * "interval" = "end" - start)
) WHERE rn = 1
  AND temperature_2m BETWEEN -50 AND 60 AND wind_speed_100m BETWEEN 0 AND 200
  AND wind_direction_100m BETWEEN 0 AND 360
"""
