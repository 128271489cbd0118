"""How single plants do beside their area, by the capacity that the registry shows in service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gale.functions.text import canon
from gale.sources.capacity import CAPACITY_EVENTS_SQL, capacity_events_ingest
from gale.sources.readings import READING_COLUMNS, WIND_READINGS_SQL, wind_readings
from gale.sources.tables import load


def capacity_in_service(events: DataFrame) -> DataFrame:
    """``plant, since, until, capacity``: each plant's megawatts in service as half-open spans of days."""
    per_day = events.groupBy(canon("plant_id").alias("plant"), F.col("effective_date").alias("since")).agg(F.sum("capacity_added_mw").alias("added"))
    by_day = Window.partitionBy("plant").orderBy("since")
    return per_day.select("plant", "since", F.lead("since").over(by_day).alias("until"), F.sum("added").over(by_day).alias("capacity"))


def daily_output(kept: DataFrame) -> DataFrame:
    """Readings with a value and their sum, per area, plant and local day."""
    return (kept.where("value is not null").groupBy("area_code", "ceg", F.to_date(F.substring("din_instante", 1, 10)).alias("day"))
            .agg(F.count(F.lit(1)).alias("hours"), F.sum("value").alias("energy")))


def compare_plants(daily: DataFrame, capacity: DataFrame) -> DataFrame:
    """Monthly capacity factor of each plant, of its area, their ratio and the plant's rank.

    Days before a plant's first unit is in service, and plants that the registry does not know, are left out.
    Units change at most daily, so readings are joined to capacity by day.
    """
    in_service = ((canon("ceg") == F.col("plant")) & (F.col("day") >= F.col("since"))
                  & (F.col("until").isNull() | (F.col("day") < F.col("until"))))
    per = (daily.join(capacity, in_service).groupBy("area_code", "ceg", F.date_format("day", "yyyy-MM").alias("month"))
           .agg(F.sum("hours").alias("hours"), F.sum("energy").cast("double").alias("energy_mwh"), F.sum(F.col("hours") * F.col("capacity")).alias("possible")))
    area = Window.partitionBy("area_code", "month")
    factors = per.withColumns({"capacity_factor": F.col("energy_mwh") / F.col("possible"),
                               "area_factor": F.sum("energy_mwh").over(area) / F.sum("possible").over(area)})
    return factors.select(
        "area_code", "ceg", "month", "hours", "energy_mwh", "capacity_factor", "area_factor",
        F.when(F.col("area_factor") > 0, F.col("capacity_factor") / F.col("area_factor")).alias("relative_factor"),
        F.rank().over(area.orderBy(F.col("capacity_factor").desc())).alias("area_rank"))


def _daily(spark: SparkSession, root: str) -> DataFrame:
    readings = load(spark, root, "plant_readings", READING_COLUMNS)
    return daily_output(wind_readings(readings, load(spark, root, "areas", ["area_code", "nom_estado"])))


def plant_performance(spark: SparkSession, root: str) -> DataFrame:
    """Each wind plant's monthly capacity factor beside that of its area."""
    return compare_plants(_daily(spark, root), capacity_in_service(capacity_events_ingest(spark, root)))


def plants_without_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Plants that report readings but have no capacity in the registry, with their readings and energy."""
    known = capacity_events_ingest(spark, root).select(canon("plant_id").alias("plant")).distinct()
    return (_daily(spark, root).join(known, canon("ceg") == F.col("plant"), "left_anti").groupBy("area_code", "ceg")
            .agg(F.sum("hours").alias("hours"), F.sum("energy").cast("double").alias("energy_mwh")))


# DuckDB statement of the monthly comparison, over the landed tables registered as views.
_KEY = r"upper(regexp_replace({}, '^\s+|\s+$', '', 'g'))"
PLANT_PERFORMANCE_SQL = f"""
WITH r AS (SELECT *, substr(din_instante, 1, 10)::DATE AS day FROM ({WIND_READINGS_SQL}) WHERE value IS NOT NULL),
e AS (SELECT {_KEY.format("plant_id")} AS plant, effective_date, capacity_added_mw FROM ({CAPACITY_EVENTS_SQL})),
d AS (SELECT DISTINCT ceg, day FROM r),
c AS (SELECT d.ceg, d.day, sum(capacity_added_mw) AS capacity FROM d JOIN e ON {_KEY.format("d.ceg")} = e.plant AND e.effective_date <= d.day GROUP BY ALL),
m AS (SELECT area_code, ceg, substr(din_instante, 1, 7) AS month, count(*) AS hours, sum(value)::DOUBLE AS energy_mwh, sum(capacity) AS possible
      FROM r JOIN c USING (ceg, day) GROUP BY ALL),
f AS (SELECT *, energy_mwh / possible AS capacity_factor,
             sum(energy_mwh) OVER (PARTITION BY area_code, month) / sum(possible) OVER (PARTITION BY area_code, month) AS area_factor FROM m)
SELECT area_code, ceg, month, hours, energy_mwh, capacity_factor, area_factor,
       CASE WHEN area_factor > 0 THEN capacity_factor / area_factor END AS relative_factor,
       rank() OVER (PARTITION BY area_code, month ORDER BY round(capacity_factor, 12) DESC)::INTEGER AS area_rank
FROM f
"""
