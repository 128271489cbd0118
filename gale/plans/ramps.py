"""Ramps, the large swings of generation within hours: which ones a model foresees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gale.functions.features import FEATURES, clip01
from gale.operators.registry import LinearModel, require_model
from gale.plans.gold import FEATURE_TABLE_SQL, feature_table
from gale.plans.training import MODEL_NAME
from gale.sources.tables import load

KEYS = ["area_code"]
DIRECTIONS = {"up": 1, "down": -1}


def compare_ramps(series: DataFrame, keys: list[str], span_hours: int = 3, threshold: float = 0.2, slack_hours: int = 2) -> DataFrame:
    """Hits, misses and false alarms per series and direction.

    ``series`` has an ``observed`` and a ``predicted`` value per hour. An hour belongs to a ramp if its value differs by
    ``threshold`` or more from that exactly ``span_hours`` before; consecutive hours of one direction are one ramp. Two
    ramps match if some of their hours are ``slack_hours`` apart or less. Every step is a window over a series' own hours.
    """
    second = F.unix_seconds("ts")
    before = Window.partitionBy(*keys).orderBy(second).rangeBetween(-3600 * span_hours, -3600 * span_hours)
    change = {c: F.col(c) - F.first(c).over(before) for c in ("observed", "predicted")}

    def swings(c: str, sign: int) -> Column:
        return F.coalesce(sign * F.col(f"{c}_change") >= threshold, F.lit(False)).alias(c)

    hours = series.select(*keys, second.alias("at"), *[v.alias(f"{c}_change") for c, v in change.items()]).select(*keys, "at", F.inline(F.array(*[
        F.struct(F.lit(d).alias("direction"), *[swings(c, sign) for c in change]) for d, sign in DIRECTIONS.items()])))
    own = [*keys, "direction"]
    near = Window.partitionBy(*own).orderBy("at").rangeBetween(-3600 * slack_hours, 3600 * slack_hours)
    hours = hours.select(*own, "at", "observed", "predicted", F.max("predicted").over(near).alias("foreseen"), F.max("observed").over(near).alias("real"))
    every = hours.select(*own).distinct()

    def ramps(c: str, met: str) -> DataFrame:
        """Number of ramps of one side, and of those that the other side meets."""
        place = F.col("at") - 3600 * F.row_number().over(Window.partitionBy(*own).orderBy("at"))
        runs = hours.where(c).withColumn("run", place).groupBy(*own, "run").agg(F.max(met).alias("met"))
        return runs.groupBy(*own).agg(F.count(F.lit(1)).alias(f"{c}_ramps"), F.count_if("met").alias(f"{c}_met"))

    found = every.join(ramps("observed", "foreseen"), own, "left").join(ramps("predicted", "real"), own, "left").na.fill(0)
    return found.select(*own, "observed_ramps", "predicted_ramps", F.col("observed_met").alias("hits"),
                        (F.col("observed_ramps") - F.col("observed_met")).alias("misses"),
                        (F.col("predicted_ramps") - F.col("predicted_met")).alias("false_alarms"),
                        F.try_divide("observed_met", "observed_ramps").alias("hit_rate"))


def verify_ramps(gold: DataFrame, model: LinearModel) -> DataFrame:
    """Ramps that ``model`` foresees in the hours after its training, of rows without missing features."""
    rows = gold.dropna(subset=FEATURES)
    if model.trained_to is not None:
        rows = rows.where(F.col("ts") >= F.lit(model.trained_to).cast("timestamp"))
    return compare_ramps(rows.select(*KEYS, "ts", F.col("target_fc").alias("observed"), clip01(model.raw()).alias("predicted")), KEYS)


def ramp_verification(spark: SparkSession, root: str) -> DataFrame:
    """Whether the champion foresees ramps, per area and direction."""
    return verify_ramps(feature_table(spark, root), require_model(load(spark, root, "model_versions"), MODEL_NAME))


def _ramps_sql() -> str:
    from gale.operators.registry import model_sql, raw_sql
    return f"""WITH m AS ({model_sql(MODEL_NAME, alias='champion')}),
s AS MATERIALIZED (SELECT g.area_code, g.ts, target_fc AS observed, least(greatest({raw_sql('m', 'g')}, 0), 1) AS predicted FROM ({FEATURE_TABLE_SQL}) g, m
      WHERE g.ts >= timezone('UTC', m.trained_to) AND {' AND '.join(f'g.{f} IS NOT NULL' for f in FEATURES)}),
c AS (SELECT a.area_code, a.ts, a.observed - b.observed AS o, a.predicted - b.predicted AS p
      FROM s a LEFT JOIN s b ON a.area_code = b.area_code AND b.ts = a.ts - INTERVAL 3 HOUR),
d AS (SELECT area_code, ts, 'up' AS direction, coalesce(o >= 0.2, false) AS o, coalesce(p >= 0.2, false) AS p FROM c
      UNION ALL SELECT area_code, ts, 'down', coalesce(o <= -0.2, false), coalesce(p <= -0.2, false) FROM c),
r AS (SELECT area_code, direction, side, min(ts) AS first, max(ts) AS last FROM (
        SELECT *, ts - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY area_code, direction, side ORDER BY ts) AS run
        FROM (SELECT area_code, direction, 'o' AS side, ts FROM d WHERE o UNION ALL SELECT area_code, direction, 'p', ts FROM d WHERE p))
      GROUP BY area_code, direction, side, run),
x AS (SELECT r.*, EXISTS (SELECT 1 FROM r q WHERE q.area_code = r.area_code AND q.direction = r.direction AND q.side <> r.side
                          AND q.first <= r.last + INTERVAL 2 HOUR AND q.last >= r.first - INTERVAL 2 HOUR) AS met FROM r),
n AS (SELECT area_code, direction, count(*) FILTER (WHERE side = 'o') AS observed_ramps, count(*) FILTER (WHERE side = 'p') AS predicted_ramps,
             count(*) FILTER (WHERE side = 'o' AND met) AS hits, count(*) FILTER (WHERE side = 'p' AND NOT met) AS false_alarms FROM x GROUP BY ALL)
SELECT k.area_code, k.direction, coalesce(observed_ramps, 0) AS observed_ramps, coalesce(predicted_ramps, 0) AS predicted_ramps, coalesce(hits, 0) AS hits,
       coalesce(observed_ramps - hits, 0) AS misses, coalesce(false_alarms, 0) AS false_alarms, hits / nullif(observed_ramps, 0) AS hit_rate
FROM (SELECT DISTINCT area_code, direction FROM d) k LEFT JOIN n USING (area_code, direction)"""


# DuckDB statement of the same result, over the landed tables registered as views.
RAMP_VERIFICATION_SQL = _ramps_sql()
