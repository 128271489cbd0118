"""Batch scoring of hourly weather with a registered model, day-ahead views and scoring parity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.functions.features import clip01, cyclic, wind_temp_ratio
from gale.operators.asof import asof_join
from gale.operators.contracts import count_violations
from gale.operators.metrics import finite
from gale.operators.registry import LinearModel, require_model
from gale.operators.windows import rolling_mean
from gale.plans.gold import FEATURE_TABLE_SQL, feature_table
from gale.sources.capacity import capacity_intervals, load_checkpoints
from gale.sources.forecast import FORECAST_FLATTEN_SQL, forecast_flatten
from gale.sources.tables import load

MODEL_NAME = "wind_fc_stack"

# Request contract: inclusive bounds of each value (m/s, degrees, degrees C).
REQUEST_BOUNDS = {"wind_speed_100m": (0.0, 150.0), "wind_direction_100m": (0.0, 360.0), "temperature_2m": (10.0, 45.0)}


def invalid_request() -> Column:
    bad = F.lit(False)
    for c, (lo, hi) in REQUEST_BOUNDS.items():
        bad = bad | F.col(c).isNull() | ~F.col(c).between(lo, hi)
    return bad


def validate_batches(requests: DataFrame) -> DataFrame:
    """Per batch: its area, rows, invalid rows and whether it is accepted (no invalid row)."""
    return requests.groupBy("batch_id").agg(
        F.min("area_code").alias("area_code"), F.count(F.lit(1)).alias("rows"),
        F.count_if(invalid_request()).alias("invalid_rows")).withColumn("accepted", F.col("invalid_rows") == 0)


def request_rule_violations(requests: DataFrame) -> DataFrame:
    """The same contract as named rules per batch, for reports."""
    rules = {f"{c}_present": F.col(c).isNull() for c in REQUEST_BOUNDS}
    rules.update({f"{c}_range": ~F.col(c).between(lo, hi) for c, (lo, hi) in REQUEST_BOUNDS.items()})
    return count_violations(requests, ["batch_id"], rules)


def request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each scoring batch checked against the request contract."""
    return validate_batches(load(spark, root, "scoring_requests"))


def score_rows(rows: DataFrame, model: LinearModel, intervals: DataFrame, group: list[str]) -> DataFrame:
    """Features from the rows of each ``group`` only, clipped model output and MW from capacity at that hour.

    ``rows`` carries ``area_code``, ``ts`` and the three weather values.
    """
    feats = rows.select("*", wind_temp_ratio().alias("wind_temp_ratio"),
                        *[c.alias(n) for n, c in cyclic("ts").items()],
                        rolling_mean("wind_speed_100m", group).alias("wind_speed_roll_mean_3h"))
    fc = clip01(model.raw())
    scored = feats.withColumn("predicted_fc", fc)
    cap = asof_join(scored, intervals, values=("capacity_mw",))
    return cap.withColumn("predicted_mw", F.col("predicted_fc") * F.col("capacity_mw"))


def score_requests(requests: DataFrame, model: LinearModel, checkpoints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(predictions of accepted batches, rejected batches)``.

    Predictions stay on their own request rows whatever the batch order; repeated hours get
    their own rows.
    """
    checks = validate_batches(requests)
    accepted = requests.join(checks.where(F.col("accepted")).select("batch_id"), "batch_id", "left_semi")
    rows = accepted.withColumnRenamed("date", "ts")
    scored = score_rows(rows, model, capacity_intervals(checkpoints), ["batch_id"])
    out = scored.select("request_id", "batch_id", "area_code", F.col("ts").alias("date"), "predicted_fc", "predicted_mw")
    return out, checks.where(~F.col("accepted"))


def score_batch(spark: SparkSession, root: str, name: str = MODEL_NAME, version: int | None = None) -> DataFrame:
    """Predictions for every request of every accepted batch."""
    model = require_model(load(spark, root, "model_versions"), name, version, alias="champion")
    reqs = load(spark, root, "scoring_requests")
    return score_requests(reqs, model, load_checkpoints(spark, root))[0]


def forecast_next_day(spark: SparkSession, root: str, as_of: str = "2026-10-10 12:00:00", n: int = 24,
                      name: str = MODEL_NAME, version: int | None = None) -> DataFrame:
    """Per area: the latest forecast issued by ``as_of``, its next ``n`` hours scored as one batch,
    and energy, mean capacity factor, peak and mean wind of those hours."""
    from pyspark.sql import Window

    model = require_model(load(spark, root, "model_versions"), name, version, alias="champion")
    at = F.lit(as_of).cast("timestamp")
    flat = forecast_flatten(spark, root)
    issues = (flat.select("area_code", "forecast_id", "issued_at").distinct().where(F.col("issued_at") <= at)
              .groupBy("area_code").agg(F.max(F.struct("issued_at", "forecast_id")).alias("_l"))
              .select("area_code", F.col("_l.forecast_id").alias("forecast_id")))
    rows = flat.join(issues, ["area_code", "forecast_id"], "left_semi").where(F.col("ts") >= at)
    w = Window.partitionBy("area_code").orderBy("ts")
    rows = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
    scored = score_rows(rows, model, capacity_intervals(load_checkpoints(spark, root)), ["area_code"])
    day = scored.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("hours"),
        (F.sum("predicted_mw") / 1000.0).alias("energy_gwh"), (F.avg("predicted_fc") * 100.0).alias("mean_fc_pct"),
        F.max("predicted_mw").alias("peak_mw"), F.avg("wind_speed_100m").alias("mean_wind_speed"))
    # A forecast with no hour left still has its row.
    return issues.join(day, "area_code", "left").select(
        "area_code", "forecast_id", F.coalesce("hours", F.lit(0)).alias("hours"),
        "energy_gwh", "mean_fc_pct", "peak_mw", "mean_wind_speed")


def parity(gold: DataFrame, left: LinearModel, right: LinearModel, keys: list[str] | None = None,
           fc_tol: float = 1e-12, mw_tol: float = 1e-9) -> DataFrame:
    """Do two models give the same clipped scores on the same rows? Both are scored in one scan."""
    keys = keys or ["area_code"]
    s = gold.select(*keys, clip01(left.raw()).alias("fl"), clip01(right.raw()).alias("fr"), "capacity_mw")
    s = s.withColumn("ml", F.col("fl") * F.col("capacity_mw")).withColumn("mr", F.col("fr") * F.col("capacity_mw"))
    ok = F.lit(True)
    for fc, mw in (("fl", "ml"), ("fr", "mr")):
        ok = ok & finite(F.col(fc)) & (F.col(fc) >= 0) & (F.col(fc) <= 1) & finite(F.col(mw)) & (F.col(mw) >= 0)
    per = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.abs(F.col("fl") - F.col("fr"))).alias("max_abs_diff_fc"),
        F.max(F.abs(F.col("ml") - F.col("mr"))).alias("max_abs_diff_mw"), F.bool_and(F.coalesce(ok, F.lit(False))).alias("valid"))
    return per.withColumn("parity", F.col("valid") & F.coalesce((F.col("max_abs_diff_fc") <= fc_tol)
                                                                 & (F.col("max_abs_diff_mw") <= mw_tol), F.lit(False)))


def prediction_parity(spark: SparkSession, root: str, left: tuple[str, int] = (MODEL_NAME, 4),
                      right: tuple[str, int] = (MODEL_NAME, 6)) -> DataFrame:
    """Score parity of two registered versions (a model and its restored copy) on the gold rows."""
    models = load(spark, root, "model_versions")
    lm = require_model(models, left[0], left[1])
    rm = require_model(models, right[0], right[1])
    return parity(feature_table(spark, root), lm, rm)


# DuckDB statements of the same results, over the landed tables registered as views.
REQUEST_VALIDATION_SQL = """
SELECT batch_id, min(area_code) AS area_code, count(*) AS rows,
       count(*) FILTER (WHERE temperature_2m IS NULL OR wind_speed_100m IS NULL OR wind_direction_100m IS NULL
         OR wind_speed_100m NOT BETWEEN 0 AND 150 OR wind_direction_100m NOT BETWEEN 0 AND 360
         OR temperature_2m NOT BETWEEN 10 AND 45) AS invalid_rows,
       count(*) FILTER (WHERE temperature_2m IS NULL OR wind_speed_100m IS NULL OR wind_direction_100m IS NULL
         OR wind_speed_100m NOT BETWEEN 0 AND 150 OR wind_direction_100m NOT BETWEEN 0 AND 360
         OR temperature_2m NOT BETWEEN 10 AND 45) = 0 AS accepted
FROM scoring_requests GROUP BY batch_id
"""


def _scored_sql(rows_sql: str, part: str, model: str) -> str:
    """DuckDB scoring of weather rows (area_code, ts, values) with features per ``part``."""
    from gale.operators.registry import raw_sql
    from gale.sources.capacity import CAPACITY_INTERVALS_SQL
    return f"""WITH r AS ({rows_sql}), m AS ({model}),
f AS (SELECT r.*,
  CASE WHEN temperature_2m + 0.1 = 0 THEN NULL ELSE wind_speed_100m / (temperature_2m + 0.1) END AS wind_temp_ratio,
  sin(2 * pi() * hour(ts) / 24.0) AS hour_sin, cos(2 * pi() * hour(ts) / 24.0) AS hour_cos,
  sin(2 * pi() * month(ts) / 12.0) AS month_sin, cos(2 * pi() * month(ts) / 12.0) AS month_cos,
  avg(wind_speed_100m) OVER (PARTITION BY {part} ORDER BY epoch_us(ts)
                             RANGE BETWEEN 10799999999 PRECEDING AND CURRENT ROW) AS wind_speed_roll_mean_3h
  FROM r),
p AS (SELECT f.*, {raw_sql('m', 'f')} AS raw FROM f, m),
c AS (SELECT p.*, CASE WHEN raw IS NULL OR isnan(raw) THEN NULL ELSE least(greatest(raw, 0), 1) END AS predicted_fc,
             iv.capacity_mw
      FROM p LEFT JOIN ({CAPACITY_INTERVALS_SQL}) iv
      ON p.area_code = iv.state AND p.ts >= iv.valid_from AND (iv.valid_to IS NULL OR p.ts < iv.valid_to))
SELECT *, predicted_fc * capacity_mw AS predicted_mw FROM c"""


def _score_batch_sql() -> str:
    from gale.operators.registry import model_sql
    rows = f"""SELECT request_id, batch_id, area_code, timezone('UTC', date) AS ts, temperature_2m, wind_speed_100m,
       wind_direction_100m FROM scoring_requests
WHERE batch_id IN (SELECT batch_id FROM ({REQUEST_VALIDATION_SQL}) WHERE accepted)"""
    s = _scored_sql(rows, "batch_id", model_sql(MODEL_NAME, alias="champion"))
    return f"SELECT request_id, batch_id, area_code, ts AS date, predicted_fc, predicted_mw FROM ({s})"


SCORE_BATCH_SQL = _score_batch_sql()


def _next_day_sql(as_of: str = "2026-10-10 12:00:00", n: int = 24) -> str:
    from gale.operators.registry import model_sql
    at = f"TIMESTAMP '{as_of}'"
    rows = f"""WITH fl AS ({FORECAST_FLATTEN_SQL}),
l AS (SELECT area_code, arg_max(forecast_id, (issued_at, forecast_id)) AS forecast_id FROM fl
      WHERE issued_at <= {at} GROUP BY area_code)
SELECT * FROM (SELECT fl.*, row_number() OVER (PARTITION BY fl.area_code ORDER BY ts) AS rk
               FROM fl JOIN l USING (area_code, forecast_id) WHERE ts >= {at}) WHERE rk <= {n}"""
    s = _scored_sql(rows, "area_code", model_sql(MODEL_NAME, alias="champion"))
    return f"""SELECT area_code, min(forecast_id) AS forecast_id, count(*) AS hours, sum(predicted_mw) / 1000.0 AS energy_gwh,
       avg(predicted_fc) * 100.0 AS mean_fc_pct, max(predicted_mw) AS peak_mw, avg(wind_speed_100m) AS mean_wind_speed
FROM ({s}) GROUP BY area_code"""


FORECAST_NEXT_DAY_SQL = _next_day_sql()


def _parity_sql(lv: int = 4, rv: int = 6) -> str:
    from gale.operators.registry import model_sql, raw_sql
    return f"""WITH g AS ({FEATURE_TABLE_SQL}), a AS ({model_sql(MODEL_NAME, lv)}), b AS ({model_sql(MODEL_NAME, rv)}),
s AS (SELECT g.area_code, g.capacity_mw, {raw_sql('a', 'g')} AS ra, {raw_sql('b', 'g')} AS rb FROM g, a, b),
c AS (SELECT *, CASE WHEN ra IS NULL OR isnan(ra) THEN NULL ELSE least(greatest(ra, 0), 1) END AS fl,
                CASE WHEN rb IS NULL OR isnan(rb) THEN NULL ELSE least(greatest(rb, 0), 1) END AS fr FROM s),
d AS (SELECT *, fl * capacity_mw AS ml, fr * capacity_mw AS mr FROM c)
SELECT area_code, count(*) AS rows, max(abs(fl - fr)) AS max_abs_diff_fc, max(abs(ml - mr)) AS max_abs_diff_mw,
       bool_and(coalesce(fl BETWEEN 0 AND 1 AND fr BETWEEN 0 AND 1 AND isfinite(ml) AND isfinite(mr)
                         AND ml >= 0 AND mr >= 0, false)) AS valid,
       bool_and(coalesce(fl BETWEEN 0 AND 1 AND fr BETWEEN 0 AND 1 AND isfinite(ml) AND isfinite(mr)
                         AND ml >= 0 AND mr >= 0, false))
         AND coalesce(max(abs(fl - fr)) <= 1e-12 AND max(abs(ml - mr)) <= 1e-9, false) AS parity
FROM d GROUP BY area_code"""


PREDICTION_PARITY_SQL = _parity_sql()
