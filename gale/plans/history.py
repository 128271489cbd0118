"""Monitoring and promotion seen over time: what each review could know, and which model held when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gale.functions.timecols import LOCAL_TZ, local_day
from gale.operators.registry import LinearModel, raw_sql, registered_models, require_model
from gale.operators.runs import store_runs
from gale.plans.monitoring import END_DAY, EXECUTION_ID, HOURLY_COMPARISON_SQL, MODEL_NAME, START_DAY, compare_hourly, local_day_range, partial_snapshot
from gale.plans.training import TRAIN_OOT_DATASETS_SQL, oot_rows
from gale.session import cut_lineage, run_folder
from gale.sources.readings import WIND_READINGS_SQL, load_readings, wind_readings
from gale.sources.tables import load

KEYS = ["area_code"]
FIRST_REVIEW, LAST_REVIEW = "2026-10-02", "2026-10-19"


def landed_truth(kept: DataFrame) -> DataFrame:
    """When the truth of each hour was complete: the landing of its last kept reading."""
    return kept.groupBy(*KEYS, "ts").agg(F.max("landed").alias("landed"))


def replay_reviews(compared: DataFrame, landed: DataFrame, baseline_nmae_pct: float, first: str = FIRST_REVIEW, last: str = LAST_REVIEW,
                   threshold_pp: float = 2.0, tz: str = LOCAL_TZ) -> DataFrame:
    """Every area's state at each local midnight from ``first`` to ``last``, as it could be known then.

    ``compared`` has monitored hours with their errors, ``landed`` when their truth was there. An hour is seen in
    the reviews after it and counts as valid from the first review after its truth landed. Each hour adds to these
    two reviews only; running sums over the reviews give the rest.
    """
    def review_after(instant: Column) -> Column:
        """The first midnight at or after an instant."""
        day = local_day(instant, tz)
        return F.when(F.to_utc_timestamp(day.cast("timestamp"), tz) == instant, day).otherwise(F.date_add(day, 1))

    seen = F.greatest(F.date_add("local_day", 1), F.lit(first).cast("date"))
    valid = F.when(F.col("truth_valid") & F.col("landed").isNotNull(), F.greatest("seen", review_after(F.col("landed"))))
    # Hours, days and areas are all taken from these rows.
    rows = cut_lineage(compared.join(landed, [*KEYS, "ts"], "left").withColumn("seen", seen).select(
        *KEYS, "local_day", "seen", valid.alias("valid"), "absolute_error_mw", "capacity_mw"))
    events = rows.select(*KEYS, F.inline(F.array(
        F.struct(F.col("seen").alias("review_day"), F.lit(1).alias("hours"), F.lit(0).alias("valid_hours"), F.lit(0.0).alias("error"),
                 F.lit(None).cast("double").alias("capacity"), F.lit(0).alias("complete")),
        F.struct(F.col("valid").alias("review_day"), F.lit(0).alias("hours"), F.lit(1).alias("valid_hours"),
                 F.col("absolute_error_mw").alias("error"), F.col("capacity_mw").alias("capacity"), F.lit(0).alias("complete")))))
    # A day is complete from the review at which its last hour is valid.
    days = (rows.groupBy(*KEYS, "local_day").agg(F.count("valid").alias("n"), F.max("valid").alias("review_day")).where("n = 24")
            .select(*KEYS, "review_day", F.lit(0).alias("hours"), F.lit(0).alias("valid_hours"), F.lit(0.0).alias("error"),
                    F.lit(None).cast("double").alias("capacity"), F.lit(1).alias("complete")))
    span = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    grid = rows.select(*KEYS).distinct().select(*KEYS, F.explode(span).alias("review_day"))
    per = events.unionByName(days).groupBy(*KEYS, "review_day").agg(
        *[F.sum(c).alias(c) for c in ("hours", "valid_hours", "error", "complete")], F.max("capacity").alias("capacity"))
    so_far = Window.partitionBy(*KEYS).orderBy("review_day").rowsBetween(Window.unboundedPreceding, 0)
    run = grid.join(per, [*KEYS, "review_day"], "left").select(
        *KEYS, "review_day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("hours", "valid_hours", "error", "complete")],
        F.max("capacity").over(so_far).alias("capacity")).where("hours > 0")
    status = (F.when(F.col("valid_hours") == F.col("hours"), "AVAILABLE").when(F.col("valid_hours") == 0, "UNAVAILABLE_GROUND_TRUTH")
              .otherwise("PARTIAL_GROUND_TRUTH"))
    current = F.when(F.col("valid_hours") > 0, F.lit(100.0) * F.try_divide(F.col("error") / F.col("valid_hours"), F.col("capacity")))
    delta = current - F.lit(baseline_nmae_pct)
    return run.select(*KEYS, "review_day", "hours", "valid_hours", F.col("complete").alias("complete_days"), status.alias("status"),
                      current.alias("current_nmae_pct"), delta.alias("delta_pp"), (delta >= threshold_pp).alias("drift"))


def monitoring_history_job(spark: SparkSession, root: str, store: str, first: str = FIRST_REVIEW, last: str = LAST_REVIEW,
                           start_day: str = START_DAY, end_day: str = END_DAY, name: str = MODEL_NAME, version: int | None = None) -> str:
    """Replay the reviews of a monitored window and add each, as a run of its own, to ``store``; return the table's path."""
    model = require_model(load(spark, root, "model_versions"), name, version, alias="champion")
    until = local_day_range(start_day, end_day)[1][1]
    kept = wind_readings(load_readings(spark, root, f"{start_day} 00:00:00", until), load(spark, root, "areas", ["area_code", "nom_estado"]))
    compared = compare_hourly(partial_snapshot(spark, root, start_day, end_day), model, EXECUTION_ID)
    reviews = replay_reviews(compared, landed_truth(kept), model.oot_nmae_pct, first, last)
    run_at = F.to_utc_timestamp(F.col("review_day").cast("timestamp"), LOCAL_TZ)
    stamped = reviews.withColumns({"execution_id": F.concat(F.lit("review-"), F.col("review_day").cast("string")), "run_at": run_at})
    store_runs(stamped, store, "reviews")
    return f"{store}/reviews"


def monitoring_history(spark: SparkSession, root: str) -> DataFrame:
    """Coverage, error and drift of each area as every daily review saw them while truth was still landing."""
    path = monitoring_history_job(spark, root, run_folder(spark, "reviews"))
    return spark.read.parquet(path).drop("execution_id", "run_at")


def replay_promotions(rows: DataFrame, models: list[LinearModel], tolerance_pp: float = 0.05) -> DataFrame:
    """Let every registered version of each model name challenge the champion of its time, per area, on the same rows.

    All versions are scored in one aggregate. Each area then carries its champion through the versions in order: the
    first is promoted, a later one if its error is strictly lower, or if it has fewer features and is within tolerance.
    """
    def mae(m: LinearModel) -> Column:
        return F.avg(F.abs(F.col("wind_generation_mw") - m.ordered().raw() * F.col("capacity_mw")))

    def scored(m: LinearModel, n: int) -> Column:
        return F.struct(F.lit(m.model_id).cast("long").alias("id"), F.lit(m.version).cast("int").alias("version"),
                        F.lit(len(m.features)).alias("features"), F.col(f"mae_{n}").alias("mae"))

    per = rows.groupBy(*KEYS).agg(F.max("capacity_mw").alias("capacity"), *[mae(m).alias(f"mae_{n}") for n, m in enumerate(models)])
    names = {m.model_name: sorted((n for n, o in enumerate(models) if o.model_name == m.model_name),
                                  key=lambda n: (models[n].version, models[n].model_id)) for m in models}
    lists = per.select(*KEYS, "capacity", F.inline(F.array(*[
        F.struct(F.lit(name).alias("model_name"), F.array(*[scored(models[n], n) for n in order]).alias("versions")) for name, order in names.items()])))
    version = "struct<id: bigint, version: int, features: int, mae: double>"
    start = F.struct(F.lit(None).cast(version).alias("champion"),
                     F.array().cast(f"array<struct<challenger: {version}, champion: {version}, reason: string>>").alias("log"))

    def challenge(state: Column, new: Column) -> Column:
        old = state["champion"]
        nearly = F.lit(100.0) * F.try_divide(new["mae"] - old["mae"], F.col("capacity")) <= tolerance_pp
        reason = (F.when(old.isNull(), "FIRST_CHAMPION").when(new["mae"] < old["mae"], "MAE_IMPROVED_SAME_OOT")
                  .when((new["features"] < old["features"]) & nearly, "PARSIMONY_WITHIN_NMAE_TOLERANCE_SAME_OOT").otherwise("REJECTED"))
        step = F.struct(new.alias("challenger"), old.alias("champion"), reason.alias("reason"))
        return F.struct(F.when(reason == "REJECTED", old).otherwise(new).alias("champion"), F.concat(state["log"], F.array(step)).alias("log"))

    log = lists.select(*KEYS, "model_name", "capacity", F.inline(F.aggregate("versions", start, challenge)["log"]))
    delta = F.col("challenger.mae") - F.col("champion.mae")
    return log.select(
        *KEYS, "model_name", F.col("challenger.id").alias("challenger_id"), F.col("challenger.version").alias("challenger_version"),
        F.col("champion.id").alias("champion_id"), F.col("champion.version").alias("champion_version"), "reason",
        F.when(F.col("reason") == "REJECTED", "REJECT").otherwise("PROMOTE").alias("decision"),
        F.col("champion.mae").alias("champion_mae_mw"), F.col("challenger.mae").alias("challenger_mae_mw"),
        delta.alias("delta_mae_mw"), (F.lit(100.0) * F.try_divide(delta, F.col("capacity"))).alias("delta_nmae_pct"))


def promotion_history_job(spark: SparkSession, root: str, log_path: str, decided_at: str) -> None:
    """Replay all promotions on the out-of-time month and append each decision to the log at ``log_path``."""
    decisions = replay_promotions(oot_rows(spark, root), registered_models(load(spark, root, "model_versions")))
    decisions.withColumn("decided_at", F.lit(decided_at).cast("timestamp")).write.mode("append").parquet(log_path)


def promotion_history(spark: SparkSession, root: str) -> DataFrame:
    """Per area and registered version: the champion that it met, the outcome and both errors."""
    log = run_folder(spark, "promotions")
    promotion_history_job(spark, root, log, dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"))
    return spark.read.parquet(log).drop("decided_at")


# DuckDB statements of the same results, over the landed tables registered as views.
MONITORING_HISTORY_SQL = f"""
WITH h AS ({HOURLY_COMPARISON_SQL}), m AS (SELECT oot_nmae_pct FROM model_versions WHERE model_name = '{MODEL_NAME}' AND alias = 'champion'
                                           ORDER BY version DESC, model_id DESC LIMIT 1),
l AS (SELECT k.area_code, k.ts, max(timezone('UTC', p.dat_carga)) AS landed
      FROM ({WIND_READINGS_SQL}) k JOIN (SELECT ceg, din_instante, arg_min(dat_carga, (arquivo_mes, dat_carga)) AS dat_carga
                                         FROM plant_readings GROUP BY ALL) p USING (ceg, din_instante) GROUP BY ALL),
d AS (SELECT unnest(generate_series(DATE '{FIRST_REVIEW}', DATE '{LAST_REVIEW}', INTERVAL 1 DAY))::DATE AS review_day),
r AS (SELECT h.*, d.review_day, truth_valid AND landed <= d.review_day + INTERVAL 3 HOUR AS ok
      FROM h LEFT JOIN l USING (area_code, ts) JOIN d ON h.ts < d.review_day + INTERVAL 3 HOUR),
days AS (SELECT area_code, review_day, count(*) AS complete_days FROM (
           SELECT area_code, review_day, local_day FROM r WHERE ok GROUP BY ALL HAVING count(*) = 24) GROUP BY ALL),
a AS (SELECT area_code, review_day, count(*) AS hours, count(*) FILTER (WHERE ok) AS valid_hours,
             100 * avg(absolute_error_mw) FILTER (WHERE ok) / max(capacity_mw) FILTER (WHERE ok) AS current_nmae_pct FROM r GROUP BY ALL)
SELECT a.area_code, a.review_day, hours, valid_hours, coalesce(complete_days, 0) AS complete_days,
       CASE WHEN valid_hours = hours THEN 'AVAILABLE' WHEN valid_hours = 0 THEN 'UNAVAILABLE_GROUND_TRUTH' ELSE 'PARTIAL_GROUND_TRUTH' END AS status,
       current_nmae_pct, current_nmae_pct - oot_nmae_pct AS delta_pp, current_nmae_pct - oot_nmae_pct >= 2 AS drift
FROM a LEFT JOIN days USING (area_code, review_day), m
"""

PROMOTION_HISTORY_SQL = f"""
WITH RECURSIVE g AS (SELECT * FROM ({TRAIN_OOT_DATASETS_SQL}) WHERE split = 'OOT'),
m AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version, model_id) AS place FROM model_versions),
s AS MATERIALIZED (
  SELECT area_code, m.model_name, m.model_id AS id, m.version::INTEGER AS version, m.place, len(m.features) AS features,
         avg(abs(wind_generation_mw - {raw_sql('m', 'g')} * capacity_mw)) AS mae, max(capacity_mw) AS capacity FROM g, m GROUP BY ALL),
c AS (
  SELECT s.*, NULL::BIGINT AS old_id, NULL::INTEGER AS old_version, NULL::DOUBLE AS old_mae, 'FIRST_CHAMPION' AS reason,
         id AS now_id, version AS now_version, mae AS now_mae, features AS now_features FROM s WHERE place = 1
  UNION ALL
  SELECT q.area_code, q.model_name, q.id, q.version, q.place, q.features, q.mae, q.capacity, old_id, q.old_version, q.old_mae, reason,
         if(reason = 'REJECTED', old_id, id), if(reason = 'REJECTED', old_version, version), if(reason = 'REJECTED', old_mae, mae),
         if(reason = 'REJECTED', old_features, features)
  FROM (SELECT s.*, c.now_id AS old_id, c.now_version AS old_version, c.now_mae AS old_mae,
               CASE WHEN round(s.mae, 9) < round(c.now_mae, 9) THEN 'MAE_IMPROVED_SAME_OOT'
                    WHEN s.features < c.now_features AND 100 * (s.mae - c.now_mae) / s.capacity <= 0.05
                      THEN 'PARSIMONY_WITHIN_NMAE_TOLERANCE_SAME_OOT' ELSE 'REJECTED' END AS reason
        FROM c JOIN s ON s.area_code = c.area_code AND s.model_name = c.model_name AND s.place = c.place + 1) q
  JOIN (SELECT id AS old_id, any_value(features) AS old_features FROM s GROUP BY id) f USING (old_id))
SELECT area_code, model_name, id AS challenger_id, version AS challenger_version, old_id AS champion_id, old_version AS champion_version,
       reason, if(reason = 'REJECTED', 'REJECT', 'PROMOTE') AS decision, old_mae AS champion_mae_mw, mae AS challenger_mae_mw,
       mae - old_mae AS delta_mae_mw, 100 * (mae - old_mae) / capacity AS delta_nmae_pct FROM c
"""
