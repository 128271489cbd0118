"""Time-ordered splits, folds, out-of-time scoring and the promotion gate of registered models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.functions.features import GOLD_COLUMNS
from gale.operators import periods
from gale.operators.metrics import forecast_metrics as _metrics
from gale.operators.registry import LinearModel, find_model, latest_versions, require_model
from gale.plans.gold import FEATURE_TABLE_SQL, feature_table
from gale.sources.tables import load

KEYS = ["area_code"]
OOT_YEAR, OOT_MONTH = 2026, 9
MODEL_NAME = "wind_fc_stack"


def split_rows(gold: DataFrame, oot_year: int = OOT_YEAR, oot_month: int = OOT_MONTH,
               window_months: int | None = None) -> DataFrame:
    """TRAIN and OOT rows of series whose split is allowed, with a ``split`` column."""
    labelled = periods.temporal_split(gold, KEYS, oot_year, oot_month, window_months)
    return labelled.select("area_code", "ts", "split", *GOLD_COLUMNS[2:])


def train_oot_datasets(spark: SparkSession, root: str, oot_year: int = OOT_YEAR, oot_month: int = OOT_MONTH,
                       window_months: int | None = None) -> DataFrame:
    """Each area's gold rows split into training history and one out-of-time local month."""
    return split_rows(feature_table(spark, root), oot_year, oot_month, window_months)


def temporal_split_bounds(spark: SparkSession, root: str, oot_year: int = OOT_YEAR, oot_month: int = OOT_MONTH,
                          window_months: int | None = None) -> DataFrame:
    """Bounds, sizes and status of each area's temporal split."""
    return periods.split_status(feature_table(spark, root), KEYS, oot_year, oot_month, window_months)


def expanding_folds(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Expanding fold bounds of each area's TRAIN rows."""
    train = train_oot_datasets(spark, root).where(F.col("split") == "TRAIN")
    return periods.expanding_folds(train, KEYS, k)


def write_split(spark: SparkSession, root: str, out: str, oot_year: int = OOT_YEAR, oot_month: int = OOT_MONTH,
                window_months: int | None = None, gold: DataFrame | None = None) -> dict:
    """Audit TRAIN and OOT separately, write the areas that pass under names carrying period and window policy,
    and report refused areas with their status. ``gold`` may hold the rows of a stored snapshot."""
    from gale.operators.audit import audit_gold
    from gale.sources.capacity import load_checkpoints

    gold = feature_table(spark, root) if gold is None else gold
    policy = "expanding" if window_months is None else f"rolling_{window_months}m"
    label = f"{oot_year:04d}-{oot_month:02d}_{policy}"
    rows = split_rows(gold, oot_year, oot_month, window_months).cache()
    cps = load_checkpoints(spark, root)
    report = {"label": label, "audits": {}}
    for side in ("TRAIN", "OOT"):
        part = rows.where(F.col("split") == side).drop("split")
        audit = audit_gold(part, cps, KEYS)
        report["audits"][side] = [r.asDict() for r in audit.collect()]
        part.join(audit.where("passed").select(*KEYS), KEYS, "left_semi").write.mode("errorifexists").parquet(f"{out}/{side.lower()}_{label}")
    status = periods.split_status(gold, KEYS, oot_year, oot_month, window_months)
    report["refused"] = {r.area_code: r.status for r in status.where(F.col("status") != "OK").collect()}
    rows.unpersist()
    return report


def latest_model_version(spark: SparkSession, root: str) -> DataFrame:
    """Latest version and current champion of each registered model name."""
    return latest_versions(load(spark, root, "model_versions"))


def oot_rows(spark: SparkSession, root: str, oot_year: int = OOT_YEAR, oot_month: int = OOT_MONTH) -> DataFrame:
    return train_oot_datasets(spark, root, oot_year, oot_month).where(F.col("split") == "OOT")


def forecast_metrics(spark: SparkSession, root: str, name: str = MODEL_NAME, version: int | None = None,
                     alias: str | None = "champion", oot_year: int = OOT_YEAR, oot_month: int = OOT_MONTH) -> DataFrame:
    """Out-of-time accuracy of one registered model per area."""
    model = require_model(load(spark, root, "model_versions"), name, version, alias)
    scored = oot_rows(spark, root, oot_year, oot_month).withColumn("p", model.raw())
    return _metrics(scored, KEYS)


def promotion_gate(spark: SparkSession, root: str, name: str = MODEL_NAME, oot_year: int = OOT_YEAR,
                   oot_month: int = OOT_MONTH, tolerance_pp: float = 0.05) -> DataFrame:
    """Per area: does the challenger replace the champion, rescoring both on the same OOT month?

    Both are scored in one scan and one aggregate of the OOT rows; stored metrics are ignored.
    """
    models = load(spark, root, "model_versions")
    challenger = require_model(models, name, alias="challenger")
    champion = find_model(models, name, alias="champion")
    scored = oot_rows(spark, root, oot_year, oot_month).withColumn("p", challenger.raw())
    return gate(scored, len(challenger.features), champion, tolerance_pp)


def gate(scored: DataFrame, n_features: int, champion: LinearModel | None, tolerance_pp: float = 0.05) -> DataFrame:
    """Decide per area between the challenger's predictions ``p`` and the champion on the same rows, in one aggregate."""
    def mae(p: Column) -> Column:
        return F.avg(F.abs(F.col("wind_generation_mw") - p * F.col("capacity_mw")))

    old = champion.raw() if champion else F.lit(None).cast("double")
    per = scored.groupBy(*KEYS).agg(
        mae(F.col("p")).alias("challenger_mae_mw"), mae(old).alias("champion_mae_mw"), F.max("capacity_mw").alias("_cap"),
        F.count(F.lit(1)).alias("oot_rows"), F.min("ts").alias("oot_start"), F.max("ts").alias("oot_end"))
    per = per.withColumns({f"{side}_nmae_pct": F.lit(100.0) * F.try_divide(F.col(f"{side}_mae_mw"), F.col("_cap"))
                           for side in ("challenger", "champion")})
    per = per.withColumns({"champion_features": F.lit(len(champion.features) if champion else None).cast("int"),
                           "challenger_features": F.lit(n_features).cast("int")})
    return gate_decision(per, champion is not None, tolerance_pp)


def gate_decision(metrics: DataFrame, has_champion: bool, tolerance_pp: float = 0.05) -> DataFrame:
    """The same-OOT promotion rule: first champion, strictly lower MAE, or fewer features within tolerance."""
    d_mae = F.col("challenger_mae_mw") - F.col("champion_mae_mw")
    d_nmae = F.col("challenger_nmae_pct") - F.col("champion_nmae_pct")
    if has_champion:
        reason = (F.when(F.col("challenger_mae_mw") < F.col("champion_mae_mw"), "MAE_IMPROVED_SAME_OOT")
                  .when((F.col("challenger_features") < F.col("champion_features")) & (d_nmae <= tolerance_pp),
                        "PARSIMONY_WITHIN_NMAE_TOLERANCE_SAME_OOT")
                  .otherwise("REJECTED"))
    else:
        reason = F.lit("FIRST_CHAMPION")
    return metrics.select(
        *KEYS, F.lit("same_oot_v1").alias("policy"),
        F.when(reason == "REJECTED", "REJECT").otherwise("PROMOTE").alias("decision"), reason.alias("reason"),
        "champion_mae_mw", "challenger_mae_mw", "champion_nmae_pct", "challenger_nmae_pct",
        d_mae.alias("delta_mae_mw"), d_nmae.alias("delta_nmae_pct"), "champion_features", "challenger_features",
        "oot_rows", "oot_start", "oot_end")


def append_decisions(decisions: DataFrame, log_path: str, decided_at: str, champion: str | None, challenger: str) -> None:
    """Append the decision rows, stamped with ``decided_at`` and the identities of both models, to a decision log."""
    stamps = {"decided_at": F.lit(decided_at).cast("timestamp"), "champion": F.lit(champion).cast("string"),
              "challenger": F.lit(challenger)}
    decisions.withColumns(stamps).write.mode("append").parquet(log_path)


# DuckDB statements of the same results, over the landed tables registered as views.
def split_sql(oot_year: int = OOT_YEAR, oot_month: int = OOT_MONTH, window_months: int | None = None) -> tuple[str, str]:
    """(status statement, labelled rows statement) of the temporal split."""
    start = f"(make_timestamp({oot_year}, {oot_month}, 1, 3, 0, 0))"
    end = f"({start} + INTERVAL 1 MONTH)"
    floor = None if window_months is None else f"({start} - INTERVAL {window_months} MONTH)"
    train = f"ts < {start}" + (f" AND ts >= {floor}" if floor else "")
    oot = f"ts >= {start} AND ts < {end}"
    starts_after = f"WHEN mn > {floor} THEN 'STARTS_AFTER_WINDOW' " if floor else ""
    status = f"""WITH g AS ({FEATURE_TABLE_SQL}), s AS (
  SELECT area_code, min(ts) AS mn, max(ts) AS mx, min(ts) FILTER (WHERE {train}) AS train_start,
         max(ts) FILTER (WHERE {train}) AS train_end, count(*) FILTER (WHERE {train}) AS train_rows,
         count(*) FILTER (WHERE {oot}) AS oot_rows FROM g GROUP BY area_code)
SELECT area_code, CASE WHEN mx < {end} - INTERVAL 1 HOUR THEN 'ENDS_BEFORE_OOT' {starts_after}
       WHEN train_rows = 0 OR oot_rows = 0 THEN 'EMPTY_SIDE' ELSE 'OK' END AS status,
       train_start, train_end, {start} AS oot_start, {end} AS oot_end, train_rows, oot_rows FROM s"""
    cols = ", ".join(GOLD_COLUMNS[2:])
    rows = f"""WITH g AS ({FEATURE_TABLE_SQL}), st AS ({status})
SELECT area_code, ts, CASE WHEN {oot} THEN 'OOT' ELSE 'TRAIN' END AS split, {cols}
FROM g WHERE (({train}) OR ({oot})) AND area_code IN (SELECT area_code FROM st WHERE status = 'OK')"""
    return status, rows


TEMPORAL_SPLIT_BOUNDS_SQL, TRAIN_OOT_DATASETS_SQL = split_sql()

EXPANDING_FOLDS_SQL = f"""WITH t AS (SELECT * FROM ({TRAIN_OOT_DATASETS_SQL}) WHERE split = 'TRAIN'),
p AS (SELECT area_code, ts, row_number() OVER (PARTITION BY area_code ORDER BY ts) - 1 AS p,
             count(*) OVER (PARTITION BY area_code) AS n FROM t),
f AS (SELECT DISTINCT area_code, n, n // 4 AS size FROM p WHERE n // 4 > 0),
k AS (SELECT f.*, i AS fold, n - (3 - i) * size AS lo, n - (3 - i - 1) * size AS hi FROM f, range(3) r(i))
SELECT k.area_code, k.fold::INTEGER AS fold, k.lo AS train_rows, min(p.ts) FILTER (WHERE p.p = 0) AS train_start,
       min(p.ts) FILTER (WHERE p.p = k.lo - 1) AS train_end, k.hi - k.lo AS valid_rows,
       min(p.ts) FILTER (WHERE p.p = k.lo) AS valid_start, min(p.ts) FILTER (WHERE p.p = k.hi - 1) AS valid_end
FROM k JOIN p USING (area_code) GROUP BY k.area_code, k.fold, k.lo, k.hi
"""

LATEST_MODEL_VERSION_SQL = """
SELECT model_name, max(version) AS latest_version,
       arg_max(model_id, (version, model_id)) AS latest_model_id,
       timezone('UTC', arg_max(registered_at, (version, model_id))) AS latest_registered_at,
       max(version) FILTER (WHERE alias = 'champion') AS champion_version,
       timezone('UTC', arg_max(trained_to, version) FILTER (WHERE alias = 'champion')) AS champion_trained_to
FROM model_versions GROUP BY model_name
"""


def metrics_sql(rows_sql: str, model_sql: str) -> str:
    """DuckDB forecast metrics of one model (a one-row statement) over gold rows."""
    from gale.operators.registry import raw_sql
    return f"""WITH g AS ({rows_sql}), m AS ({model_sql}),
s AS (SELECT g.*, {raw_sql('m', 'g')} AS p FROM g, m)
SELECT area_code, count(*) AS rows, avg(abs(wind_generation_mw - p * capacity_mw)) AS mae_mw,
       100 * avg(abs(wind_generation_mw - p * capacity_mw)) / max(capacity_mw) AS nmae_pct,
       100 * avg(abs(target_fc - p)) AS mae_fc_pct,
       CASE WHEN var_pop(target_fc) > 0 THEN 1 - avg((target_fc - p) * (target_fc - p)) / var_pop(target_fc) END AS r2
FROM s GROUP BY area_code"""


def _oot_sql() -> str:
    return f"SELECT * FROM ({TRAIN_OOT_DATASETS_SQL}) WHERE split = 'OOT'"


def _forecast_metrics_sql() -> str:
    from gale.operators.registry import model_sql
    return metrics_sql(_oot_sql(), model_sql(MODEL_NAME, alias="champion"))


FORECAST_METRICS_SQL = _forecast_metrics_sql()


def _promotion_gate_sql(tolerance_pp: float = 0.05) -> str:
    from gale.operators.registry import model_sql
    ch = metrics_sql(_oot_sql(), model_sql(MODEL_NAME, alias="challenger"))
    cm = metrics_sql(_oot_sql(), model_sql(MODEL_NAME, alias="champion"))
    return f"""WITH ch AS ({ch}), cm AS ({cm}),
b AS (SELECT area_code, count(*) AS oot_rows, min(ts) AS oot_start, max(ts) AS oot_end FROM ({_oot_sql()}) GROUP BY 1),
nf AS (SELECT (SELECT len(features) FROM ({model_sql(MODEL_NAME, alias='champion')})) AS champion_features,
              (SELECT len(features) FROM ({model_sql(MODEL_NAME, alias='challenger')})) AS challenger_features),
j AS (SELECT ch.area_code, cm.mae_mw AS champion_mae_mw, ch.mae_mw AS challenger_mae_mw,
             cm.nmae_pct AS champion_nmae_pct, ch.nmae_pct AS challenger_nmae_pct,
             nf.champion_features::INTEGER AS champion_features, nf.challenger_features::INTEGER AS challenger_features,
             b.oot_rows, b.oot_start, b.oot_end
      FROM ch LEFT JOIN cm USING (area_code) JOIN b USING (area_code), nf),
r AS (SELECT *, CASE WHEN champion_features IS NULL THEN 'FIRST_CHAMPION'
                     WHEN challenger_mae_mw < champion_mae_mw THEN 'MAE_IMPROVED_SAME_OOT'
                     WHEN challenger_features < champion_features
                          AND challenger_nmae_pct - champion_nmae_pct <= {tolerance_pp}
                       THEN 'PARSIMONY_WITHIN_NMAE_TOLERANCE_SAME_OOT'
                     ELSE 'REJECTED' END AS reason FROM j)
SELECT area_code, 'same_oot_v1' AS policy, CASE WHEN reason = 'REJECTED' THEN 'REJECT' ELSE 'PROMOTE' END AS decision,
       reason, champion_mae_mw, challenger_mae_mw, champion_nmae_pct, challenger_nmae_pct,
       challenger_mae_mw - champion_mae_mw AS delta_mae_mw, challenger_nmae_pct - champion_nmae_pct AS delta_nmae_pct,
       champion_features, challenger_features, oot_rows, oot_start, oot_end
FROM r"""


PROMOTION_GATE_SQL = _promotion_gate_sql()
