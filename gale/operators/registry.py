"""Registered capacity-factor models: lookup, latest versions, and scoring as column expressions.

A registered model predicts ``intercept + Σ weightᵢ·featureᵢ``. Looking up one model reads a
single metadata row; scoring is then a plain Column expression, so predictions stay inside
whole-stage code generation with no Python on the row path.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    model_id: int
    model_name: str
    version: int
    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    trained_to: datetime | None = None
    oot_nmae_pct: float | None = None
    alias: str | None = None

    def raw(self) -> Column:
        """Unclipped prediction."""
        expr = F.lit(float(self.intercept))
        for f, w in zip(self.features, self.weights):
            expr = expr + F.lit(float(w)) * F.col(f)
        return expr

    def ordered(self) -> LinearModel:
        """The same model with its features by name, so that equal models add up alike to the last bit."""
        pairs = sorted(zip(self.features, self.weights))
        return replace(self, features=tuple(f for f, _ in pairs), weights=tuple(w for _, w in pairs))


def latest_versions(models: DataFrame) -> DataFrame:
    """Per model name: the latest version (ties: highest id) and the current champion."""
    per = models.groupBy("model_name").agg(
        F.max(F.struct("version", "model_id", "registered_at")).alias("_l"),
        F.max(F.when(F.col("alias") == "champion", F.struct("version", "trained_to"))).alias("_c"))
    return per.select("model_name", F.col("_l.version").alias("latest_version"),
                      F.col("_l.model_id").alias("latest_model_id"),
                      F.col("_l.registered_at").alias("latest_registered_at"),
                      F.col("_c.version").alias("champion_version"),
                      F.col("_c.trained_to").alias("champion_trained_to"))


def find_model(models: DataFrame, name: str = "wind_fc_stack", version: int | None = None,
               alias: str | None = "champion") -> LinearModel | None:
    """One registered model by version, or the highest version carrying ``alias``; None when absent."""
    sel = models.where(F.col("model_name") == name)
    sel = sel.where(F.col("version") == version) if version is not None else sel.where(F.col("alias") == alias)
    rows = registered_models(sel.orderBy(F.col("version").desc(), F.col("model_id").desc()).limit(1))
    return rows[0] if rows else None


def registered_models(models: DataFrame) -> list[LinearModel]:
    """All registered models: a few rows of metadata, which do not grow with the data."""
    return [LinearModel(r.model_id, r.model_name, r.version, tuple(r.features), tuple(r.weights), r.intercept,
                        r.trained_to, r.oot_nmae_pct, r.alias) for r in models.collect()]


def require_model(models: DataFrame, name: str = "wind_fc_stack", version: int | None = None,
                  alias: str | None = "champion") -> LinearModel:
    m = find_model(models, name, version, alias)
    if m is None:
        raise ValueError(f"no registered model {name} version={version} alias={alias}")
    return m


def model_sql(name: str = "wind_fc_stack", version: int | None = None, alias: str | None = "champion") -> str:
    """DuckDB selection of one registered model row."""
    cond = f"version = {version}" if version is not None else f"alias = '{alias}'"
    return (f"SELECT * FROM model_versions WHERE model_name = '{name}' AND {cond} "
            "ORDER BY version DESC, model_id DESC LIMIT 1")


def raw_sql(alias: str = "m", row: str = "g") -> str:
    """DuckDB expression of the unclipped prediction of model ``alias`` on row ``row`` (any feature order)."""
    feats = ["temperature_2m", "wind_speed_100m", "wind_direction_100m", "wind_temp_ratio", "hour_sin", "hour_cos",
             "month_sin", "month_cos", "wind_speed_roll_mean_3h"]
    terms = " + ".join(
        f"coalesce({alias}.weights[list_position({alias}.features, '{f}')], 0) * "
        f"CASE WHEN list_position({alias}.features, '{f}') IS NULL THEN 0 ELSE {row}.{f} END" for f in feats)
    return f"({alias}.intercept + {terms})"
