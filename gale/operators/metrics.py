"""Forecast accuracy on capacity factor and megawatts, per series, each in one aggregate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def forecast_metrics(scored: DataFrame, keys: list[str], p: str = "p") -> DataFrame:
    """Rows, MAE in MW, nMAE over the largest capacity, capacity-factor MAE in % and R².

    Predictions are not clipped. R² is ``1 - mean((y - p)²) / var_pop(y)``, NULL for a constant target.
    """
    err_mw = F.abs(F.col("wind_generation_mw") - F.col(p) * F.col("capacity_mw"))
    err_fc = F.col("target_fc") - F.col(p)
    per = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(err_mw).alias("mae_mw"), F.max("capacity_mw").alias("_cap"),
        F.avg(F.abs(err_fc)).alias("_mae_fc"), F.avg(err_fc * err_fc).alias("_mse"),
        F.var_pop("target_fc").alias("_var"))
    return per.select(*keys, "rows", "mae_mw", (F.lit(100.0) * F.try_divide(F.col("mae_mw"), F.col("_cap"))).alias("nmae_pct"),
                      (F.lit(100.0) * F.col("_mae_fc")).alias("mae_fc_pct"),
                      F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var")).alias("r2"))


def finite(c: Column) -> Column:
    """True for a non-NULL, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
