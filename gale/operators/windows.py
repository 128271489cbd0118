"""Time windows over each series: causal rolling means, gap runs and expanding folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def rolling_mean(col: str, keys: list[str], width_us: int = 3 * HOUR_US, ts: str = "ts") -> Column:
    """Mean of ``col`` over rows of the same series with time in ``(t - width, t]``.

    The frame is by clock time, so it never reaches across a long gap and never into the
    future; rows with an equal time are peers and all count.
    """
    w = (Window.partitionBy(*keys).orderBy(F.unix_micros(F.col(ts)))
         .rangeBetween(-(width_us - 1), 0))
    return F.avg(col).over(w)


def gap_runs(df: DataFrame, keys: list[str], ts: str = "ts", step_us: int = HOUR_US) -> DataFrame:
    """Runs of missing grid points between consecutive rows of each series.

    A jump of ``j`` steps between neighbours is one run of ``j - 1`` missing points; no grid
    is materialised, only ``lag`` over the series.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    prev = F.lag(F.col(ts)).over(w)
    jumps = df.select(*keys, F.col(ts).alias("_t"), prev.alias("_p"))
    steps = (F.unix_micros("_t") - F.unix_micros("_p")) / F.lit(step_us)
    return (jumps.where(F.col("_p").isNotNull() & (steps > 1))
            .select(*keys,
                    F.timestamp_micros(F.unix_micros("_p") + step_us).alias("gap_start"),
                    F.timestamp_micros(F.unix_micros("_t") - step_us).alias("gap_end"),
                    (F.ceil(steps) - 1).cast("long").alias("missing_hours")))
