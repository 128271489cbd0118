"""Backward as-of join of hourly rows to a step function of published values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def asof_join(left: DataFrame, intervals: DataFrame, key: str = "area_code", ts: str = "ts",
              state: str = "state", values: tuple[str, ...] = ("capacity_mw", "available_from", "edition")) -> DataFrame:
    """Attach to each left row the interval of its key with ``valid_from <= ts < valid_to``.

    Exact matches count, there is no tolerance, interpolation or back-fill; rows before the
    first interval keep NULL values and ``covered = false``. The interval table is small (a few
    rows per series and year): adaptive execution measures it and broadcasts it, so the large
    left side is never shuffled. Above the broadcast threshold the same condition runs as a
    sort-merge join on the key, where adaptive execution splits a hot key's left partition.
    """
    iv = intervals.select(F.col(state).alias("_k"), F.col("valid_from").alias("_from"),
                          F.col("valid_to").alias("_to"), *values)
    cond = ((F.col(key) == F.col("_k")) & (F.col(ts) >= F.col("_from"))
            & (F.col("_to").isNull() | (F.col(ts) < F.col("_to"))))
    joined = left.join(iv, cond, "left")
    return joined.withColumn("covered", F.col("_k").isNotNull()).drop("_k", "_from", "_to")
