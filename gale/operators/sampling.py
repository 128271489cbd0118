"""Repeatable per-series samples ranked by a seeded hash of the row's identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_hash(keys: list[str], seed: int = 42) -> F.Column:
    """Lower-case hex MD5 of ``seed|key...|yyyy-MM-dd HH:mm:ss`` (UTC); independent of order and partitioning."""
    parts = [F.lit(str(seed)), *[F.col(k).cast("string") for k in keys], F.date_format("ts", "yyyy-MM-dd HH:mm:ss")]
    return F.md5(F.concat_ws("|", *parts))


def repeatable_sample(df: DataFrame, keys: list[str], n: int = 1000, seed: int = 42) -> DataFrame:
    """The ``n`` rows of each series with the smallest hash (ties by time), ranked from 1.

    ``row_number() <= n`` lets Spark apply the limit per partition before the shuffle, so a hot
    series sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*keys).orderBy("_h", "ts")
    hashed = df.select(*keys, "ts", sample_hash(keys, seed).alias("_h"))
    return hashed.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= n).drop("_h")
