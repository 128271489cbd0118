"""Landed tables, one Parquet dataset per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gale.session import make_importable, require_utc


def load(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``{root}/{name}.parquet``; selecting ``columns`` here lets the scan prune the rest."""
    require_utc(spark)
    make_importable(spark)
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df
