"""A store of runs: tables written once under a run's id, and a register that lists finished runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.session import cut_lineage


def store_runs(rows: DataFrame, store: str, table: str) -> None:
    """Add runs to ``store``: the rows of ``table`` by their ``execution_id``, and then one register row for each run.

    ``rows`` has ``execution_id`` and ``run_at``, the time as of which the run holds. The register is written last,
    so it lists only runs whose rows are complete.
    """
    rows = cut_lineage(rows)
    rows.write.mode("append").partitionBy("execution_id").parquet(f"{store}/{table}")
    runs = rows.groupBy("execution_id").agg(F.max("run_at").alias("run_at"), F.count(F.lit(1)).alias("rows"))
    runs.withColumn("table", F.lit(table)).write.mode("append").parquet(f"{store}/register")


def latest_run(spark: SparkSession, store: str, table: str) -> str | None:
    """Id of the run of ``table`` with the latest ``run_at``, ties to the greatest id; None if there is none."""
    runs = spark.read.parquet(f"{store}/register").where(F.col("table") == table)
    return runs.agg(F.max_by("execution_id", F.struct("run_at", "execution_id"))).first()[0]


def read_run(spark: SparkSession, store: str, table: str, execution_id: str | None = None) -> DataFrame:
    """The rows of one run, by default the latest; only its own folder is read."""
    wanted = execution_id or latest_run(spark, store, table)
    return spark.read.parquet(f"{store}/{table}").where(F.col("execution_id") == F.lit(wanted))
