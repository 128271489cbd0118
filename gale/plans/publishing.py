"""Versions of fitted stacks: published once, described by a manifest, and loaded to score without their training data."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.functions.features import clip01
from gale.operators.learners import FittedStack, StackSpec, fit_stack, load_stack
from gale.operators.metrics import forecast_metrics
from gale.plans.gold import feature_table
from gale.plans.monitoring import partial_snapshot
from gale.plans.training import MODEL_NAME, split_rows
from gale.session import cut_lineage, run_folder
from gale.sources.tables import load

KEYS = ["area_code"]


def next_version(models: DataFrame, name: str = MODEL_NAME) -> int:
    """One more than the greatest registered version of ``name``; 1 for a new name."""
    return (models.where(F.col("model_name") == name).agg(F.max("version")).first()[0] or 0) + 1


def version_path(store: str, name: str, version: int) -> str:
    return f"{store}/{name}/version-{version}"


def publish(stack: FittedStack, train: DataFrame, oot: DataFrame, store: str, name: str, version: int, **about: str) -> str:
    """Write a fitted stack as one version of ``name`` and return its path.

    Beside the learners, blend weights and feature order stand each series' training range and out-of-time metrics;
    the manifest comes last, so a version is whole or cannot be loaded. An existing version is never touched: writing
    it again is an error.
    """
    path = version_path(store, name, version)
    stack.save(f"{path}/stack")
    spark, keys = train.sparkSession, stack.keys
    ranges = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("train_rows"), F.min("ts").alias("trained_from"), F.max("ts").alias("trained_to"))
    ranges.join(forecast_metrics(stack.transform(oot), keys), keys, "left").write.parquet(f"{path}/evidence")
    whole = spark.read.parquet(f"{path}/evidence").agg(F.min("trained_from").cast("string"), F.max("trained_to").cast("string"), F.avg("nmae_pct")).first()
    manifest = {"name": name, "version": version, "learners": list(stack.spec.learners), "features": list(stack.spec.features),
                "trained_from": whole[0], "trained_to": whole[1], "mean_oot_nmae_pct": whole[2], **about}
    spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1).write.text(f"{path}/manifest")
    return path


def load_version(spark: SparkSession, path: str) -> tuple[FittedStack, dict]:
    """A published stack and its manifest; one without a manifest was not finished and cannot be read."""
    manifest = json.loads(spark.read.text(f"{path}/manifest").first()[0])
    return load_stack(spark, f"{path}/stack"), manifest


def score_window(stack: FittedStack, version: int, rows: DataFrame) -> DataFrame:
    """Capacity factor, held within [0, 1], and megawatts of every row of the series that the stack knows."""
    scored = stack.transform(rows.join(stack.weights.select(*stack.keys).distinct(), stack.keys, "left_semi"))
    return (scored.withColumn("predicted_fc", clip01(F.col("p")))
            .select(*stack.keys, "ts", F.lit(version).cast("int").alias("model_version"), "capacity_mw", "predicted_fc",
                    (F.col("predicted_fc") * F.col("capacity_mw")).alias("predicted_mw")))


def publish_job(spark: SparkSession, root: str, store: str, name: str = MODEL_NAME, spec: StackSpec | None = None, k: int = 5) -> str:
    """Fit the stack on the TRAIN rows of all areas and publish it as the next version of ``name``; return its path."""
    rows = cut_lineage(split_rows(feature_table(spark, root)))
    train, oot = (rows.where(F.col("split") == side) for side in ("TRAIN", "OOT"))
    return publish(fit_stack(train, KEYS, spec or StackSpec(), k), train, oot, store, name, next_version(load(spark, root, "model_versions"), name))


def stack_publish_and_score(spark: SparkSession, root: str) -> DataFrame:
    """Publish a freshly fitted stack, load the published copy and score the monitored window with it alone."""
    stack, manifest = load_version(spark, publish_job(spark, root, run_folder(spark, "models")))
    return score_window(stack, manifest["version"], cut_lineage(partial_snapshot(spark, root)))
