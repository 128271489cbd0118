"""Named gold snapshots: frozen as known at one instant, checked whenever they are read, and trained from alone."""

from __future__ import annotations

import hashlib
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.functions.features import FEATURES
from gale.functions.timecols import local_month
from gale.operators.audit import audit_gold
from gale.operators.linear import predict_linear, ridge
from gale.operators.metrics import forecast_metrics
from gale.plans.gold import build_gold, write_gold
from gale.plans.training import OOT_MONTH, OOT_YEAR, split_rows
from gale.session import cut_lineage, run_folder
from gale.sources.capacity import load_checkpoints
from gale.sources.readings import load_readings, rollup_readings
from gale.sources.tables import load
from gale.sources.weather import land_weather, load_payloads

KEYS = ["area_code"]
# 2026-10-14, midnight on the readings' clock.
AS_OF = "2026-10-14 03:00:00"


def gold_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Gold rows from the readings and weather that had landed by ``as_of`` (UTC)."""
    at, areas = F.lit(as_of).cast("timestamp"), load(spark, root, "areas")
    hourly = rollup_readings(load_readings(spark, root).where(F.col("dat_carga") <= at), areas.select("area_code", "nom_estado"))
    weather = land_weather(load_payloads(spark, root).where(F.col("fetched_at") <= at))[0]
    return build_gold(weather, hourly, load_checkpoints(spark, root), areas)


def content(rows: DataFrame) -> dict[str, dict[str, str | int]]:
    """Rows and a hash of each month, whatever the order and files of the rows."""
    names = sorted(c for c in rows.columns if c != "month")
    per = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*names).cast("decimal(38,0)")).cast("string").alias("hash"))
    return {r["month"]: {"rows": r["rows"], "hash": r["hash"]} for r in per.orderBy("month").collect()}


def _digest(months: dict) -> str:
    return hashlib.sha256(json.dumps(months, sort_keys=True).encode()).hexdigest()


def freeze(gold: DataFrame, checkpoints: DataFrame, store: str, name: str, as_of: str) -> dict:
    """Write the areas of ``gold`` that pass the audit as snapshot ``name`` of ``store``, and its manifest last.

    The manifest lists months, their rows and a hash of the content. A name is used once.
    """
    if not name.strip() or "/" in name:
        raise ValueError(f"{name!r} is no name for a snapshot")
    gold = cut_lineage(gold)
    good = audit_gold(gold, checkpoints, KEYS).where("passed").select(*KEYS)
    write_gold(gold.join(good, KEYS, "left_semi"), f"{store}/{name}/gold", replace_months=False)
    months = content(gold.sparkSession.read.schema(gold.schema).parquet(f"{store}/{name}/gold").withColumn("month", local_month("ts")))
    manifest = {"name": name, "as_of": as_of, "months": months, "hash": _digest(months)}
    gold.sparkSession.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1).write.text(f"{store}/{name}/manifest")
    return manifest


def thaw(spark: SparkSession, store: str, name: str) -> tuple[DataFrame, dict]:
    """The rows of one snapshot and its manifest.

    Refused are a blank name, a folder without a manifest of its own (one that is incomplete, or holds several
    snapshots), an empty snapshot, and one whose content is no longer what the manifest says.
    """
    if not name.strip("/ "):
        raise ValueError("a snapshot needs a name")
    try:
        manifest = json.loads(spark.read.text(f"{store}/{name}/manifest").first()[0])
    except (AnalysisException, TypeError) as missing:
        raise ValueError(f"{store}/{name} is not one complete snapshot") from missing
    if not manifest["months"]:
        raise ValueError(f"{store}/{name} is empty")
    rows = spark.read.parquet(f"{store}/{name}/gold").withColumn("month", local_month("ts"))
    if content(rows) != manifest["months"] or _digest(manifest["months"]) != manifest["hash"]:
        raise ValueError(f"{store}/{name} was changed after it was written")
    return rows.drop("month"), manifest


def train_from_snapshot(spark: SparkSession, store: str, name: str, checkpoints: DataFrame, out: str, alpha: float = 1.0,
                        oot_year: int = OOT_YEAR, oot_month: int = OOT_MONTH) -> DataFrame:
    """Fit each area's ridge model on the TRAIN rows of a snapshot and measure it on the OOT month.

    TRAIN and OOT are audited; an area that fails either is left out. The models are written to ``out``, with the
    name and hash of the snapshot that they come from.
    """
    gold, manifest = thaw(spark, store, name)
    rows = cut_lineage(split_rows(gold, oot_year, oot_month))
    sides = {side: rows.where(F.col("split") == side).drop("split") for side in ("TRAIN", "OOT")}
    for side in sides:
        passed = audit_gold(sides[side], checkpoints, KEYS).where("passed").select(*KEYS)
        rows = rows.join(passed, KEYS, "left_semi")
    rows = cut_lineage(rows)
    train, oot = (rows.where(F.col("split") == side) for side in ("TRAIN", "OOT"))
    marks = {"snapshot": F.lit(manifest["name"]), "snapshot_hash": F.lit(manifest["hash"])}
    ridge(train, KEYS, FEATURES, "target_fc", alpha).withColumns(marks).write.parquet(out)
    scores = forecast_metrics(predict_linear(oot, spark.read.parquet(out), KEYS, FEATURES), KEYS)
    return (gold.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("snapshot_rows"))
            .join(train.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("train_rows")), KEYS)
            .join(scores.withColumnRenamed("rows", "oot_rows"), KEYS)
            .select(*KEYS, "snapshot_rows", "train_rows", "oot_rows", "mae_mw", "nmae_pct", "mae_fc_pct", "r2"))


def snapshot_training(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Freeze the gold table as known at ``as_of``, then fit and measure each area's model from that snapshot alone."""
    store, checkpoints = run_folder(spark, "snapshots"), load_checkpoints(spark, root)
    freeze(gold_as_of(spark, root, as_of), checkpoints, store, "gold", as_of)
    return train_from_snapshot(spark, store, "gold", checkpoints, f"{store}/models")
