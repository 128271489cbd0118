"""Session settings and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC session clock (all instants are UTC), adaptive
# execution for skewed shuffles and partition coalescing, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Dimension sides (areas, checkpoints, per-series summaries) are not hinted. Adaptive execution
# measures each side after its scan or shuffle and broadcasts it only when that measured size is
# under spark.sql.adaptive.autoBroadcastJoinThreshold; larger sides stay sort-merge joins whose
# skewed partitions adaptive execution splits.
DEFAULT_CONF["spark.sql.adaptive.autoBroadcastJoinThreshold"] = "64MB"


def build_session(app: str = "gale", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def require_utc(spark: SparkSession) -> None:
    """Instants are read and formatted in the session zone; the library needs it to be UTC."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    if not _always_utc(zone):
        raise ValueError(f"spark.sql.session.timeZone must be UTC, not {zone!r}")


def _always_utc(zone: str) -> bool:
    """True for zone names or offsets that are UTC+0 all year (UTC, Etc/UTC, GMT, Z, +00:00, ...)."""
    if zone in ("Z", "+00:00", "-00:00", "+00", "UTC", "Etc/UTC"):
        return True
    try:
        from datetime import datetime
        from zoneinfo import ZoneInfo
        tz = ZoneInfo(zone)
    except Exception:
        return False
    return all(datetime(2026, m, 1, tzinfo=tz).utcoffset().total_seconds() == 0 for m in (1, 7))


def make_importable(spark: SparkSession) -> None:
    """Let Python workers import this package when it is not installed where they run.

    Adds the package's parent folder to the ``PYTHONPATH`` that the SparkContext hands to its
    Python workers (Arrow UDFs, ``applyInPandas``, ``mapInPandas``). On a cluster, install the
    package on the executors or ship it with ``--py-files`` instead.
    """
    import os

    import gale
    parent = os.path.dirname(os.path.dirname(os.path.abspath(gale.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in paths:
        env["PYTHONPATH"] = os.pathsep.join([*paths, parent])


def limit_scan_size(spark: SparkSession, most: int) -> None:
    """Let a task of this session scan ``most`` bytes of files at a time, or fewer where the session says so already.

    Spark cuts files by compressed size. Rows that compress well and are then shuffled take many times that in memory.
    """
    name = "spark.sql.files.maxPartitionBytes"
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name)) > most:
        spark.conf.set(name, str(most))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir`` (None when the session names none)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        return None
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder name for one run's files, on storage that the whole cluster shares."""
    return f"{checkpoint_dir(spark) or spark.conf.get('spark.sql.warehouse.dir')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, so a lost executor re-reads it instead of
    replaying its whole lineage; without a configured folder the rows are cached instead."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.cache()
