"""Streaming scoring of landed weather payloads with the champion.

Each micro-batch of payloads is stored (overwriting its own batch partition), then the hours it
touches are re-chosen from every payload stored so far (latest fetch wins, ragged payloads
rejected) and re-scored, together with the two following hours whose rolling mean sees them.
Predictions are upserted by rewriting the affected (area, day) partitions of the prediction
table, so a later payload for the same hours replaces earlier predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gale.functions.features import clip01, cyclic, wind_temp_ratio
from gale.operators.asof import asof_join
from gale.operators.registry import LinearModel
from gale.operators.windows import HOUR_US, rolling_mean
from gale.sources.weather import PAYLOAD_COLUMNS, land_weather



def score_hours(weather_hourly: DataFrame, model: LinearModel, intervals: DataFrame, start) -> DataFrame:
    """Predictions for hours at or after ``start`` whose two preceding hours exist."""
    w = Window.partitionBy("area_code").orderBy(F.unix_micros("ts")).rangeBetween(-(3 * HOUR_US - 1), -1)
    feats = weather_hourly.select(
        "*", wind_temp_ratio().alias("wind_temp_ratio"), *[c.alias(n) for n, c in cyclic("ts").items()],
        rolling_mean("wind_speed_100m", ["area_code"]).alias("wind_speed_roll_mean_3h"),
        F.count(F.lit(1)).over(w).alias("_ctx"))
    feats = feats.where((F.col("ts") >= start) & (F.col("_ctx") == 2))
    scored = feats.withColumn("predicted_fc", clip01(model.raw()))
    cap = asof_join(scored, intervals, values=("capacity_mw",))
    return cap.select("area_code", "ts", "predicted_fc", (F.col("predicted_fc") * F.col("capacity_mw")).alias("predicted_mw"))


def _overwrite(df: DataFrame, path: str, parts: list[str]) -> None:
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*parts).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def refresh_predictions(batch: DataFrame, batch_id: int, store: str, model: LinearModel, intervals: DataFrame,
                        start, out: str) -> None:
    """Store one batch of payloads and rewrite the prediction days it affects."""
    _overwrite(batch.select(*PAYLOAD_COLUMNS).withColumn("batch", F.lit(batch_id)), store, ["batch"])
    spark = batch.sparkSession
    good, _, _ = land_weather(batch.select(*PAYLOAD_COLUMNS))
    day = F.to_date("ts")
    # hours touched by this batch, plus the two after each (their rolling mean sees it)
    touched = good.select("area_code", F.explode(F.array(
        F.col("ts"), F.col("ts") + F.expr("INTERVAL 1 HOUR"), F.col("ts") + F.expr("INTERVAL 2 HOUR"))).alias("ts"))
    days = touched.where(F.col("ts") >= start).select("area_code", day.alias("day")).distinct().cache()
    first, last = days.agg(F.unix_seconds(F.min("day").cast("timestamp")), F.unix_seconds(F.max("day").cast("timestamp"))).first()
    if first is None:
        days.unpersist()
        return
    # Only payloads that hold an hour of these days, of the two hours before or of the day after are read.
    near = (F.col("end") > first - 2 * 3600) & (F.col("start") < last + 2 * 86400)
    stored, _, _ = land_weather(spark.read.parquet(store).where(near).drop("batch"))
    # the affected days, plus the two hours before each day for context
    scope = stored.withColumn("day", day).join(
        days.select("area_code", "day").unionByName(
            days.select("area_code", F.date_add("day", 1).alias("day"))).distinct(), ["area_code", "day"], "left_semi")
    ctx = stored.withColumn("day", F.to_date(F.col("ts") + F.expr("INTERVAL 2 HOUR"))).join(days, ["area_code", "day"], "left_semi")
    rows = scope.drop("day").unionByName(ctx.drop("day")).distinct()
    preds = score_hours(rows, model, intervals, start).withColumn("day", day).join(days, ["area_code", "day"], "left_semi")
    _overwrite(preds, out, ["area_code", "day"])
    days.unpersist()


def start_scoring(spark: SparkSession, landing: str, schema, store: str, model: LinearModel, intervals: DataFrame,
                  start, out: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start the scoring stream over a landing folder of weather payload files."""
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return (src.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .foreachBatch(lambda df, bid: refresh_predictions(df, bid, store, model, intervals, start, out)).start())
