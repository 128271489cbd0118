"""Local calendar periods: labels, month closure, window description and time-ordered splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gale.functions.timecols import LOCAL_TZ, local_day, local_month, month_bounds, month_end_utc, month_start_utc
from gale.sources.readings import HOURLY_ROLLUP_SQL

def _hour() -> F.Column:
    return F.make_dt_interval(F.lit(0), F.lit(1))


# Months of the high-wind season.
HIGH_WIND_MONTHS = (8, 9, 10, 11)


def add_local_period(df: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Local day, local month and the month's half-open UTC bounds."""
    start, end = month_bounds("ts", tz)
    return df.select("*", local_day("ts", tz).alias("local_day"), local_month("ts", tz).alias("local_month"),
                     start.alias("month_start"), end.alias("month_end"))


def add_season(df: DataFrame, months: tuple[int, ...] = HIGH_WIND_MONTHS) -> DataFrame:
    """UTC calendar parts and the high-wind-season flag."""
    return df.select(
        "*", F.year("ts").alias("year"), F.month("ts").alias("month"), F.quarter("ts").alias("quarter"),
        F.concat(F.year("ts").cast("string"), F.lit("-Q"), F.quarter("ts").cast("string")).alias("year_quarter"),
        F.month("ts").isin(*months).alias("high_wind_season"))


def month_closure(hourly: DataFrame, keys: list[str], tz: str = LOCAL_TZ) -> DataFrame:
    """Per series and local month: last hour present, hours present, and whether the month is closed
    (its data reaches 23:00 local of the last day). Inner gaps do not matter."""
    start, end = month_bounds("ts", tz)
    per = (hourly.select(*keys, "ts", local_month("ts", tz).alias("month"), end.alias("_end"))
           .groupBy(*keys, "month").agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("hours"),
                                        F.first("_end").alias("_end")))
    return per.select(*keys, "month", "last_ts", "hours", (F.col("last_ts") >= F.col("_end") - _hour()).alias("closed"))


def describe_months(df: DataFrame, keys: list[str], tz: str = LOCAL_TZ) -> DataFrame:
    """Rows, first and last hour, and missing hours per series and local month.

    ``COMPLETE_MONTH`` when the rows run from the month's first to its last hour without a gap
    or a repeated hour.
    """
    start, end = month_bounds("ts", tz)
    per = (df.select(*keys, "ts", local_month("ts", tz).alias("month"), start.alias("_s"), end.alias("_e"))
           .groupBy(*keys, "month")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ts").alias("_hours"),
                F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.first("_s").alias("_s"), F.first("_e").alias("_e")))
    span = (F.unix_seconds(F.col("end_ts")) - F.unix_seconds(F.col("start_ts"))) / 3600 + 1
    missing = (span - F.col("_hours")).cast("long")
    complete = (F.col("start_ts") == F.col("_s")) & (F.col("end_ts") == F.col("_e") - _hour()) & (missing == 0) & (F.col("rows") == F.col("_hours"))
    return per.select(*keys, "month", "rows", "start_ts", "end_ts", missing.alias("missing_hours"),
                      F.when(complete, "COMPLETE_MONTH").otherwise("PARTIAL_WINDOW").alias("status"))


def check_window_months(window_months) -> None:
    """A rolling window is a positive whole number of months (booleans and fractions are refused)."""
    if window_months is None:
        return
    if isinstance(window_months, bool) or not isinstance(window_months, int) or window_months <= 0:
        raise ValueError(f"window_months must be a positive integer or None, not {window_months!r}")


def split_bounds(oot_year: int, oot_month: int, window_months: int | None, tz: str = LOCAL_TZ):
    """``(oot_start, oot_end, train_floor)``: the OOT month's UTC bounds and the rolling lower bound."""
    check_window_months(window_months)
    oot_start = month_start_utc(oot_year, oot_month, tz)
    oot_end = month_end_utc(oot_year, oot_month, tz)
    floor = None if window_months is None else oot_start - F.make_ym_interval(F.lit(0), F.lit(window_months))
    return oot_start, oot_end, floor


def _split_state(first: F.Column, last: F.Column, train_rows: F.Column, oot_rows: F.Column, oot_end: F.Column,
                 floor: F.Column | None) -> F.Column:
    """``OK``, or why a series cannot be split, from its first and last hour and the sizes of both sides."""
    status = F.when(last < oot_end - _hour(), "ENDS_BEFORE_OOT")
    if floor is not None:
        status = status.when(first > floor, "STARTS_AFTER_WINDOW")
    return status.when((train_rows == 0) | (oot_rows == 0), "EMPTY_SIDE").otherwise("OK")


def split_status(gold: DataFrame, keys: list[str], oot_year: int, oot_month: int,
                 window_months: int | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """Per series, the bounds and sizes of TRAIN and OOT and whether the split is allowed."""
    oot_start, oot_end, floor = split_bounds(oot_year, oot_month, window_months, tz)
    in_train = F.col("ts") < oot_start
    if floor is not None:
        in_train = in_train & (F.col("ts") >= floor)
    in_oot = (F.col("ts") >= oot_start) & (F.col("ts") < oot_end)
    per = gold.groupBy(*keys).agg(
        F.min("ts").alias("_min"), F.max("ts").alias("_max"),
        F.min(F.when(in_train, F.col("ts"))).alias("train_start"),
        F.max(F.when(in_train, F.col("ts"))).alias("train_end"),
        F.count_if(in_train).alias("train_rows"), F.count_if(in_oot).alias("oot_rows"))
    status = _split_state(F.col("_min"), F.col("_max"), F.col("train_rows"), F.col("oot_rows"), oot_end, floor)
    return per.select(*keys, status.alias("status"), "train_start", "train_end",
                      oot_start.alias("oot_start"), oot_end.alias("oot_end"), "train_rows", "oot_rows")


def temporal_split(gold: DataFrame, keys: list[str], oot_year: int, oot_month: int,
                   window_months: int | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """Gold rows of series whose split is allowed, labelled ``TRAIN`` or ``OOT``; both are range filters.

    Whether it is allowed is read off a window over the series, which the rolling mean has already brought together,
    so the gold table is built once.
    """
    oot_start, oot_end, floor = split_bounds(oot_year, oot_month, window_months, tz)
    in_train = F.col("ts") < oot_start
    if floor is not None:
        in_train = in_train & (F.col("ts") >= floor)
    in_oot = (F.col("ts") >= oot_start) & (F.col("ts") < oot_end)
    series = Window.partitionBy(*keys)
    state = _split_state(F.min("ts").over(series), F.max("ts").over(series), F.count_if(in_train).over(series),
                         F.count_if(in_oot).over(series), oot_end, floor)
    return (gold.dropna(subset=keys).withColumn("_state", state).where((F.col("_state") == "OK") & (in_train | in_oot))
            .withColumn("split", F.when(in_oot, "OOT").otherwise("TRAIN")).drop("_state"))


def expanding_folds(train: DataFrame, keys: list[str], k: int = 3) -> DataFrame:
    """Fold bounds by row count: ``size = n // (k + 1)``; fold i validates ``size`` rows from position
    ``n - (k - i) * size`` and trains on every earlier row (the remainder joins the first block)."""
    w = Window.partitionBy(*keys).orderBy("ts")
    pos = train.select(*keys, "ts", (F.row_number().over(w) - 1).alias("p"),
                       F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("n"))
    size = F.floor(F.col("n") / (k + 1))
    # block -1 is the first training block; block i is fold i's validation rows
    block = F.when(F.col("p") < F.col("n") - size * k, F.lit(-1)).otherwise(
        F.lit(k) - F.ceil((F.col("n") - F.col("p")) / size)).cast("int")
    blocks = (pos.where(size > 0).withColumn("block", block)
              .groupBy(*keys, "block").agg(F.count(F.lit(1)).alias("rows"), F.min("ts").alias("lo"),
                                            F.max("ts").alias("hi"), F.first("n").alias("n")))
    wb = Window.partitionBy(*keys).orderBy("block")
    with_prev = blocks.select("*", F.lag("hi").over(wb).alias("train_end"),
                              F.first("lo").over(wb.rowsBetween(Window.unboundedPreceding, 0)).alias("train_start"),
                              (F.sum("rows").over(wb.rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows"))
                              .alias("train_rows"))
    return with_prev.where(F.col("block") >= 0).select(
        *keys, F.col("block").alias("fold"), F.col("train_rows").cast("long").alias("train_rows"),
        "train_start", "train_end", F.col("rows").alias("valid_rows"),
        F.col("lo").alias("valid_start"), F.col("hi").alias("valid_end"))


# DuckDB statement of month closure over the hourly rollup, on the landed tables registered as views.
MONTH_CLOSED_CHECK_SQL = f"""
SELECT area_code, strftime(ts - INTERVAL 3 HOUR, '%Y-%m') AS month, max(ts) AS last_ts, count(*) AS hours,
       max(ts) >= min(date_trunc('month', ts - INTERVAL 3 HOUR) + INTERVAL 1 MONTH + INTERVAL 2 HOUR) AS closed
FROM ({HOURLY_ROLLUP_SQL}) GROUP BY ALL
"""
