"""Distribution and exploratory statistics per series, all as grouped aggregates.

Ranks (Spearman, Kruskal-Wallis) come from value counts and a running sum over the distinct
values of each series, so ties get their average rank without sorting raw rows twice.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gale.functions.dist import chi2_sf_udf
from gale.session import make_importable

QUARTILES = (0.25, 0.5, 0.75)


def safe_corr(a: Column, b: Column) -> Column:
    """Pearson r as ``covar / sqrt(var_a * var_b)``, NULL (never an error) on a zero variance."""
    return F.try_divide(F.covar_pop(a, b), F.sqrt(F.var_pop(a) * F.var_pop(b)))


def long_values(df: DataFrame, keys: list[str], cols: list[str], name: str = "column") -> DataFrame:
    """One row per input row and column: ``(keys, ts, name, value)``; NULL values are kept."""
    return df.select(*keys, "ts", *[F.col(c).cast("double") for c in cols]).unpivot(
        [*keys, "ts"], cols, name, "value")


def column_profile(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Period, rows, nulls, mean, sample std, min, exact quartiles and max per series and column."""
    longv = long_values(df, keys, cols)
    qs = F.percentile("value", F.array(*[F.lit(q) for q in QUARTILES]))
    per = longv.groupBy(*keys, "column").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count("value")).alias("nulls"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), qs.alias("_q"),
        F.max("value").alias("max"))
    return per.select(*keys, "column", "start_ts", "end_ts", "rows", "nulls", "mean", "std", "min",
                      F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")


def pearson_matrix(df: DataFrame, keys: list[str], cols: list[str], target: str = "target_fc") -> DataFrame:
    """Pearson r of every ordered column pair per series, over rows where both are non-null.

    One aggregate computes every unordered pair; r is NULL with fewer than two rows or a zero
    variance on those rows. ``target_rank`` ranks columns against ``target``.
    """
    aggs: list[Column] = []
    pairs = [(a, a) for a in cols] + list(combinations(cols, 2))
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [safe_corr(F.when(both, F.col(a)), F.when(both, F.col(b))).alias(f"r{i}"),
                 F.var_pop(F.when(both, F.col(a))).alias(f"va{i}"),
                 F.var_pop(F.when(both, F.col(b))).alias(f"vb{i}"),
                 F.count_if(both).alias(f"n{i}")]
    wide = df.groupBy(*keys).agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        r = F.when((F.col(f"n{i}") >= 2) & (F.col(f"va{i}") > 0) & (F.col(f"vb{i}") > 0), F.col(f"r{i}"))
        rows.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), r.alias("r")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"), r.alias("r")))
    longr = wide.select(*keys, F.inline(F.array(*rows)))
    against = (F.col("column_b") == target) & (F.col("column_a") != target)
    w = Window.partitionBy(*keys, against.alias("_against")).orderBy(F.col("r").desc_nulls_last())
    return longr.withColumn("target_rank", F.when(against, F.rank().over(w)).cast("int"))


def average_ranks(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Join to each row the average rank (1-based) of ``value`` within its series; ties share the mean."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_t"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(*keys, value, (F.sum("_t").over(w) - (F.col("_t") - 1) / 2.0).alias(out))
    return df.join(ranked, [*keys, value])


def spearman(df: DataFrame, keys: list[str], a: str, b: str) -> DataFrame:
    """Spearman rho per series over rows with both values: Pearson r of average ranks."""
    both = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(*keys, "ts", a, b)
    ra = average_ranks(both, keys, a, "_ra")
    rb = average_ranks(ra, keys, b, "_rb")
    per = rb.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), safe_corr(F.col("_ra"), F.col("_rb")).alias("_r"),
                                F.var_pop("_ra").alias("_va"), F.var_pop("_rb").alias("_vb"))
    return per.select(*keys, "rows", F.when((F.col("_va") > 0) & (F.col("_vb") > 0), F.col("_r")).alias("rho"))


def diurnal_profile(df: DataFrame, keys: list[str]) -> DataFrame:
    """Mean wind and generation by UTC hour, ranked by generation (1 = highest)."""
    per = df.groupBy(*keys, F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("wind_speed_100m").alias("mean_wind_speed"),
        F.avg("wind_generation_mw").alias("mean_generation_mw"))
    w = Window.partitionBy(*keys).orderBy(F.col("mean_generation_mw").desc_nulls_last())
    return per.withColumn("generation_rank", F.rank().over(w).cast("int"))


def seasonal_pivot(df: DataFrame, keys: list[str], value: str = "wind_generation_mw") -> DataFrame:
    """Year by quarter mean and sample standard deviation."""
    piv = (df.withColumn("_q", F.quarter("ts")).groupBy(*keys, F.year("ts").alias("year"))
           .pivot("_q", [1, 2, 3, 4]).agg(F.avg(value).alias("mean"), F.stddev_samp(value).alias("std")))
    return piv.select(*keys, "year", *[F.col(f"{q}_{s}").alias(f"q{q}_{s}") for q in (1, 2, 3, 4) for s in ("mean", "std")])


def seasonal_profile(df: DataFrame, keys: list[str], months: tuple[int, ...] = (8, 9, 10, 11)) -> DataFrame:
    """Monthly mean generation and wind per year, with generation quartiles of the month's quarter."""
    base = df.select(*keys, "wind_generation_mw", "wind_speed_100m", F.year("ts").alias("year"),
                     F.month("ts").alias("month"), F.quarter("ts").alias("quarter"))
    monthly = base.groupBy(*keys, "year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("wind_generation_mw").alias("mean_generation_mw"),
        F.avg("wind_speed_100m").alias("mean_wind_speed"))
    quarterly = base.groupBy(*keys, "year", "quarter").agg(
        F.percentile("wind_generation_mw", F.array(*[F.lit(q) for q in QUARTILES])).alias("_q"))
    out = monthly.withColumn("quarter", F.quarter(F.make_date("year", "month", F.lit(1)))).join(
        quarterly, [*keys, "year", "quarter"], "left")
    return out.select(*keys, "year", "month", "rows", "mean_generation_mw", "mean_wind_speed",
                      F.col("month").isin(*months).alias("high_wind_season"),
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def kruskal_wallis(df: DataFrame, keys: list[str], value: str, group: Column, alpha: float = 0.05) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H across groups per series, with its chi-square p-value."""
    make_importable(df.sparkSession)
    base = df.where(F.col(value).isNotNull()).select(*keys, "ts", value, group.alias("_g"))
    ranked = average_ranks(base, keys, value, "_r")
    per_group = ranked.groupBy(*keys, "_g").agg(F.count(F.lit(1)).alias("_n"), F.sum("_r").alias("_R"))
    ties = base.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_t")).groupBy(*keys).agg(
        F.sum(F.pow(F.col("_t"), 3) - F.col("_t")).alias("_tie"), F.count(F.lit(1)).alias("_distinct"))
    per = per_group.groupBy(*keys).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("groups"),
                                       F.sum(F.col("_R") * F.col("_R") / F.col("_n")).alias("_s"))
    n = F.col("rows").cast("double")
    h0 = F.lit(12.0) / (n * (n + 1)) * F.col("_s") - 3 * (n + 1)
    h = F.when(F.col("_distinct") > 1, h0 / (1 - F.col("_tie") / (n * n * n - n)))
    out = per.join(ties, keys).where(F.col("groups") >= 2).select(
        *keys, "rows", F.col("groups").cast("int").alias("groups"), h.alias("h"),
        (F.col("groups") - 1).cast("int").alias("df"))
    out = out.withColumn("p_value", F.when(F.col("h").isNotNull(), chi2_sf_udf(F.col("h"), F.col("df").cast("double"))))
    return out.withColumn("significant", F.col("p_value") < alpha)


def distribution_profile(df: DataFrame, keys: list[str], cols: list[str], exact: bool = True,
                         accuracy: int = 10_000) -> DataFrame:
    """Count, mean and p10/p25/median/p75/p90 per series, window and feature (NULLs left out).

    ``exact`` uses interpolated order statistics; otherwise ``percentile_approx`` with
    ``accuracy`` (relative rank error about 1/accuracy), for very long series.
    """
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    longv = df.select(*keys, "window", *[F.col(c).cast("double") for c in cols]).unpivot(
        [*keys, "window"], cols, "feature", "value").where(F.col("value").isNotNull())
    pct = (F.percentile("value", F.array(*[F.lit(q) for q in qs])) if exact
           else F.percentile_approx("value", F.array(*[F.lit(q) for q in qs]), accuracy))
    per = longv.groupBy(*keys, "window", "feature").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), pct.alias("_q"))
    names = ["p10", "p25", "median", "p75", "p90"]
    return per.select(*keys, "window", "feature", "count", "mean",
                      *[F.col("_q")[i].cast("double").alias(nm) for i, nm in enumerate(names)])


def circular_stats(df: DataFrame, keys: list[str], col: str = "wind_direction_100m", eps: float = 1e-12) -> DataFrame:
    """Circular mean direction (degrees, [0, 360)) and concentration per series and window."""
    rad = F.radians(F.col(col))
    per = df.where(F.col(col).isNotNull()).groupBy(*keys, "window").agg(
        F.count(F.lit(1)).alias("count"), F.avg(F.sin(rad)).alias("_s"), F.avg(F.cos(rad)).alias("_c"))
    conc = F.sqrt(F.col("_s") * F.col("_s") + F.col("_c") * F.col("_c"))
    ang = F.pmod(F.degrees(F.atan2(F.col("_s"), F.col("_c"))), F.lit(360.0))
    return per.select(*keys, "window", "count", F.when(conc > eps, ang).alias("mean_direction"),
                      conc.alias("concentration"))
