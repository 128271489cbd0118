"""How fast models age: every month's model against every later month.

A month's model needs the moments of all rows before it, so moments are summed once per month and then added up
over the months; no row is read again for a later model.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gale.functions.features import FEATURES
from gale.functions.timecols import local_month
from gale.operators.linear import solve_ridge
from gale.operators.metrics import forecast_metrics
from gale.plans.gold import feature_table
from gale.session import cut_lineage

KEYS = ["area_code"]
TARGET = "target_fc"


def moments_before(rows: DataFrame, keys: list[str], xs: list[str], y: str) -> DataFrame:
    """For each ``month`` of a series but the first, the centred moments of all its earlier rows.

    Values are taken from the means of the first month, which every model knows, so sums stay accurate and no later
    row has a part in them.
    """
    names = [*xs, y]
    pairs = [*combinations_with_replacement(xs, 2), *[(x, y) for x in xs]]
    first = rows.groupBy(*keys, "month").agg(*[F.avg(c).alias(c) for c in names]).groupBy(*keys).agg(
        F.min_by(F.struct(*names), "month").alias("zero"))
    off = rows.join(first, keys).select(*keys, "month", "zero", *[(F.col(c) - F.col(f"zero.{c}")).alias(c) for c in names])
    per = off.groupBy(*keys, "month").agg(F.count(F.lit(1)).alias("n"), F.first("zero").alias("zero"), *[F.sum(c).alias(f"t_{c}") for c in names],
                                          *[F.sum(F.col(a) * F.col(b)).alias(f"t_{a}__{b}") for a, b in pairs])
    before = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sums = per.select(*keys, "month", "zero", *[F.sum(c).over(before).alias(c) for c in per.columns if c not in (*keys, "month", "zero")]).where("n > 0")
    return sums.select(*keys, "month", "n", *[(F.col(f"zero.{c}") + F.col(f"t_{c}") / F.col("n")).alias(f"m_{c}") for c in names],
                       *[(F.col(f"t_{a}__{b}") - F.col(f"t_{a}") * F.col(f"t_{b}") / F.col("n")).alias(f"s_{a}__{b}") for a, b in pairs])


def compare_ages(gold: DataFrame, keys: list[str], alpha: float = 1.0) -> DataFrame:
    """Error of each month's ridge model in that month and every later one, and how much worse it is than the newest."""
    rows = cut_lineage(gold.dropna(subset=[*FEATURES, TARGET]).withColumn("month", local_month("ts")))
    moments = cut_lineage(moments_before(rows, keys, FEATURES, TARGET).withColumnRenamed("month", "cutoff_month"))
    own = [*keys, "cutoff_month"]
    terms = solve_ridge(moments, own, FEATURES, TARGET, alpha).groupBy(*own).agg(F.map_from_entries(F.collect_list(F.struct("term", "coefficient"))).alias("model"))
    p = F.col("model")["intercept"]
    for x in FEATURES:
        p = p + F.col("model")[x] * F.col(x)
    scored = rows.join(terms, keys).where("month >= cutoff_month").withColumn("p", p)
    found = forecast_metrics(scored, [*own, "month"]).join(moments.select(*own, F.col("n").alias("train_rows")), own)
    newest = F.max(F.when(F.col("cutoff_month") == F.col("month"), F.col("nmae_pct"))).over(Window.partitionBy(*keys, "month"))
    age = F.months_between(F.concat("month", F.lit("-01")).cast("date"), F.concat("cutoff_month", F.lit("-01")).cast("date")).cast("int")
    return found.select(*own, "month", age.alias("age_months"), "train_rows", "rows", "mae_mw", "nmae_pct", (F.col("nmae_pct") - newest).alias("delta_nmae_pct"))


def model_ageing(spark: SparkSession, root: str) -> DataFrame:
    """Per area, month of training and later month: the model's error and what a newer model would have saved."""
    return compare_ages(feature_table(spark, root), KEYS)
