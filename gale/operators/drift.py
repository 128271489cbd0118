"""Two-sample drift of each feature, current window against a reference window, per series.

Both samples are reduced to value counts per ``(keys, feature, value)``; one ordered window
over those counts yields both empirical distribution functions, from which every statistic is
a sum or a maximum. Only aggregated rows reach the tail-probability helpers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gale.functions.dist import chi2_sf_udf, kolmogorov_q_udf
from gale.session import cut_lineage, make_importable


def _long(df: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    return (df.select(*keys, *[F.col(c).cast("double") for c in features])
            .unpivot(keys, features, "feature", "value").where(F.col("value").isNotNull()))


def feature_drift(reference: DataFrame, current: DataFrame, keys: list[str], features: list[str],
                  small_sample: int = 1000, few_values: int = 5, alpha: float = 0.05,
                  threshold: float = 0.1) -> DataFrame:
    """Drift verdict per ``(keys, feature)``.

    With at most ``small_sample`` reference values: Kolmogorov-Smirnov (more than ``few_values``
    distinct reference values) or Pearson chi-square on value counts, drifted at p < ``alpha``.
    Larger samples: Wasserstein-1 over the reference population std, or the base-2
    Jensen-Shannon distance of value frequencies, drifted at ``threshold`` or more.
    """
    make_importable(reference.sparkSession)
    # The reference is read twice, and building it may take the whole history.
    ref = _long(cut_lineage(reference.select(*keys, *features)), keys, features)
    cur = _long(current, keys, features)
    both = ref.select(*keys, "feature", "value", F.lit(1).alias("_r"), F.lit(0).alias("_c")).unionByName(
        cur.select(*keys, "feature", "value", F.lit(0).alias("_r"), F.lit(1).alias("_c")))
    counts = both.groupBy(*keys, "feature", "value").agg(F.sum("_r").alias("cr"), F.sum("_c").alias("cc"))
    grp = [*keys, "feature"]
    whole = Window.partitionBy(*grp)
    run = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cdf = counts.select(
        *grp, "value", "cr", "cc",
        F.sum("cr").over(whole).alias("nr"), F.sum("cc").over(whole).alias("nc"),
        F.sum("cr").over(run).alias("fr"), F.sum("cc").over(run).alias("fc"),
        F.lead("value").over(whole.orderBy("value")).alias("nxt"))
    gap = F.abs(F.col("fr") / F.col("nr") - F.col("fc") / F.col("nc"))
    tot = F.col("nr") + F.col("nc")
    er = (F.col("cr") + F.col("cc")) * F.col("nr") / tot
    ec = (F.col("cr") + F.col("cc")) * F.col("nc") / tot
    p = F.col("cr") / F.col("nr")
    q = F.col("cc") / F.col("nc")
    m = (p + q) / 2
    js_term = (F.when(p > 0, p * F.log2(p / m)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / m)).otherwise(0.0)) / 2
    per = cdf.where((F.col("nr") > 0) & (F.col("nc") > 0)).groupBy(*grp).agg(
        F.first("nr").alias("n_ref"), F.first("nc").alias("n_cur"),
        F.count_if(F.col("cr") > 0).alias("distinct_ref"), F.count(F.lit(1)).alias("_k"),
        F.max(gap).alias("_ks"),
        F.sum(F.when(F.col("nxt").isNotNull(), gap * (F.col("nxt") - F.col("value"))).otherwise(0.0)).alias("_w1"),
        F.sum((F.col("cr") - er) * (F.col("cr") - er) / er + (F.col("cc") - ec) * (F.col("cc") - ec) / ec).alias("_chi"),
        F.sum(js_term).alias("_jsd"))
    std = ref.groupBy(*grp).agg(F.stddev_pop("value").alias("_std"))
    per = per.join(std, grp)
    small = F.col("n_ref") <= small_sample
    many = F.col("distinct_ref") > few_values
    method = (F.when(small & many, "ks").when(small, "chi_square").when(many, "wasserstein").otherwise("jensen_shannon"))
    mm = F.sqrt(F.col("n_ref") * F.col("n_cur") / (F.col("n_ref") + F.col("n_cur")))
    lam = (mm + 0.12 + 0.11 / mm) * F.col("_ks")
    w_stat = F.when(F.col("_std") > 0, F.col("_w1") / F.col("_std")).otherwise(F.col("_w1"))
    statistic = (F.when(method == "ks", F.col("_ks")).when(method == "chi_square", F.col("_chi"))
                 .when(method == "wasserstein", w_stat).otherwise(F.sqrt(F.greatest(F.col("_jsd"), F.lit(0.0)))))
    out = per.select(*grp, F.col("n_ref").cast("long").alias("n_ref"), F.col("n_cur").cast("long").alias("n_cur"),
                     F.col("distinct_ref").cast("long").alias("distinct_ref"), method.alias("method"),
                     statistic.alias("statistic"), lam.alias("_lam"), F.col("_k"), F.col("_std"), F.col("_w1"))
    p_value = (F.when(F.col("method") == "ks", kolmogorov_q_udf(F.col("_lam")))
               .when((F.col("method") == "chi_square") & (F.col("_k") <= 1), F.lit(1.0))
               .when(F.col("method") == "chi_square", chi2_sf_udf(F.col("statistic"), (F.col("_k") - 1).cast("double"))))
    out = out.withColumn("p_value", p_value)
    drifted = (F.when(F.col("method").isin("ks", "chi_square"), F.col("p_value") < alpha)
               .when((F.col("method") == "wasserstein") & ~(F.col("_std") > 0), F.col("_w1") > 0)
               .otherwise(F.col("statistic") >= threshold))
    return out.select(*grp, "n_ref", "n_cur", "distinct_ref", "method", "statistic", "p_value",
                      F.coalesce(drifted, F.lit(False)).alias("drifted"))


def dataset_drift(feature_drift_rows: DataFrame, keys: list[str], share: float = 0.5) -> DataFrame:
    """Count and share of drifted features per series; drift when the share is ``share`` or more."""
    per = feature_drift_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("features"),
                                                F.count_if(F.col("drifted")).alias("drifted_features"))
    return per.withColumn("drifted_share", F.col("drifted_features") / F.col("features")).withColumn(
        "drift", F.col("drifted_share") >= share)
