"""Table contracts as named boolean rules, checked in one aggregate per series.

A check returns a violations table instead of raising, so one bad series can be set aside
while the others go on; :func:`enforce` raises on such a table when a job must stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_violations(df: DataFrame, keys: list[str], row_rules: dict[str, Column],
                     unique_cols: dict[str, str] | None = None) -> DataFrame:
    """One row per ``(keys, rule)`` with the number of rows breaking the rule.

    ``row_rules`` maps a rule name to a Column that is true on a *violating* row;
    ``unique_cols`` maps a rule name to a column whose values must not repeat within the keys
    (violations = rows minus distinct values).
    """
    unique_cols = unique_cols or {}
    aggs = [F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in row_rules.items()]
    aggs += [(F.count(F.lit(1)) - F.count_distinct(c)).alias(name) for name, c in unique_cols.items()]
    wide = df.groupBy(*keys).agg(*aggs)
    order = [*row_rules, *unique_cols]
    return wide.unpivot(keys, order, "rule", "violations")


def passing(violations: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with zero violations on every rule."""
    return violations.groupBy(*keys).agg(F.sum("violations").alias("_v")).where(F.col("_v") == 0).select(*keys)


def enforce(violations: DataFrame) -> None:
    """Raise when any rule is broken, naming up to ten of them."""
    bad = violations.where(F.col("violations") > 0).limit(10).collect()
    if bad:
        raise ValueError("contract violated: " + "; ".join(str(r.asDict()) for r in bad))
