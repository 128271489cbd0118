"""Per-row Shapley attributions of a series' tree ensemble, and feature importance from them.

A leaf is worth its value to the features on its path and nothing to others, so attributions are summed over
leaves: each spreads its value over the features of its own path. Time grows with the leaves and the square of
their depth, not with the subsets of features. What a feature is worth while unknown follows the training rows on
each side of a split.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gale.operators.learners import from_row
from gale.operators.trees import Ensemble
from gale.session import make_importable


def leaf_paths(model: Ensemble) -> list[tuple[float, dict[int, tuple[float, float, float]]]]:
    """Each leaf's value and, for every feature on its path, ``(above, up_to, share)``: the range of values that lead
    there, and the share of training rows that go there where the feature is unknown."""
    out = []
    waiting = [(int(r), {}) for r in model.roots]
    while waiting:
        node, path = waiting.pop()
        f = int(model.feature[node])
        if f < 0:
            out.append((float(model.value[node]), path))
            continue
        low, high, share = path.get(f, (-math.inf, math.inf, 1.0))
        cut, left = float(model.threshold[node]), int(model.left[node])
        parts = model.cover[left: left + 2] / model.cover[left: left + 2].sum()
        waiting.append((left, {**path, f: (low, min(high, cut), share * parts[0])}))
        waiting.append((left + 1, {**path, f: (max(low, cut), high, share * parts[1])}))
    return out


def shapley(model: Ensemble, x: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """(attributions rows × features, base value, prediction) of an ensemble."""
    phi, base = np.zeros(x.shape), float(model.base[0])
    for value, path in leaf_paths(model):
        m = len(path)
        base += value * math.prod(p[2] for p in path.values())
        if not m or not value:
            continue
        share = np.array([p[2] for p in path.values()])
        inside = np.column_stack([(x[:, f] > low) & (x[:, f] <= high) for f, (low, high, _) in path.items()]).astype(float)
        weight = np.array([math.factorial(s) * math.factorial(m - s - 1) / math.factorial(m) for s in range(m)])
        for j, f in enumerate(path):
            # Coefficient s: the sum over subsets of s known features among the others.
            known = np.zeros((m, len(x)))
            known[0] = 1
            for i in range(m):
                if i != j:
                    known[1:] = known[1:] * share[i] + known[:-1] * inside[:, i]
                    known[0] *= share[i]
            phi[:, f] += value * (inside[:, j] - share[j]) * (weight @ known)
    return phi, base, model.predict(x)


def attributions(rows: DataFrame, models: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """Long table ``(keys, ts, feature, shap_value, base_value, prediction)`` for every row of ``rows``.

    ``models`` has one ``model`` per series (:func:`gale.operators.learners.fit_learners`). Rows with a missing
    feature, and those of a series without a model, are left out.
    """
    make_importable(rows.sparkSession)
    keyed = [rows.schema[k] for k in keys]
    schema = T.StructType([*keyed, T.StructField("ts", T.TimestampType()), T.StructField("feature", T.StringType()),
                           *[T.StructField(c, T.DoubleType()) for c in ("shap_value", "base_value", "prediction")]])

    def run(hours: pa.Table, fitted: pa.Table) -> pa.Table:
        model = fitted.column("model")[0].as_py() if fitted.num_rows and hours.num_rows else None
        hours = hours if model else hours.slice(0, 0)
        x = np.column_stack([hours.column(f).to_numpy().astype(float) for f in features])
        phi, base, p = shapley(from_row(model), x) if model else (x, 0.0, x[:, 0])
        each = pa.array(np.repeat(np.arange(len(x)), len(features)))
        columns = [*(hours.column(c).take(each) for c in [*keys, "ts"]), pa.array(features * len(x), pa.string()),
                   pa.array(phi.ravel()), pa.array(np.full(phi.size, base)), pa.array(np.repeat(p, len(features)))]
        return pa.Table.from_arrays(columns, schema.names)

    # New names for the same columns tell both sides apart.
    hours = rows.select(*[F.col(c).alias(c) for c in keys], "ts", *features).dropna(subset=features)
    own = models.select(*[F.col(k).alias(f"_{k}") for k in keys], "model")
    return hours.groupBy(*keys).cogroup(own.groupBy(*[f"_{k}" for k in keys])).applyInArrow(run, schema)


def importance(attr: DataFrame, keys: list[str], dead_below: float = 0.005) -> DataFrame:
    """Mean absolute attribution per feature, ranked (1 = largest), flagging features under ``dead_below``."""
    per = attr.groupBy(*keys, "feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"),
                                             F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(*keys).orderBy(F.col("mean_abs_shap").desc(), "feature")
    return per.withColumn("rank", F.row_number().over(w)).withColumn("dead", F.col("mean_abs_shap") < dead_below)
