"""Hard negatives against a search through all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gale.llm.hard_negatives import hard_negatives, labelled_vectors, scaled

SCHEMA = "vec_id long, vector array<double>, label string"


def brute_force(rows, step, positives=3, k=2, low=80, high=100):
    want = set()
    for anchor, v, label in rows:
        if anchor % step:
            continue
        score = {i: sum(int(a) * int(b) for a, b in zip(v, w)) for i, w, _ in rows}
        order = sorted((i for i in score if i != anchor), key=lambda i: (-score[i], i))
        labels = {i: own for i, _, own in rows}
        for p in [i for i in order if labels[i] == label][:positives]:
            fit = [i for i in order if labels[i] != label and low * score[p] <= 100 * score[i] <= high * score[p]]
            want |= {(anchor, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fit[:k])}
    return want


@pytest.mark.parametrize("size", [3, 2**30])
def test_equals_a_search_through_all_pairs(spark, size):
    rng = np.random.default_rng(size)
    values = rng.integers(-size, size + 1, (200, 5))  # few small values: many ties
    values[40:70] = values[40]
    values[100] = 0
    rows = [(i, [float(x) for x in v], str(i % 3 if i else 9)) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, k=2, shard_rows=30, anchor_rows=9).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 10) and len(found) == len(set(found)) > 10


def test_odd_rows_take_no_part(spark):
    rows = [(1, [1.0, 0.5], 0), (2, None, 0), (3, [1.0, None], 0), (4, [float("nan"), 1.0], 0), (5, [1.0], None), (6, [], 0),
            (None, [1.0, 1.0], 0), (1, [1.0, 0.5], 0), (7, [-0.001, 0.0], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, score string")
    found = scaled(labelled_vectors(table))
    assert {(r["vec_id"], *r["vector"], r["label"]) for r in found.collect()} == {(1, 256.0, 128.0, "0"), (7, -1.0, 0.0, "1")}
    assert hard_negatives(found, F.lit(True)).count() == hard_negatives(found.limit(0), F.lit(True)).count() == 0
