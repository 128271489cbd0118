import numpy as np
from pyspark.sql import functions as F

from gale.llm.approximate_search import nearest_neighbours
from gale.llm.exact_search import top_inner_products
from gale.llm.vectors import usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [1.0, 2.0], 0), (2, None, 0), (3, [1.0, None], 0), (4, [float("nan"), 1.0], 0), (5, [float("inf"), 1.0], 0), (6, [], 0),
            (7, [0.0, 0.0], 0), (1, [1.0, 2.0], 0), (None, [1.0, 1.0], 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r["vec_id"] for r in usable_vectors(table).collect()) == [1, 7]
    assert [r["vec_id"] for r in usable_vectors(table, nonzero=True).collect()] == [1]


def test_exact_search_over_many_tiles(spark):
    rng = np.random.default_rng(1)
    values = rng.integers(-3, 4, (300, 6))  # few values: many ties
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(values)], "vec_id long, vector array<double>")
    found = top_inner_products(table, F.col("vec_id") % 7 == 0, k=4, shard_rows=9, query_rows=10).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    for q in range(0, 300, 7):
        score = values @ values[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-score[i], i))[:4]
        assert [got[q, n + 1] for n in range(4)] == [(i, score[i]) for i in best]


def test_exact_beyond_floating_point(spark):
    big = float(2**40)
    table = spark.createDataFrame([(0, [big, 1.0]), (1, [big / 2**20, 1.0]), (2, [big / 2**20, 2.0])], "vec_id long, vector array<double>")
    found = top_inner_products(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(2, 2**60 + 2), (1, 2**60 + 1)]


def test_approximate_search_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(1500, 24))
    values[100:160] = values[100]  # a very common vector
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, vector array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, lists=16, chunk_rows=40).collect()
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 20):
        score = unit @ unit[q]
        score[q] = -2
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert len(own) == 5 and all(abs(r["score"] - score[r["vec_id"]]) < 1e-12 for r in own)
        hits += sum(r["score"] >= np.sort(score)[-5] - 1e-12 for r in own)
    assert hits / (75 * 5) >= 0.9
    assert [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == 120), key=lambda r: r["rank"])] == [100, 101, 102, 103, 104]


def test_approximate_search_within_each_length(spark):
    rng = np.random.default_rng(4)
    values = [rng.normal(size=3 if i % 10 == 0 else 1 if i == 5 else 8) for i in range(200)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, vector array<double>")
    found = nearest_neighbours(table, F.col("vec_id") < 20, k=2, lists=1).collect()
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found}
    assert len(got) == len(found) == 19 * 2  # the only vector of its length has no neighbour
    for q in set(range(20)) - {5}:
        score = {i: v @ values[q] / np.linalg.norm(v) for i, v in enumerate(values) if len(v) == len(values[q]) and i != q}
        assert [got[q, 1], got[q, 2]] == sorted(score, key=score.get, reverse=True)[:2]


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert nearest_neighbours(none, F.lit(True)).count() == top_inner_products(none, F.lit(True)).count() == 0
