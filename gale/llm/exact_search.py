"""Exact search for the rows with the largest inner products, by tiled matrix products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.llm.vectors import largest, matrix, merge_top, usable_vectors
from gale.session import make_importable

EXACT = 2.0**53


def _product(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products, exact: floating point holds them unless the numbers are huge."""
    if np.abs(queries).max() * np.abs(rows).max() * rows.shape[1] < EXACT:
        return queries @ rows.T
    whole = [np.array([[int(x) for x in row] for row in m], dtype=object) for m in (queries, rows)]
    return np.clip(whole[0] @ whole[1].T, -(2**63), 2**63 - 1)


def tile_top(tile: pa.Table, k: int, block: int = 256) -> pa.Table:
    """The ``k`` best rows of one tile for each of its queries."""
    width, asks = tile.column("width")[0].as_py() if tile.num_rows else 0, tile.column("asks").to_numpy(zero_copy_only=False)
    ids = tile.column("vec_id").to_numpy()
    values = matrix(tile.column("vector"), width)
    query_ids, queries, row_ids, rows = ids[asks], values[asks], ids[~asks], values[~asks]
    found: list[tuple[np.ndarray, np.ndarray, list]] = []
    for low in range(0, len(queries) if len(rows) else 0, block):
        scores = _product(queries[low: low + block], rows)
        for query, score in zip(query_ids[low: low + block], scores):
            at = np.flatnonzero(row_ids != query)
            if score.dtype == object:  # too large for floating point: sorted as they are
                at = np.array(sorted(at, key=lambda i: (-score[i], row_ids[i]))[:k], np.int64)
            else:
                at = at[largest(score[at], row_ids[at], k)]
            found.append((np.full(len(at), query), row_ids[at], [int(x) for x in score[at]]))
    number = tile.column("tile")[0].as_py() if tile.num_rows else 0
    return pa.table({
        "query_id": pa.array(np.concatenate([f[0] for f in found]) if found else [], pa.int64()),
        "tile": pa.array([number] * sum(len(f[1]) for f in found), pa.int64()),
        "vec_id": pa.array(np.concatenate([f[1] for f in found]) if found else [], pa.int64()),
        "score": pa.array([x for f in found for x in f[2]], pa.int64()),
    })


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 8192, query_rows: int = 8192) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` other rows with the largest inner product.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers as doubles); ``is_query`` marks the queries,
    which are also candidates of the others. Queries and rows are cut into blocks of bounded size, and
    every pair of blocks is one matrix product. Only vectors of one length are compared. Ties go to
    the smaller ``vec_id``; scores beyond 64 bits are held at their limits. No vectors give no rows.
    """
    make_importable(vectors.sparkSession)
    vectors = vectors.withColumn("width", F.size("vector"))
    counts = vectors.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(is_query, 1)).alias("queries")).first()
    shards, blocks = max(1, -(-counts["rows"] // shard_rows)), max(1, -(-counts["queries"] // query_rows))
    hashed = F.xxhash64("vec_id")
    rows = (vectors.withColumn("asks", F.lit(False)).withColumn("shard", F.pmod(hashed, F.lit(shards)))
            .withColumn("block", F.explode(_numbers(blocks))))
    asked = (vectors.where(is_query).withColumn("asks", F.lit(True)).withColumn("block", F.pmod(hashed, F.lit(blocks)))
             .withColumn("shard", F.explode(_numbers(shards))))
    tiles = rows.unionByName(asked).withColumn("tile", F.col("shard"))
    lists = (tiles.groupBy("shard", "block", "width")
             .applyInArrow(lambda tile: tile_top(tile, k), "query_id long, tile long, vec_id long, score long"))
    return merge_top(lists, k, shards)


def nearest_by_inner_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 largest inner products, over components scaled to whole numbers, for every fiftieth vector."""
    vectors = usable_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    scaled = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    return top_inner_products(scaled, F.col("vec_id") % 50 == 0)
