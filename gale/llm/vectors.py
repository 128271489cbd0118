"""What vector searches share: usable vectors, bounded tiles, and merging lists of nearest rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, nonzero: bool = False) -> DataFrame:
    """``vec_id, vector`` of the rows whose vector is not null or empty and has only finite components.

    An id that comes more than once counts once, with the smallest of its vectors. A null id takes no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    rows = table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    if nonzero:
        rows = rows.where(F.exists("embedding", lambda x: x != 0))
    return (rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.col("embedding").cast("array<double>")).alias("vector")))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A column of equally long vectors as one matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def largest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest finite scores, largest first, ties to the smaller id."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    at = at[scores[at] > -np.inf]
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def merge_top(lists: DataFrame, k: int, tiles: int, fan_in: int = 32) -> DataFrame:
    """Merge per-tile lists ``query_id, tile, vec_id, score`` into one ranked list of ``k`` per query.

    Lists are merged as a tree: never more than ``fan_in`` of them meet at a time.
    """
    def best(rows: DataFrame, *keys: str | Column) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    while tiles > fan_in:
        tiles = -(-tiles // fan_in)
        lists = best(lists.withColumn("tile", F.col("tile") % tiles), "query_id", "tile").drop("rank")
    return best(lists, "query_id").select("query_id", "rank", "vec_id", "score")
