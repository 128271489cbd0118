"""Hard negatives by the threshold algorithm over lists of rows sorted by each dimension.

For an anchor, every dimension has a list of all rows, best first: largest components where the anchor's
own is positive, smallest where it is negative. Lists are read side by side and each new row is scored
in full. What lies deeper cannot score above the sum of the components last read, so reading stops once
that falls below all that is wanted.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gale.llm.exact_search import EXACT, _numbers
from gale.llm.vectors import matrix, merge_top
from gale.session import cut_lineage, make_importable

_FIRST_DEPTH = 16


def sorted_lists(rows: np.ndarray) -> np.ndarray:
    """Row numbers in rising order of each column."""
    return np.argsort(rows, axis=0, kind="stable")


def best_in_windows(rows: np.ndarray, lists: np.ndarray, allowed: np.ndarray, anchor: np.ndarray, windows: list[tuple], k: int) -> list[np.ndarray]:
    """For each ``(low, high)``, the ``k`` allowed rows of largest score with ``low <= 100 * score <= high``.

    Best first, ties to the smaller row number. Scores are inner products with ``anchor``.
    """
    score = np.full(len(rows), -math.inf, rows.dtype)
    seen, up = np.zeros(len(rows), bool), anchor > 0
    done, depth, every = 0, _FIRST_DEPTH, np.arange(rows.shape[1])
    while True:
        depth = min(depth, len(rows))
        read = np.where(up, lists[::-1][done:depth], lists[done:depth])
        new = np.unique(read[~seen[read]])
        seen[new] = True
        score[new] = rows[new] @ anchor
        # No row further down scores above this.
        threshold = (rows[read[-1], every] * anchor).sum()
        found, enough = [], True
        for low, high in windows:
            at = np.flatnonzero(allowed & seen & (100 * score >= low) & (100 * score <= high))
            if len(at) > k:
                at = at[score[at] >= np.partition(score[at], len(at) - k)[len(at) - k]]
            at = at[np.argsort(-score[at], kind="stable")][:k]
            found.append(at)
            enough &= bool(threshold < score[at[-1]] if len(at) == k else 100 * threshold < low or low > high)
        if enough or depth == len(rows):
            return found
        done, depth = depth, 2 * depth


def _whole(m: np.ndarray, exact: bool) -> np.ndarray:
    return m if exact else np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)


def tile_negatives(rows: pa.Table, anchors: pa.Table, k: int, share: tuple[int, int] | None) -> pa.Table:
    """Best rows of one block for each anchor: those of its own label or, with ``share``, those of other labels
    whose scores lie between these percentages of each of its positives'."""
    out: list[tuple] = []
    if rows.num_rows and anchors.num_rows:
        rows = rows.sort_by("vec_id")
        width = rows.column("width")[0].as_py()
        ids, labels = rows.column("vec_id").to_numpy(), np.array(rows.column("label").to_pylist(), object)
        values, asked = (matrix(t.column("vector"), width) for t in (rows, anchors))
        # Floating point holds the products, unless the numbers are huge.
        exact = bool(100 * np.abs(values).max() * np.abs(asked).max() * width < EXACT)
        values, asked = _whole(values, exact), _whole(asked, exact)
        lists, tile = sorted_lists(values), rows.column("shard")[0].as_py()
        for anchor, own, label, windows in zip(asked, anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(),
                                               anchors.column("windows").to_pylist()):
            allowed = labels != label if share else (labels == label) & (ids != own)
            spans = [tuple(p * w["positive_score"] for p in share) if share else (-math.inf, math.inf) for w in windows]
            for w, at in zip(windows, best_in_windows(values, lists, allowed, anchor, spans, k)):
                out += [(own, w["positive_id"], w["positive_score"], tile, int(i), max(-(2**63), min(2**63 - 1, int(s))))
                        for i, s in zip(ids[at], values[at] @ anchor)]
    columns = list(zip(*out)) or [[]] * 6
    names = ["anchor_id", "positive_id", "positive_score", "tile", "vec_id", "score"]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})


def labelled_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, vector, label`` of the rows that have a label, an id and a vector of finite components.

    An id that comes more than once counts once, with the smallest of its vectors and labels.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    rows = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(vector) > 0) & finite)
    least = F.min(F.struct(F.col(vector).cast("array<double>").alias("vector"), F.col("label").cast("string").alias("label")))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(least.alias("v")).select("vec_id", "v.vector", "v.label")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, k: int = 5, low: int = 80, high: int = 100,
                   shard_rows: int = 8192, anchor_rows: int = 1024) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vec_id, vector, label``.

    Components are whole numbers as doubles, and scores their inner products. An anchor's positives are the
    ``positives`` other rows of its label with the largest scores. Each has as negatives the ``k`` rows of other
    labels with the largest scores from ``low`` to ``high`` percent of its own. Ties go to the smaller id. An
    anchor alone in its label has no rows, nor has a positive without such negatives. Only vectors of one length
    are compared; scores beyond 64 bits are held at their limits.
    """
    make_importable(vectors.sparkSession)
    vectors = cut_lineage(vectors.select("vec_id", "vector", "label", F.size("vector").alias("width")))
    counts = vectors.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(is_anchor, 1)).alias("anchors")).first()
    shards, blocks = max(1, -(-counts["rows"] // shard_rows)), max(1, -(-counts["anchors"] // anchor_rows))
    hashed = F.xxhash64("vec_id")
    rows = vectors.withColumn("shard", F.pmod(hashed, F.lit(shards))).withColumn("block", F.explode(_numbers(blocks)))

    def search(anchors: DataFrame, most: int, share: tuple[int, int] | None = None) -> DataFrame:
        # New names for the same columns tell both sides apart.
        anchors = anchors.select([F.col(c).alias(c) for c in anchors.columns])
        dealt = anchors.withColumn("block", F.pmod(hashed, F.lit(blocks))).withColumn("shard", F.explode(_numbers(shards)))
        found = (rows.groupBy("shard", "block", "width").cogroup(dealt.groupBy("shard", "block", "width"))
                 .applyInArrow(lambda r, a: tile_negatives(r, a, most, share),
                               "anchor_id long, positive_id long, positive_score long, tile long, vec_id long, score long"))
        return merge_top(found.select(F.struct("anchor_id", "positive_id", "positive_score").alias("query_id"), "tile", "vec_id", "score"), most, shards)

    anchors = vectors.where(is_anchor)
    none = F.lit(None).cast("long")
    near = search(anchors.withColumn("windows", F.array(F.struct(none.alias("positive_id"), none.alias("positive_score")))), positives)
    window = F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    spans = near.groupBy(F.col("query_id.anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    return search(anchors.join(spans, "vec_id"), k, (low, high)).select(
        "query_id.anchor_id", "query_id.positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "query_id.positive_score", F.col("score").alias("negative_score"))


def scaled(vectors: DataFrame, by: int = 256) -> DataFrame:
    """``vectors`` with every component as a whole number of ``by``-ths, rounded down."""
    return vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * by).cast("double")))
