"""Approximate nearest neighbours by cosine: probed lists scanned by dimension, with early abandoning.

Unit vectors are rotated at random, so any block of columns is a fair sample of a distance. Rows are
dealt into lists around centres. A query visits its closest lists, and there a row is given up as soon
as a test on its partial distance says that the whole one exceeds the best found so far.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.llm.vectors import largest, matrix, merge_top, usable_vectors
from gale.session import cut_lineage, make_importable

LISTS = 64
SAMPLE = 20_000
STEP = 16
DOUBT = 3.0


def _unit(rows: np.ndarray) -> np.ndarray:
    scale = np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of huge and tiny components finite
    rows = rows / scale
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, lists: int, seed: int = 3, rounds: int = 12) -> np.ndarray:
    """Centres of a bounded sample of unit vectors (spherical k-means)."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        near = (sample @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, near, sample)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, total / np.maximum(length, 1e-9), centres)
    return centres


def fit_probes(sample: np.ndarray, centres: np.ndarray, k: int, recall: float, queries: int = 500) -> int:
    """How many lists a query must visit for ``recall`` of its ``k`` nearest, measured on the sample."""
    near = (sample @ centres.T).argmax(axis=1)
    asked = sample[:queries]
    scores = asked @ sample.T
    scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :k]
    order = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
    visits = np.sort(order[np.arange(len(asked))[:, None], near[best]].ravel())
    return int(visits[min(len(visits) - 1, int(np.ceil(recall * len(visits))))]) + 1


def scan(query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Rows that may be among the ``k`` nearest of ``query``; all are unit vectors, rotated alike."""
    width, first = rows.shape[1], min(len(rows), 32 * k)
    alive = np.arange(first, len(rows))
    head = ((rows[:first] - query) ** 2).sum(axis=1)
    limit = np.partition(head, k - 1)[k - 1] if first >= k else np.inf
    partial = np.zeros(len(alive))
    for low in range(0, width, STEP):
        part = rows[alive, low: low + STEP] - query[low: low + STEP]
        partial += np.einsum("ij,ij->i", part, part)
        seen = min(low + STEP, width)
        bound = limit if seen == width else limit * (1 + DOUBT / np.sqrt(seen)) ** 2 * seen / width
        keep = partial <= bound + 1e-9
        alive, partial = alive[keep], partial[keep]
    return np.r_[np.flatnonzero(head <= limit + 1e-9), alive]


def scan_chunk(chunk: pa.Table, k: int, rotation: np.ndarray) -> pa.Table:
    """The ``k`` nearest rows of one chunk of a list for every query that visits it."""
    asks, ids = chunk.column("asks").to_numpy(zero_copy_only=False), chunk.column("vec_id").to_numpy()
    values = matrix(chunk.column("vector"), len(rotation))
    turned = _unit(values) @ rotation
    order = np.flatnonzero(~asks)
    order = order[np.argsort(ids[order], kind="stable")]
    row_ids, rows, flat = ids[order], values[order], turned[order]
    lengths = np.sqrt((rows * rows).sum(axis=1))
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query in np.flatnonzero(asks) if len(rows) else ():
        at = scan(turned[query], flat, k + 1)  # one more: the query itself may be among them
        at = at[row_ids[at] != ids[query]]
        own = values[query]
        score = (rows[at] * own).sum(axis=1) / (lengths[at] * np.sqrt((own * own).sum()))
        best = largest(score, row_ids[at], k)
        out.append((np.full(len(best), ids[query]), row_ids[at][best], score[best]))
    number = chunk.column("tile")[0].as_py() if chunk.num_rows else 0
    columns = [np.concatenate(c) if out else np.zeros(0) for c in zip(*out)] if out else [np.zeros(0)] * 3
    return pa.table({"query_id": pa.array(columns[0].astype(np.int64)), "tile": pa.array(np.full(len(columns[0]), number, np.int64)),
                     "vec_id": pa.array(columns[1].astype(np.int64)), "score": pa.array(columns[2].astype(np.float64))})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97, lists: int = LISTS,
                       sample: int = SAMPLE, chunk_rows: int = 8192, seed: int = 3) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` nearest other rows found, by cosine.

    ``vectors`` has ``vec_id`` and ``vector`` (finite, not zero). Rotation and centres come from a
    bounded sample of at most ``sample`` rows, and so does the number of lists to visit, for ``recall``;
    every row is indexed. Long lists are cut into chunks of about ``chunk_rows`` rows. Scores are
    cosines of the original vectors; ties go to the smaller ``vec_id``. Only vectors of one length are
    compared: each length has a sample, centres and lists of its own. No vectors give no rows.
    """
    spark = vectors.sparkSession
    make_importable(spark)
    widths = sorted(r["width"] for r in vectors.select(F.size("vector").alias("width")).distinct().collect())
    if not widths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, [
        _neighbours_of_width(vectors.where(F.size("vector") == width), width, is_query, k, recall, lists, sample, chunk_rows, seed)
        for width in widths])


def _neighbours_of_width(vectors: DataFrame, width: int, is_query: Column, k: int, recall: float, lists: int, sample: int,
                         chunk_rows: int, seed: int) -> DataFrame:
    """:func:`nearest_neighbours` of vectors that all have ``width`` components."""
    fit = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow().column("vector")
    known = _unit(matrix(fit, width))
    centres = fit_centres(known, lists, seed)
    probes = fit_probes(known, centres, k, recall)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]

    def visits(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            close = _unit(matrix(batch.column("vector"), width)) @ centres.T
            own = close.argmax(axis=1)
            asks = batch.column("query").to_numpy(zero_copy_only=False)
            visited = np.argsort(-close[asks], axis=1, kind="stable")[:, :probes]
            at = np.r_[np.arange(len(own)), np.repeat(np.flatnonzero(asks), visited.shape[1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(at)), batch.column("vector").take(pa.array(at)),
                 pa.array(np.r_[own, visited.ravel()].astype(np.int32)), pa.array(np.arange(len(at)) >= len(own))],
                ["vec_id", "vector", "list", "asks"])

    dealt = (vectors.select("vec_id", "vector", is_query.alias("query"))
             .mapInArrow(visits, "vec_id long, vector array<double>, list int, asks boolean"))
    dealt = cut_lineage(dealt)
    # One number for each of at most ``lists`` lists.
    sizes = dict.fromkeys(range(len(centres)), 0) | {r["list"]: r["n"] for r in dealt.where(~F.col("asks")).groupBy("list").agg(F.count(F.lit(1)).alias("n")).collect()}
    chunks = F.array(*[F.lit(max(1, -(-sizes[i] // chunk_rows))) for i in range(len(centres))])[F.col("list")]
    rows = dealt.where(~F.col("asks")).withColumn("chunk", F.pmod(F.xxhash64("vec_id"), chunks).cast("int"))
    asked = dealt.where("asks").withColumn("chunk", F.explode(F.sequence(F.lit(0), chunks - 1)))
    lists_found = (rows.unionByName(asked).withColumn("tile", F.col("chunk").cast("long") * len(centres) + F.col("list"))
                   .groupBy("tile").applyInArrow(lambda chunk: scan_chunk(chunk, k, rotation), "query_id long, tile long, vec_id long, score double"))
    return merge_top(lists_found, k, len(centres) * max(1, max(-(-n // chunk_rows) for n in sizes.values())))


def nearest_by_cosine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest other vectors found, by cosine, for every fiftieth vector."""
    vectors = usable_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), nonzero=True)
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
