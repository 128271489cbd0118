"""Quality classifier: regularised quadratic discriminant analysis of text statistics.

Each class has its own mean and covariance of transformed statistics; covariances are shrunk towards
the common one and towards its diagonal. A text's score follows from the difference of the two
log-densities, whose Mahalanobis distances use the Cholesky factors kept in the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gale.llm.rolling import packed, window_hashes, word_values
from gale.session import make_importable

# Classes of bytes, by first letter: Upper, lower, digit, mark of prose, other symbol, line break, blank, beyond ASCII.
_KINDS = np.full(256, 7)
for _i in range(128):
    _c = chr(_i)
    _KINDS[_i] = (0 if _c.isupper() else 1 if _c.islower() else 2 if _c.isdigit() else 3 if _c in ".,;:'\"()?-"
                  else 5 if _c in "\r\n" else 6 if _c.isspace() else 4)
STATISTICS = ("upper", "digits", "marks", "symbols", "lines", "beyond_ascii", "words", "word_length", "repeated_words",
              "repeated_pairs", "same_as_before", "symbol_words")


def _distinct(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Number of different values per text; the lower 20 bits make room for the text's number."""
    keyed = np.sort(values & ~np.uint64(0xFFFFF) | owner.astype(np.uint64))
    new = keyed[np.flatnonzero(keyed[1:] != keyed[:-1]) + 1] if len(keyed) else keyed
    return np.bincount((np.r_[keyed[:1], new] & np.uint64(0xFFFFF)).astype(np.int64), minlength=texts)


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of :data:`STATISTICS` per text: shares and sizes, mostly as logarithms, finite for an empty text."""
    texts, kinds = len(bounds) - 1, _KINDS[data]
    # Kind 8: a symbol that ends a word.
    kinds[np.flatnonzero((kinds == 4) & (np.r_[kinds[1:], 5][: len(kinds)] >= 5))] = 8
    size = np.diff(bounds)
    counts = np.array([np.bincount(kinds[a:b], minlength=9) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]).reshape(texts, 9)
    ends = counts[:, 8].copy()
    counts[:, 4] += ends
    share = np.log(counts[:, [0, 2, 3, 4, 5, 7]] / np.maximum(size, 1)[:, None] + 1e-3)
    words, edges = word_values(data, bounds)
    count = np.diff(edges)
    many = np.maximum(count, 1)
    owner = np.repeat(np.arange(texts), count)
    inside = owner[1:] == owner[:-1]
    pairs, pair_owner = window_hashes(words, 2)[inside], owner[1:][inside]
    repeated = 1 - _distinct(words, owner, texts) / many
    paired = 1 - _distinct(pairs, pair_owner, texts) / np.maximum(np.bincount(pair_owner, minlength=texts), 1)
    same = np.bincount(owner[1:][inside & (words[1:] == words[:-1])], minlength=texts) / many
    return np.column_stack([share, np.log(count + 1.0), np.log((size - count) / many + 1), repeated,
                            np.log(paired + 1e-2), np.log(same + 1e-3), np.log(ends / many + 1e-3)])


def _statistic_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_statistics(data, bounds) for _, data, bounds in packed(batch.column("text"))]
        rows = np.concatenate(found) if found else np.zeros((0, len(STATISTICS)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS), rows.ravel())],
            ["doc_id", "statistics"])


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and log-determinants by class; ``base`` is the log-odds of class 1."""

    means: np.ndarray | None
    factors: np.ndarray | None
    volumes: np.ndarray | None
    base: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        odds = np.full(len(rows), self.base)
        if self.means is not None:
            far = [((rows - m) @ f.T) ** 2 for m, f in zip(self.means, self.factors)]
            odds += 0.5 * (far[0].sum(axis=1) - far[1].sum(axis=1) + self.volumes[0] - self.volumes[1])
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, common: float = 0.1, diagonal: float = 0.02) -> QualityModel:
    """Fit on every row of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, quality`` 0 or 1) marks.

    ``common`` and ``diagonal`` are the weights of the common covariance and of its diagonal. Rows with
    a null or other label are left out. With labels of one class only, or none, scores are constant.
    """
    make_importable(docs.sparkSession)
    rows = docs.select("doc_id", "text").mapInArrow(_statistic_rows, T.StructType([docs.schema["doc_id"], T.StructField("statistics", T.ArrayType(T.DoubleType()))]))
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    width = len(STATISTICS) + 1

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, width, width))
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy().reshape(-1, width - 1)
            x, y = np.column_stack([np.ones(len(x)), x]), batch.column("quality").to_numpy()
            for label in (0, 1):
                total[label] += x[y == label].T @ x[y == label]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    sums = (rows.join(known, "doc_id").select("quality", "statistics").mapInArrow(moments, "cell long, value double")
            .groupBy("cell").agg(F.sum("value").alias("value")).collect())
    total = np.zeros(2 * width * width)
    for row in sums:
        total[row["cell"]] = row["value"]
    total = total.reshape(2, width, width)
    count = total[:, 0, 0]
    if not count.all():
        return QualityModel(None, None, None, float(np.log((count[1] + 1) / (count[0] + 1))))
    means = total[:, 0, 1:] / count[:, None]
    own = [t[1:, 1:] / n - np.outer(m, m) for t, n, m in zip(total, count, means)]
    pooled = (own[0] * count[0] + own[1] * count[1]) / count.sum()
    floor = np.diag(np.diag(pooled) + 1e-6)
    roots = [np.linalg.cholesky((1 - common - diagonal) * c + common * pooled + diagonal * floor) for c in own]
    return QualityModel(means, np.array([np.linalg.inv(r) for r in roots]),
                        np.array([2 * np.log(np.diag(r)).sum() for r in roots]), float(np.log(count[1] / count[0])))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, higher where class 1 is likelier. It depends on ``text`` alone.

    A null text counts as empty; both get the score of their statistics. A column ``score`` is replaced.
    """
    make_importable(docs.sparkSession)
    own = docs.drop("score")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores(text_statistics(data, bounds)) for _, data, bounds in packed(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found) if found else [], pa.float64())],
                                             [*batch.schema.names, "score"])

    return own.mapInArrow(rows, T.StructType([*own.schema.fields, T.StructField("score", T.DoubleType())]))


def held_out_third(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, fitted on two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_quality(docs, labels.where(~held_out_third()))
    return score_quality(docs, model).select("doc_id", held_out_third().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
