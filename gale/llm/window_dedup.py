"""Substring removal by word windows: Rabin-Karp hashes of every repeated run of words, counted in Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gale.llm.repeats import covered, later_texts, repeated_anchors, with_keys
from gale.llm.rolling import packed, signed, window_anchors, window_hashes, word_values
from gale.session import make_importable

GRAM = 16


def _window_rows(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, parts, anchors = batch.column("doc").to_numpy(), batch.column("part").to_numpy(), batch.column("anchors")
            for row, data, bounds in packed(batch.column("text")):
                values, bounds = word_values(data, bounds)
                found = window_anchors(values, bounds, width, min(GRAM, width))
                shared = anchors.slice(row, len(bounds) - 1).flatten().to_numpy().view(np.uint64)
                keep = np.isin(found.value, shared)
                start, text = found.start[keep], found.text[keep]
                yield pa.RecordBatch.from_arrays([
                    signed(window_hashes(values, width)[start]),
                    pa.array((window_hashes(values, width, 1)[start] >> np.uint64(33)).astype(np.int32)),
                    pa.array(docs[row + text]), pa.array(parts[row + text]),
                    pa.array((start - bounds[text]).astype(np.int32)),
                ], ["hash", "check", "doc", "part", "start"])
    return rows


def _cut(width: int, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, part, starts, copies in zip(*(batch.column(c) for c in ("text", "part", "starts", "copies"))):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if len(words) >= width and part.as_py() in (copies.as_py() or ()):
                    words = []
                elif starts.is_valid:
                    parts, at = (starts.values.field(i).to_numpy() for i in (0, 1))
                    gone = covered(at[parts == part.as_py()], width, len(words))
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                [*names, "kept_text", "n_words", "n_removed"])
    return rows


def remove_repeated_windows(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove the words of every run of ``width`` words that also stands in a document with a smaller ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``. The result has a row for each input row, with all its
    columns, and ``kept_text`` (the remaining words joined by one space), ``n_words`` and
    ``n_removed``; input columns with these names are replaced. Runs are judged on the input texts.

    Words are runs without space, tab or line breaks. A null text has no words. Texts shorter than
    ``width`` words stay whole. Rows that share a ``doc_id`` are one document and do not remove each
    other's words; a null ``doc_id`` counts as the smallest.
    """
    make_importable(docs.sparkSession)
    added = ("kept_text", "n_words", "n_removed")
    own = docs.drop(*added)
    # Inner names cannot clash with columns of the caller.
    names = {c: f"own_{i}" for i, c in enumerate(own.columns) if c not in ("doc_id", "text")}
    keyed = with_keys(own.withColumnsRenamed(names))
    shared = repeated_anchors(keyed, word_values, width, min(GRAM, width), within=False)
    copies = later_texts(keyed)
    # Every join with the texts is on "doc", so these are shuffled once.
    # Whole copies need no search: all they hold stands in their first one.
    searched = (keyed.join(shared, "doc").join(copies, "doc", "left")
                .where(~F.coalesce(F.array_contains("copies", F.col("part")), F.lit(False))))
    windows = (searched.mapInArrow(_window_rows(width), "hash long, check int, doc long, part int, start int"))
    first = windows.groupBy("hash", "check").agg(F.min("doc").alias("first"))
    later = windows.join(first, ["hash", "check"]).where(F.col("doc") > F.col("first"))
    starts = later.groupBy("doc").agg(F.collect_list(F.struct("part", "start")).alias("starts"))
    marked = keyed.join(starts, "doc", "left").join(copies, "doc", "left")
    fields = [keyed.schema[names.get(c, c)] for c in own.columns]
    schema = T.StructType([*fields, T.StructField("kept_text", T.StringType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    out = marked.mapInArrow(_cut(width, [f.name for f in fields]), schema)
    return out.withColumnsRenamed({inner: c for c, inner in names.items()})


def repeated_window_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its words, the words removed as part of a repeated run of 50, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_windows(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
