"""Find the places where texts may repeat, before any text is compared in full.

Every window of ``width`` units (words or bytes) has an anchor, a short run inside it that equal
windows choose alike (:func:`gale.llm.rolling.window_anchors`). A window can only repeat if its
anchor does, so counting anchors, a small fraction of all windows, bounds what has to be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gale.llm.rolling import packed, signed, window_anchors

NO_ID = -(2**63)


def with_keys(docs: DataFrame) -> DataFrame:
    """Add ``doc`` (the id; a missing one counts as the smallest) and ``part`` (tells texts under one id apart)."""
    return docs.withColumns({
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
        "part": F.coalesce(F.hash(F.col("text")), F.lit(0)),
    })


def later_texts(docs: DataFrame) -> DataFrame:
    """Per ``doc``, the ``part`` of each text that also stands, whole, under a smaller id, as ``copies``."""
    keyed = docs.select("doc", "part", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest"))
    first = keyed.groupBy("digest").agg(F.min("doc").alias("first"))
    return keyed.join(first, "digest").where(F.col("doc") > F.col("first")).groupBy("doc").agg(F.collect_set("part").alias("copies"))


def anchor_rows(values_of: Callable, width: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: one row ``doc, anchor, times`` for each anchor of each text, with its number of places there."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            for row, data, bounds in packed(batch.column("text")):
                found = window_anchors(*values_of(data, bounds), width, gram)
                new = np.flatnonzero(np.r_[True, np.diff(found.at) != 0]) if len(found.at) else found.at
                text, value = found.text[new], found.value[new]
                order = np.lexsort((value, text))
                text, value = text[order], value[order]
                edge = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (value[1:] != value[:-1]), True]) if len(text) else np.zeros(1, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[row + text[edge[:-1]]]), signed(value[edge[:-1]]), pa.array(np.diff(edge))], ["doc", "anchor", "times"])
    return rows


def repeated_anchors(docs: DataFrame, values_of: Callable, width: int, gram: int, within: bool, crowd: int | None = None) -> DataFrame:
    """Per ``doc``, the anchors that it shares with another document (``within``: or with another place in itself).

    ``anchors`` holds them all; with ``crowd`` given, ``crowded`` holds those with more places than that.
    Both lists are bounded by the document's own length.
    """
    found = docs.select("doc", "text").mapInArrow(anchor_rows(values_of, width, gram), "doc long, anchor long, times long")
    counts = found.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.sum("times").alias("places"))
    shared: Column = F.col("places") > 1 if within else F.col("low") < F.col("high")
    rows = found.join(counts.where(shared).select("anchor", "places"), "anchor")
    lists = {"anchors": F.collect_set("anchor")}
    if crowd is not None:
        lists["crowded"] = F.collect_set(F.when(F.col("places") > crowd, F.col("anchor")))
    return rows.groupBy("doc").agg(*[c.alias(name) for name, c in lists.items()])


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Mask of the units that lie in a window of ``width`` units with one of the given starts."""
    steps = np.zeros(length + width + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return np.cumsum(steps)[:length] > 0
