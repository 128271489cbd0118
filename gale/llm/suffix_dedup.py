"""Substring removal by longest previous factors: the first copy of every repeated string stays.

The longest previous factor of a position is the longest string that starts there and also starts
earlier. A position whose factor has at least ``width`` bytes opens a string to remove. In suffix
order, the longest earlier match of a position stands next to it among the positions before it, so
one sort answers this for every suffix; as only factors of ``width`` bytes or more matter, suffixes
are compared over that many bytes.

Suffixes that can match share an anchor (:mod:`gale.llm.repeats`). Spark deals stretches of text out
by anchor, and each task sorts the suffixes of the stretches it has. An anchor that stands in very
many places is split: equal stretches are found by hashes first, and the suffixes of those that
differ are told apart by a hash of their whole compared length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gale.llm.repeats import later_texts, repeated_anchors, with_keys
from gale.llm.rolling import byte_values, packed, signed, window_anchors, window_hashes
from gale.session import make_importable

GRAM = 32
CROWD = 10_000
_BATCH_BYTES = 2 << 20


def _run_ends(at: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbouring starts that share an anchor's place."""
    first = np.flatnonzero(np.r_[True, (np.diff(at) != 0) | (np.diff(start) != 1)])
    return first, np.r_[first[1:], len(start)] - 1


def _stretches(width: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of suffix starts with one anchor, with the bytes that all of them need."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, parts = batch.column("doc").to_numpy(), batch.column("part").to_numpy()
            for row, data, bounds in packed(batch.column("text")):
                found = window_anchors(*byte_values(data, bounds), width, gram)
                shared, crowded = (batch.column(c).slice(row, len(bounds) - 1).flatten().to_numpy().view(np.uint64)
                                   for c in ("anchors", "crowded"))
                keep = np.isin(found.value, np.setdiff1d(shared, crowded))
                start, text, at, value = found.start[keep], found.text[keep], found.at[keep], found.value[keep]
                if not len(start):
                    continue
                first, last = _run_ends(at, start)
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays([
                    signed(value[first]), pa.array(docs[row + text[first]]), pa.array(parts[row + text[first]]),
                    pa.array(start[first] - bounds[text[first]]),
                    pa.array([raw[a: b + width] for a, b in zip(start[first].tolist(), start[last].tolist())], pa.binary()),
                ], ["anchor", "doc", "part", "start", "stretch"])
    return rows


def _crowded_stretches(width: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of suffix starts with one crowded anchor, with two hashes of each suffix's compared bytes.

    A run is no longer than a window, so its first and last window hold all its bytes: runs that agree
    in ``head``, ``tail`` and length are equal. A text sends each distinct run once. The starts of its
    other copies come as ``gone``, neighbours joined, with the text's first run.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, parts = batch.column("doc").to_numpy(), batch.column("part").to_numpy()
            for row, data, bounds in packed(batch.column("text")):
                values, _ = byte_values(data, bounds)
                found = window_anchors(values, bounds, width, gram)
                keep = np.isin(found.value, batch.column("crowded").slice(row, len(bounds) - 1).flatten().to_numpy().view(np.uint64))
                start, text = found.start[keep], found.text[keep]
                if not len(start):
                    continue
                hashes, checks = (window_hashes(values, width, which)[start] for which in (0, 1))
                first, last = _run_ends(found.at[keep], start)
                size, head, tail, owner, begin = last - first + 1, hashes[first], checks[last], text[first], start[first]
                order = np.lexsort((size, tail, head, owner))  # stable: copies stay in text order
                again = np.zeros(len(first), bool)
                again[order[1:]] = np.all([x[order[1:]] == x[order[:-1]] for x in (size, tail, head, owner)], axis=0)
                once, whole = ~again, np.repeat(~again, size)
                # Later copies: neighbours become one run, and each text's runs go with its first row.
                new = np.flatnonzero(np.r_[True, begin[again][1:] != (begin + size)[again][:-1]][:again.sum()])
                gone_text = owner[again][new]
                gone = pa.StructArray.from_arrays([pa.array(begin[again][new] - bounds[gone_text]),
                                                   pa.array(np.add.reduceat(size[again], new) if len(new) else new)], ["start", "starts"])
                lead = np.r_[True, np.diff(owner[once]) != 0]
                with_row = np.where(lead, np.bincount(gone_text, minlength=len(bounds))[owner[once]], 0)
                edges = pa.array(np.r_[0, np.cumsum(size[once])].astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    signed(head[once]), signed(tail[once]), pa.array(docs[row + owner[once]]), pa.array(parts[row + owner[once]]),
                    pa.array(begin[once] - bounds[owner[once]]),
                    *(pa.ListArray.from_arrays(edges, signed(x[whole])) for x in (hashes, checks)),
                    pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(with_row)].astype(np.int32)), gone),
                ], ["head", "tail", "doc", "part", "start", "hashes", "checks", "gone"])
    return rows


def _later_in_crowds(crowds: DataFrame) -> DataFrame:
    """Runs of suffix starts that stand earlier, for anchors with very many places.

    Most places of such an anchor are copies of a few stretches. All but a stretch's first copy go as
    they are; only first copies are taken apart and compared suffix by suffix.
    """
    place, alike = F.struct("doc", "start", "part"), ["head", "tail", "starts"]
    crowds = crowds.withColumn("starts", F.size("hashes").cast("long"))
    first = crowds.groupBy(*alike).agg(F.min(place).alias("first"))
    dealt = crowds.join(first, alike)
    whole = F.when(place > F.col("first"), F.array(F.struct("start", "starts")))
    known = dealt.select("doc", "part", F.inline(F.concat("gone", F.coalesce(whole, F.array()))))
    # Both uses of these rows read the same columns, so one shuffle serves them.
    suffixes = (dealt.where(place <= F.col("first")).select("doc", "part", "start", F.posexplode(F.arrays_zip("hashes", "checks")))
                .select("doc", "part", (F.col("start") + F.col("pos")).alias("start"), "col.hashes", "col.checks")
                .repartition("doc", "start"))
    repeated = suffixes.groupBy("hashes", "checks").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    later = suffixes.join(repeated, ["hashes", "checks"]).where(place > F.col("first"))
    return known.unionByName(later.select("doc", "part", "start", F.lit(1).cast("long").alias("starts")))


def earlier_factor(suffixes: np.ndarray) -> np.ndarray:
    """For suffixes in text order, cut to one length: whether the whole cut suffix also starts earlier.

    In suffix order equal suffixes stand together, earliest first; every other one has a smaller
    position right before it.
    """
    order = np.argsort(suffixes, kind="stable")
    ranked = suffixes[order]
    hit = np.zeros(len(suffixes), bool)
    hit[order[1:]] = ranked[1:] == ranked[:-1]
    return hit


def _sort_suffixes(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows come sorted by anchor, document and start; whole anchors are gathered up to a bounded size and sorted together."""
    def solve(rows: pa.Table) -> pa.RecordBatch:
        # One document may come as several equal rows; a stretch does not stand before itself.
        place = [rows.column(c).to_numpy() for c in ("anchor", "doc", "part", "start")]
        rows = rows.filter(np.r_[True, np.any([np.diff(c) != 0 for c in place], axis=0)][:rows.num_rows]).combine_chunks()
        column = rows.column("stretch").combine_chunks() if rows.num_rows else pa.array([], pa.binary())
        size = np.frombuffer(column.buffers()[1], np.int32)[column.offset: column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(column.buffers()[2], np.uint8)[size[0]: size[-1]]
        size = size - size[0]
        count = np.diff(size) - width + 1
        owner = np.repeat(np.arange(len(count)), count)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        view = np.lib.stride_tricks.sliding_window_view(data, width)[size[owner] + inner]
        hit = earlier_factor(np.ascontiguousarray(view).view(f"S{width}").ravel())
        owner, inner = owner[hit], inner[hit]
        # Neighbouring starts become one run.
        new = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(inner) != 1)]) if len(owner) else owner
        runs = np.diff(np.r_[new, len(owner)])
        docs, parts, starts = (rows.column(c).to_numpy() for c in ("doc", "part", "start"))
        return pa.RecordBatch.from_arrays([pa.array(docs[owner[new]]), pa.array(parts[owner[new]]),
                                           pa.array(starts[owner[new]] + inner[new]), pa.array(runs.astype(np.int64))],
                                          ["doc", "part", "start", "starts"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            step = 0
            anchor = batch.column("anchor").to_numpy()
            ends = np.flatnonzero(np.diff(anchor) != 0) + 1
            if held and len(anchor) and held[-1].column("anchor")[-1].as_py() != anchor[0]:
                ends = np.r_[0, ends]
            for end in ends.tolist():
                size = sum(b.nbytes for b in held) + batch.slice(step, end - step).nbytes
                if size >= _BATCH_BYTES:
                    yield solve(pa.Table.from_batches([*held, batch.slice(step, end - step)]))
                    held, step = [], end
            if step < batch.num_rows:
                held.append(batch.slice(step))
        if held:
            yield solve(pa.Table.from_batches(held))
    return rows


def _cut(width: int, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed, spans = [], [], [], []
            for text, part, runs, copies in zip(*(batch.column(c) for c in ("text", "part", "runs", "copies"))):
                data = (text.as_py() or "").encode()
                total.append(len(data))
                gone = np.zeros(len(data), bool)
                if len(data) >= width and part.as_py() in (copies.as_py() or ()):
                    gone[:] = True
                elif runs.is_valid:
                    parts, start, count = (runs.values.field(i).to_numpy() for i in range(3))
                    start, count = start[parts == part.as_py()], count[parts == part.as_py()]
                    edges = np.zeros(len(data) + 1, np.int32)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + count - 1 + width, -1)
                    gone = np.cumsum(edges)[:-1] > 0
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.r_[False, gone[:-1]]).sum()))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if removed[-1] else data)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (total, removed, spans))],
                [*names, "kept_bytes", "n_bytes", "n_removed", "n_spans"])
    return rows


def remove_repeated_strings(docs: DataFrame, width: int = 100, crowd: int = CROWD) -> DataFrame:
    """Remove every byte that lies in a string of ``width`` bytes which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same document;
    overlapping strings count, matches never cross documents, and strings are judged on the input.
    The result has a row for each input row with all its columns and ``kept_bytes``, ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs); input columns with these names are replaced.
    The remaining bytes may cut a character, so they are binary.

    ``crowd`` is the number of places beyond which an anchor's stretches are dealt out by their content.
    A null text is empty. Texts shorter than ``width`` stay whole. Equal rows with one ``doc_id`` are
    one document and each keeps what it keeps; a null ``doc_id`` counts as the smallest.
    """
    make_importable(docs.sparkSession)
    gram = min(GRAM, width)
    own = docs.drop("kept_bytes", "n_bytes", "n_removed", "n_spans")
    names = {c: f"own_{i}" for i, c in enumerate(own.columns) if c not in ("doc_id", "text")}
    keyed = with_keys(own.withColumnsRenamed(names))
    copies = later_texts(keyed)
    shared = repeated_anchors(keyed, byte_values, width, gram, within=True, crowd=crowd)
    # Whole copies need no search: all they hold stands earlier. Every join with the texts is on "doc",
    # so these are shuffled once.
    marked = (keyed.join(shared, "doc").join(copies, "doc", "left")
              .where(~F.coalesce(F.array_contains("copies", F.col("part")), F.lit(False))))
    stretches = marked.mapInArrow(_stretches(width, gram), "anchor long, doc long, part int, start long, stretch binary")
    runs = (stretches.repartition("anchor").sortWithinPartitions("anchor", "doc", "start", "part")
            .mapInArrow(_sort_suffixes(width), "doc long, part int, start long, starts long"))
    crowds = (marked.where(F.size("crowded") > 0)
              .mapInArrow(_crowded_stretches(width, gram),
                          "head long not null, tail long not null, doc long not null, part int not null, start long not null, "
                          "hashes array<long> not null, checks array<long> not null, gone array<struct<start: long, starts: long>> not null"))
    found = runs.unionByName(_later_in_crowds(crowds))
    found = found.groupBy("doc").agg(F.collect_list(F.struct("part", "start", "starts")).alias("runs"))
    whole = keyed.join(found, "doc", "left").join(copies, "doc", "left")
    fields = [keyed.schema[names.get(c, c)] for c in own.columns]
    schema = T.StructType([*fields, T.StructField("kept_bytes", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
    return whole.mapInArrow(_cut(width, [f.name for f in fields]), schema).withColumnsRenamed({inner: c for c, inner in names.items()})


def repeated_string_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its bytes, those removed as part of an earlier string of 100, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
