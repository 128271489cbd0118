"""Join of near-duplicate documents: a MinHash LSH forest proposes them, their word n-grams decide.

A document's signature is one path through each of several tries. Paths that agree to some depth make
candidates; the depth is shortened from the full one until pairs at the threshold are met with the
wanted recall. Candidates that hang together form a family. Each family is compared in full by
matrix products over the n-grams that its members share, in blocks of bounded size, so every pair is
decided exactly while rows only ever grow with the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.llm.components import connected_components
from gale.llm.repeats import with_keys
from gale.llm.rolling import U64, mix, packed, range_hashes, signed, window_hashes, word_values
from gale.session import cut_lineage, make_importable

TREES, DEPTH = 20, 8
# A block of a family has at most about this many documents and n-grams.
BLOCK_DOCS, BLOCK_GRAMS = 2048, 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def matched_depth(threshold: float, trees: int, depth: int, recall: float) -> int:
    """Shorten the prefix that two paths must share until pairs at ``threshold`` meet in some trie with ``recall``."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def gram_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> list[np.ndarray]:
    """The distinct n-grams of each text as sorted hashes. Case and ASCII punctuation do not count; a
    text with fewer words than an n-gram is one n-gram, one without words has none."""
    values, edges = word_values(_LOWER[data], bounds, _BREAKS)
    grams = window_hashes(values, words)
    count = np.diff(edges)
    whole = range_hashes(values, edges[:-1], edges[1:]) if len(values) else np.zeros(len(count), U64)
    out = []
    for a, n, one in zip(edges[:-1].tolist(), count.tolist(), whole):
        own = np.sort(grams[a: a + n - words + 1]) if n >= words else np.full(min(n, 1), one, U64)
        out.append(own[np.r_[True, own[1:] != own[:-1]]] if len(own) > 1 else own)
    return out


def trie_paths(sets: list[np.ndarray], trees: int, depth: int) -> np.ndarray:
    """One hashed path of ``depth`` MinHash values per trie, for sets that are not empty."""
    start = np.cumsum([0, *map(len, sets)])[:-1]
    grams = (np.concatenate(sets) >> U64(32)).astype(np.uint32)
    numbers = mix(np.arange(2 * trees * depth, dtype=U64), 77).astype(np.uint32).reshape(2, trees, depth)
    paths = np.zeros((len(sets), trees), U64)
    for tree in range(trees):
        for level in range(depth):
            least = np.minimum.reduceat(grams * (numbers[0, tree, level] | np.uint32(1)) + numbers[1, tree, level], start)
            paths[:, tree] = mix(paths[:, tree] + least, level)
    return paths


def _signatures(words: int, trees: int, depth: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in packed(batch.column("text")):
                sets = gram_sets(data, bounds, words)
                full = [i for i, s in enumerate(sets) if len(s)]
                if not full:
                    continue
                sets = [sets[i] for i in full]
                paths = trie_paths(sets, trees, depth)
                at = pa.array(np.array(full) + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(at), batch.column("part").take(at),
                     signed(np.array([s.sum(dtype=U64) for s in sets])), signed(np.array([mix(s, 5).sum(dtype=U64) for s in sets])),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * trees, signed(paths.ravel()))],
                    ["doc", "part", "set_a", "set_b", "grams", "paths"])
    return rows


def _gram_rows(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in packed(batch.column("text")):
                sets = gram_sets(data, bounds, words)
                part = batch.slice(row, len(sets))
                edges = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("doc", "copies", "family", "blocks")), pa.ListArray.from_arrays(edges, signed(np.concatenate(sets)))],
                    ["doc", "copies", "family", "blocks", "own"])
    return rows


def shared_counts(sets: list[np.ndarray], left: int, columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of the first ``left`` sets with all sets, by products over shared members."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    members = np.concatenate(sets)
    order = np.argsort(members, kind="stable")
    owner, members = owner[order], members[order]
    number = np.cumsum(np.r_[0, members[1:] != members[:-1]])
    often = np.bincount(number)[number] > 1
    owner, number = owner[often], number[often]
    number = np.cumsum(np.r_[0, np.diff(number) != 0]) if len(number) else number
    total = np.zeros((left, len(sets)), np.float32)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, columns):
        a, b = np.searchsorted(number, (low, low + columns))
        table = np.zeros((len(sets), columns), np.float32)
        table[owner[a:b], number[a:b] - low] = 1
        total += table[:left] @ table.T
    return total


def verify_block(block: pa.Table, threshold: float) -> pa.Table:
    """Decide all pairs of one pair of blocks: each document's links, and one link to the root of its cluster."""
    block = block.combine_chunks()
    first, second = block.column("first")[0].as_py(), block.column("second")[0].as_py()
    side = block.column("block").to_numpy()
    order = np.argsort(side != first, kind="stable")
    block, left = block.take(order), int((side == first).sum())
    docs, copies = block.column("doc").to_numpy(), block.column("copies").to_numpy()
    sets = [s.values.to_numpy() for s in block.column("own")]
    size = np.array([len(s) for s in sets], np.float32)
    shared = shared_counts(sets, left)
    linked = shared >= np.float32(threshold) * (size[:left, None] + size[None, :] - shared) * np.float32(1 - 1e-6)
    if first == second:
        np.fill_diagonal(linked, False)
    else:
        linked[:, :left] = False
    links = np.zeros(len(docs), np.int64)
    links[:left] = linked @ copies
    if first != second:
        links[left:] = copies[:left] @ linked[:, left:]
    root = np.arange(len(docs))
    a, b = np.nonzero(linked)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            break
        root = new
    return pa.table({"doc": docs, "root": docs[root], "links": links})


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.9999,
                          trees: int = TREES, depth: int = DEPTH) -> DataFrame:
    """``doc, part, group_id, n_links`` for each row of ``docs`` (``doc_id, text``).

    Documents are linked if the Jaccard similarity of their ``words``-grams is ``threshold`` or more.
    ``n_links`` counts the other documents linked to one, exact copies included; ``group_id`` is the
    smallest ``doc_id`` that links lead to. Texts without words are linked to nothing. ``doc`` and
    ``part`` come from :func:`gale.llm.repeats.with_keys`; repeated rows count as copies.
    """
    make_importable(docs.sparkSession)
    keyed = with_keys(docs).select("doc", "part", "text")
    depth = matched_depth(threshold, trees, depth, recall)
    signed_docs = cut_lineage(keyed.mapInArrow(_signatures(words, trees, depth),
                                               "doc long, part int, set_a long, set_b long, grams long, paths array<long>"))
    # Equal sets of n-grams are one class; its first document stands for it from here on.
    classes = cut_lineage(signed_docs.groupBy("set_a", "set_b").agg(
        F.min("doc").alias("first"), F.min_by("part", "doc").alias("first_part"), F.count(F.lit(1)).alias("copies"),
        F.max("grams").alias("grams"), F.first("paths").alias("paths")))
    nodes = classes.select("first", F.posexplode("paths").alias("tree", "path"))
    heads = nodes.groupBy("tree", "path").agg(F.min("first").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    families = connected_components(nodes.join(heads, ["tree", "path"]).select(F.col("first").alias("a"), F.col("head").alias("b")))
    members = families.select(F.col("node").alias("doc"), F.col("root").alias("family")).unionByName(
        families.select(F.col("root").alias("doc"), F.col("root").alias("family")).distinct())
    members = members.join(classes.select(F.col("first").alias("doc"), F.col("first_part").alias("part"), "copies", "grams"), "doc")
    sizes = members.groupBy("family").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("grams") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    members = members.join(sizes, "family").drop("grams")
    sets = (keyed.join(members, ["doc", "part"]).dropDuplicates(["doc", "part"]).select("doc", "copies", "family", "blocks", "text")
            .mapInArrow(_gram_rows(words), "doc long, copies long, family long, blocks int, own array<long>"))
    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    pairs = (sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}))
    found = cut_lineage(pairs.groupBy("family", "first", "second")
                        .applyInArrow(lambda rows: verify_block(rows, threshold), "doc long, root long, links long"))
    links = found.groupBy("doc").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("doc").alias("a"), F.col("root").alias("b")))
    solved = (classes.select("set_a", "set_b", "copies", F.col("first").alias("doc")).join(links, "doc", "left")
              .join(roots.withColumnRenamed("node", "doc"), "doc", "left")
              .select("set_a", "set_b", F.coalesce("root", "doc").alias("group_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    own = signed_docs.select("doc", "part", "set_a", "set_b").join(solved, ["set_a", "set_b"]).select("doc", "part", "group_id", "n_links")
    silent = keyed.select("doc", "part").join(own.select("doc", "part").distinct(), ["doc", "part"], "left_anti")
    return own.unionByName(silent.select("doc", "part", F.col("doc").alias("group_id"), F.lit(0).cast("long").alias("n_links")))


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the first document of each group stays, once."""
    groups = near_duplicate_groups(docs, **options)
    stay = groups.where("doc = group_id").select("doc", "part").distinct()
    inner = docs.withColumnsRenamed({c: f"own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")})
    kept = with_keys(inner).join(stay, ["doc", "part"]).dropDuplicates(["doc", "part"])
    return kept.select(*[F.col(i).alias(c) for i, c in zip(inner.columns, docs.columns)])


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its group of near duplicates and the number of documents that it is linked to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs).select(F.col("doc").alias("doc_id"), "group_id", "n_links")
