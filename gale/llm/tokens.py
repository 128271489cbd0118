"""Byte-level BPE: ranked merges folded over the bytes of distinct words, and decoding by joining pieces.

A text is split into words. The distinct words of a batch are encoded together: all start as single
bytes, and in each round every word merges its adjacent pair of lowest rank, the first of equals,
until no pair has a rank. Texts then take their words' ids. The rank file is read on the driver and
reaches the tasks as a constant.
"""

from __future__ import annotations

import heapq
import os
from base64 import b64decode
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gale.session import make_importable

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
RANKS = "byte_bpe_50k.tiktoken"
# Characters of text whose distinct words are encoded together, and those split at a time.
_TOGETHER, _SPLIT_SIZE = 1 << 22, 1 << 20
# Ids that are decoded at a time where texts are compared.
_DECODED = 1 << 17
_NONE = 2**31 - 1
# Longer words take as many rounds as they have merges, so they are encoded one by one.
_LONG = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from lines of a base64 piece and its number, read on the driver.

    A vocabulary is small and fixed: it does not grow with the data."""
    with open(path, "rb") as file:
        lines = [line.split() for line in file if line.strip()]
    return {b64decode(piece): int(rank) for piece, rank in lines}


class Merges:
    """Ranks by bytes, and the rank of every pair of pieces that joins to a piece."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = {(ranks[piece[:i]] << 32) | ranks[piece[i:]]: rank for piece, rank in ranks.items()
                 for i in range(1, len(piece)) if piece[:i] in ranks and piece[i:] in ranks}
        self.keys = np.array(sorted(pairs), np.int64)
        self.values = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        size = max(ranks.values()) + 1
        pieces = {rank: piece for piece, rank in ranks.items()}
        self.length = np.array([len(pieces.get(i, b"")) for i in range(size)], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(size)), np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(left), _NONE)
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.values[at], _NONE)


def merge_words(words: pa.Array, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in turn, and each word's number of ids."""
    words = words.cast(pa.large_binary())
    bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset: words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8)[bounds[0]: bounds[-1]] if bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    long = np.flatnonzero(size > _LONG)
    singly = [_merge_long(words[int(i)].as_py(), merges.ranks) for i in long]
    done_owner = [np.repeat(long, [len(x) for x in singly])]
    done = [np.fromiter(chain.from_iterable(singly), np.int64)]
    short = size[owner] <= _LONG
    token, owner = merges.byte[data[short]], owner[short]
    score = np.full(len(token), _NONE)
    inside = np.flatnonzero(owner[1:] == owner[:-1])
    score[inside] = merges.rank(token[inside], token[inside + 1])
    while len(token):
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        best = np.repeat(np.minimum.reduceat(score, first), np.diff(np.r_[first, len(owner)]))
        over = best == _NONE
        done.append(token[over])
        done_owner.append(owner[over])
        at = np.flatnonzero((score == best) & ~over)
        at = at[np.r_[True, owner[at[1:]] != owner[at[:-1]]]] if len(at) else at
        token[at] = best[at]
        over[at + 1] = True  # the right piece is part of the left one now
        place = np.cumsum(~over) - 1
        token, owner, score, at = token[~over], owner[~over], score[~over], place[at]
        for left in (at, at[(at > 0)] - 1):
            same = np.zeros(len(left), bool)
            has_next = left + 1 < len(token)
            same[has_next] = owner[left[has_next] + 1] == owner[left[has_next]]
            score[left[~same]] = _NONE
            score[left[same]] = merges.rank(token[left[same]], token[left[same] + 1])
    owner = np.concatenate(done_owner)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(done)[order], np.bincount(owner, minlength=len(size))


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The same merges in the same order for a word of any length, with a heap and linked neighbours."""
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    alive = bytearray(b"\1") * n

    def pair(i: int) -> tuple[int, int, int] | None:
        j = end[i]
        rank = ranks.get(word[i: end[j]]) if j < n else None
        return None if rank is None else (rank, i, end[j])

    heap = [p for p in map(pair, range(n)) if p]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        if not alive[i] or end[i] >= n or end[end[i]] != stop:
            continue  # one of the two has been merged since
        alive[end[i]] = 0
        end[i] = stop
        if stop < n:
            before[stop] = i
        for k in (before[i], i):
            if k >= 0 and (found := pair(k)):
                heapq.heappush(heap, found)
    out, i = [], 0
    while i < n:
        out.append(ranks[word[i: end[i]]])
        i = end[i]
    return tuple(out)


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches ``values[start: start + length]`` one after another."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)]


def _slices(batches: Iterator[pa.RecordBatch], size_of: Callable[[pa.RecordBatch], np.ndarray], limit: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that none exceeds ``limit`` by more than one row."""
    for batch in batches:
        total = np.r_[0, np.cumsum(size_of(batch))]
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(total, total[low] + limit)))
            yield batch.slice(low, high - low)
            low = high


def _characters(batch: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def _encode_batch(batch: pa.RecordBatch, merges: Merges, split: Callable[[str], list[str]]) -> pa.ListArray:
    """Token ids of the texts of one batch."""
    words, counts = [], []
    for part in _slices([batch], _characters, _SPLIT_SIZE):
        found = [split(text) if text else [] for text in part.column("text").to_pylist()]
        counts.extend(map(len, found))
        words.append(pa.array(list(chain.from_iterable(found)), pa.string()))
    coded = pa.chunked_array(words, pa.string()).combine_chunks().dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    ids, lengths = merge_words(coded.dictionary, merges)
    word = coded.indices.to_numpy()
    taken = lengths[word]
    each = np.r_[0, np.cumsum(taken)][np.r_[0, np.cumsum(counts)].astype(np.int64)]
    flat = _gather(ids.astype(np.int32), (np.cumsum(lengths) - lengths)[word], taken)
    return pa.ListArray.from_arrays(each.astype(np.int32), flat)


def _decode_batch(tokens: pa.ListArray, merges: Merges) -> pa.BinaryArray:
    """The joined pieces of each list of ids."""
    ids = tokens.flatten().to_numpy()
    length = merges.length[ids]
    data = _gather(merges.bytes, merges.start[ids], length)
    each = np.r_[0, np.cumsum(length)][np.r_[0, np.cumsum(_counts(tokens))]].astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(each), pa.py_buffer(np.ascontiguousarray(data))])


def _counts(tokens: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(tokens).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


_IDS = T.StructField("ids", T.ArrayType(T.IntegerType()))


def encode_tokens(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole ``text``; a null or empty text has none.

    Every single byte must have a rank. A column ``ids`` is replaced.
    """
    make_importable(docs.sparkSession)
    own, merges = docs.drop("ids"), Merges(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern).findall
        for batch in _slices(batches, _characters, _TOGETHER):
            yield pa.RecordBatch.from_arrays([*batch.columns, _encode_batch(batch, merges, split)], [*batch.schema.names, "ids"])

    return own.mapInArrow(rows, T.StructType([*own.schema.fields, _IDS]))


def decode_tokens(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` with ``decoded``, the joined pieces of ``ids`` as bytes; null ids give no bytes. A column ``decoded`` is replaced."""
    make_importable(tokens.sparkSession)
    own, merges = tokens.drop("decoded"), Merges(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, lambda b: _counts(b.column("ids")), 1 << 20):
            yield pa.RecordBatch.from_arrays([*batch.columns, _decode_batch(batch.column("ids"), merges)], [*batch.schema.names, "decoded"])

    return own.mapInArrow(rows, T.StructType([*own.schema.fields, T.StructField("decoded", T.BinaryType())]))


def texts_to_tokens(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT) -> DataFrame:
    """``docs`` with ``ids`` in place of ``text``, and ``decodes``: whether they decode to exactly that text.

    Texts are encoded, decoded and compared in one task, which passes on neither the text nor the decoded bytes.
    """
    make_importable(docs.sparkSession)
    own, merges = docs.drop("ids", "decodes"), Merges(ranks)
    kept = [f for f in own.schema.fields if f.name != "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern).findall
        for batch in _slices(batches, _characters, _TOGETHER):
            ids = _encode_batch(batch, merges, split)
            both = pa.RecordBatch.from_arrays([ids, batch.column("text").cast(pa.binary()).fill_null(b"")], ["ids", "text"])
            # Decoding takes much more room than the ids do, so it goes piece by piece.
            same = pa.concat_arrays([pc.equal(_decode_batch(part.column("ids"), merges), part.column("text"))
                                     for part in _slices([both], lambda b: _counts(b.column("ids")), _DECODED)] or [pa.array([], pa.bool_())])
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), ids, same], [*(f.name for f in kept), "ids", "decodes"])

    return own.mapInArrow(rows, T.StructType([*kept, _IDS, T.StructField("decodes", T.BooleanType())]))


def tokenizer_path(folder: str | None = None) -> str:
    """The rank file in a local folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, the number of its tokens and digests of its ids and of the bytes that they decode to."""
    ranks = read_ranks(tokenizer_path(tokenizer_dir))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    # The text is not needed beside its ids.
    tokens = decode_tokens(encode_tokens(docs, ranks).drop("text"), ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
