"""BPE ids from a tokenizer file: an index of the places of every pair of tokens, merged in order of rank.

The distinct words of many texts lie end to end as single bytes. An index lists, for each pair that has
a rank, all its places. The pair of lowest rank is merged at all of them at once; the pairs that this
makes with the tokens on both sides join the lists of their own ranks, until no rank is left.
"""

from __future__ import annotations

import heapq
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gale.llm.tokens import SPLIT, _characters, _gather, _slices
from gale.session import make_importable

VOCABULARY = "byte_bpe_50k.json"
# Characters of text split at a time, characters of new words in one index, and words whose ids a task remembers.
_TEXT_SIZE, _INDEX_SIZE, _KNOWN_WORDS = 1 << 20, 1 << 19, 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """What a tokenizer file holds.

    ``merges`` has a row ``left, right, joined`` of ids for every rank, ``single`` the id of every byte,
    ``pieces`` the bytes of every id and ``special`` the ids of strings that are never split.
    """

    merges: np.ndarray
    single: np.ndarray
    pieces: list[bytes]
    special: dict[str, int]


def _letters() -> dict[str, int]:
    """The byte behind every letter of a byte-level vocabulary: visible Latin-1 letters stand for
    themselves, and those from U+0100 on for the other bytes, in order."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + n): b for n, b in enumerate(rest)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer file, on the driver. A vocabulary does not grow with the data."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    ids, letters = found["model"]["vocab"], _letters()
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in found["model"]["merges"]]
    merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64).reshape(-1, 3)
    special = {t["content"]: t["id"] for t in found["added_tokens"]}
    pieces = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for piece, number in ids.items():
        pieces[number] = bytes(letters[c] for c in piece)
    for text, number in special.items():
        pieces[number] = text.encode()
    single = np.zeros(256, np.int64)
    for letter, byte in letters.items():
        single[byte] = ids[letter]
    return Vocabulary(merges, single, pieces, special)


class PairIndex:
    """Merges the pairs of many words, rank by rank.

    A token's own merges must rank after the merge that makes it, as training leaves them. Ranks then
    only ever rise, so merging one rank in all words equals merging each word by itself.
    """

    def __init__(self, vocabulary: Vocabulary):
        # The number after the last id parts words; no pair holds it.
        self.single, self.mark, self.size = vocabulary.single, len(vocabulary.pieces), len(vocabulary.pieces) + 1
        left, right, joined = vocabulary.merges.T
        made = np.full(self.mark, -1)
        made[joined] = np.arange(len(joined))
        if len(np.unique(joined)) < len(joined) or (np.maximum(made[left], made[right]) >= np.arange(len(joined))).any():
            raise ValueError("a merge ranks before the tokens that it joins")
        self.merges = list(zip(left.tolist(), right.tolist(), joined.tolist()))
        pair = left * self.size + right
        self.ranks = dict(zip(pair.tolist(), range(len(pair))))
        self.order = np.argsort(pair)
        self.pairs = pair[self.order]

    def places(self, token: np.ndarray) -> dict[int, list[int]]:
        """Where each rank's pair stands, in order."""
        pair = token[:-1] * self.size + token[1:]
        if not len(self.pairs) or not len(pair):
            return {}
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = np.flatnonzero(self.pairs[at] == pair)
        rank = self.order[at[known]]
        order = np.argsort(rank, kind="stable")
        rank, known = rank[order], known[order]
        edge = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1]]) if len(rank) else known
        return {int(rank[a]): part.tolist() for a, part in zip(edge, np.split(known, edge[1:]))} if len(rank) else {}

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and each word's number of ids."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        # A mark stands before the first word and after each.
        start = np.full(len(words) + 1 + int(size.sum()), self.mark)
        marks = np.r_[0, np.cumsum(size + 1)]
        inside = np.ones(len(start), bool)
        inside[marks] = False
        start[inside] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        index = self.places(start)
        token, before, after = start.tolist(), list(range(-1, len(start) - 1)), list(range(1, len(start) + 1))
        waiting, ranks, width = list(index), self.ranks, self.size
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            left, right, joined = self.merges[rank]
            for i in sorted(index.pop(rank)):
                j = after[i]
                if token[i] != left or token[j] != right:
                    continue  # part of another token since
                token[i], token[j] = joined, -1
                after[i] = k = after[j]
                before[k] = i
                h = before[i]
                for place, new in ((h, ranks.get(token[h] * width + joined)), (i, ranks.get(joined * width + token[k]))):
                    if new is None:
                        continue
                    if new in index:
                        index[new].append(place)
                    else:
                        index[new] = [place]
                        heapq.heappush(waiting, new)
        last = np.array(token, np.int64)
        owner = np.cumsum(last == self.mark) - 1
        kept = (last >= 0) & (last != self.mark)
        return last[kept], np.bincount(owner[kept], minlength=len(words) + 1)[: len(words)]


class Coder:
    """Ids of texts, and texts of ids, for the tasks of one job."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self.vocabulary, self.pattern = vocabulary, pattern

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "pattern": self.pattern}  # the index is built where it is used

    def ready(self) -> Coder:
        self.index = PairIndex(self.vocabulary)
        self.length = np.fromiter(map(len, self.vocabulary.pieces), np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(self.vocabulary.pieces), np.uint8)
        self.find = regex.compile(self.pattern).findall
        special = self.vocabulary.special
        # Where strings overlap, the longest counts.
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.forget()
        return self

    def words(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return self.find(text)
        parts = self.special.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.find(part))]

    def forget(self) -> None:
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids = self.lengths = np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Add the ids of new words to those that are known."""
        special, size = self.vocabulary.special, np.cumsum([0, *map(len, words)])
        ids, lengths, low = [self.ids], [self.lengths], 0
        while low < len(words):
            high = max(low + 1, int(np.searchsorted(size, size[low] + _INDEX_SIZE)))
            some, each = self.index.encode([b"" if w in special else w.encode() for w in words[low:high]])
            for place in [i for i, w in enumerate(words[low:high]) if w in special]:
                some, each[place] = np.insert(some, each[:place].sum(), special[words[low + place]]), 1
            ids.append(some)
            lengths.append(each)
            low = high
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in turn, and each text's number of ids."""
        if len(self.number) > _KNOWN_WORDS:
            self.forget()
        old = len(self.number)
        found = [list(map(self.number.__getitem__, self.words(text))) if text else [] for text in texts]
        self.learn(list(islice(self.number, old, None)))
        word = np.fromiter(chain.from_iterable(found), np.int64)
        taken = self.lengths[word]
        edge = np.r_[0, np.cumsum(taken)][np.cumsum([0, *map(len, found)])]
        return _gather(self.ids, (np.cumsum(self.lengths) - self.lengths)[word], taken), np.diff(edge)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are no UTF-8 become U+FFFD."""
        length = self.length[ids]
        data = _gather(self.bytes, self.start[ids], length).tobytes()
        edge = np.r_[0, np.cumsum(length)][np.r_[0, np.cumsum(counts)]].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(edge, edge[1:])]


def code_texts(docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole ``text``, and ``decoded``, the text that they stand for.

    A null or empty text has no ids and decodes to an empty one. Special strings inside a text are one
    token each. Input columns ``ids`` and ``decoded`` are replaced; others are kept, and so is every row.
    """
    make_importable(docs.sparkSession)
    own, coder = docs.drop("ids", "decoded"), Coder(vocabulary, pattern)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = coder.ready()
        for batch in _slices(batches, _characters, _TEXT_SIZE):
            ids, counts = ready.encode(batch.column("text").to_pylist())
            lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), ids.astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(ready.decode(ids, counts), pa.string())],
                                             [*batch.schema.names, "ids", "decoded"])

    added = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return own.mapInArrow(rows, T.StructType([*own.schema.fields, *added]))


def document_ids(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, the number of its tokens and digests of its ids and of the text that they decode to."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return code_texts(docs, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
