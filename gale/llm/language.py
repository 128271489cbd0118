"""Language of each word in code-switched text, by a linear-chain conditional random field.

A word's features are its letter pairs and triples, its first and last bytes, and its entry in a
lexicon of frequent words; learned transitions tie neighbouring words. The forward-backward
algorithm gives every word a probability for each language, and a document's language is the one
that most of its words are expected to have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gale.llm.rolling import packed, word_values
from gale.session import make_importable

BITS = 15
BLOCK = 64
_SIZE = 1 << BITS
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def _slot(number: np.ndarray, table: int) -> np.ndarray:
    """Place of a feature in the weight table; each kind of feature has a part of its own."""
    return ((number * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int64) + table * _SIZE


class Words:
    """The words of packed texts and their features: some per byte, some per word."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lexicon: np.ndarray):
        hashes, self.bounds = word_values(data, bounds)
        self.hashes = hashes
        text = np.r_[np.full(2, 32, np.uint32), _LOWER[data], np.full(2, 32, np.uint32)]
        inside = text != 32
        # A word's stretch begins with the blank before it and ends with the one after it.
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        if len(starts) != len(hashes):  # a word that ends one text touches the next text
            cuts = bounds[1:-1] + 2
            cuts = np.unique(cuts[inside[cuts] & inside[cuts - 1]])
            starts, ends = np.sort(np.r_[starts, cuts]), np.sort(np.r_[ends, cuts])
        two = text[:-1] * np.uint32(256) + text[1:]
        three = two[:-1] * np.uint32(256) + text[2:]
        self.pairs, self.triples = _slot(two, 0), _slot(three, 1)
        self.starts, self.ends = starts, ends
        found = np.minimum(np.searchsorted(lexicon, hashes), max(0, len(lexicon) - 1))
        known = lexicon[found] == hashes if len(lexicon) else np.zeros(len(hashes), bool)
        self.own = [_slot(three[starts - 1], 2), _slot(three[ends - 2], 3), 4 * _SIZE + np.where(known, found, len(lexicon))]
        letters = np.r_[0, np.cumsum(_LETTER[data])]
        self.has_letter = letters[ends - 2] > letters[starts - 2]

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros((0, weights.shape[1]))
        total = sum(weights[own] for own in self.own)
        for slots, last in ((self.pairs, self.ends), (self.triples, self.ends - 1)):
            run = np.zeros((len(slots) + 1, weights.shape[1]))
            np.cumsum(weights[slots], axis=0, out=run[1:])
            total = total + run[last] - run[self.starts - 1]
        return total

    @cached_property
    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Every feature's slot and word."""
        slots, rows = list(self.own), [np.arange(len(self.starts))] * len(self.own)
        for per_byte, last in ((self.pairs, self.ends), (self.triples, self.ends - 1)):
            count = last - (self.starts - 1)
            row = np.repeat(np.arange(len(count)), count)
            at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.starts - 1, count)
            slots.append(per_byte[at])
            rows.append(row)
        return np.concatenate(slots), np.concatenate(rows)

    def gradient(self, error: np.ndarray, size: int) -> np.ndarray:
        """Sum of the words' errors over each feature's slot."""
        slots, rows = self.places
        return np.column_stack([np.bincount(slots, error[rows, k], size) for k in range(error.shape[1])])


def _norm(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def messages(e: np.ndarray, step: np.ndarray, real: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of many stretches of equal length at once; ``real`` is false for padding."""
    ahead, back = np.empty_like(e), np.empty_like(e)
    a, b = before, after
    for t in range(e.shape[1]):
        a = np.where(real[:, t, None], _norm((a @ step) * e[:, t]), a)
        ahead[:, t] = a
    for t in range(e.shape[1] - 1, -1, -1):
        back[:, t] = b
        b = np.where(real[:, t, None], _norm((e[:, t] * b) @ step.T), b)
    return ahead, back


def word_probabilities(emissions: np.ndarray, bounds: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Probability of every label for every word of every text, exact at any length.

    Texts are cut into blocks. One pass multiplies each block's steps into one matrix; these carry the
    messages from block to block; then all blocks are solved side by side.
    """
    labels, count = emissions.shape[1], np.diff(bounds)
    blocks = -(-count // BLOCK)
    first = np.cumsum(blocks) - blocks
    owner = np.repeat(np.arange(len(count)), count)
    inner = np.arange(len(owner)) - bounds[owner]
    block, place = first[owner] + inner // BLOCK, inner % BLOCK
    e = np.ones((int(blocks.sum()), BLOCK, labels))
    real = np.zeros(e.shape[:2], bool)
    e[block, place] = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    e = np.maximum(e, 1e-30)
    real[block, place] = True
    carry = np.broadcast_to(np.eye(labels), (len(e), labels, labels))
    for t in range(BLOCK):
        new = (carry @ step) * e[:, t, None, :]
        carry = np.where(real[:, t, None, None], new / new.max(axis=(1, 2), keepdims=True), carry)
    before, after = np.full((len(e), labels), 1 / labels), np.full((len(e), labels), 1 / labels)
    order = np.argsort(-blocks, kind="stable")
    longer = [order[: int((blocks > n).sum())] for n in range(int(blocks.max(initial=0)))]
    for n, texts in enumerate(longer[1:], 1):
        at = first[texts] + n
        before[at] = _norm(np.einsum("ni,nij->nj", before[at - 1], carry[at - 1]))
    for n in range(len(longer) - 1, 0, -1):
        at = first[longer[n]] + n
        after[at - 1] = _norm(np.einsum("nij,nj->ni", carry[at], after[at]))
    ahead, back = messages(e, step, real, before, after)
    return _norm(np.maximum(ahead * back, 1e-300))[block, place]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    step: np.ndarray
    lexicon: np.ndarray

    def label_words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray]:
        words = Words(data, bounds, self.lexicon)
        return words, word_probabilities(words.emissions(self.weights), words.bounds, self.step)

    def documents(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Share of each language among the words that have letters; 0 throughout for a text without such."""
        words, chance = self.label_words(data, bounds)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(words.bounds))[words.has_letter]
        votes = np.column_stack([np.bincount(owner, chance[words.has_letter, k], len(bounds) - 1) for k in range(len(self.languages))])
        return votes / np.maximum(votes.sum(axis=1, keepdims=True), 1e-300)


def train(passages: list[str], langs: list[str], frequent: int = 300, rounds: int = 60, rate: float = 0.3, seed: int = 5) -> LanguageModel:
    """Fit on passages of one language each, strung together at random so that languages switch within a sequence."""
    names = sorted(set(langs))
    rng = np.random.default_rng(seed)
    pieces = []
    for text, lang in zip(passages, langs):
        words, low = text.split(), 0
        while low < len(words):
            high = low + int(rng.integers(3, 30))
            pieces.append((words[low:high], names.index(lang)))
            low = high
    pieces = [pieces[i] for i in rng.permutation(len(pieces))]
    truth = np.array([k for words, k in pieces for _ in words])
    data = np.frombuffer(" ".join(w for words, _ in pieces for w in words).encode(), np.uint8)
    whole = np.array([0, len(data)])
    hashes = word_values(data, whole)[0]
    lexicon = []
    for k in range(len(names)):
        seen, count = np.unique(hashes[truth == k], return_counts=True)
        lexicon.append(seen[np.lexsort((seen, -count))][:frequent])
    lexicon = np.unique(np.concatenate(lexicon))
    words = Words(data, whole, lexicon)
    n, labels = len(truth), len(names)
    goal = np.eye(labels)[truth]
    weights, moves = np.zeros((4 * _SIZE + len(lexicon) + 1, labels)), np.zeros((labels, labels))
    past, past_moves = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    rows = -(-n // BLOCK)
    real = np.arange(rows * BLOCK).reshape(rows, BLOCK) < n
    flat = np.full((rows, labels), 1 / labels)
    for _ in range(rounds):
        score = words.emissions(weights)
        e = np.ones((rows * BLOCK, labels))
        e[:n] = np.maximum(np.exp(score - score.max(axis=1, keepdims=True)), 1e-30)
        e, step = e.reshape(rows, BLOCK, labels), np.exp(moves)
        ahead, back = messages(e, step, real, flat, flat)
        chance = _norm(np.maximum(ahead * back, 1e-300)).reshape(-1, labels)[:n]
        error = (chance - goal) / n
        both = ahead[:, :-1, :, None] * step * (e * back)[:, 1:, None, :]
        both = (both / both.sum(axis=(2, 3), keepdims=True))[real[:, 1:]].sum(axis=0)
        padded = np.zeros((rows * BLOCK, labels))
        padded[:n] = goal
        padded = padded.reshape(rows, BLOCK, labels)
        move_error = (both - np.einsum("nti,ntj->ij", padded[:, :-1], padded[:, 1:])) / n
        change = words.gradient(error, len(weights)) + 1e-6 * weights
        past += change**2
        past_moves += move_error**2
        weights -= rate * change / np.sqrt(past)
        moves -= rate * move_error / np.sqrt(past_moves)
    return LanguageModel(names, weights, np.exp(moves), lexicon)


def fit_language(docs: DataFrame, per_language: int = 600, words: int = 60) -> LanguageModel | None:
    """Fit on at most ``per_language`` documents of each value of ``lang``, with up to ``words`` words of each.

    Which documents, and which place in them, follows from a hash of ``doc_id``. Rows with a null
    ``lang`` or no words are left out; None if nothing is left.
    """
    make_importable(docs.sparkSession)
    rows = docs.where("lang is not null and doc_id is not null").withColumn("draw", F.xxhash64("doc_id"))
    limits = (rows.select("lang", "draw").withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
              .where(F.col("place") <= per_language).groupBy("lang").agg(F.max("draw").alias("last")).collect())
    # One row per language: as a filter it keeps the texts where they are.
    drawn = reduce(or_, [(F.col("lang") == r["lang"]) & (F.col("draw") <= r["last"]) for r in limits], F.lit(False))
    tokens = F.filter(F.split("text", "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    start = F.pmod(F.col("draw"), F.greatest(F.lit(1), F.size("tokens") - words + 1)).cast("int") + 1
    chosen = (rows.where(drawn).withColumn("tokens", tokens).where(F.size("tokens") > 0)
              .select("lang", "draw", F.array_join(F.slice("tokens", start, words), " ").alias("passage")))
    found = sorted((r["draw"], r["lang"], r["passage"]) for r in chosen.collect())
    return train([r[2] for r in found], [r[1] for r in found]) if found else None


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of words expected to be in that language.

    Only ``text`` is looked at. A text that is null or has no letter gets ``und`` and 0, as does every
    text without a model. Columns with these names are replaced.
    """
    make_importable(docs.sparkSession)
    own = docs.drop("lang_pred", "score")
    lettered = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    if model is None:
        return own.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, object)
        for batch in batches:
            found = [model.documents(data, bounds) for _, data, bounds in packed(batch.column("text"))]
            share = np.concatenate(found) if found else np.zeros((0, len(names)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[share.argmax(axis=1)], pa.string()), pa.array(share.max(axis=1, initial=0))],
                                             [*batch.schema.names, *(f.name for f in added)])

    out = own.mapInArrow(rows, T.StructType([*own.schema.fields, *added]))
    return out.withColumns({"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise("und"), "score": F.when(lettered, F.col("score")).otherwise(0.0)})


def held_out_quarter(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_language(docs.where(~held_out_quarter()).select("doc_id", "text", "lang"))
    return predict_language(docs.select("doc_id", "text"), model).select("doc_id", held_out_quarter().alias("held_out"), "lang_pred", "score")
