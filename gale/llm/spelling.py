"""Group spelling variants: letter-count products propose pairs of words, an edit check decides them.

An edit changes either the first or the second half of a word. Words of adjacent lengths that share a half
are therefore compared in one block: a matrix product of their letter counts gives all squared distances,
of which one edit makes at most two, and pairs within that are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import ne

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gale.llm.tokens import _characters, _slices
from gale.session import cut_lineage, make_importable

LETTERS = "a-zA-ZÀ-ÿ"
# Distinct words that a task counts before it passes them on, characters of text at a time.
_COUNTED, _TEXT_SIZE = 1 << 18, 1 << 22
# Words in one product, words of one half that are compared together, and words in one task.
_PRODUCT, _HALF, _TASK = 1024, 2048, 1 << 15
# Letters are counted in so many classes; letters that share one only bring words closer.
_CLASSES = 64


def word_counts(docs: DataFrame, shortest: int = 7, letters: str = LETTERS) -> DataFrame:
    """``word, n``: how often each run of ``letters`` with ``shortest`` code points or more stands in ``text``.

    Only A-Z are put in lower case. A null text has no words.
    """
    make_importable(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(f"[{letters}]{{{shortest},}}").findall, Counter()

        def counted() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return found

        for batch in _slices(batches, _characters, _TEXT_SIZE):
            for text in batch.column("text").to_pylist():
                # Bytes are put in lower case by ASCII letters alone.
                counts.update(find(text.encode().lower().decode()) if text else ())
                if len(counts) > _COUNTED:
                    yield counted()
        yield counted()

    return docs.select("text").mapInArrow(rows, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``, which is no shorter."""
    if len(a) == len(b):
        return sum(map(ne, a, b)) == 1
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(a) + 1 == len(b) and a[i:] == b[i + 1:]


def _near(words: list[str], base: np.ndarray, side: np.ndarray, block: np.ndarray, kind: np.ndarray) -> tuple[list[int], list[int]]:
    """Pairs of near words inside the blocks, each once."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(words)), size)
    counts = np.bincount(owner * _CLASSES + codes % _CLASSES, minlength=len(words) * _CLASSES).reshape(-1, _CLASSES).astype(np.float32)
    own = (counts * counts).sum(axis=1)
    left, right = [], []
    edge = np.r_[np.flatnonzero(np.r_[True, block[1:] != block[:-1]]), len(words)]
    low = 0
    while low < len(edge) - 1:  # as many whole blocks as fit into one product
        high = max(low + 1, int(np.searchsorted(edge, edge[low] + _PRODUCT, "right")) - 1)
        a, b = edge[low], edge[high]
        far = own[a:b, None] + own[None, a:b] - 2 * (counts[a:b] @ counts[a:b].T)
        i, j = np.nonzero(far <= 2)
        i, j = i + a, j + a
        short = size[i] == base[i]
        # Two words of the shorter length meet twice; parts of one half meet others or, in the same part, themselves.
        meet = (block[i] == block[j]) & short & ((size[j] > size[i]) | (i < j)) & ((side[i] < 0) | (side[i] != side[j]))
        for x, y in zip(i[meet].tolist(), j[meet].tolist()):
            one, two = words[x], words[y]
            # Pairs that share both halves are left to the first.
            if one_edit(one, two) and (kind[x] == 0 or one[: len(one) // 2] != two[: len(one) // 2]):
                left.append(x)
                right.append(y)
        low = high
    return left, right


def near_in_blocks(rows: pa.Table) -> pa.Table:
    """For each word with near words in these blocks, their number and the one that occurs most."""
    rows = rows.sort_by([("base", "ascending"), ("kind", "ascending"), ("half", "ascending"), ("first", "ascending"), ("second", "ascending")]).combine_chunks()
    word, n = rows.column("word"), rows.column("n").to_numpy()
    base, kind, first, second, part = (rows.column(c).to_numpy() for c in ("base", "kind", "first", "second", "part"))
    half = rows.column("half").combine_chunks().dictionary_encode().indices.to_numpy()
    keys = np.column_stack([base, kind, half, first, second])
    block = np.cumsum(np.r_[0, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else np.zeros(0, np.int64)
    left, right = _near(word.to_pylist(), base, np.where(first == second, -1, part), block, kind)
    a, b = np.array(left + right, np.int64), np.array(right + left, np.int64)
    place = np.empty(len(word), np.int64)
    place[pc.sort_indices(word).to_numpy()] = np.arange(len(word))  # UTF-8 sorts by code points
    order = np.lexsort((place[b], -n[b], a))
    a, b = a[order], b[order]
    edge = np.flatnonzero(np.r_[True, a[1:] != a[:-1]]) if len(a) else a
    return pa.table({"word": word.take(pa.array(a[edge])), "n_near": pa.array(np.diff(np.r_[edge, len(a)])),
                     "best_n": pa.array(n[b[edge]]), "best": word.take(pa.array(b[edge]))})


def near_words(counts: DataFrame) -> DataFrame:
    """``counts`` (``word, n``) with ``n_near``, the number of other words at one edit, and the most frequent of
    these as ``best`` with its count ``best_n``, ties to the smallest in code-point order. Nulls where there is none."""
    make_importable(counts.sparkSession)
    size = F.length("word")

    def halves(base: Column) -> list[Column]:
        """Both halves of words of ``base`` letters, as words of that length and of one more have them."""
        head = F.floor(base / 2).cast("int")
        return [F.struct(base.alias("base"), F.lit(k).alias("kind"), part.alias("half"))
                for k, part in ((0, F.substr("word", F.lit(1), head)), (1, F.substr("word", head - base, base - head)))]

    keys = ["base", "kind", "half"]
    rows = counts.select("word", "n", F.inline(F.array(*halves(size), *halves(size - 1))))
    # A half that very many words share is cut into parts, of which each pair is compared.
    large = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > _HALF)
    parts = F.coalesce(F.ceil(F.col("members") / _HALF).cast("int"), F.lit(1))
    dealt = (rows.join(large, keys, "left").withColumn("parts", parts)
             .withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")})
             .drop("members", "parts", "other"))
    tasks = max(1, -(-4 * counts.count() // _TASK))
    found = (dealt.withColumn("task", F.pmod(F.xxhash64(*keys, "first", "second"), F.lit(tasks))).groupBy("task")
             .applyInArrow(near_in_blocks, "word string, n_near long, best_n long, best string"))
    none = F.lit(None)
    every = counts.select("word", "n", none.cast("long").alias("n_near"), none.cast("long").alias("best_n"), none.cast("string").alias("best"))
    first = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("less"), "best")))
    return (every.unionByName(found.withColumn("n", none.cast("long"))).groupBy("word")
            .agg(F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), first.alias("top"))
            .select("word", "n", "n_near", (-F.col("top.less")).alias("best_n"), F.col("top.best").alias("best")))


def follow(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the last word that forms lead to. Each pass doubles the steps taken."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    moved = True
    while moved:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return roots


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``text`` that occurs ``least`` times or more.

    A word is a run of letters with ``shortest`` code points or more (:func:`word_counts`). Its ``form`` is the
    most frequent word at one edit, if that occurs ``times`` as often or more; ``root`` is the last word that
    forms lead to. Other columns of ``docs`` play no part; an empty table gives no rows.
    """
    counts = cut_lineage(word_counts(docs, shortest).where(F.col("n") >= least))
    better = F.col("best_n") >= times * F.col("n")
    known = cut_lineage(near_words(counts).select("word", "n", "n_near", F.when(better, F.col("best")).alias("form"),
                                                  F.when(better, F.col("best_n")).alias("form_n")))
    return (known.join(follow(known.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
