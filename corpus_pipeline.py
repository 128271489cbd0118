"""Turn a folder of documents into training tokens: five stages, each a table that the next one reads."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.llm import mixing, near_duplicates, quality, tokens, window_dedup
from gale.session import checkpoint_dir


def _apart(docs: DataFrame, change: Callable[[DataFrame], DataFrame], *used: str) -> DataFrame:
    """Apply ``change`` to ``docs`` and return the columns of ``docs``.

    Only the columns ``used`` keep their names in between, so no other can clash with one that ``change`` adds.
    """
    inner = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in used}
    changed = change(docs.withColumnsRenamed(inner)).select([inner.get(c, c) for c in docs.columns])
    return changed.withColumnsRenamed({own: c for c, own in inner.items()})


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on all labels, rejects.

    Null and empty texts are scored like others. Repeated rows share one verdict; other columns stay as they are.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit_quality(docs, labels)
    return _apart(docs, lambda own: quality.score_quality(own, model).where("score >= 0.5"), "doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    A null or empty text is like no other and stays. Of repeated rows one stays, with its other columns.
    """
    return near_duplicates.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has.

    Texts without such passages stay as they are, null and empty ones too; a text of which nothing is left
    goes. ``n_chars``, where there is one, is counted anew for texts that were cut; other columns stay.
    """
    def cut(own: DataFrame) -> DataFrame:
        found = window_dedup.remove_repeated_windows(own).where("n_removed = 0 or n_removed < n_words")
        short = F.col("n_removed") > 0
        new = {"text": F.when(short, F.col("kept_text")).otherwise(F.col("text"))}
        if "n_chars" in own.columns:
            new["n_chars"] = F.when(short, F.length("kept_text").cast(own.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
        return found.withColumns(new)

    return _apart(docs, cut, "doc_id", "text", "n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample documents so that each source has its share of the words.

    A null source is a source of its own. A text without words, null or empty, adds nothing to a mix and may go.
    """
    return _apart(docs, mixing.mixed_documents, "doc_id", "text", "source")


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text. A null or empty text has none."""
    ranks = tokens.read_ranks(tokens.tokenizer_path())
    coded = tokens.texts_to_tokens(docs.select("doc_id", "lang", "source", "text"), ranks)
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), "decodes")


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's table.

    Stages are written to a new folder in the shared checkpoint folder, or in the warehouse where the
    session names none, and stay there.
    """
    folder = f"{checkpoint_dir(spark) or spark.conf.get('spark.sql.warehouse.dir')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
