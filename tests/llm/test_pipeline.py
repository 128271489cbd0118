"""The corpus stages over made-up documents: what goes, what stays, and columns that must come out unchanged."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, n_words int, size string, copies int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents: invented prose, junk, copies and a passage that two documents share."""
    path = str(tmp_path_factory.mktemp("corpus"))
    words = "the river turned slowly past old houses while people walked home and talked about weather work music".split()

    def prose(i, n=80):
        return " ".join(words[(i * 7 + j * j * (i % 5 + 1) + j // 3) % len(words)] + ("." if j % 9 == 8 else "") for j in range(n)) + f" number{i}"

    passage = " ".join(f"shared{j}" for j in range(60))
    texts = {i: prose(i) for i in range(40)} | {100 + i: "@@ ## 0x%d $$ !! " % i * 30 for i in range(20)}
    texts |= {200: texts[3], 201: prose(201) + " " + passage, 202: prose(202) + " " + passage, 203: None, 204: "", 205: " ".join(random.Random(1).choices(words, k=20000))}
    rows = [(i, t, "en", None if i % 11 == 0 else f"s{i % 3}", len(t or ""), 7.0, -5, "mine", -1) for i, t in texts.items()]
    spark.createDataFrame(rows + rows[5:6], SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 100)) for i in [*range(0, 40, 2), *range(100, 120, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), SCHEMA)
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
        assert {tuple(r)[5:] for r in docs.collect()} == {(7.0, -5, "mine", -1)}
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    good = set(kept["quality"])
    assert {*range(40), 200, 201, 202, 205} <= good and not good & set(range(100, 120))
    assert set(kept["near duplicates"]) == good - {200}
    cut = kept["repeated passages"]
    assert "shared7" in cut[201]["text"] and "shared7" not in cut[202]["text"] and cut[202]["n_chars"] == len(cut[202]["text"])
    out = corpus_pipeline.to_tokens(spark, docs, folder).collect()
    assert len(out) == docs.count() and all(r["decodes"] and r["n_tokens"] == len(r["ids"]) for r in out)


def test_whole_run_and_empty_table(spark, folder):
    assert corpus_pipeline.run(spark, folder).where(~F.col("decodes")).count() == 0
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
