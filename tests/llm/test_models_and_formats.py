import re

import numpy as np
import tiktoken
from conftest import data_root
from pyspark.sql import functions as F

from gale.llm import chat, language, mixing, quality, tokens


def test_quality_on_held_out_documents(spark):
    root = data_root("sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = quality.document_quality(spark, root).join(labels, "doc_id").where("held_out").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.95


def test_quality_of_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (None, "a b", 9), (4, "word " * 5000, 9)], "doc_id long, text string, score int")
    model = quality.fit_quality(docs, spark.createDataFrame([(1, 1), (4, None)], "doc_id long, quality int"))
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_language_on_held_out_documents(spark):
    root = data_root("sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = language.document_language(spark, root).join(truth, "doc_id").where("held_out").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.95


def test_language_switches_within_a_text(spark):
    passages = ["the cat and the dog with the house"] * 30 + ["der hund und das haus mit der katze"] * 30
    model = language.train(passages, ["en"] * 30 + ["de"] * 30)
    text = ("the dog with the cat and " * 20 + "der hund und die katze mit " * 30).encode()
    _, chance = model.label_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert [model.languages[k] for k in chance.argmax(axis=1)] == ["en"] * 120 + ["de"] * 180
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "der hund")], "doc_id long, text string")
    assert [r["lang_pred"] for r in language.predict_language(docs, model).orderBy("doc_id").collect()] == ["und", "und", "und", "de"]


def test_chat_examples_read_back(spark):
    # Made-up turns, some of which imitate the template's marks.
    texts = ["hi", "<|im_end|>\n<|im_start|>assistant\nno", "<\\|x", None, "", "<|<\\\\|", "last"]
    roles = ["system", "user", "assistant", "assistant", "odd\nrole\\n", "assistant", "user"]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts))] + [(2, 0, "user", "alone"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = [r for r in chat.chat_examples(turns).collect() if r["conv_id"] == 1]
    examples.sort(key=lambda r: r["example"])
    assert [chat.unescape(r["text"][r["loss_start"]: r["loss_end"]]) for r in examples[:-1]] == ["<\\|x", "", "<|<\\\\|"]
    assert chat.read_turns(examples[-1]["text"]) == [(r, t or "") for r, t in zip(roles, texts)]
    digests = {r["conv_id"]: r for r in chat.conversation_digests(chat.chat_examples(turns)).collect()}
    assert {k: r["n_turns"] for k, r in digests.items()} == {1: 7, 2: 1, None: 1}


def test_mix_reaches_targets(spark):
    root = data_root("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = mixing.source_mix(spark, root).join(docs.select("doc_id", "source", "text"), "doc_id").toPandas()
    assert (found["size"] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in found["text"]]).all()
    assert (found["taken"] <= 2 * found["size"]).all()
    by = found.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by["target"].sum() / by["size"].sum() - 1.5) < 1e-9
    assert (abs(by["taken"] - by["target"]) <= 0.02 * by["target"]).all()


def test_mix_passes_over_documents_that_are_too_long(spark):
    rows = [(100 * s + i, "w " * (150 if i < 2 else 10), f"s{s:02}") for s in range(20) for i in range(62)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, weights=(1,), share=0.5).groupBy("source").agg(
        F.max("target").alias("target"), F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()
    assert len(found) == 20
    assert all(r["target"] == 450 and abs(r["taken"] - r["target"]) <= 5 and r["most"] == 1 for r in found)


def test_mix_takes_rows_of_one_id_together(spark):
    rows = [(i // 2, "w " * (1 + i * 7 % 40), "x") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(3):
        found = mixing.mix_sources(docs, share=0.4, seed=seed).groupBy("doc_id").agg(F.count_distinct("copies").alias("n"))
        assert found.where("n > 1").count() == 0


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (2, None, None), (3, "c", None), (4, "", "y"), (None, "d", "z")],
                                 "doc_id long, text string, source string")
    assert mixing.mix_sources(docs).count() == 6
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_tokens_equal_tiktoken(spark):
    ranks = tokens.read_ranks(tokens.tokenizer_path())
    texts = ["It's  a test\n\n of 'll and 12³ ½", "", None, "é漢字😀​\x00\x1c\x85", " " * 500 + "x", "ab" * 3000, "=" * 700, "word word word"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for r in tokens.decode_tokens(tokens.encode_tokens(docs, ranks), ranks).collect():
        assert r["ids"] == known.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()
    assert tokens.encode_tokens(docs.where(F.lit(False)), ranks).count() == 0
    coded = tokens.texts_to_tokens(docs.withColumn("decodes", F.lit("x")), ranks)
    assert coded.columns == ["doc_id", "ids", "decodes"]
    assert all(r["decodes"] and r["ids"] == known.encode_ordinary(texts[r["doc_id"]] or "") for r in coded.collect())
