"""Token ids and texts against the tokenizers library, over made-up and given texts."""

import hashlib
import os

import pytest
from conftest import data_root
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gale.llm import pair_index


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], pair_index.VOCABULARY))


def test_odd_texts_equal_the_library(spark, library):
    texts = ["It's  a test\n\n of 'll and 12³ ½", "", None, "é漢字😀​\x00\x1c\x85", " " * 500 + "x", "ab" * 3000, "=" * 700, "aaaaaaa aaaa",
             "x  <|endoftext|> y<|endoftext|><|endoftext|>", "<|endoftext|", "word " * 60000, "ab" * 3000]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)] + [(0, texts[0], -1)], "doc_id long, text string, ids int")
    vocabulary = pair_index.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pair_index.VOCABULARY))
    found = pair_index.code_texts(docs, vocabulary).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        want = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == want and r["decoded"] == library.decode(want, skip_special_tokens=False) == (r["text"] or "")
    assert pair_index.code_texts(docs.where(F.lit(False)), vocabulary).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_documents_equal_the_library(spark, library, folder):
    texts = {(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{data_root(folder)}/documents.parquet").collect()}
    want = set()
    for doc, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.add((doc, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert {tuple(r) for r in pair_index.document_ids(spark, data_root(folder)).collect()} == want


def test_a_merge_before_its_parts_is_refused():
    numbers = pair_index.np.arange(256)
    pieces = [bytes([i]) for i in range(256)] + [b"ab", b"abc"]
    merges = pair_index.np.array([(256, 99, 257), (97, 98, 256)])
    with pytest.raises(ValueError, match="ranks before"):
        pair_index.PairIndex(pair_index.Vocabulary(merges, numbers, pieces, {}))
