import random

import pytest

from gale.llm.suffix_dedup import remove_repeated_strings
from gale.llm.window_dedup import remove_repeated_windows

SCHEMA = "doc_id long, text string, start string, part int, copies int"


def made_up(spark):
    """Made-up texts with shared passages, whole copies, repeats in themselves, and odd rows."""
    rng = random.Random(4)

    def words(n):
        return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(n))

    shared, line = words(70), words(30)
    texts = [words(80), f"{words(20)}\n{shared}\t{words(9)}", f"{shared} {words(40)}", f"{line} {line} {line}", None, "", "  \n ",
             "x " * 300, "y" * 400, shared, f"{words(5)} {line}", words(3000) + shared]
    texts += [texts[1], texts[1], texts[7]]
    return spark.createDataFrame([(i, t, "s", i, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("width", [3, 12, 50])
def test_word_windows_match_brute_force(spark, width):
    docs = made_up(spark)
    found = {r["doc_id"]: r for r in remove_repeated_windows(docs, width).collect()}
    seen = set()
    for r in sorted(docs.collect()):
        words = (r["text"] or "").encode().split()
        windows = [tuple(words[p: p + width]) for p in range(len(words) - width + 1)]
        gone = {q for p, w in enumerate(windows) if w in seen for q in range(p, p + width)}
        seen.update(windows)
        kept = b" ".join(w for q, w in enumerate(words) if q not in gone).decode()
        got = found[r["doc_id"]]
        assert (got["kept_text"], got["n_words"], got["n_removed"]) == (kept, len(words), len(gone))
        assert (got["start"], got["part"], got["copies"]) == ("s", r["part"], None)


@pytest.mark.parametrize("crowd", [10_000, 2])
def test_byte_strings_match_brute_force(spark, crowd):
    docs, width = made_up(spark), 40
    found = {r["doc_id"]: r for r in remove_repeated_strings(docs, width, crowd).collect()}
    seen = set()
    for r in sorted(docs.collect()):
        data = (r["text"] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - width + 1):
            if data[p: p + width] in seen:
                gone[p: p + width] = b"\1" * width
            seen.add(data[p: p + width])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len([run for run in bytes(gone).split(b"\0") if run])
        got = found[r["doc_id"]]
        assert (bytes(got["kept_bytes"]), got["n_bytes"], got["n_removed"], got["n_spans"]) == (kept, len(data), sum(gone), spans)


def test_rows_with_one_id_or_none(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "other"), (None, "a b"), (2, text)], "doc_id long, text string")
    rows = remove_repeated_windows(docs).select("doc_id", "n_removed").collect()
    assert sorted((r[0] or 0, r[1]) for r in rows) == [(0, 0), (1, 0), (1, 0), (1, 0), (2, 60)]
    rows = remove_repeated_strings(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows) == [(0, 0), (1, 0), (1, 0), (1, 0), (2, len(text))]


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_windows(none).count() == remove_repeated_strings(none).count() == 0
