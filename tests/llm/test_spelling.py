"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from gale.llm import spelling


def edits(a: str, b: str) -> int:
    """Edit distance by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(texts, shortest, times):
    n = Counter(w for t in texts for w in re.findall("[a-zà-ÿÀ-Þ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= shortest)
    n = {w: c for w, c in n.items() if c > 1}
    near = {w: [v for v in n if edits(w, v) == 1] for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if n[f] >= times * n[w]}
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return rows


def test_equals_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_HALF", 8)  # many halves are shared by more words than that
    monkeypatch.setattr(spelling, "_TASK", 64)
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(3, 7))) for _ in range(250)] + ["aaaa", "aaaaa", "aaaaaa"]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=300)) for _ in range(20)]
    texts += [None, "", "ÀBab ÀBab ÀBac", "z" * 3000 + " " + "z" * 3001, "z" * 3000 + "-" + "z" * 3001, texts[0], "12 !?"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    found = [tuple(r) for r in spelling.spelling_variants(docs, shortest=4, times=3).collect()]
    assert set(found) == brute_force(texts, 4, 3) and len(found) == len(set(found))
    assert any(r[1] != r[2] for r in found if r[1])  # some forms have a form
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
