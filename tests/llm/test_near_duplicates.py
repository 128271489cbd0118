import random

from gale.llm.components import connected_components
from gale.llm.near_duplicates import matched_depth, near_duplicate_groups, one_of_each


def test_groups_and_links_match_brute_force(spark):
    """Made-up texts: copies with a few words changed, exact copies, and unrelated ones."""
    rng = random.Random(2)
    base = [[f"w{rng.randint(0, 5000)}" for _ in range(120)] for _ in range(4)]
    texts = []
    for words in base:
        for edits in (0, 0, 1, 2, 3, 5, 8):
            changed = list(words)
            for at in rng.sample(range(120), edits):
                changed[at] = f"n{rng.randint(0, 10**9)}"
            texts.append(" ".join(changed))
    texts += [texts[0].upper(), "two words", "Two words!", "", None, "..."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, doc string")
    found = {r["doc"]: (r["group_id"], r["n_links"]) for r in near_duplicate_groups(docs.select("doc_id", "text")).collect()}

    def grams(text):
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for t in texts]
    near = {i: {j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}
    root = list(range(len(sets)))
    for _ in sets:
        root = [min([root[i], *(root[j] for j in near[i])]) for i in range(len(sets))]
    assert found == {i: (root[i], len(near[i])) for i in near}
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({*root})


def test_depth_is_shortened_until_recall():
    depth = matched_depth(0.8, 20, 8, 0.9999)
    assert 1 - (1 - 0.8**depth) ** 20 >= 0.9999 > 1 - (1 - 0.8 ** (depth + 1)) ** 20


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["root"] for r in found.collect()} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
