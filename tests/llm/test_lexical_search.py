"""Lexical search against scores of every document for every item, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from citypulse.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def all_scores(docs, items, most):
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    count, words = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item in sorted({i for i, _ in items if i is not None}):
        sought, scores = {t for i, text in items if i == item for t in terms(text)}, []
        for i, c in held:
            n = sum(c.values())
            m = 100 - 50 + 50 * n * count // words
            weight = lambda t: math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in sought if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1)]
    return out


def made_up(seed):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abCdéß7", k=rng.randint(1, 5))) for _ in range(400)]
    often = [1 / (k + 1) for k in range(400)]
    text = lambda n: "".join(w + rng.choice([" ", ", ", "-", "\n"]) for w in rng.choices(vocabulary, often, k=n))
    docs = [(i, text(rng.choice([0, 3, 20, 60, 200]))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(30)] + [(400, None), (401, "?!"), (402, text(20_000)), (None, text(30)), (7, text(50)), (7, docs[7][1])]
    items = [(i, text(rng.choice([1, 8, 40]))) for i in range(12)] + [(20, None), (21, ""), (22, "unheard"), (None, text(5)), (3, text(4)), (3, None)]
    return docs, items


@pytest.mark.parametrize(("most", "pass_terms"), [(5, 1_000_000), (50, 60)])
def test_best_documents_match_scores_of_all(spark, most, pass_terms):
    docs, items = made_up(most)
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, item int, score string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.search(rows, asked, most, pass_terms).collect()
    assert sorted(map(tuple, found)) == all_scores(docs, items, most)


def test_bounds_leave_most_documents_out(spark):
    rng = random.Random(5)
    docs = [(i, " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(100))) for i in range(3000)]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    asked = spark.createDataFrame([(1, docs[0][1])], "item_id long, text string")
    scored = []

    class Kept(lexical_search.Steps):
        def store(self, frame):
            scored.append(super().store(frame))
            return scored[-1]

    original, lexical_search.Steps = lexical_search.Steps, Kept
    try:
        assert lexical_search.search(rows, asked, 5).count() == 5
    finally:
        lexical_search.Steps = original
    assert scored[2].count() < 300


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (2, "c")], "item_id long, text string")
    assert [r["item_id"] for r in lexical_search.search(docs, items).collect()] == [1]
    assert lexical_search.search(docs.where("false"), items).count() == 0
    assert lexical_search.search(docs, items.where("false")).count() == 0
