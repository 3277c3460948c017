"""Periodic runs against a search of every period at every word, on made-up texts."""

import hashlib
import random
import re

from citypulse.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "runs int, text string, doc_id long, best string, words string"


def all_runs(words):
    """Every maximal stretch for every period, kept if no shorter period fits it."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - at
            if end > at and length >= max(6, 4 * q):
                stretch = words[at : at + length]
                if not any(stretch[d:] == stretch[:-d] for d in range(1, q)):
                    found[at, q] = length
            at = end + 1
    return [(start, length, q) for (start, q), length in sorted(found.items())]


def made_up_texts():
    rng = random.Random(11)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "a a " * 7, "b " * 3000, "x y " * 4 + "x", "x y z " * 4 + "x q", "é ß\n" * 9]
    for _ in range(250):
        words = []
        while len(words) < rng.randint(0, 150):
            cycle = [rng.choice("abc") for _ in range(rng.randint(1, 14))]
            words += (cycle * rng.choice([1, 1, 3, 4, 5, 9]))[: rng.randint(1, 90)]
        texts.append(" ".join(words))
    long = [f"w{rng.random()}" for _ in range(700)]
    texts += [" ".join(long * 5), " ".join([*long[:300], *long[300:] * 4, "end"]), " ".join(long)]
    return texts


def test_runs_match_a_search_of_every_period(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(7, t, i, "mine", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    report = {r["doc_id"]: r for r in periodic_runs.run_report(docs).collect()}
    assert len(got) == len(report) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = all_runs(words)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert [tuple(r) for r in got[i]["runs"]] == runs, text
        assert (got[i]["n_words"], got[i]["text"]) == (len(words), kept)
        r = report[i]
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert (r["n_runs"], r["start"], r["length"], r["period"]) == (len(runs), *best)
        assert r["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert r["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert r["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


def test_rows_without_or_with_repeated_ids_keep_a_result_each(spark):
    docs = spark.createDataFrame([(None, "a " * 8), (None, "b"), (1, "a " * 8), (1, "a " * 8), (1, None)], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, len(r["runs"]), r["text"]) for r in periodic_runs.collapse_runs(docs).collect())
    assert found == [(0, 0, "b"), (0, 1, "a"), (1, 0, ""), (1, 1, "a"), (1, 1, "a")]
    assert periodic_runs.run_report(docs.where("false")).count() == 0
