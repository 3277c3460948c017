"""Corpus operators against brute-force versions, on small rows made up here."""

import base64
import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from citypulse.llm import contamination, embedding_pairs, jaccard_join, line_runs, mixing, passages, sharding, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def make(spark, texts, sources=None):
    """Documents with a column ``id`` beside ``doc_id``, as clashing names occur."""
    rows = [(i, t, "en", (sources or {}).get(i, "a"), len(t or ""), 5) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def invented(seed=3, count=40):
    """Random words, with copies, near copies, shared passages and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage = text(30)
    texts = [text(rng.randint(0, 90)) for _ in range(count)]
    texts += [texts[5], texts[5] + " ", texts[7] + " tail", f"{text(20)}\n{passage}\t{text(9)}", f"{passage} {text(15)}"]
    texts += [None, "", " \n\t ", "one", "one", "one two three four", "la " * 60, "la " * 80, text(9000)]
    return list(enumerate(texts))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_passages_match_window_by_window_removal(spark):
    texts = invented()
    whole, changed = passages.remove_repeats(make(spark, texts))
    changed = {r["id"]: r for r in changed.collect()}
    first = {}
    for row in sorted(whole.collect(), key=lambda r: r["doc_id"]):
        words = WORD.findall(dict(texts)[row["doc_id"]] or "")
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), row["doc_id"]) < row["doc_id"]:
                gone[k : k + 13] = [True] * 13
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        got = changed.get(row["doc_id"], row)
        assert (got["n_words"], got["n_removed"], got["text"]) == (len(words), sum(gone), kept)
        assert got["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


def test_common_anchors_are_dealt_by_whole_windows(spark, monkeypatch):
    texts = invented(seed=8, count=15)
    monkeypatch.setattr(passages, "COMMON", 2)
    split = {r["id"]: r["text"] for r in passages.remove_repeats(make(spark, texts))[1].collect()}
    monkeypatch.undo()
    assert split == {r["id"]: r["text"] for r in passages.remove_repeats(make(spark, texts))[1].collect()}


def test_rows_without_id_look_up_their_own_anchors_only(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(12)]
    docs = spark.createDataFrame([*enumerate(texts), *((None, f"{t} end") for t in texts)], "doc_id long, text string")
    stored = []

    class Kept(passages.Steps):
        def store(self, rows):
            stored.append(super().store(rows))
            return stored[-1]

    docs = docs.selectExpr(f"coalesce(doc_id, {passages.LAST_ID}) id", "xxhash64(text) version", "text")
    spans = passages.repeated_spans(docs, passages.LENGTH, Kept(spark, "passages")).collect()
    assert sorted(r["text"] for r in spans) == sorted(f"{t} end" for t in texts)
    assert max(len(r["shared"]) for r in stored[0].collect()) <= 20


def test_passages_store_little_and_sketch_texts_once(spark):
    passage = " ".join(f"word{k}" for k in range(60))
    docs = [(i, f"start{i} {passage} end{i}", i) for i in range(4)]
    stored = []

    class Kept(passages.Steps):
        def store(self, rows):
            stored.append((rows, super().store(rows)))
            return stored[-1][1]

    passages.repeated_spans(spark.createDataFrame(docs, "id long, text string, version long"), passages.LENGTH, Kept(spark, "passages"))
    plan = stored[0][0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
    # what waits for the texts is stored first, without them
    assert "text" not in stored[0][1].columns
    # and words are kept as they are written, not as a list of hashes
    kinds = {kind for _, rows in stored for name, kind in rows.dtypes if name not in ("shared", "firsts")}
    assert not any(kind.startswith("array") for kind in kinds)


def links(nodes, close):
    count, root = dict.fromkeys(nodes, 0), {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and close(a, b):
                count[a] += 1
                count[b] += 1
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: (count[n], find(n)) for n in nodes}


@pytest.mark.parametrize("block", [1024, 4])
def test_jaccard_classes_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", block)
    texts = invented()
    base = texts[-1][1].split()[:120]
    texts += [(100 + k, " ".join([*base[:k], "changed", *base[k + 1 :]])) for k in range(0, 24, 2)]
    sets = {}
    for i, t in texts:
        w = WORD.findall(t or "")
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    expected = links(list(sets), lambda a, b: bool(sets[a]) and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8)
    got = by_id(jaccard_join.jaccard_classes(make(spark, texts)))
    assert {i: (r["n_links"], r["class_id"]) for i, r in got.items()} == expected
    assert all(r["kept"] == (i == r["class_id"]) for i, r in got.items())


def test_texts_that_share_a_template_meet_few_others(spark, monkeypatch):
    """A template chains most of these texts by their bands, though none are alike."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    template = " ".join(word() for _ in range(60))
    texts = [(i, " ".join([template, *(word() for _ in range(100))])) for i in range(1500)]
    stored = []

    class Kept(jaccard_join.Steps):
        def store(self, rows):
            stored.append(super().store(rows))
            return stored[-1]

    monkeypatch.setattr(jaccard_join, "Steps", Kept)
    found = jaccard_join.jaccard_classes(make(spark, texts)).collect()
    assert all((r["n_links"], r["class_id"]) == (0, r["doc_id"]) for r in found)
    groups = next(s for s in stored if "head" in s.columns).groupBy("head").count().collect()
    assert groups
    assert max(r["count"] for r in groups) < 150


@pytest.mark.parametrize("pivots", [4096, 2])
def test_embedding_links_match_all_pairs(spark, monkeypatch, pivots):
    monkeypatch.setattr(embedding_pairs, "CELL", 20)
    monkeypatch.setattr(embedding_pairs, "MOST_PIVOTS", pivots)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 16))
    x = [list(map(float, centres[i % 6] * (1 + i) + rng.normal(size=16) * (1 + i) * 0.3 * (i % 4))) for i in range(90)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [1.0, 2.0], [2.0, 4.0], x[0], x[0]]
    rows = list(enumerate(x + odd))
    usable = {i: np.array(v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    cosine = lambda a, b: len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9
    expected = {i: (0, i) for i, _ in rows} | links(list(usable), lambda a, b: cosine(usable[a], usable[b]))
    got = embedding_pairs.embedding_near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == expected


def test_clustered_vectors_visit_few_cells():
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    pivots, limit = unit(rng.normal(size=(40, 32))), math.sqrt(0.2)
    x = unit(np.concatenate([np.repeat(pivots, 30, axis=0) + rng.normal(size=(1200, 32)) * 0.04, rng.normal(size=(300, 32))]))
    home = (x @ pivots.T).argmax(1)
    radius = np.array([np.linalg.norm(x[home == k] - pivots[k], axis=1).max() for k in range(40)])
    near = embedding_pairs.may_reach(x, home, pivots, radius, limit)
    a, b = np.nonzero(x @ x.T >= 0.9)
    assert near[a, home[b]].all()
    assert near[:1200].sum(1).mean() < 4


def test_line_runs_match_brute_force(spark):
    rng = random.Random(5)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 10))) for _ in range(25)]
    texts = [(i, "\n".join(rng.choices([*lines, "", "  "], k=rng.randint(0, 14)))) for i in range(60)] + [(60, None), (61, "")]
    got, seen = by_id(line_runs.dedup_lines(make(spark, texts))), set()
    for i, text in texts:
        own = text.split("\n") if text is not None else []
        filled, drop = [k for k, line in enumerate(own) if line.strip()], set()
        for a in range(len(filled)):
            for b in range(a + 1, len(filled) + 1):
                run = tuple(own[filled[k]].strip() for k in range(a, b))
                if len(" ".join(run).split()) >= 8:
                    drop |= {filled[k] for k in range(a, b)} if run in seen else set()
                    seen.add(run)
        assert got[i]["text"] == (None if text is None else "\n".join(line for k, line in enumerate(own) if k not in drop))
        assert (got[i]["n_lines"], got[i]["n_removed"], got[i]["id"]) == (len(own), len(drop), 5)


def test_short_lines_on_either_side_go_with_a_repeated_run(spark):
    run = "Contents\none two three four five six seven eight nine ten\nAll rights\nreserved."
    got = by_id(line_runs.dedup_lines(make(spark, [(0, f"{run}\nfirst"), (1, f"second\n{run}"), (2, "All rights\nreserved.")])))
    assert [got[i]["text"] for i in range(3)] == [f"{run}\nfirst", "second", "All rights\nreserved."]


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    texts = invented(seed=9)
    rng = random.Random(1)
    items = [(k, " ".join("".join(rng.choices("xyzuvw", k=4)) for _ in range(n))) for k, n in enumerate((6, 15, 40, 60))]
    near = items[3][1].split()
    near[0] = "other"
    leaked = {200: items[0][1], 201: items[1][1].replace(" ", "\n"), 202: items[2][1], 203: " ".join(near)}
    texts += [(i, f"{texts[2][1]} {t} {texts[3][1]}") for i, t in leaked.items()]
    benchmark = spark.createDataFrame([*items, (9, None), (10, "one"), (11, "")], "item_id long, text string")
    for size in (2000, 2):
        found = contamination.benchmark_matches(make(spark, texts), benchmark, items=size).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(200, 0), (201, 1), (202, 2), (203, 3)]
    clean = contamination.without_leaks(make(spark, texts), benchmark)
    assert sorted(r["doc_id"] for r in clean.collect()) == sorted({i for i, _ in texts} - set(leaked))


def test_windows_near_the_threshold_are_found():
    """Items with some words changed, against the exact similarity of every one."""
    rng = random.Random(14)
    word = lambda: "".join(rng.choices("xyzuvw", k=6))
    found = near = 0
    for length in (40, 80, 160):
        items = [[word() for _ in range(length)] for _ in range(150)]
        index = contamination.build_index(pa.table({"item_id": range(150), "text": [" ".join(i) for i in items]}))
        grams = lambda w: {tuple(w[k : k + 5]) for k in range(len(w) - 4)}
        texts, wanted = [], set()
        for i, item in enumerate(items):
            changed = list(item)
            start = rng.randrange(length)
            changed[start : start + length // 50 + 1] = [word() for _ in changed[start : start + length // 50 + 1]]
            texts.append(" ".join(changed))
            a, b = grams(item), grams(changed)
            if len(a & b) / len(a | b) >= 0.8:
                wanted.add((i, i))
        leaks = {(row, item) for row, item, *_ in contamination.find_leaks(pa.array(texts), index)}
        assert leaks <= wanted
        found, near = found + len(leaks), near + len(wanted)
    assert near > 200
    assert found >= 0.999 * near


def test_similarity_does_not_depend_on_the_number_of_passes(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("xyzuvw", k=5))
    phrase = [" ".join(word() for _ in range(9)) for _ in range(3)]
    items = [(k, " ".join([*(word() for _ in range(20)), phrase[k % 3], phrase[k % 2]])) for k in range(9)]
    texts = [(k, " ".join([word(), word(), *t.split()[2:]])) for k, t in items]
    benchmark = spark.createDataFrame([*items, (20, "too short")], "item_id long, text string")
    once, parts = (sorted(map(tuple, contamination.benchmark_matches(make(spark, texts), benchmark, items=n).collect())) for n in (2000, 3))
    assert len(once) == len(items)
    assert parts == once


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    texts = [(i, "w " * rng.randint(0, 60)) for i in range(600)] + [(600, None)]
    sources = {i: rng.choice(["a", "a", "a", "b", "c", "d", None]) for i, _ in texts}
    plan = mixing.mix_plan(make(spark, texts, sources)).collect()
    total, taken, target = defaultdict(int), defaultdict(int), {}
    for r in plan:
        total[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["times"]
        target[r["source"]] = r["target"]
        assert 0 <= r["times"] <= 2
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True))
    budget, capped = 1.5 * sum(total.values()), set()
    while True:
        rest = budget - sum(2 * total[s] for s in capped)
        share = {s: rest * w / sum(weights[x] for x in weights if x not in capped) for s, w in weights.items() if s not in capped}
        over = {s for s, t in share.items() if t > 2 * total[s]}
        if not over:
            break
        capped |= over
    for s in weights:
        assert math.isclose(target[s], share.get(s, 2 * total[s]), rel_tol=1e-9)
        assert abs(taken[s] - target[s]) <= 120
    docs = make(spark, texts, sources)
    mixed = sorted(r["doc_id"] for r in mixing.mix_documents(docs).collect())
    assert mixed == sorted(r["doc_id"] for r in plan for _ in range(r["times"]))


def test_shards_fit_their_limit(spark):
    rng = random.Random(6)
    texts = [(i, "x" * rng.randint(0, 400)) for i in range(500)] + [(500, None), (501, "y" * 5000)] + [(502, "z" * 300)] * 40
    rows = sharding.assign_shards(make(spark, texts), limit=2000).collect()
    assert len(rows) == len(texts)
    held = defaultdict(int)
    for r in rows:
        held[r["shard"]] += len(r["text"] or "")
    assert all(n <= 2000 for s, n in held.items() if s not in {r["shard"] for r in rows if r["oversized"]})
    assert [r["doc_id"] for r in rows if r["oversized"]] == [501]
    assert {r["shard"]: r["shard_bytes"] for r in rows} == dict(held)
    plain = sorted({r["shard"] for r in rows if "." not in r["shard"]})
    assert not any(b.startswith(a) for a, b in zip(plain, plain[1:], strict=False))


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://x.example/{i} é", f"<p>ß{i % 7}</p>\r\n\r\n") for i in range(30)] + [(30, None, None), (31, "u", ""), (-4, "u", "<p>")]
    uri = f"file://{tmp_path}/w"
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_archives(df, uri, roll_bytes=2000).collect()
    assert sum(r["records"] for r in manifest) == len(pages)
    last = {}
    for i, _, html in pages:
        last[html or ""] = max(i, last.get(html or "", i))
    for r in warc.read_archives(spark, uri).collect():
        data = (dict((p[0], p[2]) for p in pages)[r["page_id"]] or "").encode()
        kept = last[data.decode()]
        assert r["payload_bytes"] == len(data)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        revisit = r["page_id"] != kept
        assert (r["record_type"], r["refers_to"]) == (("revisit", kept) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else data)
    again = warc.write_archives(df, f"file://{tmp_path}/again", roll_bytes=2000).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, manifest))


def test_archives_of_many_parts_are_written_alike(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "PART_BYTES", 20_000)
    df = spark.range(9000).selectExpr("if(id % 900 = 5, null, id * id) page_id", "'u' url", "repeat(cast(id % 4000 as string), 12) html")
    first, second = (
        sorted(map(tuple, warc.write_archives(rows, f"file://{tmp_path}/{k}", roll_bytes=9000).collect()))
        for k, rows in enumerate((df.repartition(3), df.repartition(7, "html")))
    )
    assert len(first) > 20
    assert first == second
    assert warc.read_archives(spark, f"file://{tmp_path}/0").count() == 9000


# Every name that the operators use for columns of their own.
OWN_NAMES = """row words times target source_size virtual_time of_id of_source of_size serving copies size budget middle
served depth single place part leaf first last page doc_bytes_ runs run_id run_version version pos need most
key doc_key quality_score class_id kept score item_id""".split()


def test_columns_of_any_name_come_back_unchanged(spark, monkeypatch):
    texts = [(i, f"line {i % 7} of some words that are long enough\nown {i} " * 3) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "a", *range(i, i + len(OWN_NAMES))) for i, t in texts],
                                 f"doc_id long, text string, source string, {', '.join(f'`{n}` long' for n in OWN_NAMES)}")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(1, "nothing like any of these five or more")], "item_id long, text string")
    tables = {"labels": labels, "benchmark": benchmark}
    monkeypatch.setattr(corpus_pipeline, "read_corpus", lambda spark, folder, name: tables[name])
    steps = [lambda d, f=f: f(spark, d, "") for _, f in corpus_pipeline.STAGES]
    for step in (*steps, line_runs.dedup_lines, lambda d: sharding.assign_shards(d, 500)):
        result = step(docs)
        assert [c for c in result.columns if c in docs.columns] == docs.columns
        rows = result.collect()
        assert rows
        for r in rows:
            assert [r[n] for n in OWN_NAMES] == list(range(r["doc_id"], r["doc_id"] + len(OWN_NAMES)))


def test_empty_tables(spark):
    docs = make(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        *passages.remove_repeats(docs), jaccard_join.jaccard_classes(docs), contamination.benchmark_matches(docs, benchmark),
        mixing.mix_plan(docs), mixing.mix_documents(docs), sharding.assign_shards(docs), line_runs.dedup_lines(docs),
        embedding_pairs.embedding_near_duplicates(vectors),
    ):
        assert result.count() == 0
