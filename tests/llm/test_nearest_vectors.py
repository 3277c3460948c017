"""Graph search against the inner products of all pairs, on made-up vectors."""

import numpy as np

from citypulse.llm import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, shard int, found string"


def all_pairs(rows, queries, most):
    """Ids and scores by decreasing inner product for each query id."""
    usable = lambda v: bool(v) and None not in v and np.isfinite(v).all() and any(v)
    kept = [(i, np.array(v, dtype=np.float64)) for i, v in rows if i is not None and usable(v)]
    out = {}
    for i, q in kept:
        if i in queries:
            scores = sorted((-float(np.einsum("i,i", x, q)), j) for j, x in kept if j != i and len(x) == len(q))
            out[i] = [(j, -s) for s, j in scores[:most]]
    return {i: found for i, found in out.items() if found}


def search(spark, rows, queries, **settings):
    vectors = spark.createDataFrame([(i, v, 3, "x") for i, v in rows], SCHEMA).repartition(3)
    out = {}
    for r in nearest_vectors.nearest_vectors(vectors, vectors.where(f"vec_id % {queries} = 0"), **settings).orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(3)
    x = [list(map(float, np.float32(v))) for v in rng.normal(size=(110, 12)) * rng.uniform(0.1, 30, size=(110, 1))]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 11 + [None], [1.0, 2.0], [2.0, 4.0], [5.0]]
    rows = [*enumerate(x + odd), (None, x[3]), *((200 + k, x[5]) for k in range(40)), (0, x[0]), (0, x[0])]
    expected = all_pairs(list({(i, tuple(v or ())): (i, v) for i, v in rows}.values()), {i for i, _ in rows if i is not None and i % 5 == 0}, 20)
    found = search(spark, rows, 5, shard_rows=50)
    assert found.keys() == expected.keys()
    for i, best in expected.items():
        assert [j for j, _ in found[i]] == [j for j, _ in best]
        assert np.allclose([s for _, s in found[i]], [s for _, s in best], rtol=1e-12)


def test_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 24))
    x = centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 24)) * rng.choice([0.02, 0.3, 1], size=(4000, 1))
    rows = [(i, list(map(float, np.float32(v)))) for i, v in enumerate(x)]
    expected, found = all_pairs(rows, set(range(0, 4000, 20)), 20), search(spark, rows, 20, shard_rows=2500)
    assert all(len(found[i]) == 20 for i in expected)
    assert np.mean([len({j for j, _ in found[i]} & {j for j, _ in best}) / 20 for i, best in expected.items()]) > 0.95


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, [1.0], 1, "")], SCHEMA)
    for vectors, queries in ((empty, empty), (some, empty), (empty, some), (some, some)):
        assert nearest_vectors.nearest_vectors(vectors, queries).count() == 0
