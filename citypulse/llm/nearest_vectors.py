"""Approximate nearest neighbours by inner product, with a pruned graph per shard.

Vectors are dealt to shards of bounded size by hash, and every shard gets a directed
graph. A vector enters it by a greedy search that proposes neighbours. Of these a
near one is kept, and those much nearer to it than to the new vector go: the edges
left point in many directions, so that searches get on quickly. Each query then goes
through every shard's graph with a beam, always following the edges of the best
vector not yet looked at. What the beam holds in the end is scored in double precision
on the original vectors, and the best of all shards make the result.

Graphs need a distance. One more component gives all vectors of a shard the same
norm, and then the largest inner product is the smallest distance.

Equal vectors are one node of a graph, whatever their number. The node carries the
smallest of their ids, as many as a result can hold.

Defined results:

- A null or empty vector, a zero vector and one with a null, infinite or NaN
  component take no part; neither does a row without an id.
- Only vectors of equal length are compared.
- Rows that repeat an id and a vector count once. Different vectors under one id are
  vectors of their own, and as queries their results are merged.
- A query never finds its own id. Of equal scores the smaller id comes first.
- An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.llm.tables import Steps, read_corpus

MOST = 20
# Vectors of a shard and queries that one task holds at a time.
SHARD = 16_000
QUERIES = 20_000
# Edges a vector keeps when pruned, and those it may gather before it is pruned again.
DEGREE, FULL = 28, 44
# Vectors that a search keeps in view: while the graph is built, and for each result
# of a query. RELAXED is how much nearer a pruned neighbour has to be, squared.
BEAM = 64
WIDER = 6
RELAXED = 1.2**2
_BATCH = 1024


def _same_norm(x: np.ndarray) -> np.ndarray:
    """Vectors with one more component, all of norm 1, in the order of ``x``."""
    x = x / np.abs(x).max()
    squares = np.einsum("ij,ij->i", x, x)
    rest = np.sqrt(np.maximum(squares.max() - squares, 0.0))
    return (np.column_stack([x, rest]) / math.sqrt(squares.max())).astype(np.float32)


class Graph:
    """Directed graph over the rows of ``x``; ``edges`` has one row each, filled with -1."""

    def __init__(self, x: np.ndarray, edges: np.ndarray | None = None):
        self.x = x
        self.size = len(x)
        self.edges = np.full((len(x), FULL), -1, dtype=np.int32) if edges is None else edges
        if edges is None:
            self.size = min(len(x), _BATCH)
            self._insert(np.arange(self.size), np.zeros((self.size, 0), dtype=np.int64))
            while self.size < len(x):
                new = np.arange(self.size, min(len(x), self.size + _BATCH))
                near = self.search(x[new])[0]
                self.size += len(new)
                self._insert(new, near)

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The vectors found for each query, nearest first, and their inner products;
        -1 fills up where fewer are found."""
        every = max(1, self.size // 256)
        starts = np.arange(0, self.size, every)
        near = queries @ self.x[starts].T
        first = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        ids = np.full((len(queries), beam), -1, dtype=np.int64)
        score = np.full(ids.shape, -np.inf, dtype=np.float32)
        ids[:, : first.shape[1]] = starts[first]
        score[:, : first.shape[1]] = np.take_along_axis(near, first, axis=1)
        seen = np.zeros((len(queries), self.size), dtype=bool)
        seen[:, starts] = True
        open_ = ids >= 0
        rows = np.arange(len(queries))
        while len(rows := rows[open_[rows].any(1)]):
            at = open_[rows].argmax(1)
            open_[rows, at] = False
            following = self.edges[ids[rows, at]]
            new = (following >= 0) & ~seen[rows[:, None], following]
            r, c = np.nonzero(new)
            found = following[r, c]
            seen[rows[r], found] = True
            products = np.full(following.shape, -np.inf, dtype=np.float32)
            products[r, c] = np.einsum("ij,ij->i", queries[rows[r]], self.x[found])
            better = (products > score[rows, -1:]).any(1)
            change = rows[better]
            both = np.concatenate([score[change], products[better]], axis=1)
            order = np.argsort(-both, axis=1)[:, :beam]
            score[change] = np.take_along_axis(both, order, axis=1)
            ids[change] = np.take_along_axis(np.concatenate([ids[change], following[better]], axis=1), order, axis=1)
            still = np.concatenate([open_[change], np.ones_like(products[better], dtype=bool)], axis=1)
            open_[change] = np.take_along_axis(still, order, axis=1) & np.isfinite(score[change])
        return np.where(np.isfinite(score), ids, -1), score

    def _insert(self, new: np.ndarray, near: np.ndarray) -> None:
        """Link new vectors with those ``near`` them and with the nearest new ones."""
        among = self.x[new] @ self.x[new].T
        np.fill_diagonal(among, -np.inf)
        wanted = min(len(new) - 1, BEAM if near.shape[1] == 0 else BEAM // 4)
        fellows = new[np.argpartition(-among, wanted - 1, axis=1)[:, :wanted]] if wanted > 0 else np.zeros((len(new), 0), dtype=np.int64)
        kept = self._prune(new, np.concatenate([near, fellows], axis=1))
        self.edges[new, :DEGREE] = kept
        # the way back: each kept neighbour gets an edge to the new vector
        r, c = np.nonzero(kept >= 0)
        target, source = kept[r, c], new[r]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        nodes, begins, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(begins, counts)
        incoming = np.full((len(nodes), int(counts.max(initial=0))), -1, dtype=np.int64)
        incoming[np.repeat(np.arange(len(nodes)), counts), place] = source
        for first in range(0, len(nodes), _BATCH):
            part = slice(first, first + _BATCH)
            self._add(nodes[part], incoming[part, : counts[part].max()])

    def _add(self, nodes: np.ndarray, more: np.ndarray) -> None:
        own = self.edges[nodes].astype(np.int64)
        more = np.where((more[:, :, None] == own[:, None, :]).any(2), -1, more)
        both = np.concatenate([own, more], axis=1)
        full = (both >= 0).sum(1) > FULL
        order = np.argsort(both[~full] < 0, axis=1, kind="stable")[:, :FULL]
        self.edges[nodes[~full]] = np.take_along_axis(both[~full], order, axis=1)
        if full.any():
            self.edges[nodes[full]] = -1
            self.edges[nodes[full], :DEGREE] = self._prune(nodes[full], both[full])

    def _prune(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Up to ``DEGREE`` of the vectors ``near`` each node: the nearest, then the nearest
        of those that no kept one is much closer to than the node is."""
        kept = np.full((len(nodes), DEGREE), -1, dtype=np.int64)
        if not near.shape[1]:
            return kept
        away = 2 - 2 * np.einsum("ijk,ik->ij", self.x[near], self.x[nodes])
        order = np.argsort(np.where(near >= 0, away, np.inf), axis=1, kind="stable")[:, : 2 * BEAM]
        near, away = np.take_along_axis(near, order, axis=1), np.take_along_axis(away, order, axis=1)
        x = self.x[near]
        between = 2 - 2 * (x @ x.transpose(0, 2, 1))
        left = near >= 0
        rows = np.arange(len(nodes))
        for k in range(DEGREE):
            if not left.any():
                break
            pick = left.argmax(1)
            kept[:, k] = np.where(left[rows, pick], near[rows, pick], -1)
            left &= RELAXED * between[rows, pick] > away
            left[rows, pick] = False
        return kept


def _matrix(column: pa.ChunkedArray, length: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _build(rows: pa.Table) -> pa.Table:
    """Add the edges of its graph to a shard, as places in the order of the ids."""
    rows = rows.append_column("first", pa.array([ids[0] for ids in rows.column("ids").to_pylist()])).sort_by("first")
    # neighbours in the order of insertion should be as good as random
    order = np.random.default_rng(7).permutation(len(rows))
    rows = rows.take(pa.array(order)).drop_columns("first")
    graph = Graph(_same_norm(_matrix(rows.column("embedding"), rows.column("length")[0].as_py())))
    return rows.append_column("place", pa.array(np.arange(len(rows), dtype=np.int32))).append_column("edges", pa.array(list(graph.edges), pa.list_(pa.int32())))


def _search_shard(most: int):
    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        asked, found, scores = [], [], []
        if len(shard) and len(queries):
            shard, length = shard.sort_by("place"), shard.column("length")[0].as_py()
            x, q = _matrix(shard.column("embedding"), length), _matrix(queries.column("embedding"), length)
            graph = Graph(_same_norm(x), _matrix(shard.column("edges"), FULL))
            ids, numbers = shard.column("ids").to_pylist(), queries.column("query").to_numpy()
            for low in range(0, len(q), _BATCH):
                own = q[low : low + _BATCH]
                small = np.column_stack([own / np.abs(own).max(1, keepdims=True), np.zeros(len(own))]).astype(np.float32)
                near = graph.search(small, max(BEAM, WIDER * most))[0]
                exact = np.where(near >= 0, np.einsum("ijk,ik->ij", x[near], own), -np.inf)
                for k, order in enumerate(np.argsort(-exact, axis=1, kind="stable")):
                    best = [(-exact[k, j], i) for j in order[: 2 * most] if near[k, j] >= 0 for i in ids[near[k, j]]]
                    best = sorted(best)[: most + 1]
                    asked += [numbers[low + k]] * len(best)
                    found += [i for _, i in best]
                    scores += [-s for s, _ in best]
        return pa.table({"query": pa.array(asked, pa.int64()), "vec_id": pa.array(found, pa.int64()), "score": pa.array(scores, pa.float64())})

    return search


def _usable(vectors: DataFrame) -> DataFrame:
    """Each id and vector once, with a ``key`` of the vector."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    fit = F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda v: v != 0)
    keyed = rows.where(fit).withColumn("key", F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")))
    return keyed.groupBy("vec_id", "key").agg(F.first("embedding").alias("embedding"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, most: int = MOST, shard_rows: int = SHARD) -> DataFrame:
    """The ``most`` nearest of ``vectors`` for each of ``queries`` (both ``vec_id`` and
    ``embedding``): ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product.
    Fewer rows come only where there are fewer other vectors."""
    steps = Steps(vectors.sparkSession, "nearest-vectors")
    smallest = Window.partitionBy("key").orderBy("vec_id")
    nodes = _usable(vectors).withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= most + 1)
    nodes = nodes.groupBy("key").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.first("embedding").alias("embedding"))
    nodes = steps.store(nodes.select("ids", "embedding", F.size("embedding").alias("length")))
    shards = nodes.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"))
    dealt = nodes.join(shards, "length").withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), "shards").cast("int")).drop("shards")
    # a task for each shard, however small they are
    tasks = shards.agg(F.sum("shards")).first()[0] or 1
    graph = dealt.repartition(tasks, "length", "shard").groupBy("length", "shard").applyInArrow(_build, "length int, ids array<bigint>, embedding array<double>, shard int, place int, edges array<int>")
    graph = steps.store(graph)

    asked = steps.store(_usable(queries))
    once = asked.groupBy("key").agg(F.first("embedding").alias("embedding"))
    once = steps.store(once.withColumn("query", F.monotonically_increasing_id()))
    blocks = F.lit(math.ceil(once.count() / QUERIES) or 1)
    sent = once.select("query", "embedding", F.size("embedding").alias("length"), F.pmod(F.xxhash64("query"), blocks).cast("int").alias("block"))
    sent = sent.join(shards, "length").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).drop("shards")
    met = graph.withColumn("block", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
    keys = ["length", "shard", "block"]
    found = met.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(_search_shard(most), "query long, vec_id long, score double")

    # own ids are left out and ranks given last, as a query may stand for many equal ones
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("vec_id"))
    best = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= most + 1)
    best = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found"))
    best = once.select("key", "query").join(best, "query").select("key", "found")
    results = asked.select(F.col("vec_id").alias("query_id"), "key").join(best, "key").select("query_id", "found")
    others = results.select("query_id", F.explode(F.filter("found", lambda f: f["vec_id"] != F.col("query_id"))).alias("f"))
    merged = others.groupBy("query_id", "f.vec_id").agg(F.max("f.score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id")))
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= most)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 landed embeddings nearest to every twentieth one, all others being searched."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
