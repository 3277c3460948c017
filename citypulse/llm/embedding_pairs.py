"""Exact near-duplicate search among embeddings with cover trees.

On the unit sphere a cosine of at least ``c`` is a distance of at most
``sqrt(2 - 2c)``. Vectors go to the nearest of a set of sampled pivots, the top
level. A vector travels to another cell only if one that close to it can lie there:
within the cell's covering radius, and beyond the plane halfway between both pivots.
Vectors of a tight cluster thus stay in few cells, however wide the others are.
Cells with more vectors than a task should hold are split, and the parts meet too.
Within a task each part is a cover tree: nested levels whose radii halve. Both trees are
walked together; a pair of nodes is dropped when their centres are further apart
than the threshold plus both covering radii, and linked as a whole when even
their furthest members are close enough. Other pairs are decided vector by vector
in double precision, so no pair is missed and none is guessed.

Links are counted, not listed: a task returns one row for each of its vectors.
Equal vectors are searched for once.

Defined results:

- A null vector, a zero vector and one with a null, infinite or NaN component
  link with nothing; neither does a row without an id.
- Vectors of different lengths do not link.
- Rows that share an id are one node of the link graph.
- An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.components import connected_components, local_components
from citypulse.llm.tables import Steps, read_corpus

COSINE = 0.9
# Vectors a part of a cell should hold, and pivots at most (they are broadcast).
CELL = 3000
MOST_PIVOTS = 4096
# Rounding of single-precision bounds; pairs this close to one are always looked at.
SLACK = 1e-5
_BLOCK = 1 << 22


def _unit(column: pa.Array, length: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _short(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their distances to all pivots stay small."""
    for b in batches:
        for first in range(0, b.num_rows, rows):
            yield b.slice(first, rows)


def _distance(dots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2.0 - 2.0 * dots, 0.0))


def _cover(x: np.ndarray, reach: float) -> np.ndarray:
    """Greedy net: for each vector, the first centre within ``reach`` of it. The
    first vector is a centre, and so is every one that no earlier centre covers."""
    centre = np.full(len(x), -1)
    small, least = x.astype(np.float32), 1 - (reach - SLACK) ** 2 / 2
    first = 0
    while first < len(x):
        block = np.flatnonzero(centre[first : first + 512] < 0) + first
        open_ = np.flatnonzero(centre[first:] < 0) + first
        row, other = np.nonzero(small[block] @ small[open_].T >= least)
        starts = np.searchsorted(row, np.arange(len(block) + 1))
        for k, i in enumerate(block):
            if centre[i] < 0:
                near = open_[other[starts[k] : starts[k + 1]]]
                centre[near[centre[near] < 0]] = i
                centre[i] = i
        first += 512
    return centre


class CoverTree:
    """Nested levels of centres. Vectors are reordered so that a node is the range
    ``low[i]:high[i]``, with its centre first; ``radius[i]`` covers all of it.

    ``centre`` is the cover of radius ``reach`` that forms the first level.
    """

    def __init__(self, x: np.ndarray, smallest: float, centre: np.ndarray, reach: float):
        order, low, high, radius, children = [], [], [], [], []
        stack = [(np.arange(len(x)), reach, -1, centre)]
        while stack:
            members, reach, parent, centre = stack.pop()
            node = len(low)
            low.append(len(order))
            high.append(len(order) + len(members))
            radius.append(float(_distance(x[members[1:]] @ x[members[0]]).max(initial=0.0)))
            children.append([])
            if parent >= 0:
                children[parent].append(node)
            if len(members) == 1 or radius[node] <= smallest:
                order.extend(members)
                continue
            if centre is None:
                while reach >= radius[node]:
                    reach /= 2
                centre = _cover(x[members], reach)
            by_centre = np.argsort(centre, kind="stable")
            cuts = np.flatnonzero(np.diff(centre[by_centre])) + 1
            stack.extend((part, reach, node, None) for part in reversed(np.split(members[by_centre], cuts)))
        self.order = np.array(order)
        self.x = x[self.order]
        self.small = self.x.astype(np.float32)
        self.low, self.high, self.radius = np.array(low), np.array(high), np.array(radius)
        self.children = [np.array(c, dtype=np.int64) for c in children]


class _Links:
    """Link counts and connections of the vectors of two trees (or one with itself)."""

    def __init__(self, size: int, weights: np.ndarray):
        self.weight = np.concatenate([[0], np.cumsum(weights)])
        self.count = np.zeros(size + 1, dtype=np.int64)
        self.joined = np.zeros(size + 1, dtype=np.int64)
        self.whole = np.zeros(size + 1, dtype=np.int64)
        self.edges: list[np.ndarray] = []

    def link(self, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> None:
        """Link every vector of each range ``a:a_end`` with every one of ``b:b_end``."""
        for start, end, other, other_end in ((a, a_end, b, b_end), (b, b_end, a, a_end)):
            many = self.weight[other_end] - self.weight[other]
            np.add.at(self.count, start, many)
            np.subtract.at(self.count, end, many)
            np.add.at(self.joined, start, 1)
            np.subtract.at(self.joined, end - 1, 1)
        self.edges.append(np.stack([a, b]))

    def within(self, start: int, end: int) -> None:
        """Link all vectors of a range with each other."""
        many = self.weight[end] - self.weight[start]
        self.count[start] += many
        self.count[end] -= many
        self.joined[start] += 1
        self.joined[end - 1] -= 1
        self.whole[start] += 1
        self.whole[end] -= 1

    def components(self) -> np.ndarray:
        """The first position each position is connected with."""
        size = len(self.count) - 1
        chained = np.flatnonzero(np.cumsum(self.joined)[:size] > 0)
        a, b = np.concatenate([np.stack([chained, chained + 1]), *self.edges], axis=1)
        return local_components(size, a, b)


def _walk(one: CoverTree, two: CoverTree, shift: int, cosine: float, links: _Links) -> None:
    """Link all close pairs between two trees, or within one if they are the same."""
    limit, same = math.sqrt(2 - 2 * cosine), one is two
    stack = [(0, 0)]
    while stack:
        i, j = stack.pop()
        if same and i == j and 2 * one.radius[i] <= limit - SLACK:
            links.within(one.low[i], one.high[i])
            continue
        a = one.children[i] if len(one.children[i]) else np.array([i])
        b = two.children[j] if len(two.children[j]) else np.array([j])
        if len(one.children[i]) == 0 and len(two.children[j]) == 0:
            _leaves(one, two, i, j, shift, cosine, links, same and i == j)
            continue
        for p, q, gap in _candidates(one, two, a, b, limit):
            if same and i == j:
                upper = p <= q
                p, q, gap = p[upper], q[upper], gap[upper]
            reach = one.radius[p] + two.radius[q]
            close = (gap + reach <= limit - SLACK) & ((p != q) | (not same))
            if close.any():
                u, v = p[close], q[close]
                links.link(one.low[u], one.high[u], two.low[v] + shift, two.high[v] + shift)
            p, q = p[~close], q[~close]
            # a single vector has nothing to link with in itself
            alone = (one.high[p] - one.low[p] == 1) & (two.high[q] - two.low[q] == 1)
            singles = alone & (p != q) if same else alone
            if singles.any():
                u, v = one.low[p[singles]], two.low[q[singles]]
                hit = np.einsum("ij,ij->i", one.x[u], two.x[v]) >= cosine
                u, v = u[hit], v[hit] + shift
                if len(u):
                    links.link(u, u + 1, v, v + 1)
            stack.extend(zip(p[~alone].tolist(), q[~alone].tolist(), strict=True))


def _candidates(one: CoverTree, two: CoverTree, a: np.ndarray, b: np.ndarray, limit: float):
    """Pairs of the nodes ``a`` and ``b`` that may hold close vectors, with the
    distance of their centres. Wide nodes are compared apart from narrow ones, so
    that a few of them don't widen the bound for all."""
    wide = two.radius[b] > limit / 2
    for side in (b[~wide], b[wide]):
        if not len(side):
            continue
        step = max(1, _BLOCK // len(side))
        centres = two.small[two.low[side]].T
        for first in range(0, len(a), step):
            part = a[first : first + step]
            reach = np.minimum(limit + one.radius[part] + two.radius[side].max() + SLACK, 2.0)
            row, other = np.nonzero(one.small[one.low[part]] @ centres >= (1 - reach**2 / 2 - SLACK).astype(np.float32)[:, None])
            p, q = part[row], side[other]
            gap = _distance(np.einsum("ij,ij->i", one.x[one.low[p]], two.x[two.low[q]]))
            near = gap <= limit + one.radius[p] + two.radius[q] + SLACK
            yield p[near], q[near], gap[near]


def _leaves(one: CoverTree, two: CoverTree, i: int, j: int, shift: int, cosine: float, links: _Links, same: bool) -> None:
    """Compare the vectors of two nodes without children one by one."""
    dots = one.x[one.low[i] : one.high[i]] @ two.x[two.low[j] : two.high[j]].T
    p, q = np.nonzero(np.triu(dots >= cosine, 1) if same else dots >= cosine)
    if len(p):
        links.link(one.low[i] + p, one.low[i] + p + 1, two.low[j] + q + shift, two.low[j] + q + shift + 1)


def _first_reach(cosine: float) -> float:
    """Radius of the first level: 2 halved until it is within the threshold. Wider
    nodes would come close to almost every other in many dimensions."""
    return 2.0 ** math.floor(math.log2(math.sqrt(2 - 2 * cosine)))


def may_reach(x: np.ndarray, home: np.ndarray, pivots: np.ndarray, radius: np.ndarray, limit: float) -> np.ndarray:
    """Which cells (columns) can hold a vector within ``limit`` of each of ``x``."""
    dots, rows = x @ pivots.T, np.arange(len(x))
    inside = _distance(dots) <= radius[None, :] + limit + SLACK
    # vectors of a cell lie on its side of the plane halfway between two pivots
    halfway = dots[rows, home][:, None] - dots <= limit * _distance(pivots[home] @ pivots.T) + SLACK
    near = inside & halfway
    near[rows, home] = True
    return near


def _first_level(cosine: float):
    """Cover a part once, so that the tasks it takes part in need not do it again."""

    def cover(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id").combine_chunks()
        x = _unit(rows.column("embedding").combine_chunks(), rows.column("length")[0].as_py())
        return rows.append_column("centre", pa.array(_cover(x, _first_reach(cosine)).astype(np.int32)))

    return cover


def _meet(cosine: float):
    """Links between the two parts in a group of rows, or within its only one."""

    def meet(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, copies = rows.column("vec_id").to_numpy(), rows.column("copies").to_numpy()
        own = rows.column("part").to_numpy() == rows.column("one").to_numpy()
        x = _unit(rows.column("embedding").combine_chunks(), rows.column("length")[0].as_py())
        smallest = math.sqrt(2 - 2 * cosine) / 4
        sides = [np.flatnonzero(own), np.flatnonzero(~own)]
        centre = rows.column("centre").to_numpy()
        trees = [CoverTree(x[s], smallest, centre[s], _first_reach(cosine)) for s in sides if len(s)]
        order = np.concatenate([s[t.order] for s, t in zip([s for s in sides if len(s)], trees, strict=True)])
        links = _Links(len(order), copies[order])
        if rows.column("one")[0].as_py() == rows.column("two")[0].as_py():
            _walk(trees[0], trees[0], 0, cosine, links)
            counts = np.cumsum(links.count)[:-1]
            # a range linked with itself also counted each vector's own copies
            counts -= np.where(np.cumsum(links.whole)[:-1] > 0, copies[order], 0)
        elif len(trees) == 2:
            _walk(trees[0], trees[1], len(trees[0].order), cosine, links)
            counts = np.cumsum(links.count)[:-1]
        else:
            counts = np.zeros(len(order), dtype=np.int64)
        roots = links.components()
        firsts = np.full(len(order), np.iinfo(np.int64).max)
        np.minimum.at(firsts, roots, ids[order])
        found = counts > 0
        return pa.table({"vec_id": ids[order][found], "n": counts[found], "root": firsts[roots][found]})

    return meet


def embedding_near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row for each row of ``vectors`` (``vec_id``, ``embedding``): how many
    others it links with, its component's smallest id, and whether it is kept."""
    steps = Steps(vectors.sparkSession, "embeddings")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    fit = F.coalesce(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda v: v != 0), F.lit(False))
    key = F.when(fit, F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")))
    rows = rows.withColumn("key", key)
    distinct = rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")
    )
    distinct = steps.store(distinct.withColumn("length", F.size("embedding")))
    found = _search(distinct.withColumnRenamed("first", "vec_id").drop("key"), cosine, steps)
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    members = rows.select("vec_id", "key").join(distinct.select("key", "first", "copies"), "key", "left")
    members = steps.store(members.drop("key"))
    equal = members.where("first <> vec_id").select(F.col("vec_id").alias("a"), F.col("first").alias("b"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")).unionByName(equal), steps)
    counted = members.join(links.withColumnRenamed("vec_id", "first"), "first", "left").join(
        components.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    )
    component = F.coalesce("component", "vec_id")
    return counted.select(
        "vec_id",
        (F.coalesce("n", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def _search(vectors: DataFrame, cosine: float, steps: Steps) -> DataFrame:
    """Links between different vectors: (``vec_id``, ``n``, ``root``), summed over tasks by the caller."""
    spark, limit = vectors.sparkSession, math.sqrt(2 - 2 * cosine)
    lengths = {r["length"]: r["n"] for r in vectors.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    schema = "vec_id long, copies long, embedding array<double>, length int, home int, away double"
    found = None
    for length, many in lengths.items():
        own = vectors.where(F.col("length") == length)
        wanted = min(MOST_PIVOTS, math.ceil(many / CELL))
        # a bounded sample, spread by hash; any pivots give the same links
        sample = own.orderBy(F.xxhash64("vec_id")).limit(wanted).select("embedding").toArrow()
        pivots = spark.sparkContext.broadcast(_unit(sample.column(0).combine_chunks(), length))

        def settle(batches: Iterator[pa.RecordBatch], pivots=pivots, length=length) -> Iterator[pa.RecordBatch]:
            for b in _short(batches):
                dots = _unit(b.column("embedding"), length) @ pivots.value.T
                home = dots.argmax(1)
                away = _distance(dots[np.arange(len(home)), home])
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(home.astype(np.int32)), pa.array(away)], [*b.schema.names, "home", "away"])

        settled = steps.store(own.select("vec_id", "copies", "embedding", "length").mapInArrow(settle, schema))
        # one row for each pivot
        radius, parts = np.full(wanted, -np.inf), np.zeros(wanted, dtype=np.int64)
        for r in settled.groupBy("home").agg(F.max("away").alias("radius"), F.count(F.lit(1)).alias("n")).collect():
            radius[r["home"]], parts[r["home"]] = r["radius"], math.ceil(r["n"] / CELL)
        begins = np.cumsum(parts) - parts
        many_parts = F.element_at(F.lit(parts.tolist()), F.col("home") + 1)
        first_part = F.element_at(F.lit(begins.tolist()), F.col("home") + 1)
        settled = settled.withColumn("part", (first_part + F.pmod(F.xxhash64("vec_id"), many_parts)).cast("int"))
        settled = steps.store(settled.groupBy("part").applyInArrow(_first_level(cosine), f"{schema}, part int, centre int"))

        def travel(
            batches: Iterator[pa.RecordBatch], pivots=pivots, length=length, radius=radius, parts=parts
        ) -> Iterator[pa.RecordBatch]:
            cell = np.repeat(np.arange(len(parts)), parts)
            for b in _short(batches):
                home, part = b.column("home").to_numpy(), b.column("part").to_numpy()
                near = may_reach(_unit(b.column("embedding"), length), home, pivots.value, radius, limit)
                row, other = np.nonzero(near[:, cell])
                ends = [np.minimum(part[row], other), np.maximum(part[row], other)]
                rows = b.select(["vec_id", "copies", "embedding", "length", "part", "centre"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(e.astype(np.int32)) for e in ends)], [*rows.schema.names, "one", "two"])

        meetings = settled.mapInArrow(travel, "vec_id long, copies long, embedding array<double>, length int, part int, centre int, one int, two int")
        part = steps.store(meetings.groupBy("one", "two").applyInArrow(_meet(cosine), "vec_id long, n long, root long"))
        found = part if found is None else found.unionByName(part)
    return spark.createDataFrame([], "vec_id long, n long, root long") if found is None else found


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links of every landed embedding, whatever its label."""
    return embedding_near_duplicates(read_corpus(spark, data_dir, "embeddings"))
