"""Benchmark decontamination with SimHash windows.

Every benchmark item has a 64-bit SimHash of its weighted five-word shingles. A
document is read in windows as long as the item, each with a SimHash of its own.
A multi-index finds all items within the Hamming radius: the fingerprints are cut
into four blocks, and two fingerprints no more than 19 bits apart differ by at
most four bits in one of them. Candidates are verified by the exact weighted
Jaccard similarity of window and item.

Only windows that share a shingle with an item are looked at; no other window can
reach the similarity. The benchmark's index is broadcast, in several passes if it
has more than ``ITEMS`` items. Shingles weigh the same in every pass: each index also
has the shingles that several items of the whole benchmark share. Documents are never
shuffled.

Defined results:

- Items of fewer than five words, and null ones, are too short to tell a leak from
  chance and match nothing. Null and empty documents have no leaks.
- Items with equal texts are all reported.
- Without a benchmark, or without documents, there are no leaks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.tables import read_corpus
from citypulse.llm.words import Words, hash_words, shingles, slices

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 19
# Items in one broadcast index.
ITEMS = 1000
_BLOCKS = 4
# Sums of weights may fall this short of a similarity that is reached exactly.
_ROUNDING = 1e-9
_FILTER_BITS = 22
LEAK_SCHEMA = "item_id long, similarity double, start_word long, n_words long"


class BenchmarkIndex(NamedTuple):
    """Shingles of the items with their weights, and the items' fingerprints."""

    ids: np.ndarray
    sets: list[np.ndarray]
    lengths: np.ndarray
    prints: np.ndarray
    grams: np.ndarray
    weights: np.ndarray
    rare: float
    filter: np.ndarray
    holder_begins: np.ndarray
    holders: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]


def _signs(grams: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each hash."""
    bits = np.unpackbits(grams.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.astype(np.float32) * 2 - 1


def _pack(sums: np.ndarray) -> np.ndarray:
    # sums that cancel out differ from 0 by rounding, depending on where they began
    return np.packbits(sums > 1e-6, axis=1, bitorder="little").view(np.uint64).ravel()


def _near_values() -> np.ndarray:
    """All 16-bit patterns with as many bits as one block may differ in."""
    most = RADIUS // _BLOCKS
    return np.array([sum(1 << b for b in c) for k in range(most + 1) for c in combinations(range(16), k)], dtype=np.uint16)


class Spread(NamedTuple):
    """Number of items of a benchmark, the shingles that several of them have, and
    how many have each."""

    items: int
    grams: np.ndarray
    holders: np.ndarray


def build_index(items: pa.Table, spread: Spread | None = None) -> BenchmarkIndex | None:
    """Index items (``item_id``, ``text``) of at least five words. ``spread`` is that of
    the whole benchmark if these are a part of it."""
    items = items.combine_chunks()
    if not items.num_rows:
        return None
    words = hash_words(items.column("text").combine_chunks())
    grams, begins = shingles(words, SHINGLE)
    counts = np.diff(words.begins)
    long_enough = np.flatnonzero(counts >= SHINGLE)
    if not len(long_enough):
        return None
    sets = [np.unique(grams[begins[i] : begins[i + 1]]) for i in long_enough]
    all_grams, holder = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(all_grams, kind="stable")
    own, here = np.unique(all_grams, return_counts=True)
    spread = spread or Spread(len(sets), own, here)
    known = np.union1d(own, spread.grams)
    holders = np.ones(len(known))
    holders[np.searchsorted(known, spread.grams)] = spread.holders
    # a shingle that many items share says less about any of them
    rare = 1 + math.log(spread.items)
    weights = 1 + np.log(spread.items / holders)
    prints = np.concatenate([
        _pack((_signs(s) * weights[np.searchsorted(known, s), None]).sum(0, keepdims=True)) for s in sets
    ])
    near, blocks = _near_values(), []
    for b in range(_BLOCKS):
        value = ((prints >> np.uint64(16 * b)) & np.uint64(0xFFFF)).astype(np.uint16)
        values = (value[:, None] ^ near[None, :]).ravel()
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), len(near))
        by_value = np.argsort(values, kind="stable")
        blocks.append((np.searchsorted(values[by_value], np.arange(1 << 16 | 1)), owner[by_value]))
    seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
    seen[own >> np.uint64(64 - _FILTER_BITS)] = True
    return BenchmarkIndex(
        items.column("item_id").to_numpy()[long_enough], sets, counts[long_enough], prints, known, weights, rare, seen,
        np.append(np.searchsorted(all_grams[order], known), len(order)), holder[order], blocks,
    )


def _candidates(prints: np.ndarray, index: BenchmarkIndex) -> tuple[np.ndarray, np.ndarray]:
    """All (window, item) pairs whose fingerprints are within the radius."""
    windows, items = [], []
    for b, (begins, owner) in enumerate(index.blocks):
        value = ((prints >> np.uint64(16 * b)) & np.uint64(0xFFFF)).astype(np.int64)
        n = begins[value + 1] - begins[value]
        ends = np.cumsum(n)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[value] - ends + n, n)
        window, item = np.repeat(np.arange(len(prints)), n), owner[at]
        close = np.bitwise_count(prints[window] ^ index.prints[item]) <= RADIUS
        windows.append(window[close])
        items.append(item[close])
    return np.unique(np.stack([np.concatenate(windows), np.concatenate(items)]), axis=1)


def _similarity(window: np.ndarray, item: np.ndarray, index: BenchmarkIndex) -> float:
    def weight(grams: np.ndarray) -> float:
        at = np.minimum(np.searchsorted(index.grams, grams), len(index.grams) - 1)
        return float(np.where(index.grams[at] == grams, index.weights[at], index.rare).sum())

    window = np.unique(window)
    common = weight(np.intersect1d(window, item, assume_unique=True))
    return common / (weight(window) + weight(item) - common)


def _leaks_of(grams: np.ndarray, at: np.ndarray, hit: np.ndarray, index: BenchmarkIndex, similarity: float) -> dict[int, tuple[float, int]]:
    """Best window of each item found in one document, from its shingles and the
    places ``at`` whose shingle is number ``hit`` of the index."""
    found: dict[int, tuple[float, int]] = {}
    n = index.holder_begins[hit + 1] - index.holder_begins[hit]
    ends = np.cumsum(n)
    holders = index.holders[np.arange(ends[-1]) + np.repeat(index.holder_begins[hit] - ends + n, n)]
    lengths, places = index.lengths[holders], np.repeat(at, n)
    for length in np.unique(lengths):
        size = int(min(length - SHINGLE + 1, len(grams)))
        marks = np.zeros(len(grams) + 1, dtype=np.int64)
        near = np.unique(places[lengths == length])
        np.add.at(marks, np.maximum(near - size + 1, 0), 1)
        np.subtract.at(marks, near + 1, 1)
        starts = np.flatnonzero(np.cumsum(marks)[: len(grams) - size + 1] > 0)
        for first in range(0, len(starts), 4096):
            part = starts[first : first + 4096]
            low, high = part[0], part[-1] + size
            span = grams[low:high]
            where = np.minimum(np.searchsorted(index.grams, span), len(index.grams) - 1)
            weight = np.where(index.grams[where] == span, index.weights[where], index.rare)
            sums = np.zeros((len(span) + 1, 64))
            np.cumsum(_signs(span) * weight[:, None], axis=0, out=sums[1:])
            prints = _pack(sums[part - low + size] - sums[part - low])
            for window, item in _candidates(prints, index).T:
                if index.lengths[item] != length:
                    continue
                start = int(part[window])
                score = _similarity(grams[start : start + size], index.sets[item], index)
                if score >= similarity - _ROUNDING and (score, -start) > (found.get(item, (0.0, 0))[0], -found.get(item, (0.0, 0))[1]):
                    found[int(item)] = (score, start)
    return found


def find_leaks(column: pa.Array, index: BenchmarkIndex, similarity: float = SIMILARITY) -> list[tuple[int, int, float, int, int]]:
    """(row, item id, similarity, first word, words) of every leak in a string column."""
    words: Words = hash_words(column)
    grams, begins = shingles(words, SHINGLE)
    maybe = np.flatnonzero(index.filter[grams >> np.uint64(64 - _FILTER_BITS)])
    at = np.minimum(np.searchsorted(index.grams, grams[maybe]), len(index.grams) - 1)
    sure = index.grams[at] == grams[maybe]
    maybe, at = maybe[sure], at[sure]
    out = []
    rows = np.searchsorted(begins, maybe, side="right") - 1
    for row in np.unique(rows):
        own = rows == row
        leaks = _leaks_of(grams[begins[row] : begins[row + 1]], maybe[own] - begins[row], at[own], index, similarity)
        out += [(int(row), int(index.ids[i]), score, start, int(index.lengths[i])) for i, (score, start) in sorted(leaks.items())]
    return out


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each item, once each; ``first`` is 1 for one of them."""
    for batch in batches:
        words = hash_words(batch.column("text"))
        grams, begins = shingles(words, SHINGLE)
        for i in np.flatnonzero(np.diff(words.begins) >= SHINGLE):
            own = np.unique(grams[begins[i] : begins[i + 1]]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array((np.arange(len(own)) == 0).astype(np.int64))], ["gram", "first"])


def _spread(benchmark: DataFrame) -> Spread:
    grams = benchmark.select("text").mapInArrow(_item_shingles, "gram long, first long")
    shared = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").toArrow()
    items = grams.agg(F.sum("first")).first()[0] or 0
    return Spread(items, shared.column("gram").to_numpy().view(np.uint64), shared.column("n").to_numpy())


def _indexes(benchmark: DataFrame, items: int) -> Iterator[BenchmarkIndex]:
    benchmark = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    passes = math.ceil(benchmark.count() / items)
    spread = _spread(benchmark) if passes > 1 else None
    for k in range(passes):
        index = build_index(benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id").toArrow(), spread)
        if index:
            yield index


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, items: int = ITEMS) -> DataFrame:
    """One row for each document and benchmark item found in it, with the best window."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = f"doc_id long, {LEAK_SCHEMA}"
    found = spark.createDataFrame([], schema)
    for index in _indexes(benchmark, items):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in slices(whole, "text", 2 << 20):
                    leaks = find_leaks(batch.column("text"), shared.value, similarity)
                    row, *rest = zip(*leaks, strict=True) if leaks else [()] * 5
                    ids = batch.column("doc_id").take(pa.array(row, pa.int64()))
                    kinds = [pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays(
                        [ids, *(pa.array(v, t) for v, t in zip(rest, kinds, strict=True))],
                        ["doc_id", "item_id", "similarity", "start_word", "n_words"],
                    )

        found = found.unionByName(docs.mapInArrow(search, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, items: int = ITEMS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    for index in _indexes(benchmark, items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in slices(whole, "text", 2 << 20):
                    clean = np.ones(batch.num_rows, dtype=bool)
                    clean[[leak[0] for leak in find_leaks(batch.column("text"), shared.value, similarity)]] = False
                    yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that leaked into the landed documents."""
    return benchmark_matches(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
