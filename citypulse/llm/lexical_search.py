"""Ranked lexical search with bit-sliced signatures: the best documents for each item.

Every document gets a Bloom signature of its terms. Signatures are stored in
slices: one bitmap over the documents of a block for each bit of the signature, so
that one look tells which of hundreds of documents may hold a term. A bitmap never
misses a document that holds the term, but may show others. A term also enters
once for each power of two up to its number of occurrences. Summing the weights of
an item's terms over these bitmaps therefore gives an upper bound of every
document's score, without its text:

1. :func:`sign_documents` stores the signatures. They don't depend on the items.
2. For each item the documents with the highest bounds are scored exactly. The
   lowest of these scores is one that the results reach in any case.
3. Every document whose bound reaches it is scored exactly; no other can be among
   the best.

A term is a run of ASCII letters and digits and of characters beyond ASCII, with
A-Z lower-cased. Scores weigh rare terms more, let repeated ones saturate and
allow for the document's length. They are integers, so they don't depend on the
order of adding up.

Defined results:

- A document or an item that is null, empty or has no term is in no result.
- Documents without an id count in the statistics but can't be returned.
- Rows that share a ``doc_id`` are documents of their own and may all be returned.
- Rows that share an ``item_id`` are one item with the terms of all of them; those
  without an id are no items.
- An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.llm.tables import Steps, read_corpus
from citypulse.llm.words import Words, hash_words, mix, slices, utf8_bytes

BEST = 50
# Terms of all items of one pass; they are broadcast.
PASS_TERMS = 1_000_000
# A signature has 16 to 32 bits for each entry, and a term sets four of them. The
# widest one bounds a block's memory; longer texts than that get looser bounds.
ENTRY_BITS = 16
HASHES = 4
WIDEST = 1 << 20
BLOCK_BITS = 1 << 26
# A term enters once for each of these numbers of occurrences that it reaches.
LEVELS = (1, 2, 4, 8)

_TO_TERMS = np.full(256, 32, dtype=np.uint8)
for _low, _high, _shift in ((48, 57, 0), (65, 90, 32), (97, 122, 0), (128, 255, 0)):
    _TO_TERMS[_low : _high + 1] = np.arange(_low + _shift, _high + _shift + 1)


def hash_terms(column: pa.Array) -> Words:
    """Hashes of the terms of every text in a string column."""
    raw, offsets = utf8_bytes(column)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(_TO_TERMS[raw])]
    return hash_words(pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers))


def _bits(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The places of each term in a signature of ``width`` bits, for one number of occurrences."""
    h = mix(terms + np.uint64(level))
    steps = (h >> np.uint64(32)) | np.uint64(1)
    return ((h[:, None] + steps[:, None] * np.arange(HASHES, dtype=np.uint64)) & np.uint64(width - 1)).astype(np.int64)


INDEX = "width int, docs long, terms long, ids array<bigint>, sizes array<bigint>, slices binary"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            hashes, begins = hash_terms(batch.column("text"))
            sizes = np.diff(begins)
            row = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((hashes, row))
            row, hashes = row[order], hashes[order]
            start = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (hashes[1:] != hashes[:-1])])) if len(row) else row
            times = np.diff(np.append(start, len(row)))
            row, hashes = row[start], hashes[start]
            entries = np.bincount(row, sum((times >= n).astype(np.int64) for n in LEVELS), len(sizes))
            width = 1 << np.ceil(np.log2(np.clip(entries * ENTRY_BITS, 64, WIDEST))).astype(np.int64)
            valid = np.asarray(batch.column("doc_id").is_valid())
            ids = batch.column("doc_id").fill_null(0).to_numpy()
            for w in np.unique(width[sizes > 0]).tolist():
                members = np.flatnonzero((width == w) & (sizes > 0))
                for first in range(0, len(members), max(8, BLOCK_BITS // w)):
                    part = members[first : first + max(8, BLOCK_BITS // w)]
                    place = np.full(len(sizes), -1)
                    place[part] = np.arange(len(part))
                    marks = np.zeros((w, len(part)), dtype=bool)
                    own = place[row] >= 0
                    for n in LEVELS:
                        held = own & (times >= n)
                        marks[_bits(hashes[held], n, w), place[row[held], None]] = True
                    named = valid[part]
                    values = [[w], [len(part)], [int(sizes[part].sum())], [ids[part][named]], [sizes[part][named]], [np.packbits(marks[:, named], axis=1).tobytes()]]
                    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
                    names = ["width", "docs", "terms", "ids", "sizes", "slices"]
                    yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names)


def sign_documents(docs: DataFrame) -> DataFrame:
    """Blocks of bit-sliced signatures of ``docs`` (``doc_id``, ``text``)."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(_sign, INDEX)


class Items(NamedTuple):
    """The items of one pass. Item ``i`` has the terms ``terms[places[begins[i]:begins[i + 1]]]``."""

    ids: np.ndarray
    begins: np.ndarray
    places: np.ndarray
    terms: np.ndarray
    weights: np.ndarray | None = None
    docs: int = 0
    words: int = 0

    def length_factor(self, sizes: np.ndarray) -> np.ndarray:
        """100 for a document of mean length, 50 for a very short one."""
        return 50 + 50 * sizes * self.docs // self.words


def _gain(times: np.ndarray | int, factor: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * times // (1000 * times + 20 * factor)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            hashes, begins = hash_terms(batch.column("text"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(begins))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(row)), pa.array(hashes.view(np.int64))], ["item_id", "term"])


def _passes(items: DataFrame, pass_terms: int) -> Iterator[Items]:
    """The items in blocks of about ``pass_terms`` terms each."""
    rows = items.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text"))
    rows = rows.mapInArrow(_item_terms, "item_id long, term long").distinct()
    count = math.ceil(rows.count() / pass_terms)
    for k in range(count):
        found = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == k).orderBy("item_id", "term").toArrow()
        if found.num_rows:
            ids, begins = np.unique(found.column("item_id").to_numpy(), return_index=True)
            terms, places = np.unique(found.column("term").to_numpy().view(np.uint64), return_inverse=True)
            yield Items(ids, np.append(begins, found.num_rows), places, terms)


def _occurrences(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows, places in ``terms`` and numbers of occurrences of the sought terms, and the size of every row."""
    hashes, begins = hash_terms(column)
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[terms >> np.uint64(44)] = True
    at = np.flatnonzero(maybe[hashes >> np.uint64(44)])
    place = np.minimum(np.searchsorted(terms, hashes[at]), len(terms) - 1)
    sure = terms[place] == hashes[at]
    row = np.searchsorted(begins, at[sure], side="right") - 1
    pairs, times = np.unique(row * len(terms) + place[sure], return_counts=True)
    return pairs // len(terms), pairs % len(terms), times, np.diff(begins)


def _weigh(docs: DataFrame, items: Items, totals: tuple[int, int]) -> Items:
    """Count in how many documents each term occurs, and weigh it by that."""
    terms = docs.sparkSession.sparkContext.broadcast(items.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(terms.value), dtype=np.int64)
        for whole in batches:
            for batch in slices(whole, "text"):
                held += np.bincount(_occurrences(batch.column("text"), terms.value)[1], minlength=len(held))
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], ["place", "n"])

    weights = np.zeros(len(items.terms), dtype=np.int64)
    for place, n in docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        weights[place] = math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * n + 1)))
    return items._replace(weights=weights, docs=totals[0], words=totals[1])


def _bounds(batch: pa.RecordBatch, items: Items) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(item, document ids, upper bounds of their scores) for every block and item."""
    for block in batch.to_pylist():
        ids, width = np.array(block["ids"], dtype=np.int64), block["width"]
        if not len(ids):
            continue
        bitmaps = np.frombuffer(block["slices"], dtype=np.uint8).reshape(width, -1)
        factor = items.length_factor(np.array(block["sizes"], dtype=np.int64))
        tops = [_gain(n - 1, factor) for n in LEVELS[1:]] + [np.full(len(ids), 1_000_000)]
        steps = np.diff(np.stack([np.zeros_like(factor), *tops]), axis=0)
        held = [np.bitwise_and.reduce(bitmaps[_bits(items.terms, n, width)], axis=1) for n in LEVELS]
        some = [h.any(1) & (items.weights > 0) for h in held]
        for i in range(len(items.ids)):
            bound = np.zeros(len(ids), dtype=np.int64)
            own = items.places[items.begins[i] : items.begins[i + 1]]
            for shown, any_, step in zip(held, some, steps, strict=True):
                places = own[any_[own]]
                if len(places):
                    present = np.unpackbits(shown[places], axis=1, count=len(ids))
                    bound += step * (items.weights[places].astype(np.float64) @ present).astype(np.int64)
            yield i, ids, bound


def _pairs(item: list[np.ndarray], ids: list[np.ndarray], score: list[np.ndarray]) -> pa.RecordBatch:
    parts = [np.concatenate([np.zeros(0, dtype=np.int64), *p]) for p in (item, ids, score)]
    return pa.RecordBatch.from_arrays([pa.array(p) for p in parts], ["item", "doc_id", "score"])


SCORES = "item long, doc_id long, score long"


def _best_bounds(index: DataFrame, items, most: int) -> DataFrame:
    """The documents with the highest bounds of every task, ``most`` for each item."""

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {i: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for i in range(len(items.value.ids))}
        for batch in batches:
            for i, ids, bound in _bounds(batch, items.value):
                held, scores = best[i]
                better = bound > (scores.min() if len(scores) == most else 0)
                if better.any():
                    held, scores = np.append(held, ids[better]), np.append(scores, bound[better])
                    first = np.argsort(-scores, kind="stable")[:most]
                    best[i] = held[first], scores[first]
        yield _pairs([np.full(len(ids), i) for i, (ids, _) in best.items()], [b[0] for b in best.values()], [b[1] for b in best.values()])

    return index.mapInArrow(highest, SCORES)


def _reaching(index: DataFrame, items, least: np.ndarray) -> DataFrame:
    """All documents whose bound reaches the least score of an item's results."""

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, ids[near], bound[near]) for i, ids, bound in _bounds(batch, items.value) if (near := bound >= least[i]).any()]
            yield _pairs([np.full(len(ids), i) for i, ids, _ in found], [f[1] for f in found], [f[2] for f in found])

    return index.mapInArrow(reaching, SCORES)


def _exact_scores(docs: DataFrame, wanted: DataFrame, items) -> DataFrame:
    """Scores of the pairs ``item`` and ``doc_id`` in ``wanted``, from the whole texts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = items.value
        for whole in batches:
            for batch in slices(whole, "text"):
                row, place, times, sizes = _occurrences(batch.column("text"), q.terms)
                worth = q.weights[place] * _gain(times, q.length_factor(sizes)[row])
                cuts = np.searchsorted(row, np.arange(batch.num_rows + 1))
                gains, scores = np.zeros(len(q.terms), dtype=np.int64), []
                sought = batch.column("items").to_pylist()
                for k, own in enumerate(sought):
                    part = slice(cuts[k], cuts[k + 1])
                    gains[place[part]] = worth[part]
                    scores.append(np.array([gains[q.places[q.begins[i] : q.begins[i + 1]]].sum() for i in own], dtype=np.int64))
                    gains[place[part]] = 0
                yield _pairs([np.array(s) for s in sought], [np.repeat(batch.column("doc_id").to_numpy(), [len(s) for s in sought])], scores)

    wanted = wanted.select("doc_id", "item").distinct().groupBy("doc_id").agg(F.collect_list("item").alias("items"))
    return docs.join(wanted, "doc_id").select("doc_id", "text", "items").mapInArrow(score, SCORES).where("score > 0")


def _highest(scores: DataFrame, most: int) -> DataFrame:
    """The ``most`` highest scores of each item with their ``rank``. They are picked within
    parts of the documents first, so that no task sorts all rows of an item."""
    order = [F.desc("score"), F.asc("doc_id")]
    part = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    scores = scores.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    return scores.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= most)


def search(docs: DataFrame, items: DataFrame, most: int = BEST, pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``most`` highest-scoring ``docs`` (``doc_id``, ``text``) for each of ``items``
    (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, which is
    above 0. Of equal scores the smaller ``doc_id`` comes first."""
    spark = docs.sparkSession
    steps = Steps(spark, "lexical-search")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    index = steps.store(sign_documents(docs))
    totals = tuple(index.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first())
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _passes(items, pass_terms) if totals[0] else ():
        block = _weigh(docs, block, totals)
        shared = spark.sparkContext.broadcast(block)
        likely = steps.store(_highest(_best_bounds(index, shared, most), most).drop("rank", "score"))
        least = np.ones(len(block.ids), dtype=np.int64)
        for r in _highest(_exact_scores(docs, likely, shared), most).where(F.col("rank") == most).collect():
            least[r["item"]] = r["score"]
        reaching = steps.store(_reaching(index, shared, least))
        names = spark.createDataFrame(pa.table({"item": np.arange(len(block.ids)), "item_id": block.ids}))
        found = _highest(_exact_scores(docs, reaching, shared), most).join(F.broadcast(names), "item")
        result = result.unionByName(steps.store(found.select("item_id", "rank", "doc_id", "score")))
    return result


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 landed documents nearest to each benchmark item by its terms."""
    return search(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
