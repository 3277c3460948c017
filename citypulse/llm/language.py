"""Language identification by partial matching (PPM).

For each language a context tree over UTF-8 bytes holds how often each byte
followed its last three, two, one or no bytes in a sample of labelled texts. A
text costs, in each language, the exact code length of all its bytes: a byte not
seen after a context pays for an escape and is coded in the next shorter one.
The language with the shortest code wins.

The statistics are frozen after training, so the code length of every byte after
every context is worked out once and looked up. Each language has a table of its own,
of at most ``TABLE_BYTES``, so learning another one changes no code length of the
others. The tables of all languages are broadcast.

Defined results:

- Texts that are null or have no letter are ``und`` with score 0. So is every
  text when there is nothing to learn from.
- Rows without an id are never learned from.
- Equal code lengths go to the first language by code point.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.tables import fold, read_corpus, stratified_ids
from citypulse.llm.words import slices, utf8_bytes

UNDETERMINED = "und"
# Labelled texts learned from, for each language.
SAMPLE = 400
# Code lengths kept for one language.
TABLE_BYTES = 8 << 20
ORDER = 3
_SYMBOLS = 160
_CHUNK = 1 << 19
_START = 10


class ContextTree(NamedTuple):
    """One language. ``symbol`` numbers the bytes, ``node`` maps the last three symbols
    to the longest context known, and ``cost[node, symbol]`` holds code lengths in nats."""

    symbol: np.ndarray
    node: np.ndarray
    cost: np.ndarray


class LanguageModel(NamedTuple):
    languages: list[str]
    trees: list[ContextTree]


def _history(raw: np.ndarray, starts: np.ndarray, low: int, high: int, back: int, fill: int) -> np.ndarray:
    """The symbol ``back`` places before each of ``raw[low:high]``; before the
    start of its text there are only newlines."""
    out = np.full(high - low, fill, dtype=np.int32)
    first = max(low, back)
    if first < high:
        out[first - low :] = raw[first - back : high - back]
    near = starts[np.searchsorted(starts, low - back) : np.searchsorted(starts, high)]
    for j in range(back):
        at = near + (j - low)
        out[at[(at >= 0) & (at < high - low)]] = fill
    return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Four-byte runs of each text (the last byte and its context), counted by language."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode() if batch.num_rows else None
        for i in range(batch.num_rows):
            raw, offsets = utf8_bytes(batch.column("text").slice(i, 1))
            if not len(raw):
                continue
            gram = raw.astype(np.int64)
            for back in range(1, ORDER + 1):
                gram += _history(raw, offsets[:1], 0, len(raw), back, _START).astype(np.int64) << (8 * back)
            grams, counts = np.unique(gram, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([langs[i].as_py()] * len(grams)), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"]
            )


def _code_lengths(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Code lengths after contexts with ``counts`` (contexts x symbols), given those
    after the next shorter context. A context never seen costs no escape."""
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    seen = np.log(np.maximum(total + kinds, 1)) - np.log(np.maximum(counts, 1))
    escape = np.where(total > 0, np.log(np.maximum(total + kinds, 1)) - np.log(np.maximum(kinds, 1)), 0.0)
    return np.where(counts > 0, seen, escape + shorter)


def _tree(gram: np.ndarray, n: np.ndarray, table_bytes: int) -> ContextTree:
    """The tree of a language in which each four-byte run ``gram`` was seen ``n`` times.

    Symbol 0 stands for all bytes that the language lacks, or that are its rarest of
    more than ``_SYMBOLS``. Where the table would exceed ``table_bytes``, rare contexts
    are left to the next shorter one.
    """
    seen = np.bincount(gram & 255, weights=n, minlength=256)
    # texts begin after newlines, which are no unknown bytes
    seen[_START] = max(seen[_START], seen.max())
    size = min(_SYMBOLS, int(np.count_nonzero(seen)) + 1)
    symbol = np.zeros(256, dtype=np.uint8)
    symbol[np.argsort(-seen, kind="stable")[: size - 1]] = np.arange(1, size)
    last, one, two, three = (symbol[(gram >> (8 * back)) & 255].astype(np.int64) for back in range(ORDER + 1))
    pair = two * size + one
    context = three * size**2 + pair

    # nodes: no context, one symbol, and the commonest of two and three symbols
    room = max(0, table_bytes // (4 * size) - 1 - size)
    weight = np.concatenate([np.bincount(pair, weights=n, minlength=size**2) * 2, np.bincount(context, weights=n, minlength=size**3)])
    best = np.argsort(-weight, kind="stable")[:room]
    best = np.sort(best[weight[best] > 0])
    pairs, triples = best[best < size**2], best[best >= size**2] - size**2
    by_pair = np.tile(np.arange(1, size + 1, dtype=np.int32), size)
    by_pair[pairs] = 1 + size + np.arange(len(pairs))
    node = np.tile(by_pair, size)
    shorter = node[triples]
    node[triples] = 1 + size + len(pairs) + np.arange(len(triples))

    def counts(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1) if len(wanted) else np.zeros(0, np.int64)
        known = np.flatnonzero(wanted[at] == keys) if len(wanted) else at
        out = np.zeros((len(wanted), size))
        np.add.at(out, (at[known], last[known]), n[known])
        return out

    base = _code_lengths(counts(np.zeros_like(gram), np.array([0])), np.full((1, size), np.log(256.0)))
    cost = np.concatenate([base, _code_lengths(counts(one, np.arange(size)), base)])
    cost = np.concatenate([cost, _code_lengths(counts(pair, pairs), cost[1 + pairs % size])])
    cost = np.concatenate([cost, _code_lengths(counts(context, triples), cost[shorter])])
    return ContextTree(symbol, node, cost.astype(np.float32))


def train(labelled: DataFrame, per_language: int = SAMPLE, table_bytes: int = TABLE_BYTES) -> LanguageModel | None:
    """Learn from up to ``per_language`` texts of each value of ``lang``."""
    labelled = labelled.where("lang is not null and doc_id is not null")
    sample = stratified_ids(labelled.select("doc_id", "lang"), "lang", per_language).select("doc_id").distinct()
    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(sample), "doc_id").select("lang", "text")
    grams = texts.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # bounded by the sample: at most one row for each byte of its texts
    found = grams.toArrow().sort_by([("lang", "ascending"), ("gram", "ascending")])
    if not found.num_rows:
        return None
    names = np.array(found.column("lang").to_pylist())
    gram, n = found.column("gram").to_numpy(), found.column("n").to_numpy()
    languages = sorted(set(names.tolist()))
    return LanguageModel(languages, [_tree(gram[names == k], n[names == k], table_bytes) for k in languages])


def code_lengths(column: pa.Array, model: LanguageModel) -> np.ndarray:
    """Code length of each whole text in each language, in nats."""
    raw, offsets = utf8_bytes(column)
    total = np.zeros((len(column), len(model.languages)))
    filled = np.flatnonzero(np.diff(offsets))
    starts = offsets[filled]
    for k, (symbol, node, cost) in enumerate(model.trees):
        symbols, size = symbol[raw], cost.shape[1]
        for low in range(0, len(raw), _CHUNK):
            high = min(low + _CHUNK, len(raw))
            back = [_history(symbols, starts, low, high, b, int(symbol[_START])) for b in (1, 2, 3)]
            at = node[(back[2] * size + back[1]) * size + back[0]] * size + symbols[low:high]
            first = int(np.searchsorted(starts, low, side="right")) - 1
            last = int(np.searchsorted(starts, high))
            cuts = np.maximum(starts[first:last] - low, 0)
            total[filled[first:last], k] += np.add.reduceat(cost.ravel()[at], cuts, dtype=np.float64)
    return total


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's share under equal priors, to ``docs``."""
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score", "text", "has_letter")]
    names = [f.name for f in kept]
    if model is None:
        return docs.select(*names, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for whole in batches:
            for batch in slices(whole, "text"):
                lengths = code_lengths(batch.column("text"), shared.value)
                best = lengths.argmin(1)
                share = 1 / np.exp(np.minimum(lengths.min(1, keepdims=True) - lengths, 0)).sum(1)
                known = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
                predicted = pa.array(languages[np.where(known, best, -1)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in names), predicted, pa.array(np.where(known, share, 0.0))],
                    [*names, "lang_pred", "score"],
                )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    schema = docs.select(*names, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.select(*names, "text", letters).mapInArrow(score, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them (``held_out`` marks the rest)."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(True))
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
