"""Quality classifier by nearest-neighbour voting among latent-semantic vectors.

A text is described by how often hashed three-byte runs occur in it and by a few
shares: capitals, digits, signs, line breaks, letters outside ASCII and words
that repeat the word before. The shares of a short text say little, so they are
drawn towards those of the labelled texts. Latent semantic analysis of a labelled sample turns
that into short vectors. The labelled vectors are broadcast; every document is
compared with all of them in blocks, and its nearest neighbours vote with their
cosine as weight.

Defined results:

- A null text or one without a word has score 0.
- Without any labelled text every other document scores 0.5.
- Labels other than 0 and 1, null ones and those without a document are left out.
- Of several labels for one document, each counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.tables import fold, read_corpus, stratified_ids
from citypulse.llm.words import hash_words, slices, utf8_bytes

# Labelled texts learned from for each label, and latent dimensions.
SAMPLE = 1500
DIMENSIONS = 48


class Settings(NamedTuple):
    """Bytes of usual text added to each text's shares, the weight of the shares beside
    the three-byte runs, and the number of voting neighbours."""

    usual_bytes: float
    shape_weight: float
    neighbours: int


# Chosen by cross-validation among the texts learned from.
SETTINGS = Settings(200, 2.0, 5)
_TERMS = 512
_CHUNK = 1 << 19
_KINDS = 6
_KIND = np.zeros(256, dtype=np.int64)
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = 3
_KIND[10] = 4
_KIND[128:] = 5


class QualityModel(NamedTuple):
    weight: np.ndarray
    usual: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    settings: Settings


def term_counts(column: pa.Array) -> np.ndarray:
    """Counts of hashed three-byte runs, the shares of a text's shape, its bytes."""
    raw, offsets = utf8_bytes(column)
    n = len(column)
    runs, kinds = np.zeros((n, _TERMS)), np.zeros((n, _KINDS))
    owner = np.repeat(np.arange(n, dtype=np.int32), np.diff(offsets))
    for low in range(0, len(raw), _CHUNK):
        part, of = raw[low : low + _CHUNK + 2].astype(np.uint32), owner[low : low + _CHUNK + 2]
        whole = of[:-2] == of[2:]
        run = (part[:-2] * np.uint32(65599) + part[1:-1]) * np.uint32(65599) + part[2:]
        term = (run * np.uint32(2654435761)) >> np.uint32(32 - 9)
        first, last = of[0], of[-1] + 1
        at = (of[:-2][whole] - first).astype(np.int64)
        runs[first:last] += np.bincount(at * _TERMS + term[whole], minlength=(last - first) * _TERMS).reshape(-1, _TERMS)
        own = owner[low : low + _CHUNK]
        kind = (own - first).astype(np.int64) * _KINDS + _KIND[raw[low : low + _CHUNK]]
        kinds[first : own[-1] + 1] += np.bincount(kind, minlength=(own[-1] + 1 - first) * _KINDS).reshape(-1, _KINDS)
    hashes, begins = hash_words(column)
    words = np.diff(begins)
    same = np.zeros(len(hashes) + 1, dtype=np.int64)
    if len(hashes) > 1:
        again = hashes[1:] == hashes[:-1]
        again[begins[1:-1][(begins[1:-1] > 0) & (begins[1:-1] < len(hashes))] - 1] = False
        np.cumsum(again, out=same[2:])
    repeats = (same[begins[1:]] - same[begins[:-1]]) / np.maximum(words, 1)
    shares = kinds / np.maximum(kinds.sum(1, keepdims=True), 1)
    shares[:, 0] = repeats
    return np.concatenate([runs, shares, np.diff(offsets)[:, None]], axis=1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _weigh(counts: np.ndarray, weight: np.ndarray, usual: np.ndarray, settings: Settings) -> np.ndarray:
    """Terms by logarithm and rarity, to length 1; shares by square root."""
    runs, shares, size = counts[:, :_TERMS], counts[:, _TERMS:-1], counts[:, -1:]
    drawn = (shares * size + usual * settings.usual_bytes) / np.maximum(size + settings.usual_bytes, 1)
    return np.concatenate([_unit(np.log1p(runs) * weight), settings.shape_weight * np.sqrt(drawn)], axis=1)


def fit(counts: np.ndarray, quality: np.ndarray, number: dict[int, int], settings: Settings) -> QualityModel:
    """Latent vectors of labelled texts, given by their :func:`term_counts`. ``number``
    says how many texts of each label there are in all."""
    order = np.lexsort([*counts.T[::97], quality])
    counts, quality = counts[order], quality[order]
    weight = np.log((1 + len(counts)) / (1 + (counts[:, :_TERMS] > 0).sum(0))) + 0.1
    usual = counts[:, _TERMS:-1].mean(0)
    terms = _weigh(counts, weight, usual, settings)
    _, vectors = np.linalg.eigh(terms.T @ terms)
    axes = vectors[:, ::-1][:, :DIMENSIONS]
    votes = np.array([number[q] / np.count_nonzero(quality == q) for q in quality])
    return QualityModel(weight, usual, axes, _unit(terms @ axes).astype(np.float32), quality, votes / votes.max(), settings)


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE, settings: Settings = SETTINGS) -> QualityModel | None:
    """Learn ``quality`` from up to ``per_label`` texts of each label (0 and 1).

    Votes are weighted so that both labels count as often as they occur in all
    of ``labels``, not in the sample.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    sample = stratified_ids(labels, "quality", per_label)
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                rows = pa.array(list(term_counts(batch.column("text")).astype(np.float32)), pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([batch.column("quality"), rows], ["quality", "counts"])

    # bounded by the sample: one short row for each of its texts
    found = known.select("quality", "text").mapInArrow(describe, "quality int, counts array<float>").toArrow()
    if not found.num_rows:
        return None
    counts = np.stack([x.values.to_numpy() for x in found.column("counts").combine_chunks()]).astype(np.float64)
    quality = found.column("quality").to_numpy()
    number = {r["quality"]: r["n"] for r in labels.groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    return fit(counts, quality, number, settings)


def vote(counts: np.ndarray, model: QualityModel) -> np.ndarray:
    """Scores of texts given by their :func:`term_counts`."""
    x = _unit(_weigh(counts, model.weight, model.usual, model.settings) @ model.axes).astype(np.float32)
    near = x @ model.vectors.T
    k = min(model.settings.neighbours, near.shape[1])
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, best, 1), 0).astype(np.float64) * model.votes[best]
    total = weight.sum(1)
    return np.where(total > 0, (weight * model.labels[best]).sum(1) / np.maximum(total, 1e-12), 0.5)


def score_quality(docs: DataFrame, model: QualityModel | None, name: str = "quality_score") -> DataFrame:
    """Add a column ``name`` (0 to 1, higher is better) to ``docs``; one it has is replaced."""
    plain = docs.drop(name)
    has_word = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    if model is None:
        return plain.withColumn(name, F.when(has_word, 0.5).otherwise(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                for first in range(0, batch.num_rows, 1024):
                    part = batch.slice(first, 1024)
                    voted = pa.array(vote(term_counts(part.column("text")), shared.value))
                    yield pa.RecordBatch.from_arrays([*part.columns, voted], [*part.schema.names, name])

    scored = plain.mapInArrow(score, plain.withColumn(name, F.lit(0.0)).schema)
    return scored.withColumn(name, F.when(has_word, F.col(name)).otherwise(0.0))


def learned_from(key: str = "doc_id"):
    """Two thirds of all ids; labels of the others are kept for measuring."""
    return F.coalesce(fold(key, 3) != 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``score`` and ``predicted`` (1 from 0.5 on)."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels").where(learned_from())
    scored = score_quality(docs, train(docs, labels))
    return scored.select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
