"""Near-duplicate documents: an n-gram Jaccard self-join by MinHash banding.

Each text's five-word shingles give a MinHash signature, cut into bands. Texts
that agree in any band are candidates; the numbers of bands and rows follow from
the recall wanted at the threshold. The text with the smallest id of a band hash
is its head, and candidates meet at the heads they have in common. Near copies
agree with the same few heads, so their texts travel a few times and not once a
band. Texts that only share a template with a chain of others never meet them.

A head's texts are compared in blocks: pairs are decided on the full shingle sets,
as a matrix product of incidence rows, at the smallest head they share. Links are
counted there and not listed, so a group of thousands of near copies costs no more
rows than it has texts.

Equal texts are joined once and stand for all their copies.

Defined results:

- A text of one to four words is a single shingle.
- A null text or one without words links with nothing, nor does a row without id;
  it forms a class of its own.
- Rows that share an id are one document.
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
from citypulse.llm.words import hash_words, mix, shingles, slices

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
# Texts and words a block may hold.
BLOCK_TEXTS = 1024
BLOCK_WORDS = 2_000_000
_COLUMNS = 4096


def band_shape(similarity: float, recall: float) -> tuple[int, int]:
    """Bands and rows: the fewest rows at which a pair half as similar as wanted is
    a candidate less than every third time, and the bands that reach the recall."""
    for rows in range(1, 64):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - min(similarity, 1 - 1e-9) ** rows)))
        if 1 - (1 - (similarity / 2) ** rows) ** bands < 1 / 3:
            break
    return bands, rows


def band_hashes(column: pa.Array, bands: int, rows: int, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes (texts x bands) and the number of words of each text."""
    words = hash_words(column)
    grams, begins = shingles(words, size)
    filled = np.flatnonzero(np.diff(begins))
    out = np.zeros((len(column), bands), dtype=np.uint64)
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    for band in range(bands):
        total = np.full(len(filled), band, dtype=np.uint64)
        for row in range(rows):
            k = band * rows + row
            if len(filled):
                least = np.minimum.reduceat((grams ^ seeds[2 * k]) * (seeds[2 * k + 1] | np.uint64(1)), begins[filled])
                total = mix(total + least)
        out[filled, band] = total
    return out, np.diff(words.begins)


def _sign(bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 1 << 20):
                hashes, words = band_hashes(batch.column("text"), bands, rows)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, hashes.size + 1, bands, dtype=np.int32)), pa.array(hashes.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("doc_id", "k1", "k2")), pa.array(words), lists], ["doc_id", "k1", "k2", "words", "bands"]
                )

    return sign


def _shared(owner: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """How many values each two of ``size`` owners have in common. No owner has a value twice."""
    _, column, holders = np.unique(values, return_inverse=True, return_counts=True)
    # a value of one owner alone is in no intersection
    several = holders[column] > 1
    owner, column = owner[several], np.unique(column[several], return_inverse=True)[1]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    common = np.zeros((size, size), dtype=np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        at = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
        has = np.zeros((size, min(_COLUMNS, int(column[-1]) + 1 - low)), dtype=np.float32)
        has[owner[at], column[at] - low] = 1
        common += has @ has.T
    return common


def _meet(similarity: float):
    """Count links between the texts of two parts of a head's group, or within one."""

    def meet(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("first", "ascending"), ("k1", "ascending"), ("k2", "ascending")]).combine_chunks()
        ids, copies, part = (rows.column(c).to_numpy() for c in ("first", "copies", "part"))
        k1, k2 = rows.column("k1").to_numpy(), rows.column("k2").to_numpy()
        again = np.zeros(len(ids), dtype=bool)
        again[1:] = (ids[1:] == ids[:-1]) & (k1[1:] == k1[:-1]) & (k2[1:] == k2[:-1])
        grams, begins = shingles(hash_words(rows.column("text").combine_chunks()), SHINGLE)
        owner = np.repeat(np.arange(len(ids)), np.diff(begins))
        order = np.lexsort((grams, owner))
        grams, owner = grams[order], owner[order]
        new = np.ones(len(grams), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        grams, owner = grams[new], owner[new]
        sizes = np.bincount(owner, minlength=len(ids))
        common = _shared(owner, grams, len(ids))
        close = common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1) >= similarity
        close[again] = close[:, again] = False
        np.fill_diagonal(close, False)
        if rows.column("one")[0].as_py() != rows.column("two")[0].as_py():
            close &= part[:, None] != part[None, :]
        # pairs that also share a smaller head are counted there
        heads = rows.column("heads").combine_chunks()
        head, holder = heads.flatten().to_numpy(), np.repeat(np.arange(len(ids)), heads.value_lengths().to_numpy())
        smaller = head < rows.column("head")[0].as_py()
        close &= _shared(holder[smaller], head[smaller], len(ids)) == 0
        number = close @ copies
        found = number > 0
        root = ids[local_components(len(ids), *np.nonzero(close))]
        return pa.table({"first": ids[found], "n": number[found], "root": root[found]})

    return meet


def jaccard_classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id`` (smallest id reachable by links, itself included),
    ``n_links`` (other documents it links with) and ``kept``, which is true for one
    document of each class. One row for each row of ``docs``."""
    steps = Steps(docs.sparkSession, "jaccard")
    keyed = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"), "text"
    )
    schema = "doc_id long, k1 long, k2 long, words long, bands array<long>"
    signed = steps.store(keyed.mapInArrow(_sign(*band_shape(similarity, recall)), schema))
    texts = steps.store(
        signed.where("doc_id is not null and words > 0").groupBy("k1", "k2").agg(
            F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("words").alias("words"), F.first("bands").alias("bands")
        )
    )
    found = _links(keyed, texts, similarity, steps)
    links = found.groupBy("first").agg(F.sum("n").alias("n"))
    members = signed.select("doc_id", "k1", "k2").join(texts.select("k1", "k2", "first", "copies"), ["k1", "k2"], "left")
    members = members.select("doc_id", "first", "copies")
    equal = members.where("first <> doc_id").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    classes = connected_components(found.select(F.col("first").alias("a"), F.col("root").alias("b")).unionByName(equal), steps)
    counted = members.join(links, "first", "left").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    class_id = F.coalesce("component", "doc_id")
    return counted.select(
        "doc_id",
        class_id.alias("class_id"),
        F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce(F.col("doc_id") == class_id, F.lit(True)).alias("kept"),
    )


def _links(keyed: DataFrame, texts: DataFrame, similarity: float, steps: Steps) -> DataFrame:
    """Verified links between different texts: (``first``, ``n``, ``root``), a row for
    each block a text has links in."""
    buckets = texts.select("k1", "k2", "first", F.explode("bands").alias("band"))
    heads = buckets.groupBy("band").agg(F.min("first").alias("head"), F.max("first").alias("last")).where("head < last").drop("last")
    # at most one head for each band of a text
    places = buckets.join(heads, "band").groupBy("k1", "k2").agg(F.collect_set("head").alias("heads"))
    grouped = steps.store(texts.drop("bands").join(places, ["k1", "k2"]).withColumn("head", F.explode("heads")))
    parts = grouped.groupBy("head").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("words") / BLOCK_WORDS)).alias("parts")
    )
    placed = grouped.join(parts, "head").withColumn("part", F.pmod(F.xxhash64("first"), "parts"))
    met = keyed.join(placed.drop("words"), ["k1", "k2"]).where("doc_id = first")
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    met = met.select(
        "first", "k1", "k2", "copies", "head", "heads", "part", "text",
        F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"),
    )
    return steps.store(met.groupBy("head", "one", "two").applyInArrow(_meet(similarity), "first long, n long, root long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return jaccard_classes(read_corpus(spark, data_dir, "documents"))
