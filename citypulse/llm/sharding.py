"""Sharding by extendible hashing.

A document's place is the leading bits of its hash. The directory starts with
about as many buckets as the corpus needs; a bucket above the byte limit splits
on one more bit, and only that bucket, until every shard fits.

Defined results:

- Size is the UTF-8 length of the text; null and empty texts have size 0.
- A document larger than the limit is alone in its shard, marked ``oversized``.
- Rows that repeat id and text share a hash that no bit can split. If together
  they exceed the limit, they fill numbered pages of their bucket.
- An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.llm.tables import Steps, read_corpus

SHARD_BYTES = 32 << 20
# Bits looked at in one pass over the documents.
PASS_BITS = 6
HASH_BITS = 63
RESULT = ["doc_bytes", "shard", "shard_depth", "shard_bytes", "oversized"]


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("place", 64 - bits) if bits else F.lit(0).cast("long")


def _directory(rows: DataFrame, low: int, high: int, limit: int) -> DataFrame:
    """One row for each prefix of ``high`` bits with the bucket that holds it.

    ``depth`` is the first number of bits from ``low`` at which the bucket's
    bytes fit the limit, or null if none does. ``single`` tells that one hash
    value fills the whole prefix.
    """
    leaves = rows.groupBy(_prefix(high).alias("leaf")).agg(
        F.sum("doc_bytes").alias("leaf_bytes"), F.min("place").alias("first"), F.max("place").alias("last")
    )
    sums, depth, total = leaves, F.lit(None).cast("int"), F.lit(None).cast("long")
    keys: list[str] = []
    for bits in range(low, high + 1):
        sums = sums.withColumn(f"p{bits}", F.shiftright("leaf", high - bits))
        # each prefix extends the one before, so one shuffle serves all levels
        keys.append(f"p{bits}")
        sums = sums.withColumn(f"b{bits}", F.sum("leaf_bytes").over(Window.partitionBy(*keys)))
    for bits in range(high, low - 1, -1):
        fits = F.col(f"b{bits}") <= limit
        depth = F.when(fits, F.lit(bits)).otherwise(depth)
        total = F.when(fits, F.col(f"b{bits}")).otherwise(total)
    return sums.select("leaf", depth.alias("depth"), total.alias("bucket_bytes"), (F.col("first") == F.col("last")).alias("single"))


def _bits(depth: Column) -> Column:
    """The leading ``depth`` bits of the hash as text, the shard's name."""
    return F.when(depth == 0, F.lit("all")).otherwise(F.substring(F.lpad(F.bin("place"), 64, "0"), F.lit(1), depth))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``doc_bytes``, ``shard``, ``shard_depth``, ``shard_bytes`` and ``oversized`` to every document."""
    steps = Steps(docs.sparkSession, "shards")
    # the caller's columns travel in one, so that none meets a name used here
    rows = docs.drop(*RESULT).select(
        F.struct("*").alias("row"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("doc_bytes"),
        F.xxhash64("doc_id", "text").alias("place"), F.spark_partition_id().alias("part"),
    )
    total = rows.agg(F.sum("doc_bytes")).first()[0] or 0
    low = min(max(0, math.ceil(math.log2(max(total, 1) / limit))), HASH_BITS - PASS_BITS)
    placed = None
    while True:
        high = min(low + PASS_BITS, HASH_BITS)
        directory = steps.store(_directory(rows, low, high, limit))
        found = rows.withColumn("leaf", _prefix(high)).join(directory, "leaf")
        fitting = found.where("depth is not null").select(
            "row", "doc_bytes", _bits(F.col("depth")).alias("shard"), F.col("depth").alias("shard_depth"),
            F.col("bucket_bytes").alias("shard_bytes"), F.lit(False).alias("oversized"),
        )
        placed = fitting if placed is None else placed.unionByName(fitting)
        if directory.where("depth is null and single").limit(1).count():
            placed = placed.unionByName(_pages(found.where("depth is null and single"), high, limit))
        if high == HASH_BITS or not directory.where("depth is null and not single").limit(1).count():
            return placed.select("row.*", *RESULT)
        rows = found.where("depth is null and not single").drop("leaf", "depth", "bucket_bytes", "single")
        low = high + 1


def _pages(rows: DataFrame, depth: int, limit: int) -> DataFrame:
    """Pages for equal rows that exceed the limit together. Each input partition
    fills its own pages, so no task needs all of them."""
    nth = F.row_number().over(Window.partitionBy("place", "part").orderBy("doc_bytes")) - 1
    each = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest("doc_bytes", F.lit(1)))).cast("long")
    rows = rows.withColumn("page", F.floor(nth / each))
    size = F.sum("doc_bytes").over(Window.partitionBy("place", "part", "page"))
    name = F.concat_ws(".", _bits(F.lit(depth)), F.hex("place"), "part", "page")
    return rows.select(
        "row", "doc_bytes", name.alias("shard"), F.lit(depth).alias("shard_depth"), size.alias("shard_bytes"),
        (F.col("doc_bytes") > limit).alias("oversized"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with the shard's depth and bytes."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs).select("doc_id", *RESULT)
