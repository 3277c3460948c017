"""From raw documents to the shards of a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but the
last return the columns of ``docs``. :func:`run` writes each stage's result as
Parquet below the shared folder and reads it back for the next one, so a stage
can be lost and repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm import classifier, contamination, jaccard_join, mixing, sharding
from citypulse.llm.tables import Steps, free_name, read_corpus


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half. Null texts
    and those without a word score 0 and go too."""
    labels = read_corpus(spark, data_dir, "labels").where(classifier.learned_from())
    score = free_name(docs, "quality_score")
    scored = classifier.score_quality(docs, classifier.train(docs, labels), score)
    return scored.where(F.col(score) >= 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest id.

    Rows that repeat an id and a text are one document and leave one row. Different
    texts under one id are documents of their own. Rows without an id are in no
    class; of those with equal texts one stays.
    """
    key = free_name(docs, "doc_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    named = keyed.where("doc_id is not null").select("doc_id", "text", F.col(key).alias("key"))
    classes = jaccard_join.jaccard_classes(named.select(F.col("key").alias("doc_id"), "text"))
    members = named.select("doc_id", "key").distinct().join(classes.select(F.col("doc_id").alias("key"), "class_id"), "key")
    first = members.groupBy("class_id").agg(F.min(F.struct("doc_id", "key")).alias("first")).select(F.col("first.key").alias(key))
    kept = first.unionByName(keyed.where("doc_id is null").select(key))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.without_leaks(docs, read_corpus(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of each source up to its target; some are taken twice."""
    return mixing.mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of every document."""
    return sharding.assign_shards(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    steps = Steps(spark, "pipeline")
    docs = read_corpus(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = steps.store(stage(spark, docs, data_dir))
    return docs
