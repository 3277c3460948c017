"""Helpers the corpus operators share: table access, stored steps, samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.llm.words import WORD_PATTERN
from citypulse.session import new_run_dir


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Spark deletes a query's shuffle files when it ends, not when the driver next
# collects its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Steps:
    """Writes intermediate tables of one run to the shared folder and reads
    them back, so that later steps neither repeat the work nor depend on the
    executors that did it. The shuffle files of a step go once it is written."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self.count = 0

    def store(self, rows: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count:03d}"
        before = self.spark.conf.get(FREE_SHUFFLES)
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            rows.write.parquet(path)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        return self.spark.read.schema(rows.schema).parquet(path)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has such a column."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def fold(key: str, folds: int) -> Column:
    """Fold of a document by the checksum of its id."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def stratified_ids(rows: DataFrame, by: str, per_value: int, key: str = "doc_id") -> DataFrame:
    """Up to ``per_value`` keys for each value of ``by``, spread by hash.

    Every key falls into one of ``per_value`` slots of its value, and the key of
    the smallest hash wins the slot. The grouping combines before it shuffles,
    so a value that most rows have costs no more than the others.
    """
    h = F.xxhash64(F.col(key), F.lit(17))
    slots = rows.select(F.col(key), F.col(by), h.alias("h")).withColumn("slot", F.pmod("h", F.lit(per_value)))
    return slots.groupBy(by, "slot").agg(F.min(F.struct("h", key)).alias("first")).select(f"first.{key}", by)


def running_total(rows: DataFrame, value: str, group: list[str], chunk: str, order: list[str], name: str) -> DataFrame:
    """Add the running total of ``value`` within each group, ordered by ``chunk``
    and then ``order``. The total before each chunk comes from one sum a chunk,
    so no task needs more rows than a single chunk of a group holds."""
    keys = [*group, chunk]
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys).agg(F.sum(value).alias("part"))
    parts = parts.select(
        *[F.col(k).alias(f"at_{k}") for k in keys],
        F.coalesce(F.sum("part").over(before), F.lit(0)).alias("before_chunk"),
    )
    on = [F.col(k).eqNullSafe(F.col(f"at_{k}")) for k in keys]
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.join(parts, on, "left").drop(*[f"at_{k}" for k in keys])
    return joined.withColumn(name, F.col("before_chunk") + F.sum(value).over(inside)).drop("before_chunk")
