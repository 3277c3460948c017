"""Mixing sources to target weights by weighted fair queueing.

Every document of a source joins that source's queue in shuffled order. Its
virtual finish time is the number of words the source has served up to and
including it, divided by the source's target. Documents of all sources are then
served in the order of that time until the total budget is spent. A source may
be served more than once over, up to a set number of repeats.

Only DataFrame functions are used. A source that holds most documents is dealt
out in chunks of its shuffled order, so no task has to hold it whole.

Defined results:

- A null or empty text has size 0 and adds nothing to its source.
- Documents without a source form a source of their own, ranked last.
- Rows with the same id, source and size count as copies and are taken alike;
  a null id is an id like any other.
- An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.llm.tables import Steps, read_corpus, running_total, word_count

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
REPEATS = 2
# Chunks of a source's shuffled order, as a power of two, and slots of virtual time.
CHUNK_BITS = 12
TIME_SLOTS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Words to take from each source (``source``, ``source_size``, ``target``).

    Sources in code-point order get the weights in turn. They share ``share``
    times all words by weight, but none gets more than ``repeats`` times its own
    size; what is left over goes to the others by weight. That is the level
    ``w`` with ``sum(min(cap, w * weight)) = budget``. The windows over all rows
    see one row a source.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    given = F.array(*[F.lit(float(w)) for w in weights])
    per = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    per = per.withColumn("weight", F.element_at(given, (rank % len(weights) + 1).cast("int")))
    per = per.withColumn("cap", F.col("source_size") * F.lit(float(repeats))).withColumn("full_at", F.col("cap") / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    spent = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    per = per.withColumn("level", (budget - spent) / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least("cap", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return per.select("source", "source_size", F.when(F.col("cap") > 0, target).otherwise(0.0).alias("target"))


def _cut_time(served: DataFrame) -> float:
    """Virtual time at which the budget, the sum of all targets, is spent.

    ``served`` has a row for each serving (``time``, ``words``, ``budget``). Sums
    per slot of time find the slot in which the budget ends; only that slot is
    sorted row by row.
    """
    slots = served.groupBy("slot").agg(F.sum("words").alias("words"), F.max("budget").alias("budget"))
    ahead = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("before", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
    last = slots.where(F.col("before") + F.col("words") >= F.col("budget")).orderBy("slot").select("slot", "before").first()
    if last is None:
        return float("inf")
    upto = Window.orderBy("time", "words").rowsBetween(Window.unboundedPreceding, 0)
    inside = served.where(F.col("slot") == last["slot"]).withColumn("sum", F.sum("words").over(upto) + F.lit(last["before"]))
    cut = inside.where(F.col("sum") - F.col("words") / 2 <= F.col("budget")).agg(F.max("time")).first()[0]
    return last["slot"] / TIME_SLOTS if cut is None else cut


def mix_plan(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    repeats: int = REPEATS,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document: one row for each distinct
    (``doc_id``, ``source``, ``size``) with ``copies`` (rows that share them),
    ``source_size``, ``target``, ``times`` (0 to ``repeats``) and
    ``virtual_time`` of its first serving.

    Whole documents are taken. The one at the end of the budget is in if more
    than half of it fits.
    """
    steps = Steps(docs.sparkSession, "mix")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = steps.store(sizes.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("copies")))
    targets = source_targets(sizes, weights, share, repeats).withColumnRenamed("source", "of")
    targets = targets.withColumn("budget", F.sum("target").over(Window.partitionBy()))
    queue = sizes.withColumn("turn", F.xxhash64("doc_id", "size", F.lit(seed))).withColumn("words", F.col("size") * F.col("copies"))
    queue = queue.withColumn("chunk", F.shiftrightunsigned("turn", 64 - CHUNK_BITS))
    queue = running_total(queue, "words", ["source"], "chunk", ["turn", "doc_id", "size"], "served")
    queue = queue.join(targets, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "turn", "chunk")
    # the middle of a document decides, so that the last one is rounded, not always cut
    middle = F.col("served") - F.col("words") / 2
    queue = steps.store(queue.withColumn("middle", middle))
    times = F.array(*[(F.col("middle") + F.col("source_size") * r) / F.col("target") for r in range(repeats)])
    wanted = queue.where((F.col("target") > 0) & (F.col("words") > 0)).select("words", "budget", F.explode(times).alias("time"))
    cut = _cut_time(wanted.withColumn("slot", F.least(F.floor(F.col("time") * TIME_SLOTS), F.lit(2 * TIME_SLOTS))))
    taken = F.lit(0)
    for r in range(repeats):
        taken = taken + F.when((F.col("middle") + F.col("source_size") * r) / F.col("target") <= F.lit(cut), 1).otherwise(0)
    return queue.select(
        "doc_id", "source", "size", "copies", "source_size", "target",
        F.when((F.col("target") > 0) & (F.col("words") > 0), taken).otherwise(0).alias("times"),
        F.when(F.col("target") > 0, F.col("middle") / F.col("target")).alias("virtual_time"),
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the
    columns of ``docs``, range-sorted by virtual time. See :func:`mix_plan`."""
    plan = mix_plan(docs, **options).where("times > 0").withColumnsRenamed({"doc_id": "of_id", "source": "of_source", "size": "of_size"})
    # the caller's columns travel in one, so that none meets a name of the plan
    carried = docs.select(F.struct("*").alias("row"), "doc_id", F.col("source").alias("from"), word_count(F.col("text")).alias("words"))
    on = F.col("doc_id").eqNullSafe(F.col("of_id")) & F.col("from").eqNullSafe(F.col("of_source")) & (F.col("words") == F.col("of_size"))
    served = carried.join(plan, on).withColumn("serving", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
    time = F.col("virtual_time") + F.col("serving") * F.col("source_size") / F.col("target")
    return served.orderBy(time, "doc_id").select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes from every document (``taken``), beside its own size
    and the size and target of its source."""
    plan = mix_plan(read_corpus(spark, data_dir, "documents"))
    rows = plan.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")
