"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.tables import Steps


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, steps: Steps) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that
    is not itself the smallest.

    ``links`` has columns ``a`` and ``b``. Each round ties the larger neighbours of
    a node, then the smaller ones, to its smallest neighbour. Neighbours are never
    gathered: the smallest comes from a combining aggregation, and links of a hot
    node can be split over tasks in the join. Rounds end when nothing changes,
    after about the logarithm of the longest path.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    edges = steps.store(links.where("a <> b").select(high, low).distinct())
    before = _signature(edges)
    while before[0]:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("next")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("next"))
        )
        least = both.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("least").alias("low"))
        large = steps.store(large.distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = steps.store(small.unionByName(least.select("high", F.col("least").alias("low"))).distinct())
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``0..size - 1`` that each is connected with by the links
    ``a[i]``-``b[i]``, for the rows of one task."""
    label = np.arange(size)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        np.minimum.at(new, label[a], new[a])
        np.minimum.at(new, label[b], new[b])
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            return label
        label = new
