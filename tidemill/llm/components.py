"""Groups of linked items: connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import saved, saved_with_size


def local_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For items 0..n-1 linked by the pairs (a, b): the least item of each one's group."""
    least = np.arange(n)
    while len(a):
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        while (least[least] != least).any():
            least = least[least]
        apart = least[a] != least[b]
        a, b = a[apart], b[apart]
    return least


def connected(links: DataFrame) -> DataFrame:
    """Components of the links (a long, b long): one row (node, component) per linked node, named by the least node.

    Each round points every node to the neighbour (or itself) that comes first
    in a random order, then shrinks the graph to the nodes pointed to.  The
    random order makes the number of rounds logarithmic even for long chains.
    Minima combine before each shuffle, and all joins are plain ones whose hot
    keys adaptive execution splits.  Null ends and self-links are ignored.
    """
    edges, left = saved_with_size(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct())
    steps = []
    while left:
        # a text seed: Spark compiles numbers into the code, which would then be new in every round
        order = lambda c, seed=str(len(steps)): F.struct(F.xxhash64(F.lit(seed), c).alias("h"), F.col(c).alias("to"))
        both = edges.select(F.col("a").alias("node"), F.least(order("a"), order("b")).alias("next")).unionByName(
            edges.select(F.col("b").alias("node"), F.least(order("a"), order("b")).alias("next")))
        step = saved(both.groupBy("node").agg(F.min("next.h").alias("h"), F.min_by("next.to", "next").alias("to"))
                     .select("node", "to"))
        steps.append(step)
        edges, left = saved_with_size(edges.join(step.toDF("a", "left"), "a").join(step.toDF("b", "right"), "b")
                                      .where("left <> right").select(F.col("left").alias("a"), F.col("right").alias("b")).distinct())
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop()
    while steps:
        later = found.toDF("to", "end")
        found = steps.pop().join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    found = saved(found)
    names = found.groupBy("to").agg(F.min("node").alias("component"))
    return found.join(names, "to").select("node", "component")
