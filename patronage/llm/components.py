"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import saved


def _state(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a round changed anything."""
    total = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())


def connected_components(edges: DataFrame, save: Callable[[DataFrame], DataFrame] = saved) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Alternates the large-star and small-star steps: each hooks the neighbours
    of a node to the smallest node around it, until only stars remain.  Both
    steps are a minimum per node, which Spark combines before the shuffle, and
    a join back by shuffle, whose skewed partitions Spark splits.  Self-loops and null
    ends are ignored, so a graph without links gives an empty result.  ``save``
    computes the links of each round once and keeps them.
    """
    links = save(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                 .filter("a is not null and b is not null and high > low").distinct())
    state = _state(links)
    while state[0]:
        around = links.selectExpr("low as node", "high as other").unionAll(
            links.selectExpr("high as node", "low as other"))
        lowest = around.groupBy("node").agg(F.min("other").alias("least"))
        large = around.filter("other > node").join(lowest.hint("merge"), "node").select(
            F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest.hint("merge"), "high").select(
            F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("least").alias("low"))
        links = save(small.unionAll(lowest.select("high", F.col("least").alias("low"))).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
