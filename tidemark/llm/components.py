"""Connected components of a link table, by alternating star contraction.

Every step is a minimum per node and a join, so no task holds a node's
neighbours or a component, and the driver no table.  Links to a node with very
many neighbours meet in a merge join, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Ties each node's larger neighbours to its smallest neighbour (or itself)."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least.hint("merge"), "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b"))).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two columns of one orderable type, the ends of each link;
    direction, repeats, self-links and rows with a null end do not matter.
    Returns ``node`` and ``component``, the smallest node reachable.  A node
    whose only links are to itself, or that has none, is absent.
    """
    a, b = links.columns
    low, high = F.least(a, b), F.greatest(a, b)
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    now = saved(ends.select(high.alias("a"), low.alias("b")).distinct(), "links")
    before = _digest(now)
    while before[0]:
        now = saved(_small_star(_large_star(now)), "links")
        after = _digest(now)
        if after == before:
            break
        before = after
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
