"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.storage import checkpointed


#: Nodes with more than one link in so many are joined by broadcast; at most twice as many nodes have that many.
HEAVY = 1000


def _beside_lowest(rows: DataFrame, lowest: DataFrame, links: int) -> DataFrame:
    """``rows`` (``a``, ``b``) with the ``low`` of ``a``.

    The links of a node that many others are tied to stay where they are,
    instead of all going to one task.
    """
    heavy = lowest.where(F.col("n") > links // HEAVY).select("a", F.col("low").alias("at_once"))
    marked = rows.join(F.broadcast(heavy), "a", "left")
    light = marked.where("at_once is null").join(lowest, "a").select("a", "b", "low")
    return marked.where("at_once is not null").select("a", "b", F.col("at_once").alias("low")).union(light)


def _lowest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))


def _large_star(edges: DataFrame, links: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    lowest = _lowest(both).select("a", F.least("a", "low").alias("low"), "n")
    return _beside_lowest(both.where("b > a"), lowest, links).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame, links: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = _lowest(edges)
    moved = _beside_lowest(edges, lowest, links).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", "low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each linked node.

    ``links`` has two columns of node ids in either order; repeated links, and
    links of a node with itself, are allowed. Each step shuffles the links,
    smallest neighbours are combined before the shuffle, and the number of
    steps grows with the logarithm of the longest chain. Each step is stored,
    so a lost executor costs one step at most.
    """
    a, b = links.columns
    edges = checkpointed(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    state = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            break
        state = mark
        edges = checkpointed(_small_star(_large_star(edges, mark[0]), mark[0]))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
