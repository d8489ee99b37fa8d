"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.storage import written


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour, or to the node."""
    both = links.union(links.select(F.col("b"), F.col("a"))).toDF("a", "b")
    least = _smallest(both).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a").where("b > a and b <> least").select("b", "least").toDF("a", "b").distinct()


def _onto_smallest(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    least = _smallest(links)
    moved = links.join(least, "a").where("b <> least").select("b", "least")
    return moved.union(least).toDF("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """`node`, `component`: each linked node with the smallest node it is connected to.

    `links` has the columns `a` and `b` in any order. Every round brings nodes nearer to the smallest
    one, as stars, until no link changes; rounds grow with the logarithm of the longest chain.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = written(_onto_smallest(_towards_smaller(links)), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.toDF("node", "component")
        state = now
