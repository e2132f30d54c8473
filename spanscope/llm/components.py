"""Connected components of a link table, without a component ever meeting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.llm.store import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Links (a, b) with, for every a, the smallest of it and its neighbours."""
    return links.join(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns a and b, integers, no nulls), the smallest node it can reach.

    Returns node and component for nodes with a link to another node. Alternates large and small
    star steps: each node hands its larger neighbours, then its smaller ones, to the smallest node it
    knows, until every component is a star around its smallest node. That takes a number of steps
    that grows with the logarithm of the node count.
    """
    links = links.where(F.col("a") != F.col("b"))
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _smallest_neighbour(both).where(F.col("b") > F.col("a"))
        large = large.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _smallest_neighbour(large)
        small = small.select("a", F.col("least").alias("b")).union(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = stored(small.where(F.col("a") != F.col("b")).distinct(), "links")
        last, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
