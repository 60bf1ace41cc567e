"""Connected components of links that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id that a link (``a``, ``b``) names: columns id, component.

    Every round points each id and its neighbours at the smallest of them, first
    for larger neighbours, then for smaller ones, until all links are stars around
    their smallest id. A busy id's links are never gathered: its minimum is an
    aggregate, joined back.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a and b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "component-links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
