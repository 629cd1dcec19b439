"""Connected groups of linked rows, by shuffles only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiomap.session import cut_lineage


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component has the name of its smallest node.

    Each pass links every node's larger neighbours to its smallest one, then its smaller neighbours; the links end
    as stars around the smallest nodes. The number of passes grows with the logarithm of the longest chain.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _towards_least(both, F.col("b") > F.col("a"))
        stars = cut_lineage(_towards_least(stars, F.lit(True)))
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(stars.select("b", "b").distinct())
        links, state = stars, now


def _towards_least(links: DataFrame, moved) -> DataFrame:
    """Links the chosen neighbours ``b`` of each node ``a`` to the smallest of them and the node."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    pairs = links.join(least, links.a == least.node)
    moved_links = pairs.where(moved).select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = least.select(F.col("node").alias("a"), F.col("low").alias("b"))
    return moved_links.unionAll(own).where("a <> b").distinct()
