"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetwise.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node next to it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (
        both.where("b > a")
        .join(least, "a")
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        .where("a != b")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return (
        down.join(least, "a")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .unionByName(least.select("a", F.col("least").alias("b")))
        .where("a != b")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected to, for every linked node but the roots.

    ``links`` has two columns ``a`` and ``b`` of one ordered type; loops and repeated links do no
    harm.  Alternating large-star and small-star steps turn each component into a star around
    its least node in a number of rounds that grows with the logarithm of its size, not with
    its diameter.
    """
    links = cut_lineage(links.where("a != b").select("a", "b").distinct())
    before = None
    while True:
        links = cut_lineage(_small_star(_large_star(links)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
