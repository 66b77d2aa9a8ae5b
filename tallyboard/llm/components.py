"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b), two long columns; a component is
    named by its smallest node.

    Each round hangs the neighbours of a node on the smallest of them, first the larger
    neighbours and then the smaller ones, until every component is a star.  The rounds grow
    with the logarithm of the nodes, and links only get fewer.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).head()
        if found == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = found
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = staged(smaller.union(least.select("a", "least")).distinct(), "links")
