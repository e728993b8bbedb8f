"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for every node of ``edges`` (longs ``a``, ``b``).

    ``root`` is the smallest node of the component. Every round ties each
    node's neighbours to the smallest of them, first the larger neighbours,
    then the smaller ones, until each component is a star around its root.
    Rounds grow with the logarithm of the longest path. Hubs cost no more
    than their edges: neighbours are reduced to a minimum and joined, never
    collected.
    """
    def signature(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def tied(links: DataFrame) -> DataFrame:
        """(a, b) with a > b, once."""
        return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .filter(F.col("a") > F.col("b")).distinct())

    links = stored(tied(edges), "links")
    before = signature(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (both.join(lowest, "a").filter(F.col("b") > F.col("a"))
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        links = stored(tied(smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .unionByName(lowest.select("a", F.col("low").alias("b")))), "links")
        after = signature(links)
        if after == before:
            break
        before = after
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
