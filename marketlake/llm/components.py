"""Connected components of a link table, as alternating joins.

Every round rewires the links of each node to its smallest known neighbour,
first those to larger nodes, then those to smaller ones (the large-star and
small-star steps of Kiveris et al., 2014). The links of a component turn into
a star around its smallest node after a number of rounds that grows with the
logarithm of its size. Only links are held, never a component's members in
one place, so a component may hold any share of all nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import written


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """``links`` hold the larger node in ``a``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    return (links.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(smallest.select("a", F.col("low").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: integers); the
    component is named after its smallest node. Self-links and links given
    twice or in either direction change nothing; links with a null end are
    left out."""
    stars = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    state = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        stars = written(_smaller_to_smallest(_larger_to_smallest(stars).where("a != b").distinct()).distinct(), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
