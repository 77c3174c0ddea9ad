"""Connected components of a link table, by alternating star operations.

Every round links each node's larger neighbours to its smallest one, then each node's smaller
neighbours to the smallest. The links turn into stars around the smallest id of each component
after a number of rounds that grows with the logarithm of the longest chain. Minima are combined
before the shuffle, so a node with very many links loads no single task. Links are joined by merging:
a table of them may be small on disk and yet too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.session import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Link larger neighbours of every node to the smallest node around it."""
    both = links.union(links.select("b", "a").toDF("a", "b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (both.join(least.hint("merge"), "a").where("b > a and b != m").select(F.col("m").alias("a"), "b")
            .distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("m"))
    return (links.join(least.hint("merge"), "b").where("a != m")
            .select(F.col("m").alias("a"), F.col("a").alias("b"))
            .union(least.select(F.col("m").alias("a"), "b")).distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is either a centre or linked to one centre alone."""
    ends = links.select(F.col("b").alias("node"), F.lit(1).alias("leaf")).union(
        links.select("a", F.lit(0)).distinct())
    return (ends.groupBy("node").agg(F.sum("leaf").alias("centres"), F.min("leaf").alias("only"))
            .where("centres > 1 or (centres = 1 and only = 0)").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (smallest node reachable) for every node of ``links`` (a, b).

    Roots are listed too. Links with a null end or with equal ends, and repeated links, add
    nothing; nodes without another link are absent.
    """
    links = checkpointed(links.where("a != b").select(F.least("a", "b").alias("a"),
                                                      F.greatest("a", "b").alias("b"))
                         .distinct(), "links")
    while not _are_stars(links):
        links = checkpointed(_small_star(_large_star(links)), "links")
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        links.select("a", "a").distinct())
