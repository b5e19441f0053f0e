"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import write_shared


def _nearest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included; pre-aggregated before the shuffle."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = _both_ways(links)
    return (
        both.join(_nearest(both), "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    hung = links.join(_nearest(links), "a")
    others = hung.select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = hung.select("a", F.col("least").alias("b"))
    return others.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def _settled(links: DataFrame) -> bool:
    """True when every node either hangs on one other node or only holds others."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))
    )
    roles = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return roles.where(F.col("hangs") + F.col("holds") > 1).isEmpty()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), where root is the smallest node reachable.

    Alternates large-star and small-star steps: each keeps the components and
    shortens the paths, until every node hangs directly on its root.  That
    takes a number of rounds logarithmic in the longest path.  A round is two
    joins on node ids, and its links are written to the shared folder.
    Links with a NULL end and links of a node to itself are ignored.  Nodes
    without a link are not in the result.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    links = links.where(F.col("a") != F.col("b")).select(larger.alias("a"), smaller.alias("b")).distinct()
    links = write_shared(links, "links")
    while not _settled(links):
        links = write_shared(_small_star(_large_star(links)), "links")
    hung = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return hung.unionByName(hung.select(F.col("root").alias("node"), "root").distinct())
