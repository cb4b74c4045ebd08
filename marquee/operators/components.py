"""Connected components of a graph held in a table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import stored


def _relink(neighbours: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of ``a``, and ``a`` itself, to the smallest node around ``a``."""
    lowest = neighbours.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return neighbours.join(lowest, "a")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _relink(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    around = _relink(links)
    moved = around.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(around.select("a", F.col("low").alias("b")))


def _mark(links: DataFrame) -> tuple:
    """Size and order-free checksum of a set of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (columns ``a`` and ``b`` of one type) its component.

    Returns ``node`` and ``component``, the smallest node that it reaches.  Loops and repeated or
    null-ended edges change nothing; nodes without another neighbour have no row.  Only table
    sizes and checksums reach the driver.  Rounds grow with the logarithm of the longest path, and a
    node with very many neighbours is a skewed join key, which adaptive execution splits.
    """
    links = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = _mark(links)
    while mark[0]:
        links = stored(_small_star(_large_star(links).distinct()).distinct(), "links")
        before, mark = mark, _mark(links)
        if mark == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
