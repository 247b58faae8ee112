"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sanitas.session import settle


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """`(node, component)` for every node of the links `(a, b)`; the component is its lowest node.

    Alternates two steps until nothing changes: every node passes its higher neighbours on to its lowest
    neighbour, then its lower ones. Links shrink to one star per component in a logarithmic number of
    steps, whatever the length of chains. A node's neighbours are never gathered in one place.
    Links of a node to itself and repeated links are harmless; a null end drops the link.
    """
    links = settle(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        seen = state
        both = links.union(links.select("b", "a"))
        lowest = _lowest_neighbour(both).select("a", F.least("a", "m").alias("m"))
        upward = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = _lowest_neighbour(upward)
        links = settle(
            upward.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(lowest.select("a", "m")).distinct()
        )
