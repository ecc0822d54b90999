"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named by its smallest node.

    Stars contract in turns: each node's larger neighbours are tied to its
    smallest neighbour, then its smaller ones are, until nothing changes.
    The number of turns grows with the logarithm of the longest chain. A
    neighbourhood is only ever reduced to its minimum, never gathered.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .unionAll(links.select("b", "b").distinct())
        before = state
        both = links.unionAll(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionAll(least).distinct().checkpoint()
