"""Connected components of an undirected graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _links(df: DataFrame) -> DataFrame:
    """Links with the larger node first, without loops and repetitions."""
    return df.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u != v").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.crc32(F.hash("v").cast("string")))
                           ).first())


def connected_components(links: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    Output: ``node, component``.  Nodes may be of any type with an order,
    structs included; links with a NULL end and loops are left out.

    Alternates two steps until the links stop changing: link every larger
    neighbour of a node to the node's smallest neighbour, then every smaller
    one.  Each component shrinks to a star around its smallest node, in a
    number of rounds that grows with the logarithm of its size.  Nothing that
    grows with the links is broadcast, so the driver holds none of them.
    """
    links = _links(links.select(F.col(a).alias("u"), F.col(b).alias("v"))).checkpoint()
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = _links(links.select(F.col("u").alias("w"), F.col("v").alias("u")).join(lowest.hint("merge"), "u")
                       .select(F.col("w").alias("u"), F.col("m").alias("v")))
        lowest = links.groupBy("u").agg(F.min("v").alias("m"))
        links = _links(links.join(lowest.hint("merge"), "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                       ).checkpoint()
        now = _state(links)
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now
