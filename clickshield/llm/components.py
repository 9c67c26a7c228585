"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickshield.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)`` but the roots, the smallest node of each component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Each round is
    two aggregations and joins; a hub with very many neighbours is reduced to
    one minimum before its links move.  Links with a null end, and links of a
    node to itself, are ignored.
    """
    edges = cut_lineage(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while (now := tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())) != before:
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low"))
        wide = (both.where("v > u").join(lowest, "u")
                .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct())
        lowest = wide.groupBy("u").agg(F.min("v").alias("low"))
        near = wide.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = cut_lineage(near.union(lowest.select("u", "low")).distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
