"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (columns ``a``, ``b``) with their component's smallest node.

    Returns ``node``, ``component`` for every node but the smallest of each component. Alternates two star
    operations: each node first links its larger neighbours, then its smaller ones, to the smallest
    node it knows. The edges shrink to one star per component in a logarithmic number of steps, and
    a hub's edges are aggregated before they are shuffled.
    """
    stars = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "edges")
    before = None
    while True:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        ends = F.explode(F.array("u", "v"))
        stars = staged(larger.join(least, "u").select(ends.alias("u"), F.col("m").alias("v")).where("u <> v").distinct(),
                       "stars")
        after = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if after == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = after
