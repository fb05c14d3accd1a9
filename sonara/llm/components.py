"""Connected components of an edge table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonara.llm.stages import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (two long columns ``a``, ``b``) with the smallest node it reaches.

    Alternates two steps until the edges stop changing: hang every larger
    neighbour on a node's smallest neighbour, then every smaller one. The edges
    shrink to one star per component in a logarithmic number of rounds. Null
    nodes and self links are dropped; the result has one row (node, component)
    per node that has a link, none for an empty table.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = saved(pairs, "links"), None
    while True:
        state = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = saved(smaller.union(lowest.select("a", "low")).where("a <> b").distinct(), "links")
    roots = stars.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
