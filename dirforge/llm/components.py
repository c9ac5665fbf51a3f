"""Connected components of a link table, as joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirforge.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, ``component``.

    ``links`` has two columns of ids, in any order and with repeats. Nodes
    hand their smallest neighbour on to the larger, then to the smaller ones,
    until every node points at its component's smallest. This takes about
    log2(longest path) rounds; a node with very many links is one partial
    minimum. Links to null and from a node to itself count for nothing.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    edges, state = _settled(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        larger = (both.join(least, "node").where(F.col("low") > F.col("node"))
                  .select(F.col("low").alias("node"), F.least("node", "least").alias("low")).distinct())
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "node")
        edges, after = _settled(
            smaller.where(F.col("low") != F.col("least")).select(F.col("low").alias("node"), F.col("least").alias("low"))
            .unionByName(smaller.select("node", F.col("least").alias("low"))).distinct())
        if after == state:
            break
        state = after
    return edges.select("node", F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as a written table, and a digest that tells tables apart."""
    written = cut_lineage(edges, "components")
    digest = F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
    return written, tuple(written.agg(F.count(F.lit(1)), digest).first())
