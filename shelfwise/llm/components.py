"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a pass changed anything."""
    mixed = F.xxhash64("node", "root").bitwiseAND(F.lit(0xFFFFFFFF))
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def _raise_neighbours(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node that this node sees."""
    both = edges.select(F.col("node").alias("at"), F.col("root").alias("other")).unionByName(
        edges.select(F.col("root").alias("at"), F.col("node").alias("other")))
    lowest = both.groupBy("at").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "at"))
    return (both.join(lowest, "at").where(F.col("other") > F.col("at"))
                .select(F.col("other").alias("node"), F.col("low").alias("root")).distinct())


def _gather_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = (edges.join(lowest, "node").where(F.col("root") > F.col("low"))
                  .select(F.col("root").alias("node"), F.col("low").alias("root")))
    return moved.unionByName(lowest.select("node", F.col("low").alias("root"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, root)`` for every node that has a link: the smallest node it can reach.

    Two passes alternate (large-star and small-star) until every component is a star around its
    smallest node; the number of rounds grows with the logarithm of the longest chain. Each round's
    links are checkpointed to the shared folder, which cuts the lineage, and only a count and a
    checksum reach the driver. Smallest nodes keep no row of their own. Rows with a null end and
    links of a node with itself are ignored, and repeated links count once.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where(F.col(left) != F.col(right))
                  .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
                  .distinct().checkpoint())
    seen = _digest(edges)
    while seen[0]:
        edges = _gather_smaller(_raise_neighbours(edges)).checkpoint()
        now = _digest(edges)
        if now == seen:
            break
        seen = now
    return edges
