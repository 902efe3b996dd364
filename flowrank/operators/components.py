"""Connected components of a link table, computed with joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrank.session import cut_lineage


def _sent_to_smallest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Send each node's neighbours ``b`` to the smallest node among ``a`` and them.

    ``links`` has rows (a, b) as seen from ``a``. With ``keep_larger`` only
    neighbours larger than ``a`` move, otherwise all of them and ``a`` itself.
    """
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = links.join(smallest, "a")
    if keep_larger:
        return moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return (moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(smallest.select("a", F.col("low").alias("b")))
            .filter(F.col("a") != F.col("b")).distinct())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, component) for every node that has a link to another node.

    ``component`` is the smallest node reachable. Nodes are compared as bigint;
    links with a null end, self-links and repeats change nothing. Every step
    turns each neighbourhood into a star around its smallest node, first over
    larger and then over smaller neighbours, until no link changes; that takes
    a number of steps near the logarithm of the longest chain. A node with very
    many links is spread over tasks by the skew handling of the joins.
    """
    current = cut_lineage(
        links.select(F.greatest(F.col(a).cast("bigint"), F.col(b).cast("bigint")).alias("a"),
                     F.least(F.col(a).cast("bigint"), F.col(b).cast("bigint")).alias("b"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b"))).distinct())
    seen = _fingerprint(current)
    while seen[0]:
        both_ways = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _sent_to_smallest(both_ways, keep_larger=True)
        current = cut_lineage(_sent_to_smallest(larger, keep_larger=False))
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and two order-independent sums that tell whether the links changed."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                    F.sum(F.hash("b", "a").cast("bigint"))).first()
    return tuple(row)
