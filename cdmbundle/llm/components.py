"""Connected components of a graph given as an edge table.

Alternates the large-star and small-star steps: both re-hang every node on the
smallest neighbour it can see, and after O(log^2 n) rounds each component is
one star around its smallest id. Every step is a grouped minimum (combined
before the shuffle) and a join that adaptive execution can split, so neither
a long chain nor a hub with millions of links meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbundle.session import work_dir


def _hang(links: DataFrame) -> DataFrame:
    """Link every ``b`` above its ``a`` to the smallest id among ``a`` and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _settle(links: DataFrame) -> DataFrame:
    """Links run from larger ``a`` to smaller ``b``: re-hang ``a`` and its lower neighbours on the lowest."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    lower = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return lower.union(least.select("a", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component): the smallest id reachable from each node that has a link.

    ``edges`` has two long columns, in any direction and with repeats; loops and
    links with a NULL end are ignored, so a node with no other link is absent.
    """
    work_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`").cast("long") for c in edges.columns)
    links = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links, before = links.distinct().checkpoint(), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _settle(_hang(both).distinct()).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
