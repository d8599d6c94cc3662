"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.session import materialize


def _hang_on_lowest(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the lowest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _hang_lower(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); the component is its smallest node.

    The two steps turn any graph into stars in a number of rounds that grows
    with the logarithm of its size.  Rounds are stored, so a lost executor
    costs at most one round.  Links with a null end are left out.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        edges = materialize(_hang_lower(_hang_on_lowest(edges)), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
