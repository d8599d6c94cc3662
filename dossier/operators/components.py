"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.session import materialize


def _neighbours_to_lowest(edges: DataFrame) -> DataFrame:
    """Tie every higher neighbour of a node to the lowest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    # Stored on its own, so that a node with very many neighbours can be split when joining.
    lowest = materialize(both.groupBy("node").agg(F.min("low").alias("lowest")), "lowest-neighbours")
    return (
        both.where(F.col("low") > F.col("node"))
        .join(lowest, "node")
        .select(F.col("low").alias("node"), F.least("node", "lowest").alias("low"))
        .distinct()
    )


def _lower_to_lowest(edges: DataFrame) -> DataFrame:
    """Tie a node and its lower neighbours to the lowest of them; ``low`` is below ``node`` in every edge."""
    lowest = materialize(edges.groupBy("node").agg(F.min("low").alias("lowest")), "lowest-neighbours")
    moved = edges.join(lowest, "node").where(F.col("low") > F.col("lowest"))
    return (
        moved.select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        .unionByName(lowest.withColumnRenamed("lowest", "low"))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Nodes may have any type that sorts.  Alternating the two steps turns each
    component into a star around its smallest node, in a number of rounds that
    grows with the logarithm of the component's size.  Each round is stored, so
    a lost executor costs one round.  A link with a null end is ignored; a link
    of a node with itself makes the node known.
    """
    known = links.where("a IS NOT NULL AND b IS NOT NULL")
    alone = known.where("a = b").select(F.col("a").alias("node"))
    edges = materialize(
        known.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "links"
    )
    before = None
    while True:
        edges = materialize(_lower_to_lowest(_neighbours_to_lowest(edges)), "component-links")
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
        if mark == before:
            break
        before = mark
    stars = edges.select("node", F.col("low").alias("component"))
    centres = edges.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    found = stars.unionByName(centres)
    return found.unionByName(
        alone.distinct().join(found.select("node"), "node", "left_anti").withColumn("component", F.col("node"))
    )
