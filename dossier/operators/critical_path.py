"""What holds a build up: how early each node can finish, and the longest chain of work through it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.functions import json as J
from dossier.session import materialize, materialize_beyond, working_tables

KEY = ["datasource", "unique_id"]
PLACE = ["datasource", "way", "unique_id"]
# Times are added as decimals: all nodes of one chain then get exactly the same sum.
EXACT = "decimal(30,15)"


def run_seconds(result: Column) -> Column:
    """Seconds that a run took; 0 unless ``execution_time`` is a number above 0 (and below 10^15)."""
    value = F.try_variant_get(result, "$.execution_time", "double")
    is_number = F.schema_of_variant(J.node(result, "execution_time")).rlike("INT|DECIMAL|DOUBLE|FLOAT")
    return F.when(is_number & (value > 0) & (value < 1e15), value).otherwise(F.lit(0.0))


def chain_times(edges: DataFrame, times: DataFrame) -> DataFrame:
    """(datasource, unique_id, own, before, after) for every node on an edge, with its own time in all three.

    ``before`` is the greatest sum of times along a chain that ends at the node,
    ``after`` along one that begins there.  A chain that can run round in a
    circle has no greatest sum, so the value is NULL.

    Both directions advance together.  A node's sum is final once all its
    neighbours on that side have told theirs, so each edge is used once, and
    there are as many rounds as the longest chain has nodes.  Nodes on a circle
    wait for ever and cost no rounds.
    """
    real = edges.where("parent_unique_id IS NOT NULL").distinct()
    ways = [("before", "parent_unique_id", "child_unique_id"), ("after", "child_unique_id", "parent_unique_id")]
    down, up = (
        real.select("datasource", F.lit(way).alias("way"), F.col(start).alias("unique_id"), F.col(end).alias("next"))
        for way, start, end in ways
    )
    steps = materialize(down.unionByName(up), "build-steps")
    waits = (
        steps.select(*PLACE, F.lit(0).alias("waits"))
        .unionByName(steps.select("datasource", "way", F.col("next").alias("unique_id"), F.lit(1).alias("waits")))
        .groupBy(*PLACE)
        .agg(F.sum("waits").alias("waits"))
    )
    own = F.coalesce(F.col("seconds"), F.lit(0.0)).cast(EXACT).alias("own")
    nodes = materialize(waits.join(times, KEY, "left").select(*PLACE, "waits", own), "build-nodes")

    state = materialize(
        nodes.where("waits = 0").select(*PLACE, F.lit(0).cast("bigint").alias("told"), F.lit(0).cast(EXACT).alias("most"), F.col("own").alias("total"), F.lit(True).alias("final")),
        "build-round",
    )
    final = state.where("final")
    while not (latest := state.where("final")).isEmpty():
        told = (
            steps.join(latest.select(*PLACE, "total"), PLACE)
            .groupBy("datasource", "way", F.col("next").alias("unique_id"))
            .agg(F.count(F.lit(1)).alias("told"), F.max("total").alias("most"))
        )
        so_far = (
            told.unionByName(state.where("NOT final").select(*PLACE, "told", "most"))
            .groupBy(*PLACE)
            .agg(F.sum("told").alias("told"), F.max("most").alias("most"))
        )
        state = materialize(
            so_far.join(nodes, PLACE).select(
                *PLACE, "told", "most", (F.col("most") + F.col("own")).cast(EXACT).alias("total"), (F.col("told") == F.col("waits")).alias("final")
            ),
            "build-round",
        )
        final = final.unionByName(state.where("final"))
    sums = [F.max(F.when(F.col("way") == way, F.col("total"))).alias(way) for way, *_ in ways]
    return nodes.join(final.select(*PLACE, "total"), PLACE, "left").groupBy(*KEY).agg(F.max("own").alias("own"), *sums)


def build_critical_path(edges: DataFrame, run_results: DataFrame) -> DataFrame:
    """Per run result: the node's seconds, its earliest finish, and the longest chain of work through it.

    A node starts when all its parents have finished, and any number run at
    once; nodes without a result take no time.  Where ``longest_chain`` is
    greatest in a datasource, faster work shortens the build.  Both sums are
    NULL on a circle of edges and below it, and ``longest_chain`` above it too.
    Of several results for one node, the longest counts in the sums.
    """
    with working_tables(run_results.sparkSession):
        results = materialize(run_results.select(*KEY, run_seconds(J.parse("result")).alias("seconds")), "run-seconds")
        chains = chain_times(edges, results.groupBy(*KEY).agg(F.max("seconds").alias("seconds")))
        alone = F.col("own").isNull()
        found = results.join(chains, KEY, "left").select(
            *KEY,
            "seconds",
            F.when(alone, F.col("seconds")).otherwise(F.col("before").cast("double")).alias("earliest_finish"),
            F.when(alone, F.col("seconds")).otherwise((F.col("before") + F.col("after") - F.col("own")).cast("double")).alias("longest_chain"),
        )
        return materialize_beyond(found, "critical-path")
