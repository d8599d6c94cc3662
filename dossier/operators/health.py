"""State of published tables: the last run, failures around them, and licences and column texts from upstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.functions import json as J
from dossier.functions.text import or_empty, utc_timestamp
from dossier.session import materialize

KEY = ["datasource", "unique_id"]


def run_outcomes(run_results: DataFrame) -> DataFrame:
    """(datasource, unique_id, status, executed_at): each node's status and when its execution completed."""
    v = F.col("v")
    executed = F.filter(J.elements(v, "timing"), lambda t: J.text(t, "name") == "execute")
    return run_results.select(*KEY, J.parse("result").alias("v")).select(
        *KEY, J.text(v, "status").alias("status"), utc_timestamp(J.text(F.try_element_at(executed, F.lit(1)), "completed_at")).alias("executed_at")
    )


def reached_from(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """(datasource, origin, unique_id): every node downstream of each start (datasource, unique_id), itself excluded.

    Only what lies below the starts is visited, one edge further each round:
    little when the starts are few, unlike the closure of all nodes.
    """
    down = materialize(
        edges.where("parent_unique_id IS NOT NULL")
        .select("datasource", F.col("parent_unique_id").alias("at"), F.col("child_unique_id").alias("unique_id"))
        .distinct(),
        "child-edges",
    )
    pair = ["datasource", "origin", "unique_id"]
    reached = frontier = materialize(starts.select("datasource", F.col("unique_id").alias("origin"), "unique_id").distinct(), "starts")
    while not frontier.isEmpty():
        onward = frontier.withColumnRenamed("unique_id", "at").join(down, ["datasource", "at"]).select(*pair).distinct()
        frontier = materialize(onward.join(reached, pair, "left_anti"), "downstream")
        reached = reached.unionByName(frontier)
    return reached.where("origin <> unique_id")


def published_model_health(published: DataFrame, node_keys: DataFrame, edges: DataFrame, run_results: DataFrame) -> DataFrame:
    """Per published model: its last status and refresh, failed tests on it, and ancestors whose run ended in an error."""
    outcomes = materialize(run_outcomes(run_results), "run-outcomes")
    failed_test_nodes = node_keys.where("resource_type = 'test'").select(*KEY).join(
        outcomes.where("status IN ('fail', 'error')").select(*KEY), KEY, "left_semi"
    )
    tests = (
        edges.join(failed_test_nodes.withColumnRenamed("unique_id", "child_unique_id"), ["datasource", "child_unique_id"], "left_semi")
        .groupBy("datasource", F.col("parent_unique_id").alias("unique_id"))
        .agg(F.countDistinct("child_unique_id").alias("failed_tests"))
    )
    broken = reached_from(outcomes.where("status = 'error'").select(*KEY), edges)
    ancestors = broken.groupBy(*KEY).agg(F.countDistinct("origin").alias("failed_ancestors"))
    latest = outcomes.groupBy(*KEY).agg(F.max(F.struct("executed_at", "status")).alias("run")).select(*KEY, "run.*")
    return (
        published.select(*KEY)
        .join(latest, KEY, "left").join(tests, KEY, "left").join(ancestors, KEY, "left")
        .select(
            *KEY,
            F.col("status").alias("last_status"),
            F.when(F.col("status") == "success", F.col("executed_at")).alias("refreshed_at"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("failed_tests", "failed_ancestors")],
        )
    )


def upstream_license_audit(resolved_keys: DataFrame, published: DataFrame, closure: DataFrame) -> DataFrame:
    """Licences of the tables that each published model builds on, where they differ from its own.

    ``resolved_keys`` holds (datasource, unique_id, license) of every node.  An
    ancestor without a licence does not count; a model without one differs from all.
    """
    licensed = resolved_keys.where(or_empty(F.col("license")) != "").select(
        "datasource", F.col("unique_id").alias("ancestor_id"), F.col("license").alias("upstream_license")
    )
    above = closure.where("unique_id <> ancestor_id").join(published.select(*KEY, "license"), KEY)
    return (
        above.join(licensed, ["datasource", "ancestor_id"])
        .where(or_empty(F.col("license")) != F.col("upstream_license"))
        .groupBy(*KEY, "license", "upstream_license")
        .agg(F.countDistinct("ancestor_id").alias("ancestors"), F.min("depth").cast("int").alias("nearest_depth"))
    )


def inherited_column_docs(declared: DataFrame, closure: DataFrame) -> DataFrame:
    """Descriptions for columns that have none, from the nearest upstream table that describes a column of that name.

    Of several tables equally near, the one whose id comes first gives the text.
    """
    column = [*KEY, "column_name"]
    text = J.text(J.parse("col_json"), "description")
    # Every character that counts as white space in text of any language.
    described = declared.select(*column, text.alias("description")).withColumn(
        "blank", or_empty(F.col("description")).rlike(r"\A[\s\x1C-\x1F\x85\p{Z}]*\z")
    )
    described = materialize(described, "column-descriptions")
    donors = described.where("NOT blank").select(
        "datasource", F.col("unique_id").alias("ancestor_id"), "column_name", "description"
    )
    above = closure.where("unique_id <> ancestor_id")
    nearest = (
        described.where("blank").select(*column)
        .join(above, KEY)
        .join(donors.select("datasource", "ancestor_id", "column_name"), ["datasource", "ancestor_id", "column_name"])
        .groupBy(*column)
        .agg(F.min(F.struct("depth", "ancestor_id")).alias("donor"))
        .select(*column, F.col("donor.ancestor_id").alias("ancestor_id"), F.col("donor.depth").cast("int").alias("depth"))
    )
    return nearest.join(donors, ["datasource", "ancestor_id", "column_name"]).select(
        *column, "description", F.col("ancestor_id").alias("from_unique_id"), "depth"
    )
