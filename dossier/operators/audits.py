"""Reports over the catalog: gaps in configs, id collisions, per-dataset summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.operators.datasets import declared_schemas


def unconfigured_schemas(keys: DataFrame, metas: DataFrame) -> DataFrame:
    """Schemas nodes use that their dataset's config does not declare, with node counts."""
    used = (
        keys.where(F.col("schema_name").isNotNull())
        .groupBy("datasource", "schema_name")
        .agg(F.count(F.lit(1)).alias("node_count"))
    )
    configured = used.join(metas.select("datasource"), "datasource", "left_semi")
    declared = declared_schemas(metas).select("datasource", "schema_name")
    return configured.join(declared, ["datasource", "schema_name"], "left_anti").select(
        "datasource", "schema_name", F.col("node_count").cast("bigint")
    )


def colliding_node_ids(serving_nodes: DataFrame) -> DataFrame:
    """Model ids served by several datasources, and the datasource whose row remains (the greatest)."""
    return (
        serving_nodes.groupBy("unique_id")
        .agg(F.countDistinct("datasource").alias("datasource_count"), F.max("datasource").alias("kept_datasource"))
        .where(F.col("datasource_count") >= 2)
        .select("unique_id", F.col("datasource_count").cast("bigint"), "kept_datasource")
    )


def license_inventory(published: DataFrame) -> DataFrame:
    """Published models per (datasource, resolved licence); a NULL licence is its own group."""
    return published.groupBy("datasource", "license").agg(
        F.count(F.lit(1)).cast("bigint").alias("published_models")
    )


def dataset_overview(
    datasets: DataFrame,
    keys: DataFrame,
    sources: DataFrame,
    semantic_models: DataFrame,
    edges: DataFrame,
) -> DataFrame:
    """Per dataset: nodes, models, published models, columns, sources, semantic models and edges.

    Every count is a per-datasource partial aggregation, so a large dataset
    never gathers its rows in one task.
    """
    is_model = F.col("resource_type") == "model"
    node_counts = keys.groupBy("datasource").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count(F.when(is_model, F.lit(1))).alias("models"),
        F.count(F.when(is_model & F.col("is_published"), F.lit(1))).alias("published"),
        F.sum("declared_column_count").alias("columns"),
    )
    counted = [
        (sources, "sources"),
        (semantic_models, "semantic_models"),
        (edges, "lineage_edges"),
    ]
    out = datasets.select("datasource", "title").join(node_counts, "datasource", "left")
    for df, name in counted:
        out = out.join(df.groupBy("datasource").agg(F.count(F.lit(1)).alias(name)), "datasource", "left")
    names = ["nodes", "models", "published", "columns", *[name for _, name in counted]]
    return out.select(
        "datasource", "title", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )


def schema_overview(keys: DataFrame, metas: DataFrame) -> DataFrame:
    """Per (datasource, schema): nodes, models, published models, declared columns, and whether the config declares it.

    Covers every schema that nodes use and every schema a config declares;
    a declared schema no node uses has zero counts.
    """
    is_model = F.col("resource_type") == "model"
    used = (
        keys.where(F.col("schema_name").isNotNull())
        .groupBy("datasource", "schema_name")
        .agg(
            F.count(F.lit(1)).alias("nodes"),
            F.count(F.when(is_model, F.lit(1))).alias("models"),
            F.count(F.when(is_model & F.col("is_published"), F.lit(1))).alias("published"),
            F.sum("declared_column_count").alias("columns"),
        )
    )
    declared = declared_schemas(metas).select("datasource", "schema_name", F.lit(True).alias("declared"))
    both = used.join(declared, ["datasource", "schema_name"], "full_outer")
    counts = ["nodes", "models", "published", "columns"]
    return both.select(
        "datasource",
        "schema_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce(F.col("declared"), F.lit(False)).alias("declared"),
    )
