"""Batch entry points: the full catalog build and the generation of dataset metas."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from dossier.operators import search, semantics, serving
from dossier.plans.catalog import CatalogPlan
from dossier.plans.publish import read_marts, rows_by_datasource, write_marts
from dossier.sources.configs import read_metas, require_records, write_metas
from dossier.sources.inputs import CatalogInputs

log = logging.getLogger(__name__)


def mart_builders(plan: CatalogPlan):
    """How each mart is built; search entries are built from the stored node and column marts."""

    def published(written):
        return search.published_models(written["mart_nodes"])

    return {
        "mart_datasets": lambda w: plan.mart_datasets,
        "mart_schemas": lambda w: plan.mart_schemas,
        "mart_nodes": lambda w: plan.mart_nodes,
        "mart_columns": lambda w: plan.mart_columns,
        "mart_sources": lambda w: plan.mart_sources,
        "mart_semantic_models": lambda w: plan.mart_semantic_models,
        "mart_lineage_edges": lambda w: plan.mart_lineage_edges,
        "mart_column_semantics": lambda w: plan.mart_column_semantics,
        "mart_entity_links": lambda w: semantics.mart_entity_links(plan.semantic_entities),
        "mart_search_entries": lambda w: search.mart_search_entries(w["mart_columns"], published(w)),
    }


# Marts built from other marts as stored.
MART_NEEDS = {"mart_search_entries": ("mart_nodes", "mart_columns")}


def build_catalog(plan: CatalogPlan, root: str, parallelism: int = 4) -> DataFrame:
    """Rebuild and publish the ten catalog marts under ``root``; returns (mart, row_count)."""
    run_id, counts = write_marts(mart_builders(plan), root, plan.spark, needs=MART_NEEDS, parallelism=parallelism)
    log.info("published catalog run %s under %s", run_id, root)
    rows = [(name, counts[name]) for name in counts]
    return plan.spark.createDataFrame(rows, "mart string, row_count bigint")


def build_catalog_from_metas(inputs: CatalogInputs, meta_paths: list[str], root: str, strict: bool = False) -> DataFrame:
    """Rebuild and publish the catalog from stored meta records, reading no config.

    ``meta_paths`` names the JSON records, which may lie in several storage
    roots, by patterns such as ``{storage root}/*_meta.json``.  A registered
    datasource without a record keeps its nodes, without licences from a config;
    with ``strict`` the build fails before writing and names all such datasources.
    Returns (mart, datasource, row_count).
    """
    metas = read_metas(inputs.spark, *meta_paths)
    if strict:
        require_records(inputs.registry, metas)
    build_catalog(CatalogPlan(inputs, stored_metas=metas), root)
    return rows_by_datasource(read_marts(inputs.spark, root))


def sync_serving_catalog(
    spark: SparkSession, root: str, url: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Replace the five serving tables of the JDBC database at ``url`` with the catalog published under ``root``.

    Reads the current snapshot (a missing column-semantics mart gives a
    warning and an empty table; any other missing mart fails), projects the
    serving tables and loads them; returns (table_name, row_count).
    """
    tables = serving.serving_tables_from_marts(read_marts(spark, root))
    return serving.sync_serving(tables, url, properties)


def generate_dataset_metas(plan: CatalogPlan, out: str) -> DataFrame:
    """Write one JSON meta record per datasource with a usable config, and report gaps.

    Records go to ``{out}/metas`` as JSON lines; registered datasources with
    a missing or empty config go to ``{out}/missing`` and configs of
    unregistered datasources to ``{out}/stale``, and both are logged as
    warnings.  Returns the meta records as written.
    """
    spark: SparkSession = plan.spark
    write_metas(plan.metas, f"{out}/metas")
    plan.missing_configs.write.mode("errorifexists").json(f"{out}/missing")
    plan.stale_configs.write.mode("errorifexists").json(f"{out}/stale")
    report_schemas = {"missing": "datasource string", "stale": "datasource string, path string"}
    for kind, report_schema in report_schemas.items():
        n = spark.read.schema(report_schema).json(f"{out}/{kind}").count()
        if n:
            log.warning("%d %s dataset configs, listed in %s/%s", n, kind, out, kind)
    return read_metas(spark, f"{out}/metas", multi_line=False)
