"""Catalog jobs over the tables of one storage root.

Each job takes a SparkSession and ``base``, the folder holding the raw input
tables (``{base}/{table}.parquet``), and returns a DataFrame.  Jobs that
write results use a folder under the session's shared checkpoint root.  Only registered datasources contribute to any result.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from dossier.operators.serving import replace_by_key, sync_statements, write_sync_script
from dossier.plans import build
from dossier.plans.catalog import CatalogPlan
from dossier.plans.publish import catalog_dictionary as describe_columns
from dossier.plans.publish import publish_views, write_mart
from dossier.session import fresh_work_dir, materialize, stable_root
from dossier.sources.quarantine import quarantine_faults
from dossier.streaming.lineage import start_lineage_edge_stream
from dossier.streaming.runs import read_run_monitor, start_run_monitor


def _plan(spark: SparkSession, base: str) -> CatalogPlan:
    return CatalogPlan.load(spark, base)


def _stored_mart(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Build one mart, write it as a table under a fresh folder of the checkpoint root, return it as stored."""
    return write_mart(getattr(_plan(spark, base), name), name, fresh_work_dir(spark, "marts"))


# sources and ingestion


def registered_datasources(spark: SparkSession, base: str) -> DataFrame:
    """The registry as a clean list: one row per registered name."""
    return _plan(spark, base).registered_datasources


def read_dataset_configs(spark: SparkSession, base: str) -> DataFrame:
    """Each registered, non-empty TOML config as one JSON document."""
    return _plan(spark, base).read_dataset_configs


def normalize_metas(spark: SparkSession, base: str) -> DataFrame:
    """The twelve-field meta record of each registered, non-empty config."""
    return _plan(spark, base).metas


def generate_dataset_metas(spark: SparkSession, base: str) -> DataFrame:
    """Write the meta records and the missing/stale config reports; return the records."""
    return build.generate_dataset_metas(_plan(spark, base), fresh_work_dir(spark, "dataset-metas"))


def audit_artifacts(spark: SparkSession, base: str) -> DataFrame:
    """Expected artifacts against the storage listing: ok, missing or stale."""
    return _plan(spark, base).audit_artifacts


def read_manifests(spark: SparkSession, base: str) -> DataFrame:
    """One envelope row per registered manifest, with section entry counts."""
    return _plan(spark, base).read_manifests


def read_catalogs(spark: SparkSession, base: str) -> DataFrame:
    """One envelope row per registered dbt catalog, with entry and column counts."""
    return _plan(spark, base).read_catalogs


def quarantine_artifacts(spark: SparkSession, base: str) -> DataFrame:
    """Entries that would fail a build or lose content, one row a fault; their texts are stored in a quarantine table."""
    return quarantine_faults(_plan(spark, base).quarantined)


# marts and their steps


def mart_datasets(spark: SparkSession, base: str) -> DataFrame:
    return _stored_mart(spark, base, "mart_datasets")


def mart_schemas(spark: SparkSession, base: str) -> DataFrame:
    return _stored_mart(spark, base, "mart_schemas")


def flatten_nodes(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).flatten_nodes


def inherit_licenses(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).inherit_licenses


def license_provenance(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).license_provenance


def mart_nodes(spark: SparkSession, base: str) -> DataFrame:
    return _stored_mart(spark, base, "mart_nodes")


def declared_columns(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).declared_columns


def physical_columns(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).physical_columns


def mart_columns(spark: SparkSession, base: str) -> DataFrame:
    return _stored_mart(spark, base, "mart_columns")


def mart_sources(spark: SparkSession, base: str) -> DataFrame:
    return _stored_mart(spark, base, "mart_sources")


def mart_lineage_edges(spark: SparkSession, base: str) -> DataFrame:
    return _stored_mart(spark, base, "mart_lineage_edges")


def mart_semantic_models(spark: SparkSession, base: str) -> DataFrame:
    return _stored_mart(spark, base, "mart_semantic_models")


def semantic_entities(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).semantic_entities


def semantic_dimensions(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).semantic_dimensions


def semantic_measures(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).semantic_measures


def mart_column_semantics(spark: SparkSession, base: str) -> DataFrame:
    return _stored_mart(spark, base, "mart_column_semantics")


def mart_entity_links(spark: SparkSession, base: str) -> DataFrame:
    return _stored_mart(spark, base, "mart_entity_links")


def published_models(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).published_models


def tags_text(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).tags_text


def table_search_entries(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).table_search_entries


def column_search_entries(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).column_search_entries


def mart_search_entries(spark: SparkSession, base: str) -> DataFrame:
    return _stored_mart(spark, base, "mart_search_entries")


def search_catalog(spark: SparkSession, base: str) -> DataFrame:
    """For every tag in use, the published tables and columns that fit it best, ranked."""
    return _plan(spark, base).search_catalog


def _catalog_root(spark: SparkSession) -> str:
    """Where the catalog is published: the setting ``dossier.catalogRoot``, or else ``catalog`` in the checkpoint folder."""
    return spark.conf.get("dossier.catalogRoot", None) or f"{stable_root(spark).rstrip('/')}/catalog"


def build_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild all ten marts, replacing the published ones; returns (mart, row_count).

    Later applications with the same checkpoint folder find and replace the same
    catalog.  Afterwards SQL knows each mart by its name.
    """
    root = _catalog_root(spark)
    counts = build.build_catalog(_plan(spark, base), root)
    publish_views(spark, root)
    return counts


def catalog_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Build the catalog, name its marts in SQL, and list their columns with type, description and fill."""
    root = _catalog_root(spark)
    build.build_catalog(_plan(spark, base), root)
    return materialize(describe_columns(spark, publish_views(spark, root)), "dictionary")


# lineage analysis


def upstream_closure(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).upstream_closure


def downstream_impact(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).downstream_impact


def lineage_depth_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per datasource and depth: ancestor pairs at that distance and nodes whose longest chain ends there."""
    return _plan(spark, base).lineage_depth_profile


def build_critical_path(spark: SparkSession, base: str) -> DataFrame:
    """Per node that ran: how early it can finish, and the longest chain of work through it."""
    return _plan(spark, base).build_critical_path


def source_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per declared source: direct readers, everything downstream of it, and the models among them."""
    return _plan(spark, base).source_usage


def dangling_lineage_parents(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).dangling_lineage_parents


def _one_name(path: str) -> str:
    """A pattern that matches just ``path``: streams read a single file only by a pattern."""
    return f"{path[:-1]}[{path[-1]}]"


def stream_run_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Run the build monitor over the run results until caught up; per dataset and status, what has finished."""
    work = fresh_work_dir(spark, "run-monitor")
    query = start_run_monitor(
        spark,
        _one_name(f"{base}/run_results.parquet"),
        _plan(spark, base).inputs.registry,
        output_path=f"{work}/totals",
        checkpoint_path=f"{work}/checkpoint",
    )
    query.awaitTermination()
    return read_run_monitor(spark, f"{work}/totals")


def stream_lineage_edges(spark: SparkSession, base: str) -> DataFrame:
    """Run the lineage-edge stream over the parent-map table until caught up; return the output table."""
    work = fresh_work_dir(spark, "lineage-stream")
    plan = _plan(spark, base)
    query = start_lineage_edge_stream(
        spark,
        _one_name(f"{base}/manifest_parents.parquet"),
        plan.inputs.registry,
        output_path=f"{work}/edges",
        checkpoint_path=f"{work}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.schema(
        "datasource string, child_unique_id string, parent_unique_id string"
    ).parquet(f"{work}/edges")


# semantic analysis


def shared_entities(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).shared_entities


def dangling_semantic_tables(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).dangling_semantic_tables


def joinable_table_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of tables that shared entities make joinable, directly or through other tables."""
    return _plan(spark, base).joinable_table_groups


def join_key_type_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Shared entities whose key columns have different types, so that joins need a cast."""
    return _plan(spark, base).join_key_type_conflicts


def metric_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Every metric traced to its measures, with references that are broken or ambiguous."""
    return _plan(spark, base).metric_lineage


def semantic_manifest_drift(spark: SparkSession, base: str) -> DataFrame:
    """Semantic models and members that only one of manifest and semantic manifest has."""
    return _plan(spark, base).semantic_manifest_drift


# health of published tables


def published_model_health(spark: SparkSession, base: str) -> DataFrame:
    """When each published table was last refreshed, and what failed on it or upstream of it."""
    return _plan(spark, base).published_model_health


def upstream_license_audit(spark: SparkSession, base: str) -> DataFrame:
    """Published tables that build on data under other licences than their own."""
    return _plan(spark, base).upstream_license_audit


def inherited_column_docs(spark: SparkSession, base: str) -> DataFrame:
    """Descriptions for undocumented columns, from the nearest upstream table that has one."""
    return _plan(spark, base).inherited_column_docs


# column analysis


def column_type_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).column_type_mismatches


def physical_only_columns(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).physical_only_columns


# reports


def unconfigured_schemas(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).unconfigured_schemas


def schema_overview(spark: SparkSession, base: str) -> DataFrame:
    """Per schema: node, model, published-model and column counts, and whether the config declares it."""
    return _plan(spark, base).schema_overview


def colliding_node_ids(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).colliding_node_ids


def dataset_overview(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).dataset_overview


def license_inventory(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).license_inventory


# serving


def serving_datasets(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).serving_datasets


def serving_schemas(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).serving_schemas


def serving_nodes(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).serving_nodes


def serving_columns(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).serving_columns


def serving_column_semantics(spark: SparkSession, base: str) -> DataFrame:
    return _plan(spark, base).serving_column_semantics


def replace_datasets_by_key(spark: SparkSession, base: str) -> DataFrame:
    return replace_by_key(_plan(spark, base).serving_datasets, "catalog_datasets")


def replace_schemas_by_key(spark: SparkSession, base: str) -> DataFrame:
    return replace_by_key(_plan(spark, base).serving_schemas, "catalog_schemas")


def replace_nodes_by_key(spark: SparkSession, base: str) -> DataFrame:
    return replace_by_key(_plan(spark, base).serving_nodes, "catalog_nodes")


def replace_columns_by_key(spark: SparkSession, base: str) -> DataFrame:
    return replace_by_key(_plan(spark, base).serving_columns, "catalog_columns")


def replace_semantics_by_key(spark: SparkSession, base: str) -> DataFrame:
    return replace_by_key(_plan(spark, base).serving_column_semantics, "catalog_column_semantics")


def export_sync_statements(spark: SparkSession, base: str) -> DataFrame:
    """Write the dry-run SQL script that would replace the five serving tables, and return its statements.

    The serving tables are computed once and stored, four at a time.  The script (deletes
    first, then each table's inserts in serving order) is written as text under
    a fresh folder of the checkpoint root; the returned statements are rendered
    from the same stored tables.
    """
    built = _plan(spark, base).serving_tables()
    with ThreadPoolExecutor(max_workers=4) as pool:
        stored = {name: pool.submit(materialize, df, f"serving-{name}") for name, df in built.items()}
        tables = {name: future.result() for name, future in stored.items()}
    write_sync_script(tables, fresh_work_dir(spark, "sync-script"))
    return sync_statements(tables)
