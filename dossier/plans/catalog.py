"""The catalog as one lazy plan over the raw inputs of a storage root.

``CatalogPlan`` names every intermediate and output DataFrame once, built on
first use.  That starts a Spark job only where rows are stored for several
later steps: the node index, the lineage closure and the entity links.  Marts,
serving projections and reports are attributes, so one job composes exactly the
pieces it needs and Catalyst prunes the rest.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dossier.operators import (
    audits, columns, critical_path, datasets, external_sources, health, joinable, lineage, metrics, nodes, ranking, search,
    semantics, serving,
)
from dossier.sources import configs, envelopes, quarantine
from dossier.sources.inputs import CatalogInputs, keep_registered
from dossier.sources.registry import registered_datasources

# Storage target whose public URL prefixes each dataset's DuckLake file.
DEFAULT_TARGET = "local"
# Public URL used when a config does not name one for the target.
DEFAULT_PUBLIC_URL = "https://default.example.org"


class CatalogPlan:
    """Lazy DataFrames of one catalog build."""

    def __init__(
        self,
        inputs: CatalogInputs,
        target: str = DEFAULT_TARGET,
        default_public_url: str = DEFAULT_PUBLIC_URL,
        stored_metas: DataFrame | None = None,
    ):
        """``stored_metas``: meta records normalised earlier (``configs.read_metas``), in place of the TOML configs."""
        self.inputs = inputs
        self.target = target
        self.default_public_url = default_public_url
        self.stored_metas = stored_metas

    @classmethod
    def load(cls, spark: SparkSession, base: str, **settings) -> CatalogPlan:
        return cls(CatalogInputs(spark, base), **settings)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    # sources

    @cached_property
    def registered_datasources(self) -> DataFrame:
        return registered_datasources(self.inputs.registry)

    @cached_property
    def config_documents(self) -> DataFrame:
        return configs.read_dataset_configs(self.inputs.dataset_configs)

    @cached_property
    def read_dataset_configs(self) -> DataFrame:
        return self.config_documents.select("datasource", "config_json")

    @cached_property
    def metas(self) -> DataFrame:
        if self.stored_metas is not None:
            return keep_registered(self.stored_metas, self.inputs.registry)
        return configs.normalize_metas(self.config_documents, self.target, self.default_public_url)

    @cached_property
    def missing_configs(self) -> DataFrame:
        return configs.missing_configs(self.inputs.registry, self.inputs.all_dataset_configs)

    @cached_property
    def stale_configs(self) -> DataFrame:
        return configs.stale_configs(self.inputs.registry, self.inputs.all_dataset_configs)

    @cached_property
    def audit_artifacts(self) -> DataFrame:
        from dossier.sources.artifacts import audit_artifacts

        return audit_artifacts(self.inputs.registry, self.inputs.artifact_files)

    @cached_property
    def read_manifests(self) -> DataFrame:
        i = self.inputs
        return envelopes.read_manifests(
            i.manifests, i.manifest_nodes, i.manifest_sources, i.manifest_parents, i.manifest_semantic_models
        )

    @cached_property
    def read_catalogs(self) -> DataFrame:
        return envelopes.read_catalogs(self.inputs.physical_catalog, self.inputs.manifest_nodes)

    @cached_property
    def quarantined(self) -> DataFrame:
        """Faulty entries of registered datasources, stored with their text."""
        return quarantine.quarantine_entries({name: getattr(self.inputs, name) for name in quarantine.ENTRY_COLUMNS})

    # datasets and schemas

    @cached_property
    def mart_datasets(self) -> DataFrame:
        return datasets.mart_datasets(self.metas, self.inputs.manifests)

    @cached_property
    def mart_schemas(self) -> DataFrame:
        return datasets.mart_schemas(self.metas)

    # nodes

    @cached_property
    def flatten_nodes(self) -> DataFrame:
        return nodes.flatten_nodes(self.inputs.manifest_nodes)

    @cached_property
    def node_keys(self) -> DataFrame:
        """Narrow node fields of registered datasources."""
        return nodes.node_keys(self.inputs.manifest_nodes)

    @cached_property
    def inherit_licenses(self) -> DataFrame:
        return nodes.resolve_licenses(self.node_keys, self.metas).select(
            "datasource", "unique_id", *nodes.LICENSE_FIELDS
        )

    @cached_property
    def license_provenance(self) -> DataFrame:
        return nodes.resolve_licenses(self.node_keys, self.metas).select(
            "datasource", "unique_id", "license", "license_level"
        )

    @cached_property
    def mart_nodes(self) -> DataFrame:
        return nodes.mart_nodes_from(self.inputs.manifest_nodes, self.node_keys, self.metas)

    # columns

    @cached_property
    def declared_columns(self) -> DataFrame:
        return columns.declared_columns(self.inputs.manifest_nodes)

    @cached_property
    def physical_columns(self) -> DataFrame:
        return columns.physical_columns(self.inputs.physical_catalog)

    @cached_property
    def mart_columns(self) -> DataFrame:
        return columns.mart_columns(self.inputs.manifest_nodes, self.inputs.physical_catalog)

    @cached_property
    def column_type_mismatches(self) -> DataFrame:
        return columns.column_type_mismatches(self.inputs.manifest_nodes, self.inputs.physical_catalog)

    @cached_property
    def physical_only_columns(self) -> DataFrame:
        return columns.physical_only_columns(self.inputs.manifest_nodes, self.inputs.physical_catalog)

    # sources and lineage

    @cached_property
    def mart_sources(self) -> DataFrame:
        return external_sources.mart_sources(self.inputs.manifest_sources)

    @cached_property
    def mart_lineage_edges(self) -> DataFrame:
        return lineage.mart_lineage_edges(self.inputs.manifest_parents)

    @cached_property
    def upstream_closure(self) -> DataFrame:
        return lineage.upstream_closure(self.mart_lineage_edges)

    @cached_property
    def downstream_impact(self) -> DataFrame:
        return lineage.downstream_impact(self.mart_lineage_edges, self.upstream_closure)

    @cached_property
    def lineage_depth_profile(self) -> DataFrame:
        return lineage.lineage_depth_profile(self.upstream_closure)

    @cached_property
    def source_usage(self) -> DataFrame:
        return lineage.source_usage(self.mart_sources, self.mart_lineage_edges, self.upstream_closure, self.node_keys)

    @cached_property
    def dangling_lineage_parents(self) -> DataFrame:
        i = self.inputs
        return lineage.dangling_lineage_parents(self.mart_lineage_edges, i.manifest_nodes, i.manifest_sources)

    @cached_property
    def build_critical_path(self) -> DataFrame:
        return critical_path.build_critical_path(self.mart_lineage_edges, self.inputs.run_results)

    # semantics

    @cached_property
    def mart_semantic_models(self) -> DataFrame:
        return semantics.mart_semantic_models(self.inputs.manifest_semantic_models)

    @cached_property
    def semantic_entities(self) -> DataFrame:
        return semantics.semantic_entities(self.inputs.manifest_semantic_models)

    @cached_property
    def semantic_dimensions(self) -> DataFrame:
        return semantics.semantic_dimensions(self.inputs.manifest_semantic_models)

    @cached_property
    def semantic_measures(self) -> DataFrame:
        return semantics.semantic_measures(self.inputs.manifest_semantic_models)

    @cached_property
    def mart_column_semantics(self) -> DataFrame:
        return semantics.mart_column_semantics(self.inputs.manifest_semantic_models)

    @cached_property
    def mart_entity_links(self) -> DataFrame:
        return semantics.mart_entity_links(self.semantic_entities)

    @cached_property
    def shared_entities(self) -> DataFrame:
        return semantics.shared_entities(self.semantic_entities)

    @cached_property
    def dangling_semantic_tables(self) -> DataFrame:
        return semantics.dangling_semantic_tables(self.inputs.manifest_semantic_models, self.inputs.manifest_nodes)

    @cached_property
    def joinable_table_groups(self) -> DataFrame:
        return joinable.joinable_table_groups(self.semantic_entities)

    @cached_property
    def join_key_type_conflicts(self) -> DataFrame:
        return joinable.join_key_type_conflicts(self.mart_column_semantics, self.mart_columns)

    @cached_property
    def metric_lineage(self) -> DataFrame:
        return metrics.metric_lineage(self.inputs.semantic_manifest)

    @cached_property
    def semantic_manifest_drift(self) -> DataFrame:
        return metrics.semantic_manifest_drift(self.inputs.manifest_semantic_models, self.inputs.semantic_manifest)

    # search

    @cached_property
    def published_models(self) -> DataFrame:
        return search.published_models(self.mart_nodes).select(*search.PUBLISHED_MODEL_COLUMNS)

    @cached_property
    def published_flat(self) -> DataFrame:
        """Published models as flattened rows: all that search needs, without licences or index."""
        return search.published_models(self.flatten_nodes)

    @cached_property
    def tags_text(self) -> DataFrame:
        return search.tags_text(self.published_flat)

    @cached_property
    def table_search_entries(self) -> DataFrame:
        return search.table_search_entries(self.published_flat)

    @cached_property
    def column_search_entries(self) -> DataFrame:
        return search.column_search_entries(self.mart_columns, self.published_flat)

    @cached_property
    def mart_search_entries(self) -> DataFrame:
        return search.mart_search_entries(self.mart_columns, self.published_flat)

    @cached_property
    def search_catalog(self) -> DataFrame:
        return ranking.search_catalog(ranking.tag_phrases(self.published_flat), self.mart_search_entries)

    # serving

    @cached_property
    def serving_datasets(self) -> DataFrame:
        return serving.serving_datasets(self.mart_datasets)

    @cached_property
    def serving_schemas(self) -> DataFrame:
        return serving.serving_schemas(self.mart_schemas)

    @cached_property
    def serving_nodes(self) -> DataFrame:
        return serving.serving_nodes(self.mart_nodes)

    @cached_property
    def serving_columns(self) -> DataFrame:
        return serving.serving_columns(self.mart_columns, self.node_keys)

    @cached_property
    def serving_column_semantics(self) -> DataFrame:
        return serving.serving_column_semantics(self.mart_column_semantics)

    def serving_tables(self) -> dict[str, DataFrame]:
        return {
            "catalog_datasets": self.serving_datasets,
            "catalog_schemas": self.serving_schemas,
            "catalog_nodes": self.serving_nodes,
            "catalog_columns": self.serving_columns,
            "catalog_column_semantics": self.serving_column_semantics,
        }

    @cached_property
    def export_sync_statements(self) -> DataFrame:
        return serving.sync_statements(self.serving_tables())

    # health of published tables

    @cached_property
    def published_model_health(self) -> DataFrame:
        published = search.published_models(self.node_keys)
        return health.published_model_health(published, self.node_keys, self.mart_lineage_edges, self.inputs.run_results)

    @cached_property
    def upstream_license_audit(self) -> DataFrame:
        published = search.published_models(self.resolved_node_keys)
        return health.upstream_license_audit(self.resolved_node_keys, published, self.upstream_closure)

    @cached_property
    def inherited_column_docs(self) -> DataFrame:
        return health.inherited_column_docs(self.declared_columns, self.upstream_closure)

    # reports

    @cached_property
    def unconfigured_schemas(self) -> DataFrame:
        return audits.unconfigured_schemas(self.node_keys, self.metas)

    @cached_property
    def schema_overview(self) -> DataFrame:
        return audits.schema_overview(self.node_keys, self.metas)

    @cached_property
    def colliding_node_ids(self) -> DataFrame:
        models = self.node_keys.where("resource_type = 'model'").select("unique_id", "datasource")
        return audits.colliding_node_ids(models)

    @cached_property
    def resolved_node_keys(self) -> DataFrame:
        return nodes.resolve_licenses(self.node_keys, self.metas)

    @cached_property
    def license_inventory(self) -> DataFrame:
        return audits.license_inventory(search.published_models(self.resolved_node_keys))

    @cached_property
    def dataset_overview(self) -> DataFrame:
        i = self.inputs
        return audits.dataset_overview(
            self.mart_datasets,
            self.node_keys,
            i.manifest_sources,
            i.manifest_semantic_models,
            self.mart_lineage_edges,
        )
