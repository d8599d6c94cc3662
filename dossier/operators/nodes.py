"""Manifest nodes: flattening, licence inheritance and the per-datasource index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.functions import json as J
from dossier.functions.text import blank_to_null, or_empty, strip_space_separators
from dossier.operators.ordering import number_within_groups

FLATTEN_COLUMNS = (
    "datasource",
    "unique_id",
    "resource_type",
    "name",
    "schema_name",
    "database",
    "alias",
    "description",
    "access",
    "materialized",
    "file_path",
    "title",
    "is_published",
    "tags_json",
    "meta_json",
    "config_json",
    "depends_on_json",
    "refs_json",
    "sources_json",
    "fqn_json",
    "columns_json",
    "compiled_code",
)

MART_NODE_COLUMNS = (
    "datasource",
    "unique_id",
    "resource_type",
    "name",
    "schema_name",
    "database",
    "alias",
    "description",
    "materialized",
    "access",
    "file_path",
    "title",
    "is_published",
    "license",
    "license_url",
    "source_url",
    "tags_json",
    "meta_json",
    "config_json",
    "depends_on_json",
    "refs_json",
    "sources_json",
    "fqn_json",
    "compiled_code",
    "node_index",
)

LICENSE_FIELDS = ("license", "license_url", "source_url")


def _parsed(nodes: DataFrame) -> DataFrame:
    return nodes.select("datasource", "unique_id", J.parse("node").alias("v"))


def published_flag(v: Column) -> Column:
    """``meta.published`` as a boolean: true/'true', false/'false', false when absent or null.

    Any other value fails the job, naming the offending value.
    """
    raw = J.text(v, "meta", "published")
    return (
        F.when(raw.isNull(), F.lit(False))
        .when(raw == "true", F.lit(True))
        .when(raw == "false", F.lit(False))
        .otherwise(
            F.raise_error(
                F.concat(
                    F.lit("meta.published is not a boolean in node "),
                    F.col("unique_id"),
                    F.lit(" of "),
                    F.col("datasource"),
                    F.lit(": "),
                    raw,
                )
            )
        )
    )


def flatten_nodes(nodes: DataFrame) -> DataFrame:
    """One typed row per manifest node of any resource type, keeping its JSON subtrees."""
    v = F.col("v")
    code = J.text(v, "compiled_code")
    return _parsed(nodes).select(
        "datasource",
        "unique_id",
        J.text(v, "resource_type").alias("resource_type"),
        J.text(v, "name").alias("name"),
        J.text(v, "schema").alias("schema_name"),
        J.text(v, "database").alias("database"),
        J.text(v, "alias").alias("alias"),
        J.text(v, "description").alias("description"),
        J.text(v, "access").alias("access"),
        J.text(v, "config", "materialized").alias("materialized"),
        J.text(v, "original_file_path").alias("file_path"),
        or_empty(J.text(v, "meta", "title")).alias("title"),
        published_flag(v).alias("is_published"),
        J.subtree_json(v, "meta", "tags").alias("tags_json"),
        J.subtree_json(v, "meta").alias("meta_json"),
        J.subtree_json(v, "config").alias("config_json"),
        J.subtree_json(v, "depends_on").alias("depends_on_json"),
        J.subtree_json(v, "refs").alias("refs_json"),
        J.subtree_json(v, "sources").alias("sources_json"),
        J.subtree_json(v, "fqn").alias("fqn_json"),
        J.subtree_json(v, "columns").alias("columns_json"),
        blank_to_null(strip_space_separators(code)).alias("compiled_code"),
    )


def node_keys(nodes: DataFrame) -> DataFrame:
    """The narrow per-node fields that licences, the index and the reports depend on.

    Kept apart from the wide flattened rows so that the shuffles for the
    licence join and the index move only these few columns.
    """
    v = F.col("v")
    return _parsed(nodes).select(
        "datasource",
        "unique_id",
        J.text(v, "resource_type").alias("resource_type"),
        J.text(v, "name").alias("name"),
        J.text(v, "schema").alias("schema_name"),
        published_flag(v).alias("is_published"),
        F.coalesce(F.size(J.entries(v, "columns")), F.lit(0)).alias("declared_column_count"),
        *[J.text(v, "meta", f).alias(f"node_{f}") for f in LICENSE_FIELDS],
    )


def dataset_license_defaults(metas: DataFrame) -> DataFrame:
    """Per datasource: its schema table as a map, and its dataset-level licence fields."""
    return metas.select(
        "datasource",
        J.entries(J.parse("schemas_json")).alias("schema_entries"),
        *[F.col(f).alias(f"dataset_{f}") for f in LICENSE_FIELDS],
        F.lit(True).alias("has_meta"),
    )


def resolve_licenses(keys: DataFrame, metas: DataFrame) -> DataFrame:
    """Add ``license``, ``license_url``, ``source_url`` and ``license_level`` to node keys.

    Each field resolves independently: the node's own non-empty value; else the
    value in the config entry of the node's schema (looked up as a literal key,
    and used even when ''); else the dataset's value.  A datasource without a
    meta record contributes nothing.  ``license_level`` names the level that
    supplied ``license``.
    """
    joined = keys.join(dataset_license_defaults(metas), "datasource", "left")
    entry = F.try_element_at(F.col("schema_entries"), F.col("schema_name"))
    resolved = {}
    levels = None
    for f in LICENSE_FIELDS:
        own = blank_to_null(F.col(f"node_{f}"))
        from_schema = F.try_variant_get(entry, f"$.{f}", "string")
        resolved[f] = F.coalesce(own, from_schema, F.col(f"dataset_{f}"))
        if f == "license":
            levels = (
                F.when(own.isNotNull(), F.lit("node"))
                .when(from_schema.isNotNull(), F.lit("schema"))
                .when(F.col("has_meta"), F.lit("dataset"))
            )
    keep = [c for c in keys.columns if not c.startswith("node_")]
    return joined.select(
        *keep, *[resolved[f].alias(f) for f in LICENSE_FIELDS], levels.alias("license_level")
    )


def index_nodes(keys: DataFrame) -> DataFrame:
    """Add ``node_index``: 1..n per datasource by schema_name, then name (NULLs last), then unique_id."""
    order = [F.col("schema_name").asc_nulls_last(), F.col("name").asc_nulls_last(), F.col("unique_id").asc()]
    return number_within_groups(keys, ["datasource"], order, "node_index")


def inherit_licenses(nodes: DataFrame, metas: DataFrame) -> DataFrame:
    """(datasource, unique_id, license, license_url, source_url) for every node."""
    return resolve_licenses(node_keys(nodes), metas).select("datasource", "unique_id", *LICENSE_FIELDS)


def license_provenance(nodes: DataFrame, metas: DataFrame) -> DataFrame:
    """(datasource, unique_id, license, license_level): which level supplied each node's licence."""
    return resolve_licenses(node_keys(nodes), metas).select(
        "datasource", "unique_id", "license", "license_level"
    )


def resolved_node_keys(nodes: DataFrame, metas: DataFrame) -> DataFrame:
    """Node keys with resolved licences and ``node_index``."""
    return index_nodes(resolve_licenses(node_keys(nodes), metas).drop("declared_column_count", "license_level"))


def mart_nodes_from(wide_nodes: DataFrame, keys: DataFrame, metas: DataFrame) -> DataFrame:
    """The node mart from raw node rows and the node keys of the datasources to include.

    ``wide_nodes`` may hold rows of other datasources too: the inner join with
    ``keys`` keeps exactly the nodes the keys name.  So the wide rows need no
    filtering shuffle of their own and are shuffled once, for this join.
    """
    flat = flatten_nodes(wide_nodes).drop("columns_json", "is_published")
    ranked = index_nodes(resolve_licenses(keys, metas).drop("declared_column_count", "license_level")).select(
        "datasource", "unique_id", "is_published", *LICENSE_FIELDS, "node_index"
    )
    return flat.join(ranked, ["datasource", "unique_id"]).select(*MART_NODE_COLUMNS)


def mart_nodes(nodes: DataFrame, metas: DataFrame) -> DataFrame:
    """The node mart: flattened nodes (without columns_json), inherited licences and the index."""
    return mart_nodes_from(nodes, node_keys(nodes), metas)
