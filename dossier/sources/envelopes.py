"""Envelope rows of each registered datasource's manifest and dbt catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.functions import json as J
from dossier.operators.datasets import run_metadata


def _entry_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("datasource").agg(F.count(F.lit(1)).alias(name))


def read_manifests(
    manifests: DataFrame,
    nodes: DataFrame,
    sources: DataFrame,
    parents: DataFrame,
    semantic_models: DataFrame,
) -> DataFrame:
    """One row per manifest: its dbt metadata and how many entries each section holds."""
    out = run_metadata(manifests)
    sections = (
        (nodes, "node_entries"),
        (sources, "source_entries"),
        (parents, "parent_entries"),
        (semantic_models, "semantic_model_entries"),
    )
    for df, name in sections:
        out = out.join(_entry_counts(df, name), "datasource", "left")
    return out.select(
        "datasource",
        "dbt_version",
        "generated_at",
        "invocation_id",
        *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for _, name in sections],
    )


def read_catalogs(catalog: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per datasource with catalog entries: entries, entries without a columns object, columns, orphans."""
    entries = catalog.select(
        "datasource", "unique_id", F.size(J.entries(J.parse("entry"), "columns")).alias("n_columns")
    )
    present = nodes.select("datasource", "unique_id", F.lit(True).alias("in_manifest"))
    flagged = entries.join(present, ["datasource", "unique_id"], "left")
    return flagged.groupBy("datasource").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("n_columns").isNull(), F.lit(1))).alias("non_object_columns"),
        F.coalesce(F.sum("n_columns"), F.lit(0)).cast("bigint").alias("columns"),
        F.count(F.when(F.col("in_manifest").isNull(), F.lit(1))).alias("orphan_entries"),
    )


# DuckDB statements over the raw tables, used to test the Spark plans.
READ_MANIFESTS_SQL = r"""
WITH reg AS (SELECT DISTINCT name FROM registry)
SELECT
    m.datasource,
    json_extract_string(m.metadata, '$.dbt_version') AS dbt_version,
    json_extract_string(m.metadata, '$.generated_at') AS generated_at,
    json_extract_string(m.metadata, '$.invocation_id') AS invocation_id,
    (SELECT count(*) FROM manifest_nodes x WHERE x.datasource = m.datasource) AS node_entries,
    (SELECT count(*) FROM manifest_sources x WHERE x.datasource = m.datasource) AS source_entries,
    (SELECT count(*) FROM manifest_parents x WHERE x.datasource = m.datasource) AS parent_entries,
    (SELECT count(*) FROM manifest_semantic_models x WHERE x.datasource = m.datasource)
        AS semantic_model_entries
FROM manifests m
WHERE m.datasource IN (SELECT name FROM reg)
"""

READ_CATALOGS_SQL = r"""
SELECT
    c.datasource,
    count(*) AS entries,
    count(*) FILTER (WHERE coalesce(json_type(json_extract(c.entry, '$.columns')), '') <> 'OBJECT')
        AS non_object_columns,
    coalesce(sum(CASE WHEN json_type(json_extract(c.entry, '$.columns')) = 'OBJECT'
                      THEN len(json_keys(json_extract(c.entry, '$.columns'))) END), 0) AS columns,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM manifest_nodes n
                                       WHERE n.datasource = c.datasource AND n.unique_id = c.unique_id))
        AS orphan_entries
FROM physical_catalog c
WHERE c.datasource IN (SELECT name FROM registry)
GROUP BY c.datasource
"""
