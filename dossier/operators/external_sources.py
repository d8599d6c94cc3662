"""External sources that manifests declare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.functions import json as J

_TEXT_FIELDS = ("source_name", "name")
_MORE_TEXT_FIELDS = ("database", "description", "identifier", "loader")


def mart_sources(sources: DataFrame) -> DataFrame:
    """One row per declared source; its own meta and tags kept as JSON."""
    v = F.col("v")
    return sources.select("datasource", "unique_id", J.parse("source").alias("v")).select(
        "datasource",
        "unique_id",
        *[J.text(v, f).alias(f) for f in _TEXT_FIELDS],
        J.text(v, "schema").alias("schema_name"),
        *[J.text(v, f).alias(f) for f in _MORE_TEXT_FIELDS],
        J.subtree_json(v, "meta").alias("meta_json"),
        J.subtree_json(v, "tags").alias("tags_json"),
    )


# DuckDB statement of mart_sources over the raw tables, used to test the Spark plan.
MART_SOURCES_SQL = r"""
SELECT
    datasource,
    unique_id,
    json_extract_string(source, '$.source_name') AS source_name,
    json_extract_string(source, '$.name') AS name,
    json_extract_string(source, '$.schema') AS schema_name,
    json_extract_string(source, '$.database') AS database,
    json_extract_string(source, '$.description') AS description,
    json_extract_string(source, '$.identifier') AS identifier,
    json_extract_string(source, '$.loader') AS loader,
    CAST(json_extract(source, '$.meta') AS VARCHAR) AS meta_json,
    CAST(json_extract(source, '$.tags') AS VARCHAR) AS tags_json
FROM manifest_sources
WHERE datasource IN (SELECT name FROM registry)
"""
