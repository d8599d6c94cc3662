"""Columns: declared in manifests, recorded in the physical catalog, and reconciled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.functions import json as J
from dossier.functions.text import ascii_upper, or_empty

MART_COLUMN_COLUMNS = (
    "datasource",
    "unique_id",
    "table_name",
    "column_name",
    "column_index",
    "title",
    "description",
    "data_type",
    "meta_json",
    "constraints_json",
    "nullable",
)

COLUMN_KEYS = ["datasource", "unique_id", "column_name"]


def _by_key(left, right):
    return F.when(left.key < right.key, F.lit(-1)).when(left.key > right.key, F.lit(1)).otherwise(F.lit(0))


def declared_column_values(nodes: DataFrame) -> DataFrame:
    """(datasource, unique_id, table_name, column_name, col, name_rank) per declared column.

    ``col`` is the column's variant value; ``name_rank`` is its 1-based rank by
    name among the node's declared columns.  The rank comes from sorting the
    node's own column entries in the row, so it needs no shuffle.
    """
    v = F.col("v")
    per_node = nodes.select("datasource", "unique_id", J.parse("node").alias("v")).select(
        "datasource",
        "unique_id",
        J.text(v, "name").alias("table_name"),
        F.array_sort(F.map_entries(J.entries(v, "columns")), _by_key).alias("cols"),
    )
    return per_node.select(
        "datasource", "unique_id", "table_name", F.posexplode("cols").alias("pos", "entry")
    ).select(
        "datasource",
        "unique_id",
        "table_name",
        F.col("entry.key").alias("column_name"),
        F.col("entry.value").alias("col"),
        (F.col("pos") + 1).cast("int").alias("name_rank"),
    )


def declared_columns(nodes: DataFrame) -> DataFrame:
    """One row per key of a node's columns object, with the value as JSON."""
    return declared_column_values(nodes).select(
        "datasource", "unique_id", "table_name", "column_name", F.to_json("col").alias("col_json")
    )


def physical_columns(catalog: DataFrame) -> DataFrame:
    """One row per column a catalog entry records: its type and 1-based index."""
    cols = catalog.select(
        "datasource", "unique_id", J.entries(J.parse("entry"), "columns").alias("cols")
    )
    c = F.col("c")
    return cols.select("datasource", "unique_id", F.explode("cols").alias("column_name", "c")).select(
        "datasource",
        "unique_id",
        "column_name",
        J.text(c, "type").alias("catalog_type"),
        J.integer(c, "index").alias("catalog_index"),
    )


def mart_columns(nodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Declared columns reconciled with the physical catalog.

    Physical type and index win; else the declared type (else '') and the
    column's rank by name.  Physical-only columns give no row.
    """
    col = F.col("col")
    declared = declared_column_values(nodes).select(
        "datasource",
        "unique_id",
        "table_name",
        "column_name",
        "name_rank",
        or_empty(J.text(col, "meta", "title")).alias("title"),
        J.text(col, "description").alias("description"),
        J.text(col, "data_type").alias("declared_type"),
        J.subtree_json(col, "meta").alias("meta_json"),
        J.subtree_json(col, "constraints").alias("constraints_json"),
    )
    joined = declared.join(physical_columns(catalog), COLUMN_KEYS, "left")
    return joined.select(
        "datasource",
        "unique_id",
        "table_name",
        "column_name",
        F.coalesce(F.col("catalog_index"), F.col("name_rank")).cast("int").alias("column_index"),
        "title",
        "description",
        F.coalesce(F.col("catalog_type"), F.col("declared_type"), F.lit("")).alias("data_type"),
        "meta_json",
        "constraints_json",
        F.lit(True).alias("nullable"),
    )


def column_type_mismatches(nodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Declared types that differ from the physical type after ASCII upper-casing both."""
    declared = declared_column_values(nodes).select(
        *COLUMN_KEYS, J.text(F.col("col"), "data_type").alias("declared_type")
    )
    joined = declared.join(physical_columns(catalog), COLUMN_KEYS)
    return joined.where(
        F.col("declared_type").isNotNull()
        & F.col("catalog_type").isNotNull()
        & (ascii_upper(F.col("declared_type")) != ascii_upper(F.col("catalog_type")))
    ).select(*COLUMN_KEYS, "declared_type", "catalog_type")


def physical_only_columns(nodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Physical columns no declaration matches, and whether their node is still in the manifest."""
    declared = declared_column_values(nodes).select(*COLUMN_KEYS)
    unmatched = physical_columns(catalog).join(declared, COLUMN_KEYS, "left_anti")
    present = nodes.select("datasource", "unique_id", F.lit(True).alias("present"))
    return unmatched.join(present, ["datasource", "unique_id"], "left").select(
        *COLUMN_KEYS,
        "catalog_type",
        "catalog_index",
        F.coalesce(F.col("present"), F.lit(False)).alias("node_in_manifest"),
    )


# DuckDB statements over the raw tables, used to test the Spark plans.
DECLARED_COLUMNS_SQL = r"""
SELECT
    n.datasource,
    n.unique_id,
    json_extract_string(n.node, '$.name') AS table_name,
    e.key AS column_name,
    CAST(e.value AS VARCHAR) AS col_json
FROM manifest_nodes n, json_each(json_extract(n.node, '$.columns')) e
WHERE n.datasource IN (SELECT name FROM registry)
  AND json_type(json_extract(n.node, '$.columns')) = 'OBJECT'
"""

PHYSICAL_COLUMNS_SQL = r"""
SELECT
    c.datasource,
    c.unique_id,
    e.key AS column_name,
    json_extract_string(e.value, '$.type') AS catalog_type,
    TRY_CAST(json_extract_string(e.value, '$.index') AS INTEGER) AS catalog_index
FROM physical_catalog c, json_each(json_extract(c.entry, '$.columns')) e
WHERE c.datasource IN (SELECT name FROM registry)
  AND json_type(json_extract(c.entry, '$.columns')) = 'OBJECT'
"""

COLUMN_TYPE_MISMATCHES_SQL = r"""
WITH declared AS (
    SELECT n.datasource, n.unique_id, e.key AS column_name,
           json_extract_string(e.value, '$.data_type') AS declared_type
    FROM manifest_nodes n, json_each(json_extract(n.node, '$.columns')) e
    WHERE n.datasource IN (SELECT name FROM registry)
      AND json_type(json_extract(n.node, '$.columns')) = 'OBJECT'
),
physical AS (
    SELECT c.datasource, c.unique_id, e.key AS column_name,
           json_extract_string(e.value, '$.type') AS catalog_type
    FROM physical_catalog c, json_each(json_extract(c.entry, '$.columns')) e
    WHERE c.datasource IN (SELECT name FROM registry)
      AND json_type(json_extract(c.entry, '$.columns')) = 'OBJECT'
)
SELECT d.datasource, d.unique_id, d.column_name, d.declared_type, p.catalog_type
FROM declared d
JOIN physical p USING (datasource, unique_id, column_name)
WHERE d.declared_type IS NOT NULL AND p.catalog_type IS NOT NULL
  AND translate(d.declared_type, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
      <> translate(p.catalog_type, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
"""

PHYSICAL_ONLY_COLUMNS_SQL = r"""
WITH declared AS (
    SELECT n.datasource, n.unique_id, e.key AS column_name
    FROM manifest_nodes n, json_each(json_extract(n.node, '$.columns')) e
    WHERE n.datasource IN (SELECT name FROM registry)
      AND json_type(json_extract(n.node, '$.columns')) = 'OBJECT'
),
physical AS (
    SELECT c.datasource, c.unique_id, e.key AS column_name,
           json_extract_string(e.value, '$.type') AS catalog_type,
           TRY_CAST(json_extract_string(e.value, '$.index') AS INTEGER) AS catalog_index
    FROM physical_catalog c, json_each(json_extract(c.entry, '$.columns')) e
    WHERE c.datasource IN (SELECT name FROM registry)
      AND json_type(json_extract(c.entry, '$.columns')) = 'OBJECT'
)
SELECT p.datasource, p.unique_id, p.column_name, p.catalog_type, p.catalog_index,
       EXISTS (SELECT 1 FROM manifest_nodes n
               WHERE n.datasource = p.datasource AND n.unique_id = p.unique_id) AS node_in_manifest
FROM physical p
WHERE NOT EXISTS (SELECT 1 FROM declared d
                  WHERE d.datasource = p.datasource AND d.unique_id = p.unique_id
                    AND d.column_name = p.column_name)
"""
