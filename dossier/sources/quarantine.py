"""Screening of raw artifact entries: what would fail a build or silently lose content, set aside before it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.functions import json as J
from dossier.functions.toml import check_batches
from dossier.session import materialize
from dossier.sources.inputs import parse_last

# Screened tables: the column that identifies an entry, and the one that holds its text.
ENTRY_COLUMNS = {
    "dataset_configs": ("path", "content"),
    "manifest_nodes": ("unique_id", "node"),
    "manifest_sources": ("unique_id", "source"),
    "manifest_parents": ("child_id", "parents"),
    "manifest_semantic_models": ("unique_id", "semantic_model"),
    "physical_catalog": ("unique_id", "entry"),
}
UNREADABLE = "unreadable"
PUBLISHED_VALUES = ("true", "false")


def _with_value(rows: DataFrame, text: str) -> DataFrame:
    """Add ``v``: the text as one JSON value, NULL unless it is one from start to end.

    Parsing stops after the first value it finds, so the text is put into a list
    with a last element, which is reached only if nothing else follows the value.
    """
    listed = J.elements(F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(',"end"]'))))
    whole = (F.size("listed") == 2) & (J.text(F.get("listed", F.lit(1))) == "end")
    return rows.withColumn("listed", listed).withColumn("v", F.when(whole, F.get("listed", F.lit(0)))).drop("listed")


def _given(v: Column, *keys: str) -> Column:
    """Whether a field is there and not null."""
    field = J.node(v, *keys)
    return field.isNotNull() & ~F.is_variant_null(field)


def _not_object(v: Column, *keys: str) -> Column:
    return _given(v, *keys) & J.entries(v, *keys).isNull()


def _not_array(v: Column, *keys: str) -> Column:
    return _given(v, *keys) & J.elements(v, *keys).isNull()


def _not_a_flag(v: Column, *keys: str) -> Column:
    """Neither a JSON boolean nor one of the two words as text."""
    return _given(v, *keys) & ~F.coalesce(J.text(v, *keys).isin(*PUBLISHED_VALUES), F.lit(False))


# The fields that a build reads from each table's entries, and when they are of the wrong kind.
FIELD_FAULTS = {
    "manifest_nodes": {
        "columns": lambda v: _not_object(v, "columns"),
        "tags": lambda v: _not_array(v, "meta", "tags"),
        "published": lambda v: _not_a_flag(v, "meta", "published"),
    },
    "physical_catalog": {"columns": lambda v: _not_object(v, "columns")},
    "manifest_semantic_models": {
        name: lambda v, name=name: _not_array(v, name) for name in ("entities", "dimensions", "measures")
    },
}


def _faulty_json(table: str, rows: DataFrame) -> DataFrame:
    """Entries with faults: (datasource, entry_id, faults, text)."""
    entry_id, text = ENTRY_COLUMNS[table]
    v = F.col("v")
    readable = J.elements(v) if table == "manifest_parents" else J.entries(v)
    wrong = [F.when(is_wrong(v), F.lit(field)) for field, is_wrong in FIELD_FAULTS.get(table, {}).items()]
    faults = F.when(readable.isNull(), F.array(F.lit(UNREADABLE)))
    faults = faults.otherwise(F.array_compact(F.array(*wrong)) if wrong else F.array().cast("array<string>"))
    entries = rows.select("datasource", F.col(entry_id).alias("entry_id"), F.col(text).alias("text"))
    return _with_value(entries, "text").select("datasource", "entry_id", faults.alias("faults"), "text")


def _faulty_configs(rows: DataFrame) -> DataFrame:
    checked = rows.select("datasource", F.col("path").alias("entry_id"), F.col("content").alias("text")).mapInPandas(
        check_batches, "datasource string, entry_id string, text string, readable boolean"
    )
    faults = F.when(F.col("readable"), F.array().cast("array<string>")).otherwise(F.array(F.lit(UNREADABLE)))
    return checked.select("datasource", "entry_id", faults.alias("faults"), "text")


def quarantine_entries(tables: dict[str, DataFrame]) -> DataFrame:
    """Store the faulty entries of ``tables`` (raw tables by name) and return them as stored.

    (table_name, datasource, entry_id, faults, text): the original text stays
    with its faults.  Malformed text becomes a row here, never an error.
    """
    parts = []
    for name, rows in tables.items():
        found = _faulty_configs(rows) if name == "dataset_configs" else _faulty_json(name, rows)
        found = parse_last(found, ("faults",))  # or the condition moves down and parses every text again for each fault
        parts.append(found.where(F.size("faults") > 0).select(F.lit(name).alias("table_name"), "*"))
    return materialize(reduce(DataFrame.unionByName, parts), "quarantine")


def quarantine_faults(quarantined: DataFrame) -> DataFrame:
    """One row per entry and fault; entries that occur repeatedly count once."""
    return quarantined.select("table_name", "datasource", "entry_id", F.explode("faults").alias("fault")).distinct()


def without_quarantined(rows: DataFrame, table: str, quarantined: DataFrame) -> DataFrame:
    """The rows of a raw table that were not set aside."""
    entry_id, _ = ENTRY_COLUMNS[table]
    out = quarantined.where(F.col("table_name") == table).select("datasource", F.col("entry_id").alias(entry_id)).distinct()
    return rows.join(out, ["datasource", entry_id], "left_anti")


# DuckDB statement over the raw tables, used to test the Spark plan; it covers the JSON tables.
QUARANTINE_JSON_SQL = r"""
WITH entries AS (
    SELECT 'manifest_nodes' AS t, datasource, unique_id AS id, node AS v FROM manifest_nodes
    UNION ALL SELECT 'manifest_sources', datasource, unique_id, source FROM manifest_sources
    UNION ALL SELECT 'manifest_parents', datasource, child_id, parents FROM manifest_parents
    UNION ALL SELECT 'manifest_semantic_models', datasource, unique_id, semantic_model FROM manifest_semantic_models
    UNION ALL SELECT 'physical_catalog', datasource, unique_id, entry FROM physical_catalog
),
kinds AS (
    SELECT t, datasource, id, coalesce(json_valid(v), false) AS ok, CASE WHEN json_valid(v) THEN v END AS v
    FROM entries WHERE datasource IN (SELECT name FROM registry)
),
readable AS (
    SELECT *, ok AND json_type(v) = CASE t WHEN 'manifest_parents' THEN 'ARRAY' ELSE 'OBJECT' END AS good FROM kinds
),
rules(t, field, fault, kind) AS (
    VALUES ('manifest_nodes', '$.columns', 'columns', 'OBJECT'), ('physical_catalog', '$.columns', 'columns', 'OBJECT'),
           ('manifest_nodes', '$.meta.tags', 'tags', 'ARRAY'), ('manifest_semantic_models', '$.entities', 'entities', 'ARRAY'),
           ('manifest_semantic_models', '$.dimensions', 'dimensions', 'ARRAY'),
           ('manifest_semantic_models', '$.measures', 'measures', 'ARRAY')
)
SELECT DISTINCT t AS table_name, datasource, id AS entry_id, 'unreadable' AS fault FROM readable WHERE NOT good
UNION
SELECT r.t, r.datasource, r.id, x.fault FROM readable r JOIN rules x ON x.t = r.t
WHERE good AND coalesce(json_type(json_extract(v, x.field)), 'NULL') NOT IN ('NULL', x.kind)
UNION
SELECT t, datasource, id, 'published' FROM readable
WHERE good AND t = 'manifest_nodes' AND coalesce(json_type(json_extract(v, '$.meta.published')), 'NULL') <> 'NULL'
  AND json_extract_string(v, '$.meta.published') NOT IN ('true', 'false')
"""
