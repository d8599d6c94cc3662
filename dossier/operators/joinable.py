"""Which tables can be joined: groups tied together by shared entities, and keys whose types disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.functions.text import ascii_upper
from dossier.operators.columns import COLUMN_KEYS
from dossier.operators.components import connected_components
from dossier.session import materialize


def joinable_table_groups(entities: DataFrame) -> DataFrame:
    """Tables that can be joined with each other, directly or through other tables, by entities of one name.

    Tables and entity names are the nodes of one graph and each entity row is a
    link, so a name that very many tables share costs one link a table, never
    one a pair of tables.  Tables sort before names: the smallest node of a
    component is its first table by datasource and id, and names the group.
    """
    rows = materialize(
        entities.where(F.col("table_unique_id").isNotNull())
        .select("datasource", "table_unique_id", "entity_name")
        .distinct(),
        "table-entities",
    )
    table = F.struct(F.lit(0).alias("kind"), F.col("datasource").alias("first"), F.col("table_unique_id").alias("second"))
    name = F.struct(F.lit(1).alias("kind"), F.col("entity_name").alias("first"), F.lit("").alias("second"))
    # A row without an entity name ties its table to itself only.
    links = rows.select(table.alias("a"), F.when(F.col("entity_name").isNull(), table).otherwise(name).alias("b"))
    grouped = materialize(connected_components(links).where("node.kind = 0"), "table-groups")
    sizes = materialize(grouped.groupBy("component").agg(F.count(F.lit(1)).alias("group_tables")), "group-sizes")
    return grouped.join(sizes, "component").select(
        F.col("node.first").alias("datasource"),
        F.col("node.second").alias("table_unique_id"),
        F.col("component.first").alias("group_datasource"),
        F.col("component.second").alias("group_table_id"),
        "group_tables",
    )


def join_key_type_conflicts(column_semantics: DataFrame, columns: DataFrame) -> DataFrame:
    """Entities whose key columns have several data types: one row per entity and type.

    Types are compared with ASCII letters in upper case; columns without a type
    are left out, and a column that declares an entity twice counts once.
    """
    keys = (
        column_semantics.where("semantic_role = 'entity' AND column_name IS NOT NULL AND semantic_name IS NOT NULL")
        .select(*COLUMN_KEYS, F.col("semantic_name").alias("entity_name"))
        .distinct()
    )
    typed = columns.select(*COLUMN_KEYS, ascii_upper(F.col("data_type")).alias("data_type")).where("data_type <> ''")
    per_type = (
        keys.join(typed.distinct(), COLUMN_KEYS)
        .groupBy("entity_name", "data_type")
        .agg(F.count(F.lit(1)).alias("key_columns"), F.countDistinct("datasource").alias("datasources"))
    )
    per_type = materialize(per_type, "key-types")
    mixed = per_type.groupBy("entity_name").agg(F.count(F.lit(1)).alias("types")).where("types > 1")
    return per_type.join(mixed.select("entity_name"), "entity_name", "left_semi")


# DuckDB statement over the raw tables, used to test the Spark plan.
JOINABLE_TABLE_GROUPS_SQL = r"""
WITH RECURSIVE models AS (
    SELECT datasource, semantic_model AS v,
           'model.' || datasource || '.' || json_extract_string(semantic_model, '$.node_relation.alias') AS table_unique_id
    FROM manifest_semantic_models
    WHERE datasource IN (SELECT name FROM registry)
),
rows AS (
    SELECT DISTINCT m.datasource, m.table_unique_id, json_extract_string(e.value, '$.name') AS entity_name
    FROM models m, json_each(json_extract(m.v, '$.entities')) e
    WHERE json_type(json_extract(m.v, '$.entities')) = 'ARRAY' AND m.table_unique_id IS NOT NULL
),
-- Names reachable from a name through tables; two names meet in every table that has both.
steps AS (
    SELECT DISTINCT a.entity_name AS x, b.entity_name AS y
    FROM rows a JOIN rows b USING (datasource, table_unique_id)
    WHERE a.entity_name IS NOT NULL AND b.entity_name IS NOT NULL
),
reach(x, y) AS (
    SELECT x, y FROM steps UNION SELECT r.x, s.y FROM reach r JOIN steps s ON s.x = r.y
),
named AS (
    SELECT r.x AS entity_name, min((t.datasource, t.table_unique_id)) AS head
    FROM reach r JOIN rows t ON t.entity_name = r.y GROUP BY r.x
),
labelled AS (
    SELECT r.datasource, r.table_unique_id,
           coalesce(min(n.head), (r.datasource, r.table_unique_id)) AS head
    FROM rows r LEFT JOIN named n USING (entity_name)
    GROUP BY r.datasource, r.table_unique_id
)
SELECT datasource, table_unique_id, head[1] AS group_datasource, head[2] AS group_table_id,
       count(*) OVER (PARTITION BY head) AS group_tables
FROM labelled
"""
