"""Semantic models: the mart, their entities, dimensions and measures, column roles and entity links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.functions import json as J
from dossier.functions.text import is_identifier, or_empty
from dossier.session import materialize

MART_SEMANTIC_MODEL_COLUMNS = (
    "datasource",
    "unique_id",
    "name",
    "table_unique_id",
    "alias",
    "schema_name",
    "database",
    "description",
    "entities_json",
    "dimensions_json",
    "measures_json",
)

LINK_COLUMNS = (
    "from_datasource",
    "from_unique_id",
    "entity_name",
    "from_type",
    "from_column",
    "to_datasource",
    "to_unique_id",
    "to_type",
    "to_column",
)

# Rows of one entity name handled by one join task before the name is split
# across a grid of tasks.
LINK_ROWS_PER_TASK = 4096


def _parsed(models: DataFrame) -> DataFrame:
    v = F.col("v")
    alias = J.text(v, "node_relation", "alias")
    return models.select("datasource", "unique_id", J.parse("semantic_model").alias("v")).select(
        "datasource",
        "unique_id",
        "v",
        F.concat(F.lit("model."), F.col("datasource"), F.lit("."), alias).alias("table_unique_id"),
    )


def mart_semantic_models(models: DataFrame) -> DataFrame:
    """One row per semantic model; ``table_unique_id`` is built as ``model.{datasource}.{alias}``."""
    v = F.col("v")
    return _parsed(models).select(
        "datasource",
        "unique_id",
        J.text(v, "name").alias("name"),
        "table_unique_id",
        J.text(v, "node_relation", "alias").alias("alias"),
        J.text(v, "node_relation", "schema_name").alias("schema_name"),
        J.text(v, "node_relation", "database").alias("database"),
        J.text(v, "description").alias("description"),
        J.subtree_json(v, "entities").alias("entities_json"),
        J.subtree_json(v, "dimensions").alias("dimensions_json"),
        J.subtree_json(v, "measures").alias("measures_json"),
    )


def _members(models: DataFrame, section: str, name_col: str, second: tuple[str, str]) -> DataFrame:
    """Explode one array section; ``expr`` falls back to the name when absent or null."""
    e = F.col("e")
    name = J.text(e, "name")
    exploded = _parsed(models).select(
        "datasource",
        F.col("unique_id").alias("semantic_model_unique_id"),
        "table_unique_id",
        F.explode(J.elements(F.col("v"), section)).alias("e"),
    )
    return exploded.select(
        "datasource",
        "semantic_model_unique_id",
        "table_unique_id",
        name.alias(name_col),
        J.text(e, second[0]).alias(second[1]),
        F.coalesce(J.text(e, "expr"), name).alias("expr"),
        or_empty(J.text(e, "description")).alias("description"),
    )


def semantic_entities(models: DataFrame) -> DataFrame:
    """One row per element of a model's entities array."""
    return _members(models, "entities", "entity_name", ("type", "entity_type"))


def semantic_dimensions(models: DataFrame) -> DataFrame:
    """One row per element of a model's dimensions array."""
    return _members(models, "dimensions", "dimension_name", ("type", "dimension_type"))


def semantic_measures(models: DataFrame) -> DataFrame:
    """One row per element of a model's measures array; ``agg`` is a label, never evaluated."""
    return _members(models, "measures", "measure_name", ("agg", "agg"))


def _column_of(expr: Column) -> Column:
    return F.when(is_identifier(expr), expr)


def mart_column_semantics(models: DataFrame) -> DataFrame:
    """Entities, dimensions and measures stacked, tied to a column when ``expr`` is a plain identifier."""

    def marked(section: str, role: str) -> Column:
        return F.transform(J.elements(F.col("v"), section), lambda e: F.struct(F.lit(role).alias("role"), e.alias("e")))

    members = F.array(marked("entities", "entity"), marked("dimensions", "dimension"), marked("measures", "measure"))
    stacked = _parsed(models).select(
        "datasource", "table_unique_id", F.explode(F.flatten(F.filter(members, lambda m: m.isNotNull()))).alias("m")
    )
    e, role = F.col("m.e"), F.col("m.role")
    name = J.text(e, "name")
    return stacked.select(
        "datasource",
        F.col("table_unique_id").alias("unique_id"),
        _column_of(F.coalesce(J.text(e, "expr"), name)).alias("column_name"),
        role.alias("semantic_role"),
        name.alias("semantic_name"),
        F.when(role != "measure", J.text(e, "type")).alias("semantic_type"),
        F.when(role == "measure", J.text(e, "agg")).alias("agg"),
        or_empty(J.text(e, "description")).alias("description"),
    )


def _row_hash(*cols: str) -> Column:
    return F.xxhash64(*[F.col(c) for c in cols])


def mart_entity_links(entities: DataFrame) -> DataFrame:
    """Ordered pairs of entity rows with the same name on different (datasource, table) pairs.

    Both directions appear and nothing is de-duplicated, so a name shared by
    n tables yields n(n-1) rows.  That output is quadratic in the size of a
    name's group, so a large group is split over a k-by-k grid of join tasks:
    each row takes a fixed cell coordinate from a hash of its values on one
    side and is copied to all k cells on the other, and every pair meets in
    exactly one cell.  Small groups use k = 1 and are joined as they are.
    The entity rows are stored once, so the models are parsed only once.
    """
    named = entities.where(F.col("entity_name").isNotNull()).select(
        "datasource", "table_unique_id", "entity_name", "entity_type", "expr"
    )
    named = materialize(named, "entity-rows")
    sizes = named.groupBy("entity_name").agg(F.count(F.lit(1)).alias("group_rows"))
    splits = F.greatest(F.lit(1), F.ceil(F.col("group_rows") / F.lit(LINK_ROWS_PER_TASK)).cast("int"))
    sized = named.join(sizes, "entity_name").select(
        "*",
        splits.alias("k"),
        F.pmod(_row_hash("datasource", "table_unique_id", "entity_type", "expr"), splits).alias("cell"),
    )
    every_cell = F.explode(F.sequence(F.lit(0), F.col("k") - 1))
    left = sized.select(
        F.col("entity_name"),
        F.col("cell").alias("row_cell"),
        every_cell.alias("col_cell"),
        F.col("datasource").alias("from_datasource"),
        F.col("table_unique_id").alias("from_unique_id"),
        F.col("entity_type").alias("from_type"),
        F.col("expr").alias("from_column"),
    )
    right = sized.select(
        F.col("entity_name"),
        every_cell.alias("row_cell"),
        F.col("cell").alias("col_cell"),
        F.col("datasource").alias("to_datasource"),
        F.col("table_unique_id").alias("to_unique_id"),
        F.col("entity_type").alias("to_type"),
        F.col("expr").alias("to_column"),
    )
    pairs = left.join(right, ["entity_name", "row_cell", "col_cell"])
    same_table = (F.col("from_datasource") == F.col("to_datasource")) & F.col("from_unique_id").eqNullSafe(
        F.col("to_unique_id")
    )
    return pairs.where(~same_table).select(*LINK_COLUMNS)


def shared_entities(entities: DataFrame) -> DataFrame:
    """Per entity name: tables sharing it, their datasources, entity rows, and the links they create.

    Links are counted without forming them: with m rows per (datasource,
    table) group and n rows in all, the ordered cross-table pairs number
    n*n - sum(m*m).
    """
    named = entities.where(F.col("entity_name").isNotNull())
    per_table = named.groupBy("entity_name", "datasource", "table_unique_id").agg(
        F.count(F.lit(1)).alias("m")
    )
    per_name = per_table.groupBy("entity_name").agg(
        F.count(F.lit(1)).alias("tables"),
        F.countDistinct("datasource").alias("datasources"),
        F.sum("m").alias("entity_rows"),
        F.sum(F.col("m") * F.col("m")).alias("same_table_pairs"),
    )
    return per_name.select(
        "entity_name",
        F.col("tables").cast("bigint").alias("tables"),
        F.col("datasources").cast("bigint").alias("datasources"),
        F.col("entity_rows").cast("bigint").alias("entity_rows"),
        (F.col("entity_rows") * F.col("entity_rows") - F.col("same_table_pairs")).cast("bigint").alias("links"),
    )


def dangling_semantic_tables(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Semantic models whose built table id is NULL or names no node of their datasource."""
    semantic = mart_semantic_models(models).select(
        "datasource", "unique_id", "name", "alias", "table_unique_id"
    )
    node_ids = nodes.select("datasource", F.col("unique_id").alias("table_unique_id"))
    return semantic.join(node_ids, ["datasource", "table_unique_id"], "left_anti").select(
        "datasource", "unique_id", "name", "alias", "table_unique_id"
    )


# DuckDB statements over the raw tables, used to test the Spark plans.
_MODELS_CTE = r"""
models AS (
    SELECT
        datasource,
        unique_id,
        semantic_model AS v,
        'model.' || datasource || '.' || json_extract_string(semantic_model, '$.node_relation.alias')
            AS table_unique_id
    FROM manifest_semantic_models
    WHERE datasource IN (SELECT name FROM registry)
)
"""


def _members_sql(section: str, name_col: str, second_field: str, second_col: str) -> str:
    return (
        "WITH"
        + _MODELS_CTE
        + f"""
SELECT
    m.datasource,
    m.unique_id AS semantic_model_unique_id,
    m.table_unique_id,
    json_extract_string(e.value, '$.name') AS {name_col},
    json_extract_string(e.value, '$.{second_field}') AS {second_col},
    coalesce(json_extract_string(e.value, '$.expr'), json_extract_string(e.value, '$.name')) AS expr,
    coalesce(json_extract_string(e.value, '$.description'), '') AS description
FROM models m, json_each(json_extract(m.v, '$.{section}')) e
WHERE json_type(json_extract(m.v, '$.{section}')) = 'ARRAY'
"""
    )


MART_SEMANTIC_MODELS_SQL = (
    "WITH"
    + _MODELS_CTE
    + r"""
SELECT
    datasource,
    unique_id,
    json_extract_string(v, '$.name') AS name,
    table_unique_id,
    json_extract_string(v, '$.node_relation.alias') AS alias,
    json_extract_string(v, '$.node_relation.schema_name') AS schema_name,
    json_extract_string(v, '$.node_relation.database') AS database,
    json_extract_string(v, '$.description') AS description,
    CAST(json_extract(v, '$.entities') AS VARCHAR) AS entities_json,
    CAST(json_extract(v, '$.dimensions') AS VARCHAR) AS dimensions_json,
    CAST(json_extract(v, '$.measures') AS VARCHAR) AS measures_json
FROM models
"""
)

SEMANTIC_ENTITIES_SQL = _members_sql("entities", "entity_name", "type", "entity_type")
SEMANTIC_DIMENSIONS_SQL = _members_sql("dimensions", "dimension_name", "type", "dimension_type")
SEMANTIC_MEASURES_SQL = _members_sql("measures", "measure_name", "agg", "agg")

DANGLING_SEMANTIC_TABLES_SQL = (
    "WITH"
    + _MODELS_CTE
    + r"""
SELECT m.datasource, m.unique_id, json_extract_string(m.v, '$.name') AS name,
       json_extract_string(m.v, '$.node_relation.alias') AS alias, m.table_unique_id
FROM models m
WHERE m.table_unique_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM manifest_nodes n
                  WHERE n.datasource = m.datasource AND n.unique_id = m.table_unique_id)
"""
)
