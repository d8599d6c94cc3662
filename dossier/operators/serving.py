"""Serving projections for the web catalog, replace-by-key snapshots and the SQL sync.

The serving database holds five tables.  A sync clears all five, then inserts
the current snapshot with INSERT OR REPLACE, so the table keeps the last row
per key in serving order.  ``replace_*`` computes that final content as a
distributed aggregation; ``sync_statements`` renders the SQL text; and
``sync_serving`` writes the snapshot through JDBC.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.functions import json as J
from dossier.functions.text import id_part, or_empty, sql_integer, sql_literal
from dossier.session import materialize

log = logging.getLogger(__name__)

SERVING_TABLES = (
    "catalog_datasets",
    "catalog_schemas",
    "catalog_nodes",
    "catalog_columns",
    "catalog_column_semantics",
)

# Integer-valued serving columns, written as bare numbers in SQL text.
INTEGER_COLUMNS = frozenset({"is_published", "node_index", "column_index"})

# Most statements sent in one request to the serving database.
STATEMENTS_PER_REQUEST = 200

# Columns of the serving column-semantics table, for clearing it when its mart is absent.
SERVING_COLUMN_SEMANTICS_SCHEMA = (
    "id string, datasource string, unique_id string, column_name string, "
    "semantic_role string, semantic_name string, semantic_type string, agg string"
)


def serving_tags(tags_json: Column) -> Column:
    """Tags as JSON text of the same value; NULL for SQL NULL or JSON null."""
    text = J.canonical(tags_json)
    return F.when(text != "null", text)


def serving_datasets(datasets: DataFrame) -> DataFrame:
    return datasets.select(
        "datasource",
        "title",
        "description",
        "cover",
        "ducklake_url",
        "repository_url",
        "schedule",
        serving_tags(F.col("tags_json")).alias("tags"),
        "dbt_version",
        "dbt_generated_at",
    )


def serving_schemas(schemas: DataFrame) -> DataFrame:
    return schemas.select(
        F.concat(F.col("datasource"), F.lit("/"), F.col("schema_name")).alias("id"),
        "datasource",
        "schema_name",
        or_empty(F.col("title")).alias("title"),
    )


def serving_nodes(nodes: DataFrame) -> DataFrame:
    """Model nodes, published or not.

    Unpublished models are exported too, compiled SQL included, so the web
    catalog can show every model of a dataset.
    """
    models = nodes.where(F.col("resource_type") == "model")
    return models.select(
        "unique_id",
        "datasource",
        "resource_type",
        "name",
        "schema_name",
        "database",
        or_empty(F.col("description")).alias("description"),
        "materialized",
        or_empty(F.col("title")).alias("title"),
        "license",
        "license_url",
        "source_url",
        F.when(F.col("is_published"), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("is_published"),
        serving_tags(F.col("tags_json")).alias("tags"),
        "compiled_code",
        "file_path",
        F.coalesce(F.col("node_index"), F.lit(0)).cast("int").alias("node_index"),
    )


def serving_columns(columns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Columns of model nodes (published or not)."""
    models = nodes.where(F.col("resource_type") == "model").select("datasource", "unique_id")
    kept = columns.join(models, ["datasource", "unique_id"], "left_semi")
    return kept.select(
        F.concat(F.col("unique_id"), F.lit("/"), F.col("column_name")).alias("id"),
        "datasource",
        "unique_id",
        "table_name",
        "column_name",
        "title",
        or_empty(F.col("description")).alias("description"),
        "data_type",
        F.coalesce(F.col("column_index"), F.lit(0)).cast("int").alias("column_index"),
    )


def serving_column_semantics(semantics: DataFrame) -> DataFrame:
    """Every column-semantics row with id ``unique_id/column_name/role/name``, '_' for a NULL part."""
    sid = F.concat_ws(
        "/",
        id_part(F.col("unique_id")),
        id_part(F.col("column_name")),
        id_part(F.col("semantic_role")),
        id_part(F.col("semantic_name")),
    )
    return semantics.select(
        sid.alias("id"),
        "datasource",
        "unique_id",
        "column_name",
        "semantic_role",
        "semantic_name",
        "semantic_type",
        "agg",
    )


def _nulls_last(name: str) -> list[Column]:
    return [F.col(name).isNull(), F.col(name)]


# Serving order of each table: rows are inserted in this order, so for each key
# the last one in it remains.
SERVING_ORDER: Mapping[str, tuple[str, Sequence[str]]] = {
    "catalog_datasets": ("datasource", ("datasource",)),
    "catalog_schemas": ("id", ("datasource", "schema_name")),
    "catalog_nodes": ("unique_id", ("datasource", "node_index")),
    "catalog_columns": ("id", ("datasource", "column_index", "id")),
    "catalog_column_semantics": ("id", ("datasource", "unique_id", "column_name", "id")),
}


def _order_key(table: str, df: DataFrame) -> list[Column]:
    _, order = SERVING_ORDER[table]
    cols: list[Column] = []
    for name in order:
        if table == "catalog_column_semantics" and name == "column_name":
            cols.extend(_nulls_last(name))
        else:
            cols.append(F.col(name))
    # Column semantics can still be tied; NULL comes first.
    if table == "catalog_column_semantics":
        cols.extend(F.col(c) for c in ("semantic_type", "agg") if c not in order)
    return cols


def replace_by_key(df: DataFrame, table: str) -> DataFrame:
    """The table's content after inserting ``df`` in serving order with last-wins per key.

    A grouped ``max_by`` over the serving order: partial aggregation keeps
    the shuffle to one row per key and map task.
    """
    key, _ = SERVING_ORDER[table]
    row = F.struct(*[F.col(c) for c in df.columns])
    rank = F.struct(*_order_key(table, df))
    return (
        df.groupBy(F.col(key).alias("_key"))
        .agg(F.max_by(row, rank).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in df.columns])
    )


def serving_order(df: DataFrame, table: str) -> list[Column]:
    """Sort expressions for inserting ``df`` into ``table``."""
    return _order_key(table, df)


def insert_statements(df: DataFrame, table: str) -> DataFrame:
    """(table_name, phase, statement) with one ``INSERT OR REPLACE`` per row of ``df``."""
    names = ", ".join(df.columns)
    values = [
        sql_integer(F.col(c)) if c in INTEGER_COLUMNS else sql_literal(F.col(c).cast("string"))
        for c in df.columns
    ]
    statement = F.concat(
        F.lit(f"INSERT OR REPLACE INTO {table} ({names}) VALUES ("),
        F.concat_ws(", ", *values),
        F.lit(");"),
    )
    return df.select(F.lit(table).alias("table_name"), F.lit("insert").alias("phase"), statement.alias("statement"))


def delete_statements(spark) -> DataFrame:
    """One ``DELETE FROM`` per serving table."""
    rows = [(t, "delete", f"DELETE FROM {t};") for t in SERVING_TABLES]
    return spark.createDataFrame(rows, "table_name string, phase string, statement string")


def sync_statements(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The full dry-run script: five deletes, then the inserts of each serving table."""
    first = next(iter(tables.values()))
    out = delete_statements(first.sparkSession)
    for table in SERVING_TABLES:
        out = out.unionByName(insert_statements(tables[table], table))
    return out


def write_sync_script(tables: Mapping[str, DataFrame], path: str, parallelism: int = 4) -> None:
    """Write the dry-run script as text: ``00-delete`` first, then one folder per table in serving order.

    Each folder is range-sorted, so reading its part files in name order gives
    the statements in serving order.  The folders are independent and are
    written up to ``parallelism`` Spark jobs at a time.
    """
    deletes = delete_statements(next(iter(tables.values())).sparkSession).coalesce(1)
    parts = {"00-delete": deletes.select("statement")}
    for i, table in enumerate(SERVING_TABLES, start=1):
        df = tables[table]
        ordered = df.sort(*serving_order(df, table))
        parts[f"{i:02d}-{table}"] = insert_statements(ordered, table).select("statement")

    def write(folder: str) -> None:
        parts[folder].write.mode("errorifexists").text(f"{path}/{folder}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for future in [pool.submit(write, folder) for folder in parts]:
            future.result()


def serving_tables_from_marts(marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The five serving tables projected from stored catalog marts (as ``publish.read_marts`` returns them)."""
    return {
        "catalog_datasets": serving_datasets(marts["mart_datasets"]),
        "catalog_schemas": serving_schemas(marts["mart_schemas"]),
        "catalog_nodes": serving_nodes(marts["mart_nodes"]),
        "catalog_columns": serving_columns(marts["mart_columns"], marts["mart_nodes"]),
        "catalog_column_semantics": serving_column_semantics(marts["mart_column_semantics"]),
    }


def sync_serving(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = STATEMENTS_PER_REQUEST,
    max_connections: int = 8,
) -> DataFrame:
    """Replace the five serving tables of a JDBC database with the current snapshot.

    Meant for databases that Spark has a dialect for (PostgreSQL, MySQL, SQL
    Server and others), where clearing keeps a table's definition; elsewhere Spark
    may drop and recreate the table.

    Each table is reduced to its final content (last row per key).  All five
    tables are cleared first, so rows of a datasource that left the input
    disappear; then each is loaded in batches of ``batch_size`` rows, with at
    most ``max_connections`` concurrent writers.  Values are bound as
    parameters, so text holding ';', quotes or '--' arrives unchanged, and a
    second run leaves the same contents.  A column-semantics table that is
    absent from ``tables`` is cleared and left empty, with a warning.
    Returns (table_name, row_count) as read back from the database.
    """
    props = dict(properties or {})
    spark = next(iter(tables.values())).sparkSession
    finals: dict[str, DataFrame] = {}
    for table in SERVING_TABLES:
        df = tables.get(table)
        if df is None:
            if table != "catalog_column_semantics":
                raise KeyError(f"serving table {table} is missing")
            log.warning("no column semantics to sync; %s is left empty", table)
            df = spark.createDataFrame([], SERVING_COLUMN_SEMANTICS_SCHEMA)
        # Stored first: the few writers below would otherwise compute the rows too.
        finals[table] = materialize(replace_by_key(df, table), f"final-{table}")
    for table, final in finals.items():
        cleared = spark.createDataFrame([], final.schema)
        cleared.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=props)
    for table, final in finals.items():
        final.coalesce(max_connections).write.mode("append").option("batchsize", str(batch_size)).jdbc(
            url, table, properties=props
        )
    rows = [(table, spark.read.jdbc(url, table, properties=props).count()) for table in SERVING_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
