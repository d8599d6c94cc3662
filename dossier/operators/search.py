"""Search entries for published models and their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.functions import json as J
from dossier.functions.text import or_empty, words

PUBLISHED_MODEL_COLUMNS = (
    "datasource",
    "unique_id",
    "name",
    "schema_name",
    "title",
    "description",
    "license",
    "license_url",
    "source_url",
    "tags_json",
    "node_index",
)

SEARCH_COLUMNS = (
    "entry_type",
    "datasource",
    "schema_name",
    "table_name",
    "table_title",
    "column_name",
    "description",
    "search_text",
    "href",
)


def published_models(mart_nodes: DataFrame) -> DataFrame:
    """Nodes of resource type exactly 'model' that are published; index numbers keep their gaps."""
    return mart_nodes.where((F.col("resource_type") == "model") & F.col("is_published"))


def tag_text(tags_json: F.Column) -> F.Column:
    """Non-null tags joined by single spaces in array order; NULL when none or not an array."""
    tags = F.filter(
        F.transform(J.elements(J.parse(tags_json)), lambda e: J.text(e)), lambda t: t.isNotNull()
    )
    return F.when(F.size(tags) > 0, F.array_join(tags, " "))


def tags_text(published: DataFrame) -> DataFrame:
    """(datasource, unique_id, tags_text) for published models with at least one tag."""
    return published.select("datasource", "unique_id", tag_text(F.col("tags_json")).alias("tags_text")).where(
        F.col("tags_text").isNotNull()
    )


def _href(datasource: F.Column, schema_name: F.Column, name: F.Column) -> F.Column:
    return F.concat(F.lit("/datasets/"), datasource, F.lit("/"), schema_name, F.lit("/"), name)


def _spaced(*parts: F.Column) -> F.Column:
    return F.concat_ws(" ", *[or_empty(p) for p in parts])


def table_search_entries(published: DataFrame) -> DataFrame:
    """One entry per published model: name words, title, description and tags."""
    return published.select(
        F.lit("table").alias("entry_type"),
        "datasource",
        "schema_name",
        F.col("name").alias("table_name"),
        F.col("title").alias("table_title"),
        F.lit(None).cast("string").alias("column_name"),
        "description",
        _spaced(words(F.col("name")), F.col("title"), F.col("description"), tag_text(F.col("tags_json"))).alias(
            "search_text"
        ),
        _href(F.col("datasource"), F.col("schema_name"), F.col("name")).alias("href"),
    )


def column_search_entries(columns: DataFrame, published: DataFrame) -> DataFrame:
    """One entry per column of a published model, linking to the model's page."""
    models = published.select(
        "datasource",
        "unique_id",
        F.col("schema_name").alias("model_schema"),
        F.col("name").alias("model_name"),
        F.col("title").alias("model_title"),
    )
    joined = columns.select(
        "datasource", "unique_id", "column_name", "title", "description"
    ).join(models, ["datasource", "unique_id"])
    return joined.select(
        F.lit("column").alias("entry_type"),
        "datasource",
        F.col("model_schema").alias("schema_name"),
        F.col("model_name").alias("table_name"),
        F.col("model_title").alias("table_title"),
        "column_name",
        "description",
        _spaced(words(F.col("column_name")), F.col("title"), F.col("description"), words(F.col("model_name"))).alias(
            "search_text"
        ),
        _href(F.col("datasource"), F.col("model_schema"), F.col("model_name")).alias("href"),
    )


def mart_search_entries(columns: DataFrame, published: DataFrame) -> DataFrame:
    """Table entries followed by column entries, not de-duplicated."""
    return table_search_entries(published).unionByName(column_search_entries(columns, published))
