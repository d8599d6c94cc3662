"""Dataset-level marts: one row per dataset, and the schemas its config declares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.functions import json as J

MART_DATASET_COLUMNS = (
    "datasource",
    "title",
    "description",
    "cover",
    "ducklake_url",
    "repository_url",
    "schedule",
    "tags_json",
    "license",
    "license_url",
    "source_url",
    "schemas_json",
    "dbt_version",
    "dbt_generated_at",
    "dbt_invocation_id",
    "readme",
)


def run_metadata(manifests: DataFrame) -> DataFrame:
    """(datasource, dbt_version, generated_at, invocation_id) from each manifest's metadata.

    NULL when the section is NULL, not an object, or lacks the field;
    ``generated_at`` keeps its original text.
    """
    m = F.col("m")
    return manifests.select("datasource", J.parse("metadata").alias("m")).select(
        "datasource",
        J.text(m, "dbt_version").alias("dbt_version"),
        J.text(m, "generated_at").alias("generated_at"),
        J.text(m, "invocation_id").alias("invocation_id"),
    )


def mart_datasets(metas: DataFrame, manifests: DataFrame) -> DataFrame:
    """One row per meta record with the dbt run metadata of its manifest (left join)."""
    run = run_metadata(manifests)
    return metas.join(run, "datasource", "left").select(
        *[F.col(c) for c in MART_DATASET_COLUMNS[:12]],
        F.col("dbt_version"),
        F.col("generated_at").alias("dbt_generated_at"),
        F.col("invocation_id").alias("dbt_invocation_id"),
        F.lit(None).cast("string").alias("readme"),
    )


def declared_schemas(metas: DataFrame) -> DataFrame:
    """(datasource, schema_name, entry): each key of a meta record's schemas object."""
    return metas.select(
        "datasource", F.explode(J.entries(J.parse("schemas_json"))).alias("schema_name", "entry")
    )


def mart_schemas(metas: DataFrame) -> DataFrame:
    """One row per declared schema with its title (NULL when absent)."""
    return declared_schemas(metas).select(
        "datasource", "schema_name", J.text(F.col("entry"), "title").alias("title")
    )
