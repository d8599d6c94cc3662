"""Audit of the storage listing against the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Artifact kinds and the path each has below its datasource folder.
ARTIFACT_SUFFIXES = {"manifest": "/dbt/manifest.json", "catalog": "/dbt/catalog.json", "meta": "/dataset.toml"}


def listed_artifacts(files: DataFrame) -> DataFrame:
    """(datasource, kind) of each artifact the listing holds; an empty config is not listed."""
    datasource = F.substring_index(F.col("path"), "/", 1)
    kind = F.lit(None).cast("string")
    for name, suffix in ARTIFACT_SUFFIXES.items():
        kind = F.when(F.col("path") == F.concat(datasource, F.lit(suffix)), F.lit(name)).otherwise(kind)
    tagged = files.select(datasource.alias("datasource"), kind.alias("kind"), "size_bytes")
    usable = F.col("kind").isNotNull() & ~((F.col("kind") == "meta") & (F.col("size_bytes") == 0))
    return tagged.where(usable).select("datasource", "kind").distinct()


def audit_artifacts(registry: DataFrame, files: DataFrame) -> DataFrame:
    """(datasource, kind, status): 'ok', 'missing' for expected but unlisted, 'stale' for unregistered."""
    kinds = F.array(*[F.lit(k) for k in ARTIFACT_SUFFIXES])
    expected = (
        registry.select(F.col("name").alias("datasource"))
        .distinct()
        .select("datasource", F.explode(kinds).alias("kind"), F.lit(True).alias("expected"))
    )
    listed = listed_artifacts(files).select("datasource", "kind", F.lit(True).alias("listed"))
    both = expected.join(listed, ["datasource", "kind"], "full_outer")
    status = (
        F.when(F.col("expected") & F.col("listed"), F.lit("ok"))
        .when(F.col("expected"), F.lit("missing"))
        .otherwise(F.lit("stale"))
    )
    return both.select("datasource", "kind", status.alias("status"))


# DuckDB statement of the artifact audit over the raw tables, used to test the Spark plan.
AUDIT_ARTIFACTS_SQL = r"""
WITH expected AS (
    SELECT DISTINCT r.name AS datasource, k.kind
    FROM registry r, (VALUES ('manifest'), ('catalog'), ('meta')) k(kind)
),
listed AS (
    SELECT DISTINCT split_part(path, '/', 1) AS datasource,
        CASE
            WHEN path = split_part(path, '/', 1) || '/dbt/manifest.json' THEN 'manifest'
            WHEN path = split_part(path, '/', 1) || '/dbt/catalog.json' THEN 'catalog'
            WHEN path = split_part(path, '/', 1) || '/dataset.toml' AND size_bytes <> 0 THEN 'meta'
        END AS kind
    FROM artifact_files
)
SELECT coalesce(e.datasource, l.datasource) AS datasource, coalesce(e.kind, l.kind) AS kind,
       CASE WHEN e.kind IS NOT NULL AND l.kind IS NOT NULL THEN 'ok'
            WHEN e.kind IS NOT NULL THEN 'missing' ELSE 'stale' END AS status
FROM expected e
FULL OUTER JOIN (SELECT * FROM listed WHERE kind IS NOT NULL) l
    ON e.datasource = l.datasource AND e.kind = l.kind
"""
