"""Declared schemas of the catalog's raw input tables and a typed reader.

Every table is read with its schema spelled out, never inferred: the JSON
columns stay text until an operator parses the one section it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

INPUT_SCHEMAS: dict[str, T.StructType] = {
    # the list of registered datasources
    "registry": T.StructType([T.StructField("name", S), T.StructField("description", S)]),
    # one row per {datasource}/dataset.toml in storage, with its raw TOML text
    "dataset_configs": T.StructType(
        [
            T.StructField("datasource", S),
            T.StructField("path", S),
            T.StructField("content", S),
            T.StructField("modified_at", T.TimestampType()),
        ]
    ),
    # the manifest's metadata section, one row per manifest
    "manifests": T.StructType([T.StructField("datasource", S), T.StructField("metadata", S)]),
    # one row per key of the manifest's nodes object
    "manifest_nodes": T.StructType(
        [T.StructField("datasource", S), T.StructField("unique_id", S), T.StructField("node", S)]
    ),
    # one row per key of the manifest's sources object
    "manifest_sources": T.StructType(
        [T.StructField("datasource", S), T.StructField("unique_id", S), T.StructField("source", S)]
    ),
    # one row per key of the manifest's parent_map
    "manifest_parents": T.StructType(
        [T.StructField("datasource", S), T.StructField("child_id", S), T.StructField("parents", S)]
    ),
    # one row per key of the manifest's semantic_models object
    "manifest_semantic_models": T.StructType(
        [
            T.StructField("datasource", S),
            T.StructField("unique_id", S),
            T.StructField("semantic_model", S),
        ]
    ),
    # one row per key of the dbt catalog's nodes object
    "physical_catalog": T.StructType(
        [T.StructField("datasource", S), T.StructField("unique_id", S), T.StructField("entry", S)]
    ),
    # one row per result of a datasource's last run
    "run_results": T.StructType(
        [T.StructField("datasource", S), T.StructField("unique_id", S), T.StructField("result", S)]
    ),
    # one row per element of the lists in a semantic manifest: semantic models and metrics
    "semantic_manifest": T.StructType(
        [T.StructField("datasource", S), T.StructField("section", S), T.StructField("name", S), T.StructField("element", S)]
    ),
    # the storage listing
    "artifact_files": T.StructType(
        [
            T.StructField("path", S),
            T.StructField("size_bytes", T.LongType()),
            T.StructField("modified_at", T.TimestampType()),
        ]
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of one input table under a base folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw input table from ``{base}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(base, name))
