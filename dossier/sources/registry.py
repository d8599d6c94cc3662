"""The registry of datasources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def registered_datasources(registry: DataFrame) -> DataFrame:
    """One row per distinct registry name, with one of its stored descriptions."""
    return registry.groupBy(F.col("name").alias("datasource")).agg(F.min("description").alias("description"))


# DuckDB statement of the registered-datasource list, used to test the Spark plan.
REGISTERED_DATASOURCES_SQL = r"""
SELECT name AS datasource, min(description) AS description FROM registry GROUP BY name
"""
