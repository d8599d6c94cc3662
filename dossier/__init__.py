"""dossier: a Spark-native builder for a metadata catalog spanning many dbt datasets.

Each dataset ("datasource") contributes a TOML config, a dbt manifest and a dbt
catalog, split into one row per top-level entry.  The operators in this package
turn those rows into catalog tables (datasets, schemas, nodes, columns, sources,
lineage, semantic roles, joinable entities and search entries), serving
projections for a web catalog, and audit reports, all as DataFrame plans that
Spark distributes.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
