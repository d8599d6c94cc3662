"""The raw inputs of one catalog build, restricted to registered datasources."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.sources.tables import read_table


def keep_registered(df: DataFrame, registry: DataFrame, column: str = "datasource") -> DataFrame:
    """Rows whose datasource is a registry name (exact match).

    A semi join: repeated registry rows cannot repeat data rows.  The planner
    broadcasts the registry when its measured size is small and otherwise
    shuffles, with skewed datasources split at run time.
    """
    names = registry.select(F.col("name").alias(column))
    return df.join(names, on=column, how="left_semi")


def parse_last(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The same rows, with ``columns`` out of reach of conditions that would run before df's own filters.

    Otherwise a condition on a parsed value moves below the registry filter,
    and a malformed row of an unregistered datasource fails the job.  Conditions
    do not move below a projection that depends on where a row is processed.
    """
    here = F.spark_partition_id() >= 0  # always true
    return df.withColumns({c: F.when(here, F.col(c)) for c in columns if c in df.columns})


# The columns that hold JSON text.
JSON_COLUMNS = ("metadata", "node", "source", "parents", "semantic_model", "entry", "result", "element")


class CatalogInputs:
    """Typed readers for the tables of one storage root.

    ``registry``, ``all_*`` and ``artifact_files`` are the tables as stored;
    every other attribute holds only rows of registered datasources.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def _registered(self, name: str) -> DataFrame:
        return parse_last(keep_registered(self._read(name), self.registry), JSON_COLUMNS)

    @cached_property
    def registry(self) -> DataFrame:
        return self._read("registry")

    @cached_property
    def all_dataset_configs(self) -> DataFrame:
        return self._read("dataset_configs")

    @cached_property
    def artifact_files(self) -> DataFrame:
        return self._read("artifact_files")

    @cached_property
    def dataset_configs(self) -> DataFrame:
        return self._registered("dataset_configs")

    @cached_property
    def manifests(self) -> DataFrame:
        return self._registered("manifests")

    @cached_property
    def all_manifest_nodes(self) -> DataFrame:
        return self._read("manifest_nodes")

    @cached_property
    def manifest_nodes(self) -> DataFrame:
        return self._registered("manifest_nodes")

    @cached_property
    def manifest_sources(self) -> DataFrame:
        return self._registered("manifest_sources")

    @cached_property
    def manifest_parents(self) -> DataFrame:
        return self._registered("manifest_parents")

    @cached_property
    def manifest_semantic_models(self) -> DataFrame:
        return self._registered("manifest_semantic_models")

    @cached_property
    def physical_catalog(self) -> DataFrame:
        return self._registered("physical_catalog")

    @cached_property
    def run_results(self) -> DataFrame:
        return self._registered("run_results")

    @cached_property
    def semantic_manifest(self) -> DataFrame:
        return self._registered("semantic_manifest")


class FrameInputs(CatalogInputs):
    """Catalog inputs given as DataFrames (for example from ``dossier.sources.storage.read_storage``)."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, "")
        self.frames = frames

    def _read(self, name: str) -> DataFrame:
        return self.frames[name]
