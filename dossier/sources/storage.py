"""Reading a storage root of dataset artifacts into the catalog's raw tables.

Each datasource is a folder ``{base}/{datasource}/`` holding ``dataset.toml``,
``dbt/manifest.json`` and ``dbt/catalog.json``.  The readers turn them into
the same per-entry tables the rest of the package reads (see
``dossier.sources.tables``): one row per key of each manifest section, one per
catalog node, one per config file, plus the storage listing.  A manifest or
catalog is one JSON document, so each file is parsed by one task; the entries
it holds are then independent rows.  ``stage_tables`` writes the tables once,
so the catalog jobs run on them without parsing the documents again.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.registry_yaml import convert_batches as registry_batches
from dossier.sources.inputs import keep_registered
from dossier.sources.tables import INPUT_SCHEMAS, table_path

MANIFEST_SECTIONS = {
    # table name: (section of manifest.json, key column, value column)
    "manifest_nodes": ("nodes", "unique_id", "node"),
    "manifest_sources": ("sources", "unique_id", "source"),
    "manifest_parents": ("parent_map", "child_id", "parents"),
    "manifest_semantic_models": ("semantic_models", "unique_id", "semantic_model"),
}

# ``metadata`` is read as a value and written back as JSON, so that text keeps its quotes.
_MANIFEST_ENVELOPE = "metadata variant, nodes string, sources string, parent_map string, semantic_models string"
_CATALOG_ENVELOPE = "nodes string, sources string"


def _relative_path(base: str) -> Column:
    """The file path below ``base``, from the scan's qualified file path."""
    parsed = urlparse(base)
    root = (parsed.netloc + parsed.path).rstrip("/")
    if parsed.netloc:
        pattern = r"^[A-Za-z][A-Za-z0-9+.-]*://\Q" + root + r"\E/(.*)$"
    else:
        pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?\Q" + root + r"\E/(.*)$"
    return F.regexp_extract(F.col("_metadata.file_path"), pattern, 1)


def _read_documents(spark: SparkSession, base: str, relative: str, envelope: str, multi_line: bool) -> DataFrame:
    return (
        spark.read.schema(envelope)
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .json(f"{base.rstrip('/')}/*/{relative}")
        .select("*", F.substring_index(_relative_path(base), "/", 1).alias("datasource"))
    )


def _entries(docs: DataFrame, section: str, key: str, value: str) -> DataFrame:
    """One row per key of a section, its value as JSON text; none for a section that is not an object."""
    return docs.select("datasource", F.explode(F.from_json(section, "map<string,variant>")).alias(key, value)).withColumn(
        value, F.to_json(value)
    )


def read_manifest_files(spark: SparkSession, base: str, multi_line: bool = True) -> dict[str, DataFrame]:
    """The five manifest tables from every ``{base}/*/dbt/manifest.json``.

    Sections are read as JSON text and split into one row per key; a section
    that is not an object gives no rows.  ``multi_line=False`` reads files
    that hold one JSON document per line.
    """
    docs = _read_documents(spark, base, "dbt/manifest.json", _MANIFEST_ENVELOPE, multi_line)
    out = {"manifests": docs.select("datasource", F.to_json("metadata").alias("metadata"))}
    for table, (section, key, value) in MANIFEST_SECTIONS.items():
        out[table] = _entries(docs, section, key, value)
    return out


def read_catalog_files(spark: SparkSession, base: str, multi_line: bool = True) -> DataFrame:
    """``physical_catalog`` from every ``{base}/*/dbt/catalog.json``: one row per catalog node."""
    docs = _read_documents(spark, base, "dbt/catalog.json", _CATALOG_ENVELOPE, multi_line)
    return _entries(docs, "nodes", "unique_id", "entry")


def read_artifact_entries(spark: SparkSession, base: str, registry: DataFrame) -> DataFrame:
    """Every entry of the registered datasources' artifacts: one row per section and key, its value as JSON text.

    ``artifact`` is ``manifest`` or ``catalog``.  A datasource may keep an
    artifact as one file of that name or as a folder of files, each a document
    with a share of the entries; files are read once and in parallel.  Sections
    that are absent or not an object give no rows.
    """

    def entries(artifact: str, envelope: str, sections: tuple[str, ...]) -> DataFrame:
        docs = keep_registered(_read_documents(spark, base, f"dbt/{artifact}.json", envelope, multi_line=True), registry)
        found = [F.struct(F.lit(s).alias("section"), F.from_json(s, "map<string,variant>").alias("entries")) for s in sections]
        if "metadata" in sections:
            docs = docs.withColumn("metadata", F.to_json("metadata"))
        return (
            docs.select("datasource", F.explode(F.array(*found)).alias("s"))
            .select("datasource", F.lit(artifact).alias("artifact"), "s.section", F.explode("s.entries").alias("entry_id", "value"))
            .withColumn("value_json", F.to_json("value"))
            .drop("value")
        )

    manifest_sections = ("metadata", *(section for section, _, _ in MANIFEST_SECTIONS.values()))
    return entries("manifest", _MANIFEST_ENVELOPE, manifest_sections).unionByName(entries("catalog", _CATALOG_ENVELOPE, ("nodes", "sources")))


def _files(spark: SparkSession, location: str, recursive: bool = False) -> DataFrame:
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(location)


def read_config_files(spark: SparkSession, base: str) -> DataFrame:
    """``dataset_configs`` from every ``{base}/*/dataset.toml``, with its text and modification time."""
    files = _files(spark, f"{base.rstrip('/')}/*/dataset.toml")
    relative = _relative_path(base)
    return files.select(
        F.substring_index(relative, "/", 1).alias("datasource"),
        relative.alias("path"),
        F.decode("content", "UTF-8").alias("content"),
        F.col("modificationTime").alias("modified_at"),
    )


def list_artifacts(spark: SparkSession, base: str) -> DataFrame:
    """``artifact_files``: every file below ``base`` with its size and modification time (contents unread)."""
    files = _files(spark, base, recursive=True)
    return files.select(
        _relative_path(base).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_registry_file(spark: SparkSession, path: str) -> DataFrame:
    """``registry`` from a YAML file listing ``datasources: [{name, description}]``."""
    text = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value")
    return text.mapInPandas(registry_batches, INPUT_SCHEMAS["registry"])


def read_storage(spark: SparkSession, base: str, registry_path: str) -> dict[str, DataFrame]:
    """All nine raw tables of a storage root, keyed by table name."""
    tables = dict(read_manifest_files(spark, base))
    tables["physical_catalog"] = read_catalog_files(spark, base)
    tables["dataset_configs"] = read_config_files(spark, base)
    tables["artifact_files"] = list_artifacts(spark, base)
    tables["registry"] = read_registry_file(spark, registry_path)
    return {name: df.select(*[F.col(f.name).cast(f.dataType) for f in INPUT_SCHEMAS[name].fields]) for name, df in tables.items()}


def stage_tables(spark: SparkSession, base: str, registry_path: str, out: str) -> str:
    """Write the nine raw tables of a storage root as ``{out}/{table}.parquet``; returns ``out``."""
    for name, df in read_storage(spark, base, registry_path).items():
        df.write.mode("errorifexists").parquet(table_path(out, name))
    return out
