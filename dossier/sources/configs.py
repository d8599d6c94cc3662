"""Dataset configs: TOML text to JSON documents, and the normalised meta record.

TOML is parsed on the executors with the standard library's ``tomllib``, one
batch of rows at a time; everything after that is Spark expressions over the
JSON document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dossier.functions import json as J
from dossier.functions.toml import convert_batches

CONFIG_JSON_SCHEMA = T.StructType(
    [
        T.StructField("datasource", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("config_json", T.StringType()),
    ]
)

# Text fields of the [meta] table, '' when absent.
META_TEXT_FIELDS = (
    "title",
    "description",
    "cover",
    "repository_url",
    "schedule",
    "license",
    "license_url",
    "source_url",
)

META_COLUMNS = (
    "datasource",
    "title",
    "description",
    "cover",
    "tags_json",
    "repository_url",
    "schedule",
    "license",
    "license_url",
    "source_url",
    "ducklake_url",
    "schemas_json",
)


def non_empty_configs(configs: DataFrame) -> DataFrame:
    """Config rows with content; an empty file counts as no config."""
    return configs.where(F.col("content") != "")


def read_dataset_configs(configs: DataFrame) -> DataFrame:
    """(datasource, path, config_json) for every config row with content.

    The whole TOML document becomes a JSON object; quoted keys keep their
    exact text, dots included.  A document that does not parse fails the job
    with its path.
    """
    rows = non_empty_configs(configs).select("datasource", "path", "content")
    return rows.mapInPandas(convert_batches, CONFIG_JSON_SCHEMA)


def normalize_metas(
    config_json: DataFrame, target: str, default_public_url: str
) -> DataFrame:
    """The twelve-field dataset meta record of each parsed config.

    Text fields of ``[meta]`` default to '', tags to ``[]`` (a lone string stays
    a JSON string) and schemas to ``{}``.  ``ducklake_url`` is
    ``{public_url}/{datasource}/ducklake.duckdb`` with the public URL of the
    chosen target, else the default.
    """
    parsed = config_json.select("datasource", J.parse("config_json").alias("c"))
    c = F.col("c")
    public_url = F.coalesce(J.text(c, "targets", target, "public_url"), F.lit(default_public_url))
    fields = {name: F.coalesce(J.text(c, "meta", name), F.lit("")) for name in META_TEXT_FIELDS}
    fields["tags_json"] = F.coalesce(J.subtree_json(c, "meta", "tags"), F.lit("[]"))
    fields["schemas_json"] = F.coalesce(J.subtree_json(c, "meta", "schemas"), F.lit("{}"))
    fields["ducklake_url"] = F.concat(public_url, F.lit("/"), F.col("datasource"), F.lit("/ducklake.duckdb"))
    fields["datasource"] = F.col("datasource")
    return parsed.select(*[fields[name].alias(name) for name in META_COLUMNS])


def missing_configs(registry: DataFrame, configs: DataFrame) -> DataFrame:
    """Registered datasources with no config row, or only an empty one."""
    names = registry.select(F.col("name").alias("datasource")).distinct()
    usable = non_empty_configs(configs).select("datasource")
    return names.join(usable, "datasource", "left_anti")


def stale_configs(registry: DataFrame, configs: DataFrame) -> DataFrame:
    """Config rows whose datasource is not registered."""
    names = registry.select(F.col("name").alias("datasource"))
    return configs.join(names, "datasource", "left_anti").select("datasource", "path")


# Fields of a stored meta record that hold JSON values rather than text, and the columns they become.
_META_VALUES = {"tags_json": "tags", "schemas_json": "schemas"}


class MissingRecordsError(ValueError):
    """Registered datasources without a stored meta record."""


def write_metas(metas: DataFrame, path: str) -> None:
    """Store meta records as JSON lines, with tags and schemas as JSON values."""
    values = [F.parse_json(c).alias(_META_VALUES[c]) if c in _META_VALUES else F.col(c) for c in META_COLUMNS]
    metas.select(*values).write.mode("errorifexists").json(path)


def read_metas(spark: SparkSession, *paths: str, multi_line: bool = True) -> DataFrame:
    """Meta records from the JSON files at one or more places, patterns included.

    A record belongs to the datasource that it names itself, wherever it lies.
    ``multi_line=False`` reads files with one record a line, as ``write_metas``
    stores them; otherwise each file holds one record, on any number of lines.
    Absent text fields are '', absent tags ``[]`` and absent schemas ``{}``.
    """
    kinds = ", ".join(f"{_META_VALUES.get(c, c)} {'variant' if c in _META_VALUES else 'string'}" for c in META_COLUMNS)
    empty = {"tags_json": "[]", "schemas_json": "{}"}
    fields = [
        F.coalesce(F.to_json(_META_VALUES[c]) if c in _META_VALUES else F.col(c), F.lit(empty.get(c, ""))).alias(c)
        for c in META_COLUMNS
        if c != "datasource"
    ]
    records = spark.read.schema(kinds).option("multiLine", multi_line).json(list(paths))
    return records.where(F.col("datasource").isNotNull()).select("datasource", *fields)


def require_records(registry: DataFrame, metas: DataFrame) -> None:
    """Fail, naming every registered datasource that has no meta record."""
    names = registry.select(F.col("name").alias("datasource")).distinct()
    missing = [r.datasource for r in names.join(metas, "datasource", "left_anti").orderBy("datasource").toLocalIterator()]
    if missing:
        raise MissingRecordsError(f"no meta record for: {', '.join(missing)}")
