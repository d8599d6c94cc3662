"""Shared fixtures: one local Spark session, the table folders, and result comparison."""

from __future__ import annotations

import json
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from dossier.session import RECOMMENDED_CONF

CATALOG_TABLES = (
    "registry",
    "dataset_configs",
    "manifests",
    "manifest_nodes",
    "manifest_sources",
    "manifest_parents",
    "manifest_semantic_models",
    "physical_catalog",
    "artifact_files",
    "run_results",
    "semantic_manifest",
)


def data_dir(name: str) -> str:
    """A folder of raw tables below TEST_DATA_DIR (e.g. 'sf0.01' or 'odd')."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dossier-tests-")
    builder = SparkSession.builder.master("local[*]").appName("dossier-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _normal(value, is_json: bool):
    if value is None:
        return None
    if is_json:
        return json.dumps(json.loads(value), sort_keys=True, ensure_ascii=False)
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    return value


def json_columns(columns) -> set[str]:
    return {c for c in columns if c.endswith("_json") or c == "tags"}


def spark_rows(df) -> Counter:
    cols = df.columns
    js = json_columns(cols)
    return Counter(tuple(_normal(r[c], c in js) for c in cols) for r in df.collect())


def duck_rows(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    assert list(names) == list(columns), f"columns differ: {names} vs {columns}"
    js = json_columns(names)
    return Counter(tuple(_normal(v, n in js) for v, n in zip(row, names)) for row in rel.fetchall())


def duck_connection(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in CATALOG_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_same_rows(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual == expected:
        return
    extra = [repr(r)[:600] for r in list((actual - expected).elements())[:3]]
    missing = [repr(r)[:600] for r in list((expected - actual).elements())[:3]]
    raise AssertionError(
        f"{label}: {sum(actual.values())} rows vs {sum(expected.values())} expected\n"
        f"unexpected: {extra}\nmissing: {missing}"
    )
