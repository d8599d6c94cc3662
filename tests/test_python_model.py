"""The jobs that depend on TOML configs, against the plain-Python statement of the same rules."""

from __future__ import annotations

from collections import Counter

import pytest

from dossier.plans import jobs
from tests.conftest import assert_same_rows, data_dir, json_columns, _normal
from tests.python_model import Model

NAMES = [
    "normalize_metas", "mart_datasets", "mart_schemas", "mart_nodes", "inherit_licenses", "license_provenance",
    "mart_columns", "published_models", "tags_text", "table_search_entries", "column_search_entries", "mart_search_entries",
    "serving_datasets", "serving_schemas", "serving_nodes", "serving_columns", "replace_datasets_by_key",
    "replace_schemas_by_key", "replace_nodes_by_key", "replace_columns_by_key", "unconfigured_schemas",
    "colliding_node_ids", "license_inventory", "dataset_overview", "schema_overview",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def model(folder):
    return Model(folder)


def rows_of(df):
    cols = df.columns
    js = json_columns(cols)
    return Counter(tuple(_normal(r[c], c in js) for c in cols) for r in df.collect()), cols


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_python_model(spark, folder, model, name):
    actual, cols = rows_of(getattr(jobs, name)(spark, folder))
    js = json_columns(cols)
    expected = Counter(tuple(_normal(v, c in js) for v, c in zip(row, cols)) for row in getattr(model, name)())
    assert_same_rows(actual, expected, name)


def test_export_statements_match_python_model(spark, folder, model):
    actual = Counter(tuple(r) for r in jobs.export_sync_statements(spark, folder).collect())
    expected = Counter(model.export_statements_without_semantics())
    semantics = jobs.serving_column_semantics(spark, folder)
    start = f"INSERT OR REPLACE INTO catalog_column_semantics ({', '.join(semantics.columns)}) VALUES ("
    expected.update(
        ("catalog_column_semantics", "insert", f"{start}{', '.join(map(model.literal, row))});") for row in semantics.collect()
    )
    assert_same_rows(actual, expected, "export_sync_statements")
