"""The catalog of two small hand-made datasets, checked against results worked out by hand."""

from __future__ import annotations

import json

import pytest

from dossier.plans import jobs
from dossier.plans.catalog import CatalogPlan
from dossier.operators.serving import replace_by_key, sync_statements
from tests.fixtures import GEO_TOML, WHEN, golden_tables, write_tables


@pytest.fixture(scope="module")
def base(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("golden")), golden_tables())


@pytest.fixture(scope="module")
def plan(spark, base):
    return CatalogPlan.load(spark, base, default_public_url="https://default.example.org")


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_datasets(plan):
    got = rows(plan.mart_datasets, "datasource", "license", "tags_json", "ducklake_url", "dbt_version", "readme")
    assert [(d, lic, json.loads(t), u, v, r) for d, lic, t, u, v, r in got] == [
        ("geo", "", [], "https://default.example.org/geo/ducklake.duckdb", None, None),
        ("shop", "CC-BY-4.0", ["retail", "小売"], "https://files.example.org/shop/ducklake.duckdb", "1.11.2", None),
    ]


def test_schemas(plan):
    assert rows(plan.mart_schemas, "datasource", "schema_name", "title") == [
        ("shop", "main", "Main"),
        ("shop", "raw", None),
    ]


def test_nodes(plan):
    got = rows(plan.mart_nodes, "unique_id", "node_index", "is_published", "license", "title", "compiled_code")
    assert got == [
        ("model.geo.cities", 1, True, "", "", None),
        ("model.shop.order_items", 2, True, "ODbL", "Items", "select 'a;b'"),
        ("model.shop.raw_items", 3, False, "", "", None),
        ("test.shop.check_items", 1, True, "CC-BY-4.0", "", None),
    ]


def test_license_provenance(plan):
    assert rows(plan.license_provenance, "unique_id", "license", "license_level") == [
        ("model.geo.cities", "", "dataset"),
        ("model.shop.order_items", "ODbL", "schema"),
        ("model.shop.raw_items", "", "schema"),
        ("test.shop.check_items", "CC-BY-4.0", "dataset"),
    ]


def test_columns(plan):
    assert rows(plan.mart_columns, "column_name", "column_index", "data_type", "title") == [
        ("amount", 1, "DECIMAL", ""),
        ("city_code", 1, "VARCHAR", "City"),
    ]


def test_sources_and_edges(plan):
    got = rows(plan.mart_sources, "unique_id", "identifier", "tags_json", "meta_json")
    assert [(u, i, json.loads(t), m) for u, i, t, m in got] == [("source.shop.pos.items", "items_v2", ["pos"], None)]
    assert rows(plan.mart_lineage_edges, "child_unique_id", "parent_unique_id") == [
        ("model.shop.order_items", "model.shop.raw_items"),
        ("model.shop.raw_items", "source.shop.pos.items"),
        ("test.shop.check_items", "model.shop.order_items"),
    ]


def test_semantics(plan):
    assert rows(plan.mart_semantic_models, "unique_id", "table_unique_id") == [
        ("semantic_model.geo.cities", "model.geo.city_master"),
        ("semantic_model.shop.items", "model.shop.order_items"),
    ]
    cols = ("unique_id", "column_name", "semantic_role", "semantic_name", "semantic_type", "agg")
    assert rows(plan.mart_column_semantics, *cols) == sorted(
        [
            ("model.shop.order_items", "city_code", "entity", "city", "foreign", None),
            ("model.shop.order_items", None, "dimension", "region", "categorical", None),
            ("model.shop.order_items", "amount", "measure", "amount", None, "sum"),
            ("model.shop.order_items", None, "measure", "item_count", None, "sum"),
            ("model.geo.city_master", "city", "entity", "city", "primary", None),
        ],
        key=repr,
    )
    assert rows(plan.mart_entity_links, "from_unique_id", "from_column", "to_unique_id", "to_column") == [
        ("model.geo.city_master", "city", "model.shop.order_items", "city_code"),
        ("model.shop.order_items", "city_code", "model.geo.city_master", "city"),
    ]


def test_search_entries(plan):
    assert rows(plan.mart_search_entries, "entry_type", "search_text", "href") == [
        ("column", "amount  Net price order items", "/datasets/shop/main/order_items"),
        ("column", "city code City  order items", "/datasets/shop/main/order_items"),
        ("table", "cities   ", "/datasets/geo/main/cities"),
        ("table", "order items Items One row per item sales daily", "/datasets/shop/main/order_items"),
    ]


def test_serving_and_statements(plan):
    tables = plan.serving_tables()
    assert {k: v.count() for k, v in tables.items()} == {
        "catalog_datasets": 2,
        "catalog_schemas": 2,
        "catalog_nodes": 3,
        "catalog_columns": 2,
        "catalog_column_semantics": 5,
    }
    ids = {r.id for r in tables["catalog_column_semantics"].collect()}
    assert "model.shop.order_items/_/measure/item_count" in ids
    statements = sync_statements(tables).collect()
    assert sum(s.phase == "delete" for s in statements) == 5
    assert sum(s.phase == "insert" for s in statements) == 14
    assert [s.statement for s in statements if s.phase == "delete"][0] == "DELETE FROM catalog_datasets;"
    node_sql = [s.statement for s in statements if "model.shop.order_items', 'shop'" in s.statement][0]
    assert node_sql.startswith("INSERT OR REPLACE INTO catalog_nodes (unique_id, datasource, resource_type,")
    assert "'select ''a;b'''" in node_sql and ", 1, " in node_sql
    assert replace_by_key(tables["catalog_nodes"], "catalog_nodes").count() == 3


def test_generate_dataset_metas(spark, tmp_path):
    from dossier.plans.build import generate_dataset_metas

    tables = golden_tables()
    tables["registry"] += [("bare", "registered without a config"), ("blank", "registered with an empty config")]
    tables["dataset_configs"] += [("blank", "blank/dataset.toml", "", WHEN), ("old", "old/dataset.toml", GEO_TOML, WHEN)]
    plan = CatalogPlan.load(spark, write_tables(str(tmp_path / "tables"), tables), default_public_url="https://default.example.org")
    out = str(tmp_path / "metas")
    records = {r.datasource: r.asDict() for r in generate_dataset_metas(plan, out).collect()}
    for r in records.values():
        r["tags_json"], r["schemas_json"] = json.loads(r["tags_json"]), json.loads(r["schemas_json"])
    unset = dict.fromkeys(("description", "cover", "repository_url", "schedule", "license", "license_url", "source_url"), "")
    assert records == {
        "geo": unset | {
            "datasource": "geo", "title": "Geo", "tags_json": [], "schemas_json": {},
            "ducklake_url": "https://default.example.org/geo/ducklake.duckdb",
        },
        "shop": unset | {
            "datasource": "shop", "title": "Shop", "license": "CC-BY-4.0", "tags_json": ["retail", "小売"],
            "schemas_json": {"main": {"title": "Main", "license": "ODbL"}, "raw": {"license": ""}},
            "ducklake_url": "https://files.example.org/shop/ducklake.duckdb",
        },
    }
    assert rows(spark.read.json(f"{out}/missing"), "datasource") == [("bare",), ("blank",)]
    assert rows(spark.read.json(f"{out}/stale"), "datasource", "path") == [("old", "old/dataset.toml")]


def test_jobs_run_on_files(spark, base):
    assert jobs.registered_datasources(spark, base).count() == 2
    assert jobs.stream_lineage_edges(spark, base).count() == 3
