"""Reading raw artifact files from a storage root gives the same catalog as the split tables."""

from __future__ import annotations

import json
import os

import pytest

from dossier.operators.datasets import run_metadata
from dossier.plans.catalog import CatalogPlan
from dossier.sources.inputs import FrameInputs
from dossier.sources.storage import read_artifact_entries, read_manifest_files, read_storage, stage_tables
from tests.fixtures import GEO_MANIFEST, GEO_TOML, SHOP_MANIFEST, SHOP_TOML, golden_tables, write_tables

REGISTRY_YAML = """datasources:
  - name: shop
    description: Shop data
  - name: geo
"""

SHOP_CATALOG = {
    "nodes": {"model.shop.order_items": {"columns": {"city_code": {"type": "VARCHAR", "index": 1},
                                                     "hidden": {"type": "INTEGER", "index": 2}}}},
    "sources": {},
}


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture(scope="module")
def storage(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("storage"))
    _write(f"{root}/shop/dataset.toml", SHOP_TOML)
    _write(f"{root}/shop/dbt/manifest.json", json.dumps(SHOP_MANIFEST, ensure_ascii=False, indent=2))
    _write(f"{root}/shop/dbt/catalog.json", json.dumps(SHOP_CATALOG))
    _write(f"{root}/geo/dataset.toml", GEO_TOML)
    _write(f"{root}/geo/dbt/manifest.json", json.dumps(GEO_MANIFEST))
    _write(f"{root}/geo/dbt/catalog.json", json.dumps({"nodes": {}, "sources": {}}))
    _write(f"{root}/unlisted/dataset.toml", "[meta]\ntitle = 'x'\n")
    registry = str(tmp_path_factory.mktemp("registry") / "datasources.yml")
    _write(registry, REGISTRY_YAML)
    return root, registry


MARTS = ["mart_datasets", "mart_schemas", "mart_nodes", "mart_columns", "mart_sources", "mart_semantic_models",
         "mart_lineage_edges", "mart_column_semantics", "mart_entity_links", "mart_search_entries"]


def canonical(df):
    out = []
    for r in df.collect():
        row = []
        for c in df.columns:
            v = r[c]
            row.append(json.dumps(json.loads(v), sort_keys=True) if c.endswith("_json") and v is not None else v)
        out.append(tuple(row))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def expected(spark, tmp_path_factory):
    base = write_tables(str(tmp_path_factory.mktemp("tables")), golden_tables())
    return CatalogPlan.load(spark, base)


def test_storage_tables(spark, storage):
    root, registry = storage
    tables = read_storage(spark, root, registry)
    assert sorted((r.name, r.description) for r in tables["registry"].collect()) == [("geo", None), ("shop", "Shop data")]
    assert sorted(r.path for r in tables["dataset_configs"].collect()) == [
        "geo/dataset.toml", "shop/dataset.toml", "unlisted/dataset.toml"]
    listing = {r.path for r in tables["artifact_files"].collect()}
    assert "shop/dbt/manifest.json" in listing and "unlisted/dataset.toml" in listing
    assert tables["manifest_nodes"].count() == 4
    assert tables["manifest_parents"].count() == 5


@pytest.mark.parametrize("mart", MARTS)
def test_marts_from_files_equal_marts_from_tables(spark, storage, expected, mart):
    root, registry = storage
    plan = CatalogPlan(FrameInputs(spark, read_storage(spark, root, registry)))
    assert canonical(getattr(plan, mart)) == canonical(getattr(expected, mart))


def test_staged_tables_round_trip(spark, storage, expected, tmp_path):
    root, registry = storage
    staged = stage_tables(spark, root, registry, str(tmp_path / "staged"))
    plan = CatalogPlan.load(spark, staged)
    for mart in MARTS:
        assert canonical(getattr(plan, mart)) == canonical(getattr(expected, mart)), mart
    audit = {(r.datasource, r.kind): r.status for r in plan.audit_artifacts.collect()}
    assert audit[("unlisted", "meta")] == "stale"
    assert audit[("shop", "catalog")] == "ok"


def test_truncated_manifest_fails(spark, tmp_path):
    # a deliberately cut-off manifest, made up for the test
    _write(f"{tmp_path}/bad/dbt/manifest.json", '{"nodes": {"model.bad.x": {"name": ')
    from dossier.sources.storage import read_manifest_files

    with pytest.raises(Exception):
        read_manifest_files(spark, str(tmp_path))["manifest_nodes"].collect()


def test_entries_of_artifacts_in_one_file_or_many(spark, tmp_path):
    files = {
        "a/dbt/manifest.json": json.dumps({"metadata": {"v": 1}, "nodes": {"n.1": {"x": [1, "é"]}, "n 2": None}, "sources": [], "child_map": {"n": []}}),
        "a/dbt/catalog.json": json.dumps({"nodes": {"n.1": "text"}, "sources": {"s": {}}}, indent=3),
        "b/dbt/manifest.json/0.json": json.dumps({"metadata": "text", "nodes": {"n.1": {}}}, indent=3),
        "b/dbt/manifest.json/1.json": json.dumps({"parent_map": {"n.1": ["p"]}, "nodes": {"N.1": 2}}),
        "unlisted/dbt/manifest.json": json.dumps({"nodes": {"n.1": {}}}),
    }
    for name, text in files.items():
        _write(str(tmp_path / name), text)
    registry = spark.createDataFrame([("a", None), ("b", None), ("c", None)], "name string, description string")
    found = [(*r[:4], json.loads(r[4])) for r in read_artifact_entries(spark, str(tmp_path), registry).collect()]
    assert sorted(found, key=repr) == sorted([
        ("a", "manifest", "metadata", "v", 1), ("a", "manifest", "nodes", "n.1", {"x": [1, "é"]}), ("a", "manifest", "nodes", "n 2", None),
        ("a", "catalog", "nodes", "n.1", "text"), ("a", "catalog", "sources", "s", {}),
        ("b", "manifest", "nodes", "n.1", {}), ("b", "manifest", "nodes", "N.1", 2), ("b", "manifest", "parent_map", "n.1", ["p"]),
    ], key=repr)


def test_text_values_keep_their_quotes(spark, tmp_path):
    """A section or entry that is plain text stays JSON, so parsing it later does not fail."""
    manifest = {"metadata": 'a "b"', "nodes": {"model.a.x": "text", "model.a.y": None}, "sources": [], "parent_map": {"x": ["y"]}}
    _write(str(tmp_path / "a" / "dbt" / "manifest.json"), json.dumps(manifest, indent=1))
    tables = read_manifest_files(spark, str(tmp_path))
    assert [json.loads(r.metadata) for r in tables["manifests"].collect()] == ['a "b"']
    assert {r.unique_id: r.node for r in tables["manifest_nodes"].collect()} == {"model.a.x": '"text"', "model.a.y": "null"}
    assert tables["manifest_sources"].count() == 0 and tables["manifest_parents"].first().parents == '["y"]'
    assert run_metadata(tables["manifests"]).first().dbt_version is None
