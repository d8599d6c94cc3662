"""Small raw-table folders built by the tests themselves.

All names, configs and manifests below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

_TS = pa.timestamp("us", tz="UTC")
_SCHEMAS = {
    "registry": [("name", pa.string()), ("description", pa.string())],
    "dataset_configs": [("datasource", pa.string()), ("path", pa.string()), ("content", pa.string()), ("modified_at", _TS)],
    "manifests": [("datasource", pa.string()), ("metadata", pa.string())],
    "manifest_nodes": [("datasource", pa.string()), ("unique_id", pa.string()), ("node", pa.string())],
    "manifest_sources": [("datasource", pa.string()), ("unique_id", pa.string()), ("source", pa.string())],
    "manifest_parents": [("datasource", pa.string()), ("child_id", pa.string()), ("parents", pa.string())],
    "manifest_semantic_models": [("datasource", pa.string()), ("unique_id", pa.string()), ("semantic_model", pa.string())],
    "physical_catalog": [("datasource", pa.string()), ("unique_id", pa.string()), ("entry", pa.string())],
    "run_results": [("datasource", pa.string()), ("unique_id", pa.string()), ("result", pa.string())],
    "semantic_manifest": [("datasource", pa.string()), ("section", pa.string()), ("name", pa.string()), ("element", pa.string())],
    "artifact_files": [("path", pa.string()), ("size_bytes", pa.int64()), ("modified_at", _TS)],
}
WHEN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False)


def write_tables(folder: str, tables: dict[str, list[tuple]], only_given: bool = False, file_name: str | None = None) -> str:
    """Write each table (missing ones empty) as ``{folder}/{name}.parquet``; dict values become JSON text.

    ``only_given`` writes just the tables passed, and ``file_name`` overrides
    the file name (for a single table).
    """
    os.makedirs(folder, exist_ok=True)
    for name, fields in _SCHEMAS.items():
        if only_given and name not in tables:
            continue
        rows = tables.get(name, [])
        columns = {}
        for i, (col, typ) in enumerate(fields):
            values = [r[i] for r in rows]
            if typ == pa.string():
                values = [_text(v) for v in values]
            columns[col] = pa.array(values, type=typ)
        target = os.path.join(folder, file_name or f"{name}.parquet")
        pq.write_table(pa.table(columns, schema=pa.schema(fields)), target)
    return folder


def manifest_rows(datasource: str, manifest: dict) -> dict[str, list[tuple]]:
    """Split one manifest document into the per-entry table rows."""
    return {
        "manifests": [(datasource, manifest.get("metadata"))],
        "manifest_nodes": [(datasource, k, v) for k, v in manifest.get("nodes", {}).items()],
        "manifest_sources": [(datasource, k, v) for k, v in manifest.get("sources", {}).items()],
        "manifest_parents": [(datasource, k, v) for k, v in manifest.get("parent_map", {}).items()],
        "manifest_semantic_models": [(datasource, k, v) for k, v in manifest.get("semantic_models", {}).items()],
    }


def merge(*parts: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    out: dict[str, list[tuple]] = {}
    for part in parts:
        for name, rows in part.items():
            out.setdefault(name, []).extend(rows)
    return out


SHOP_TOML = """[targets.local]
public_url = "https://files.example.org"

[meta]
title = "Shop"
tags = ["retail", "小売"]
license = "CC-BY-4.0"

[meta.schemas]
main = { title = "Main", license = "ODbL" }
raw = { license = "" }
"""

GEO_TOML = """[meta]
title = "Geo"
"""

SHOP_MANIFEST = {
    "metadata": {"dbt_version": "1.11.2", "generated_at": "2026-01-01T00:00:00Z", "invocation_id": "run-1"},
    "nodes": {
        "model.shop.order_items": {
            "resource_type": "model", "name": "order_items", "alias": "order_items", "schema": "main",
            "description": "One row per item", "config": {"materialized": "table"},
            "meta": {"title": "Items", "published": True, "tags": ["sales", "daily"], "license": ""},
            "compiled_code": " select 'a;b' ",
            "columns": {
                "amount": {"description": "Net price", "data_type": "DECIMAL"},
                "city_code": {"description": "", "data_type": "TEXT", "meta": {"title": "City"}},
            },
        },
        "model.shop.raw_items": {"resource_type": "model", "name": "raw_items", "schema": "raw", "compiled_code": "  ", "columns": {}},
        "test.shop.check_items": {"resource_type": "test", "name": "check_items", "schema": "audit", "meta": {"published": True}},
    },
    "sources": {
        "source.shop.pos.items": {"source_name": "pos", "name": "items", "schema": "landing", "identifier": "items_v2", "tags": ["pos"]},
    },
    "parent_map": {
        "model.shop.order_items": ["model.shop.raw_items"],
        "model.shop.raw_items": ["source.shop.pos.items"],
        "test.shop.check_items": ["model.shop.order_items"],
        "source.shop.pos.items": [],
    },
    "semantic_models": {
        "semantic_model.shop.items": {
            "name": "items", "node_relation": {"alias": "order_items", "schema_name": "main"},
            "entities": [{"name": "city", "type": "foreign", "expr": "city_code"}],
            "dimensions": [{"name": "region", "type": "categorical", "expr": "地域"}],
            "measures": [{"name": "amount", "agg": "sum", "expr": None}, {"name": "item_count", "agg": "sum", "expr": "1"}],
        }
    },
}

GEO_MANIFEST = {
    "metadata": {},
    "nodes": {
        "model.geo.cities": {"resource_type": "model", "name": "cities", "alias": "city_master", "schema": "main", "meta": {"published": "true"}},
    },
    "sources": {},
    "parent_map": {"model.geo.cities": []},
    "semantic_models": {
        "semantic_model.geo.cities": {
            "name": "cities", "node_relation": {"alias": "city_master", "schema_name": "main"},
            "entities": [{"name": "city", "type": "primary"}], "dimensions": [], "measures": None,
        }
    },
}


def golden_tables() -> dict[str, list[tuple]]:
    """Two registered datasets, shop and geo, with hand-worked expected results."""
    return merge(
        {
            "registry": [("shop", "Shop data"), ("geo", None)],
            "dataset_configs": [
                ("shop", "shop/dataset.toml", SHOP_TOML, WHEN),
                ("geo", "geo/dataset.toml", GEO_TOML, WHEN),
            ],
            "physical_catalog": [
                ("shop", "model.shop.order_items",
                 {"columns": {"city_code": {"type": "VARCHAR", "index": 1}, "hidden": {"type": "INTEGER", "index": 2}}}),
            ],
            "artifact_files": [
                (p, 10, WHEN)
                for p in ("shop/dataset.toml", "shop/dbt/manifest.json", "shop/dbt/catalog.json",
                          "geo/dataset.toml", "geo/dbt/manifest.json", "geo/dbt/catalog.json")
            ],
        },
        manifest_rows("shop", SHOP_MANIFEST),
        manifest_rows("geo", GEO_MANIFEST),
    )
