"""Edge cases of the catalog rules, each on a few rows made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from dossier.operators import semantics
from dossier.plans.catalog import CatalogPlan
from dossier.sources.configs import read_dataset_configs
from tests.fixtures import WHEN, manifest_rows, merge, write_tables

A_TOML = """[targets.prod]
public_url = "https://prod.example.org"

[meta]
title = "　A "
tags = "solo"

[meta.schemas."a.b"]
title = "Dotted"
license = "dotted-licence"

[meta.schemas."統計"]
"""

A_MANIFEST = {
    "metadata": "not an object",
    "nodes": {
        "model.a.z": {"resource_type": "model", "name": "z", "schema": None,
                      "compiled_code": "　select 1　", "meta": None},
        "model.a.y2": {"resource_type": "model", "name": "same", "schema": "s", "compiled_code": "\n",
                       "meta": {"published": "true", "tags": ["a", None, "b"]}},
        "model.a.y1": {"resource_type": "model", "name": "same", "schema": "s",
                       "meta": {"published": True, "tags": "a"}},
        "model.a.dot": {"resource_type": "model", "name": "dot", "schema": "a.b",
                        "meta": {"published": False, "tags": []}},
        "model.shared": {"resource_type": "model", "name": "shared", "schema": "s",
                         "columns": {"c2": {}, "c1": {"data_type": "int"}}},
        "seed.a.wide": {"resource_type": "seed", "name": "wide", "schema": "s", "columns": []},
    },
    "parent_map": {"model.a.z": ["model.a.y1", "model.a.y1"], "model.a.y1": ["model.a.z"], "model.a.dot": None},
    "semantic_models": {
        "semantic_model.a.t1": {"name": "t1", "node_relation": {"alias": "t1"},
                                "entities": [{"name": "e", "expr": "id\n"}, {"name": "e", "expr": ""},
                                             {"name": "e", "expr": "a + b"}]},
        "semantic_model.a.t2": {"name": "t2", "node_relation": {"alias": "t2"}, "entities": [{"name": "e"}]},
        "semantic_model.a.t3": {"name": "t3", "node_relation": {"alias": "t3"}, "entities": [{"name": "e"}],
                                "measures": [{"name": "m", "agg": "sum"}]},
        "semantic_model.a.none": {"name": "none", "node_relation": {}, "entities": {"name": "x"},
                                  "dimensions": {}, "measures": [{"name": "m2", "agg": "count"}]},
    },
}

B_MANIFEST = {
    "metadata": {"dbt_version": "1.9.0"},
    "nodes": {
        "model.shared": {"resource_type": "model", "name": "shared", "schema": "s", "meta": {"  ": 1}},
    },
}


@pytest.fixture(scope="module")
def base(tmp_path_factory):
    tables = merge(
        {
            "registry": [("a", "first "), ("b", None), ("b", None), ("c", "no config"), ("e", "empty config")],
            "dataset_configs": [
                ("a", "a/dataset.toml", A_TOML, WHEN),
                ("b", "b/dataset.toml", "", WHEN),
                ("e", "e/dataset.toml", "", WHEN),
                ("z", "z/dataset.toml", "[meta]\n", WHEN),
            ],
            "physical_catalog": [
                ("a", "model.shared", {"columns": {"C1": {"type": "BIGINT", "index": 3}, "c1": {"type": "INT", "index": 7}}}),
                ("a", "model.gone", {"columns": []}),
            ],
            "artifact_files": [
                ("a/dataset.toml", 5, WHEN), ("a/dataset.toml", 5, WHEN), ("a/dbt/manifest.json", 9, WHEN),
                ("e/dataset.toml", 0, WHEN), ("z/dataset.toml", 3, WHEN), ("a/README.md", 1, WHEN),
                ("_tmp/a/dataset.toml", 1, WHEN),
            ],
        },
        manifest_rows("a", A_MANIFEST),
        manifest_rows("b", B_MANIFEST),
    )
    return write_tables(str(tmp_path_factory.mktemp("edges")), tables)


@pytest.fixture(scope="module")
def plan(spark, base):
    return CatalogPlan.load(spark, base)


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_node_index_orders_null_schema_last_and_breaks_ties_by_id(plan):
    index = {r.unique_id: r.node_index for r in plan.mart_nodes.where("datasource = 'a'").collect()}
    # schema 'a.b' < 's'; within 's', name 'same' < 'shared' < 'wide'; equal names go by id; NULL schema last
    assert index == {"model.a.dot": 1, "model.a.y1": 2, "model.a.y2": 3, "model.shared": 4, "seed.a.wide": 5, "model.a.z": 6}


def test_compiled_code_strips_space_separators_only(plan):
    code = {r.unique_id: r.compiled_code for r in plan.flatten_nodes.collect()}
    assert code["model.a.z"] == "select 1"
    assert code["model.a.y2"] == "\n"
    assert code["model.a.y1"] is None


def test_meta_json_forms(plan):
    meta = {(r.datasource, r.unique_id): r.meta_json for r in plan.flatten_nodes.collect()}
    assert meta[("a", "model.a.z")] == "null"
    assert meta[("a", "model.shared")] is None
    assert json.loads(meta[("b", "model.shared")]) == {"  ": 1}


def test_dotted_schema_name_resolves_as_a_literal_key(plan):
    dot = by(plan.mart_nodes, "unique_id")["model.a.dot"]
    assert dot.license == "dotted-licence"
    assert by(plan.mart_schemas, "schema_name")["a.b"].title == "Dotted"
    assert by(plan.mart_schemas, "schema_name")["統計"].title is None


def test_missing_meta_row_gives_null_licences(plan):
    b = [r for r in plan.mart_nodes.collect() if r.datasource == "b"]
    assert [(r.license, r.license_url, r.source_url) for r in b] == [(None, None, None)]
    levels = {(r.datasource, r.unique_id): r.license_level for r in plan.license_provenance.collect()}
    assert levels[("b", "model.shared")] is None
    assert levels[("a", "model.a.z")] == "dataset"


def test_metas_defaults_and_unknown_target(plan):
    metas = by(plan.metas, "datasource")
    assert set(metas) == {"a"}
    a = metas["a"]
    assert a.title == "　A "
    assert json.loads(a.tags_json) == "solo"
    assert a.ducklake_url == "https://default.example.org/a/ducklake.duckdb"
    assert a.cover == "" and a.license == ""
    assert set(json.loads(a.schemas_json)) == {"a.b", "統計"}


def test_published_values(plan, spark, tmp_path):
    published = {r.unique_id for r in plan.published_models.collect()}
    assert published == {"model.a.y1", "model.a.y2"}
    bad = write_tables(
        str(tmp_path / "bad"),
        merge({"registry": [("a", None)]},
              manifest_rows("a", {"nodes": {"model.a.m": {"resource_type": "model", "meta": {"published": "maybe"}}}})),
    )
    with pytest.raises(Exception, match="not a boolean"):
        CatalogPlan.load(spark, bad).flatten_nodes.collect()


def test_tags_text(plan):
    tags = {r.unique_id: r.tags_text for r in plan.tags_text.collect()}
    assert tags == {"model.a.y2": "a b"}
    text = {r.table_name + r.schema_name: r.search_text for r in plan.table_search_entries.collect()}
    assert text["sames"] in {"same   a b", "same   "}


def test_serving_tags(plan):
    tags = {r.unique_id: r.tags for r in plan.serving_nodes.where("datasource = 'a'").collect()}
    assert tags["model.a.z"] is None
    assert tags["model.a.dot"] == "[]"
    assert json.loads(tags["model.a.y1"]) == "a"


def test_identifier_rule_keeps_rows(plan):
    rows = plan.mart_column_semantics.where("semantic_role = 'entity' AND unique_id = 'model.a.t1'").collect()
    assert sorted(r.column_name is None for r in rows) == [True, True, True]
    exprs = sorted(r.expr for r in plan.semantic_entities.where("table_unique_id = 'model.a.t1'").collect())
    assert exprs == ["", "a + b", "id\n"]


def test_entity_links_within_one_datasource(plan):
    links = plan.mart_entity_links.where("entity_name = 'e'")
    # t1 holds three rows, t2 and t3 one each: 5*5 - (9 + 1 + 1) ordered cross-table pairs
    assert links.count() == 14
    shared = by(plan.shared_entities, "entity_name")["e"]
    assert (shared.tables, shared.datasources, shared.entity_rows, shared.links) == (3, 1, 5, 14)


def test_shape_guards_give_no_rows(plan):
    assert plan.semantic_entities.where("semantic_model_unique_id = 'semantic_model.a.none'").count() == 0
    assert plan.semantic_dimensions.count() == 0
    assert plan.declared_columns.where("unique_id = 'seed.a.wide'").count() == 0
    assert plan.physical_columns.where("unique_id = 'model.gone'").count() == 0


def test_semantic_id_with_null_parts(plan):
    ids = {r.id for r in plan.serving_column_semantics.collect()}
    # no alias gives a NULL table id; the measure's expr falls back to its name
    assert "_/m2/measure/m2" in ids
    assert "model.a.t1/_/entity/e" in ids


def test_columns_match_case_sensitively_and_rank_by_name(plan):
    cols = {(r.datasource, r.column_name): r for r in plan.mart_columns.collect()}
    assert cols[("a", "c1")].column_index == 7 and cols[("a", "c1")].data_type == "INT"
    assert cols[("a", "c2")].column_index == 2 and cols[("a", "c2")].data_type == ""
    only = {(r.unique_id, r.column_name): r.node_in_manifest for r in plan.physical_only_columns.collect()}
    assert only == {("model.shared", "C1"): True}


def test_same_id_in_two_datasources(plan):
    from dossier.operators.serving import replace_by_key

    kept = by(replace_by_key(plan.serving_nodes, "catalog_nodes"), "unique_id")
    assert kept["model.shared"].datasource == "b"
    collisions = by(plan.colliding_node_ids, "unique_id")
    assert collisions["model.shared"].kept_datasource == "b"
    assert collisions["model.shared"].datasource_count == 2


def test_configs_missing_and_stale(plan):
    assert sorted(r.datasource for r in plan.missing_configs.collect()) == ["b", "c", "e"]
    assert sorted(r.datasource for r in plan.stale_configs.collect()) == ["z"]
    audit = {(r.datasource, r.kind): r.status for r in plan.audit_artifacts.collect()}
    assert audit[("a", "meta")] == "ok"
    assert audit[("a", "catalog")] == "missing"
    assert audit[("e", "meta")] == "missing"
    assert audit[("z", "meta")] == "stale"
    assert ("_tmp", "meta") not in audit


def test_registered_datasources_keep_descriptions(plan):
    got = {r.datasource: r.description for r in plan.registered_datasources.collect()}
    assert got == {"a": "first ", "b": None, "c": "no config", "e": "empty config"}


def test_lineage_cycle_and_repeated_parents(plan):
    closure = {(r.unique_id, r.ancestor_id): r.depth for r in plan.upstream_closure.collect()}
    assert closure == {
        ("model.a.z", "model.a.y1"): 1,
        ("model.a.y1", "model.a.z"): 1,
        ("model.a.z", "model.a.z"): 2,
        ("model.a.y1", "model.a.y1"): 2,
    }
    assert plan.mart_lineage_edges.count() == 3
    impact = {r.unique_id: (r.direct_children, r.descendants, r.max_depth) for r in plan.downstream_impact.collect()}
    assert impact == {"model.a.z": (1, 1, 1), "model.a.y1": (1, 1, 1)}


def test_invalid_toml_names_the_file(spark):
    configs = spark.createDataFrame(
        [("x", "x/dataset.toml", "[meta\ntitle = 1")], "datasource string, path string, content string"
    )
    with pytest.raises(Exception, match="x/dataset.toml"):
        read_dataset_configs(configs).collect()


def test_entity_links_grid_split_matches_plain_join(spark, monkeypatch):
    rows = [("d1" if i % 3 else "d2", f"model.t{i % 40}", "hot", "primary", f"c{i}") for i in range(300)]
    rows += [("d3", None, "hot", None, "n1"), ("d3", None, "hot", None, "n2"), ("d1", "model.x", "cold", None, "x")]
    entities = spark.createDataFrame(
        rows, "datasource string, table_unique_id string, entity_name string, entity_type string, expr string"
    )
    monkeypatch.setattr(semantics, "LINK_ROWS_PER_TASK", 16)
    split = semantics.mart_entity_links(entities)
    a, b = entities.alias("a"), entities.alias("b")
    plain = a.join(b, F.col("a.entity_name") == F.col("b.entity_name")).where(
        ~((F.col("a.datasource") == F.col("b.datasource")) & F.col("a.table_unique_id").eqNullSafe(F.col("b.table_unique_id")))
    )
    assert split.count() == plain.count()
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(
        map(tuple, plain.select("a.datasource", "a.table_unique_id", "a.entity_name", "a.entity_type", "a.expr",
                                "b.datasource", "b.table_unique_id", "b.entity_type", "b.expr").collect()),
        key=repr,
    )
