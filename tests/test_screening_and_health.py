"""Quarantine, run monitor, metric lineage, drift and health, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from dossier.operators import health
from dossier.plans import jobs
from dossier.plans.catalog import CatalogPlan
from dossier.sources.quarantine import without_quarantined
from dossier.streaming.runs import read_run_monitor, start_run_monitor
from tests.conftest import data_dir
from tests.fixtures import WHEN, write_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_every_fault_is_set_aside_with_its_text(spark, tmp_path):
    # Deliberately malformed entries.
    nodes = {
        "cut": '{"columns": {', "after": "{} x", "list": "[]", "word": "null", "good": "{}",
        "cols": {"columns": [1]}, "tags": {"meta": {"tags": "one", "published": "yes"}},
        "flags": {"meta": {"tags": [], "published": "false"}, "columns": None}, "number": {"meta": {"published": 1}},
        "odd_meta": {"meta": "text"},
    }
    tables = {
        "registry": [("a", None)],
        "dataset_configs": [("a", "a/dataset.toml", "[meta\n", WHEN), ("a", "a/empty.toml", "", WHEN), ("b", "b/dataset.toml", "= 1", WHEN)],
        "manifest_nodes": [("a", k, v) for k, v in nodes.items()] + [("b", "cut", "{"), ("a", "cut", '{"columns": {')],
        "manifest_parents": [("a", "none", None), ("a", "object", "{}"), ("a", "good", "[]")],
        "manifest_semantic_models": [("a", "m", {"entities": {}, "dimensions": None, "measures": 3})],
        "physical_catalog": [("a", "c", {"columns": []})],
        "manifest_sources": [("a", "s", "true")],
    }
    base = write_tables(str(tmp_path), tables)
    faults = {tuple(r) for r in jobs.quarantine_artifacts(spark, base).collect()}
    assert faults == {
        ("dataset_configs", "a", "a/dataset.toml", "unreadable"),
        *[("manifest_nodes", "a", k, "unreadable") for k in ("cut", "after", "list", "word")],
        ("manifest_nodes", "a", "cols", "columns"),
        ("manifest_nodes", "a", "tags", "tags"), ("manifest_nodes", "a", "tags", "published"),
        ("manifest_nodes", "a", "number", "published"),
        ("manifest_parents", "a", "none", "unreadable"), ("manifest_parents", "a", "object", "unreadable"),
        ("manifest_semantic_models", "a", "m", "entities"), ("manifest_semantic_models", "a", "m", "measures"),
        ("physical_catalog", "a", "c", "columns"), ("manifest_sources", "a", "s", "unreadable"),
    }
    plan = CatalogPlan.load(spark, base)
    texts = {r.entry_id: r.text for r in plan.quarantined.where("table_name = 'manifest_nodes'").collect()}
    assert texts["after"] == "{} x"
    left = without_quarantined(plan.inputs.manifest_nodes, "manifest_nodes", plan.quarantined)
    assert {r.unique_id for r in left.collect()} == {"good", "flags", "odd_meta"}


def result(status, seconds, *completed):
    return {"status": status, "execution_time": seconds, "timing": [{"name": "execute", "completed_at": c} for c in completed]}


def test_run_monitor_survives_restarts_in_any_order(spark, tmp_path):
    files = [
        [("a", "m1", result("success", 0.1, "2026-01-01T00:00:00.000001Z")), ("b", "m1", result("success", 9, "2026-01-01T00:00:00Z"))],
        [("a", "m2", result("success", 0.2, "2026-01-01T00:00:00.000003Z", "2026-01-01T00:00:00.000002Z")), ("a", "m3", {"timing": []})],
        [("a", "m4", result("skipped", None)), ("a", "m5", result("success", 0.7, None))],
    ]
    registry = spark.createDataFrame([("a", None), ("c", None)], "name string, description string")
    expected = [
        ("a", "skipped", 1, 0.0, None),
        ("a", "success", 3, 1.0, dt.datetime(2026, 1, 1, 0, 0, 0, 3)),
        ("a", None, 1, 0.0, None),
    ]
    for turn, order in enumerate(([0, 1, 2], [2, 0, 1])):
        source, out, checkpoint = (str(tmp_path / f"{name}{turn}") for name in ("in", "out", "checkpoint"))
        for i, k in enumerate(order):
            write_tables(source, {"run_results": files[k]}, only_given=True, file_name=f"part-{i}.parquet")
            # Each start is a restart from the last one's checkpoint; the second finds nothing new.
            for _ in range(2):
                start_run_monitor(spark, source, registry, out, checkpoint, max_files_per_trigger=1).awaitTermination()
        assert rows(read_run_monitor(spark, out)) == sorted(expected, key=repr)
    assert rows(read_run_monitor(spark, str(tmp_path / "nothing"))) == []


def metric(**params):
    return {"type_params": {k: [{"name": n} for n in v] if isinstance(v, list) else {"name": v} for k, v in params.items()}}


def test_metrics_end_at_measures_and_broken_references(spark, tmp_path):
    elements = [
        ("metrics", "own", metric(measure="total")),
        ("metrics", "ratio", metric(numerator="own", denominator="gone")),
        ("metrics", "deep", metric(metrics=["ratio", "own"], measure="twice")),
        ("metrics", "ring1", metric(metrics=["ring2"])),
        ("metrics", "ring2", metric(metrics=["ring1"], measure="lost")),
        ("metrics", "nothing", {"type_params": None}),
        ("semantic_models", "m1", {"measures": [{"name": "total"}, {"name": "twice"}, {"name": "twice"}]}),
        ("semantic_models", "m2", {"measures": [{"name": "twice"}]}),
    ]
    base = write_tables(str(tmp_path), {"registry": [("a", None)], "semantic_manifest": [("a", *e) for e in elements]})
    found = {tuple(r)[1:] for r in jobs.metric_lineage(spark, base).collect()}
    assert found == {
        ("own", "measure", "total", 1, 1),
        ("ratio", "measure", "total", 2, 1), ("ratio", "missing_metric", "gone", 1, 0),
        ("deep", "measure", "twice", 1, 2), ("deep", "measure", "total", 2, 1), ("deep", "missing_metric", "gone", 2, 0),
        ("ring1", "measure", "lost", 2, 0), ("ring2", "measure", "lost", 1, 0),
    }


def test_drift_lists_all_members_of_a_model_that_one_side_lacks(spark, tmp_path):
    both = {"name": "both", "entities": [{"name": "e"}, {"name": "e"}], "measures": None}
    more = dict(both, measures=[{"name": "m"}, {"name": None}])
    only = {"name": "only", "dimensions": [{"name": "d"}]}
    base = write_tables(str(tmp_path), {
        "registry": [("a", None), ("b", None)],
        "manifest_semantic_models": [("a", "semantic_model.a.both", both), ("a", "semantic_model.a.only", only), ("b", "x", only)],
        "semantic_manifest": [("a", "semantic_models", "both", more), ("a", "semantic_models", "left", dict(only, name="left"))],
    })
    assert {tuple(r) for r in jobs.semantic_manifest_drift(spark, base).collect()} == {
        ("a", "both", "measure", "m", "manifest"),
        ("a", "only", "model", "only", "semantic_manifest"), ("a", "only", "dimension", "d", "semantic_manifest"),
        ("a", "left", "model", "left", "manifest"), ("a", "left", "dimension", "d", "manifest"),
    }


@pytest.fixture(scope="module")
def plan(spark):
    return CatalogPlan.load(spark, data_dir("sf0.01"))


def test_health_counts_equal_those_of_the_closure(plan):
    results = {(r.datasource, r.unique_id): json.loads(r.result) for r in plan.inputs.run_results.collect()}
    tests = {(r.datasource, r.unique_id) for r in plan.node_keys.where("resource_type = 'test'").collect()}
    broken, failed = {}, {}
    for d, node, ancestor, _ in plan.upstream_closure.collect():
        if node != ancestor and results.get((d, ancestor), {}).get("status") == "error":
            broken.setdefault((d, node), set()).add(ancestor)
    for d, child, parent in plan.mart_lineage_edges.collect():
        if (d, child) in tests and results.get((d, child), {}).get("status") in ("fail", "error"):
            failed.setdefault((d, parent), set()).add(child)
    found = plan.published_model_health.collect()
    assert len(found) == plan.published_models.count() and any(r.failed_ancestors for r in found) and any(r.failed_tests for r in found)
    for r in found:
        key = (r.datasource, r.unique_id)
        run = results.get(key, {})
        done = [t["completed_at"] for t in run.get("timing", []) if t["name"] == "execute"]
        at = dt.datetime.fromisoformat(done[0]).replace(tzinfo=None) if run.get("status") == "success" and done else None
        assert (r.last_status, r.refreshed_at) == (run.get("status"), at)
        assert (r.failed_tests, r.failed_ancestors) == (len(failed.get(key, ())), len(broken.get(key, ())))


def test_licence_audit_and_inherited_texts_follow_the_closure(plan):
    licences = {(r.datasource, r.unique_id): r.license for r in plan.inherit_licenses.collect()}
    texts = {(r.datasource, r.unique_id, r.column_name): json.loads(r.col_json).get("description") for r in plan.declared_columns.collect()}
    published = {(r.datasource, r.unique_id) for r in plan.published_models.collect()}
    above, audit = {}, {}
    for d, node, ancestor, depth in plan.upstream_closure.collect():
        if node == ancestor:
            continue
        above.setdefault((d, node), []).append((depth, ancestor))
        theirs, own = licences.get((d, ancestor)), licences.get((d, node))
        if (d, node) in published and theirs and theirs != own:
            audit.setdefault((d, node, own, theirs), []).append(depth)
    assert audit and rows(plan.upstream_license_audit) == sorted(((*k, len(v), min(v)) for k, v in audit.items()), key=repr)
    inherited = []
    for (d, node, column), text in texts.items():
        if not (text or "").strip():
            donors = [(depth, a) for depth, a in above.get((d, node), ()) if (texts.get((d, a, column)) or "").strip()]
            if donors:
                depth, donor = min(donors)
                inherited.append((d, node, column, texts[d, donor, column], donor, depth))
    assert inherited and rows(plan.inherited_column_docs) == sorted(inherited, key=repr)


def test_nodes_below_a_start_in_rings_and_long_chains(spark):
    edges = [("a", f"n{i + 1}", f"n{i}") for i in range(12)] + [("a", "n0", "n3"), ("a", "x", None), ("b", "n1", "n0")]
    edges = spark.createDataFrame(edges, "datasource string, child_unique_id string, parent_unique_id string")
    starts = spark.createDataFrame([("a", "n2"), ("a", "n9")], "datasource string, unique_id string")
    found = {(r.origin, r.unique_id) for r in health.reached_from(starts, edges).collect()}
    assert found == {("n2", f"n{i}") for i in range(13) if i != 2} | {("n9", f"n{i}") for i in (10, 11, 12)}


def test_key_types_conflict_within_an_entity(spark):
    from dossier.operators.joinable import join_key_type_conflicts, joinable_table_groups

    roles = [("a", "t1", "id", "entity", "k"), ("a", "t1", "id", "entity", "k"), ("b", "t2", "id", "entity", "k"),
             ("b", "t3", "id", "entity", "k"), ("b", "t4", "id", "entity", "other"), ("b", "t3", "id", "measure", "k"),
             ("b", "t5", "id", "entity", "k")]
    types = [("a", "t1", "id", "int"), ("b", "t2", "id", "INT"), ("b", "t3", "id", "text"), ("b", "t4", "id", "date"), ("b", "t5", "id", "")]
    semantics = spark.createDataFrame(roles, "datasource string, unique_id string, column_name string, semantic_role string, semantic_name string")
    columns = spark.createDataFrame(types, "datasource string, unique_id string, column_name string, data_type string")
    assert rows(join_key_type_conflicts(semantics, columns)) == [("k", "INT", 2, 2), ("k", "TEXT", 1, 1)]

    # A chain of tables across datasets: each shares one entity with the next.
    chain = [(f"d{i % 3}", f"t{i:02}", f"e{i + k}") for i in range(20) for k in (0, 1)]
    entities = spark.createDataFrame(
        chain + [("z", "alone", None), ("z", None, "e3"), ("z", "alone2", "E3")], "datasource string, table_unique_id string, entity_name string"
    )
    found = {(r.datasource, r.table_unique_id): (r.group_datasource, r.group_table_id, r.group_tables) for r in joinable_table_groups(entities).collect()}
    assert found == {(f"d{i % 3}", f"t{i:02}"): ("d0", "t00", 20) for i in range(20)} | {
        ("z", t): ("z", t, 1) for t in ("alone", "alone2")
    }
