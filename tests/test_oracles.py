"""Each job against an independent DuckDB statement of its result over the same raw tables."""

from __future__ import annotations

import pytest

from dossier.operators import columns, external_sources, joinable, lineage, metrics, semantics
from dossier.plans import jobs
from dossier.sources import artifacts, envelopes, quarantine, registry
from dossier.streaming import runs
from tests.conftest import assert_same_rows, data_dir, duck_connection, duck_rows, spark_rows

CASES = [
    ("registered_datasources", registry.REGISTERED_DATASOURCES_SQL),
    ("audit_artifacts", artifacts.AUDIT_ARTIFACTS_SQL),
    ("read_manifests", envelopes.READ_MANIFESTS_SQL),
    ("read_catalogs", envelopes.READ_CATALOGS_SQL),
    ("declared_columns", columns.DECLARED_COLUMNS_SQL),
    ("physical_columns", columns.PHYSICAL_COLUMNS_SQL),
    ("column_type_mismatches", columns.COLUMN_TYPE_MISMATCHES_SQL),
    ("physical_only_columns", columns.PHYSICAL_ONLY_COLUMNS_SQL),
    ("mart_sources", external_sources.MART_SOURCES_SQL),
    ("mart_lineage_edges", lineage.MART_LINEAGE_EDGES_SQL),
    ("stream_lineage_edges", lineage.MART_LINEAGE_EDGES_SQL),
    ("upstream_closure", lineage.UPSTREAM_CLOSURE_SQL),
    ("downstream_impact", lineage.DOWNSTREAM_IMPACT_SQL),
    ("dangling_lineage_parents", lineage.DANGLING_LINEAGE_PARENTS_SQL),
    ("source_usage", lineage.SOURCE_USAGE_SQL),
    ("lineage_depth_profile", lineage.LINEAGE_DEPTH_PROFILE_SQL),
    ("mart_semantic_models", semantics.MART_SEMANTIC_MODELS_SQL),
    ("semantic_entities", semantics.SEMANTIC_ENTITIES_SQL),
    ("semantic_dimensions", semantics.SEMANTIC_DIMENSIONS_SQL),
    ("semantic_measures", semantics.SEMANTIC_MEASURES_SQL),
    ("dangling_semantic_tables", semantics.DANGLING_SEMANTIC_TABLES_SQL),
    ("joinable_table_groups", joinable.JOINABLE_TABLE_GROUPS_SQL),
    ("metric_lineage", metrics.METRIC_LINEAGE_SQL),
    ("semantic_manifest_drift", metrics.SEMANTIC_MANIFEST_DRIFT_SQL),
    ("stream_run_monitor", runs.STREAM_RUN_MONITOR_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, duck, name, sql):
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(spark_rows(df), duck_rows(duck, sql, df.columns), name)


def test_quarantined_json_matches_sql(spark, folder, duck):
    found = jobs.quarantine_artifacts(spark, folder).where("table_name <> 'dataset_configs'")
    assert_same_rows(spark_rows(found), duck_rows(duck, quarantine.QUARANTINE_JSON_SQL, found.columns), "quarantine_artifacts")
