"""Properties the catalog must hold on real tables, whatever the data."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from dossier.plans.catalog import CatalogPlan
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def plan(spark, request):
    return CatalogPlan.load(spark, data_dir(request.param))


def test_entity_links_are_symmetric(plan):
    rows = plan.mart_entity_links.collect()
    forward = Counter((r.from_datasource, r.from_unique_id, r.entity_name, r.to_datasource, r.to_unique_id) for r in rows)
    backward = Counter((r.to_datasource, r.to_unique_id, r.entity_name, r.from_datasource, r.from_unique_id) for r in rows)
    assert forward == backward


def test_node_index_runs_one_to_n_per_datasource(plan):
    by_ds = defaultdict(list)
    for r in plan.mart_nodes.select("datasource", "node_index").collect():
        by_ds[r.datasource].append(r.node_index)
    assert by_ds
    for ds, indexes in by_ds.items():
        assert sorted(indexes) == list(range(1, len(indexes) + 1)), ds


def test_search_rows_are_published_models_plus_their_columns(plan):
    published = plan.published_models.select("datasource", "unique_id")
    columns = plan.mart_columns.join(published, ["datasource", "unique_id"], "left_semi").count()
    assert plan.mart_search_entries.count() == published.count() + columns


def test_results_do_not_depend_on_partitioning(spark, plan):
    before = sorted(map(repr, plan.mart_nodes.collect()))
    links_before = sorted(map(repr, plan.mart_entity_links.collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = CatalogPlan.load(spark, plan.inputs.base)
        assert sorted(map(repr, again.mart_nodes.collect())) == before
        assert sorted(map(repr, again.mart_entity_links.collect())) == links_before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_replace_by_key_leaves_one_row_per_key(plan):
    from dossier.operators.serving import replace_by_key

    nodes = replace_by_key(plan.serving_nodes, "catalog_nodes")
    assert nodes.count() == nodes.select("unique_id").distinct().count()
    assert nodes.count() == plan.serving_nodes.select("unique_id").distinct().count()
