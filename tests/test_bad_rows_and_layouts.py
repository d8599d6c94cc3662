"""Rows that must not matter, tables stored as folders, and long lineage chains."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dossier.operators.lineage import upstream_closure
from dossier.plans import jobs
from tests.conftest import CATALOG_TABLES, assert_same_rows, data_dir, spark_rows

READS_NODES = [
    "mart_nodes", "mart_columns", "inherit_licenses", "license_provenance", "license_inventory", "published_models",
    "tags_text", "table_search_entries", "column_search_entries", "mart_search_entries", "dataset_overview",
    "colliding_node_ids", "unconfigured_schemas", "schema_overview", "serving_columns", "source_usage",
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The odd tables as folders of part files, with two faulty nodes in a datasource nobody registered."""
    root = str(tmp_path_factory.mktemp("tables"))
    # Made up for the test: text that is not JSON, and a published flag that is not a boolean.
    bad = spark.createDataFrame(
        [("nobody", "model.nobody.a", '{"name": '),
         ("nobody", "model.nobody.b", '{"name": "b", "resource_type": "model", "meta": {"published": "maybe"}}')],
        "datasource string, unique_id string, node string",
    )
    for name in CATALOG_TABLES:
        table = spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")
        if name == "manifest_nodes":
            table = table.unionByName(bad)
        table.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", READS_NODES)
def test_unregistered_faults_change_nothing(spark, folders, name):
    got, expected = (spark_rows(getattr(jobs, name)(spark, f)) for f in (folders, data_dir("odd")))
    assert_same_rows(got, expected, name)


def test_stream_reads_every_part_file(spark, folders):
    edges = spark_rows(jobs.mart_lineage_edges(spark, folders))
    assert edges and spark_rows(jobs.stream_lineage_edges(spark, folders)) == edges


def test_chain_and_cycle_depths(spark):
    chain = spark.range(100).select(
        F.lit("d").alias("datasource"),
        F.format_string("n%03d", "id").alias("child_unique_id"),
        F.format_string("n%03d", F.col("id") + 1).alias("parent_unique_id"),
    )
    ring = spark.createDataFrame([("r", "a", "b"), ("r", "b", "c"), ("r", "c", "a"), ("r", "a", "c")], chain.schema)
    found = {tuple(r) for r in upstream_closure(chain.unionByName(ring)).collect()}
    expected = {("d", f"n{i:03d}", f"n{j:03d}", j - i) for i in range(100) for j in range(i + 1, 101)}
    expected |= {("r", "a", "b", 1), ("r", "a", "c", 1), ("r", "b", "c", 1), ("r", "c", "a", 1),
                 ("r", "b", "a", 2), ("r", "c", "b", 2), ("r", "c", "c", 2), ("r", "a", "a", 2), ("r", "b", "b", 3)}
    assert found == expected
