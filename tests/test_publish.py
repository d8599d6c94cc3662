"""Publishing marts, reading them back, contract checks and the written sync script."""

from __future__ import annotations

import glob
import os

import pytest

from dossier.operators.serving import (
    SERVING_TABLES,
    replace_by_key,
    serving_tables_from_marts,
    sync_serving,
    write_sync_script,
)
from dossier.plans import jobs
from dossier.plans.build import build_catalog
from dossier.plans.catalog import CatalogPlan
from dossier.session import checkpoint_root
from tests.conftest import data_dir
from tests.fixtures import golden_tables, write_tables


@pytest.fixture(scope="module")
def plan(spark, tmp_path_factory):
    return CatalogPlan.load(spark, write_tables(str(tmp_path_factory.mktemp("golden")), golden_tables()))


def test_second_build_replaces_the_first_for_sql_readers(spark, tmp_path):
    tables = golden_tables()
    base = write_tables(str(tmp_path / "all"), tables)
    gone = tables["registry"][0][0]
    fewer = write_tables(str(tmp_path / "fewer"), tables | {"registry": tables["registry"][1:]})
    spark.conf.set("dossier.catalogRoot", str(tmp_path / "catalog"))
    try:
        jobs.build_catalog(spark, base)
        assert gone in {r.datasource for r in spark.sql("SELECT datasource FROM mart_nodes").collect()}
        jobs.build_catalog(spark, fewer)
    finally:
        spark.conf.unset("dossier.catalogRoot")
    assert gone not in {r.datasource for r in spark.sql("SELECT datasource FROM mart_nodes").collect()}


def test_sync_script_order(spark, plan, tmp_path):
    out = str(tmp_path / "script")
    write_sync_script(plan.serving_tables(), out)
    folders = sorted(os.listdir(out))
    assert folders == ["00-delete", "01-catalog_datasets", "02-catalog_schemas", "03-catalog_nodes",
                       "04-catalog_columns", "05-catalog_column_semantics"]
    lines = []
    for folder in folders:
        for part in sorted(glob.glob(f"{out}/{folder}/part-*")):
            with open(part, encoding="utf-8") as f:
                lines.extend(f.read().splitlines())
    assert lines[:5] == [f"DELETE FROM {t};" for t in (
        "catalog_datasets", "catalog_schemas", "catalog_nodes", "catalog_columns", "catalog_column_semantics")]
    nodes = [line for line in lines if line.startswith("INSERT OR REPLACE INTO catalog_nodes")]
    assert [n.split("'")[1] for n in nodes] == ["model.geo.cities", "model.shop.order_items", "model.shop.raw_items"]
    assert len(lines) == 5 + 14


def test_export_job_writes_the_script(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(glob.glob(f"{root}/sync-script-*"))
    statements = jobs.export_sync_statements(spark, data_dir("sf0.001"))
    [script] = set(glob.glob(f"{root}/sync-script-*")) - before
    assert sorted(os.listdir(script))[0] == "00-delete"
    text = []
    for part in sorted(glob.glob(f"{script}/*/part-*")):
        with open(part, encoding="utf-8", newline="") as f:
            text.append(f.read())
    written = "".join(text)
    assert written.startswith("DELETE FROM catalog_datasets;\n")
    expected = [r.statement for r in statements.collect()]
    assert len(written) == sum(len(s) + 1 for s in expected)
    assert all(s in written for s in expected[:200])


@pytest.fixture
def recorded_jdbc(spark, monkeypatch):
    """Stand-ins for the JDBC writer and reader that record each write in memory (no database is used)."""
    from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter

    calls = []
    stored = {}

    def write(self, url, table, mode=None, properties=None):
        rows = self._df.collect()
        calls.append((table, len(rows)))
        kept = stored[table][1] if rows and table in stored else []
        stored[table] = (self._df.schema, kept + rows)

    def read(self, url, table, *args, **kwargs):
        schema, rows = stored[table]
        return spark.createDataFrame(rows, schema)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write)
    monkeypatch.setattr(DataFrameReader, "jdbc", read)
    return calls


def test_sync_clears_every_table_before_loading(spark, plan, recorded_jdbc, caplog):
    tables = dict(plan.serving_tables())
    del tables["catalog_column_semantics"]
    counts = {r.table_name: r.row_count for r in sync_serving(tables, "jdbc:example://serving").collect()}
    assert recorded_jdbc[:5] == [(t, 0) for t in SERVING_TABLES]
    loads = dict(recorded_jdbc[5:])
    for table in SERVING_TABLES[:4]:
        assert loads[table] == counts[table] == replace_by_key(tables[table], table).count()
    assert counts["catalog_column_semantics"] == 0
    assert "column semantics" in caplog.text
