"""The distributed group numbering, and the lineage stream's restart behaviour."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dossier.operators.ordering import number_within_groups
from dossier.plans import jobs
from dossier.streaming.lineage import start_lineage_edge_stream
from tests.fixtures import write_tables


def test_numbering_equals_window_row_number(spark):
    rng = random.Random(7)
    # one hot group holding most rows, many small ones, NULL sort keys
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randrange(30)}",
             rng.choice([None, "a", "b", "c"]), f"id{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, k string, id string").repartition(7)
    order = [F.col("k").asc_nulls_last(), F.col("id").asc()]
    got = number_within_groups(df, ["grp"], order, "n")
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_stream_restart_neither_loses_nor_repeats_edges(spark, tmp_path):
    source = tmp_path / "parents"
    source.mkdir()
    # three parent-map files arriving one by one, made up for the test
    batches = [
        [("a", "model.a.x", '["model.a.y", "model.a.y"]'), ("a", "model.a.y", "[]")],
        [("a", "model.a.z", '["model.a.x"]'), ("q", "model.q.u", '["model.q.v"]')],
        [("a", "model.a.w", None), ("a", "model.a.v", '["source.a.s"]')],
    ]
    registry = spark.createDataFrame([("a", None)], "name string, description string")
    for i, rows in enumerate(batches):
        write_tables(str(source), {"manifest_parents": rows}, only_given=True, file_name=f"part-{i}.parquet")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    first = start_lineage_edge_stream(
        spark, str(source), registry, out, checkpoint, max_files_per_trigger=1, available_now=False
    )
    first.processAllAvailable()
    first.stop()
    second = start_lineage_edge_stream(spark, str(source), registry, out, checkpoint, max_files_per_trigger=1)
    second.awaitTermination()
    edges = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert edges == [
        ("a", "model.a.v", "source.a.s"),
        ("a", "model.a.x", "model.a.y"),
        ("a", "model.a.x", "model.a.y"),
        ("a", "model.a.z", "model.a.x"),
    ]


def test_stream_job_reads_only_its_own_table(spark, tmp_path):
    base = write_tables(str(tmp_path), {"registry": [("a", None)], "manifest_parents": [("a", "x", '["y"]')]})
    neighbour = {"manifest_parents": [("a", "old", '["gone"]')]}
    write_tables(base, neighbour, only_given=True, file_name="manifest_parents.parquet_old")
    assert [tuple(r) for r in jobs.stream_lineage_edges(spark, base).collect()] == [("a", "x", "y")]
