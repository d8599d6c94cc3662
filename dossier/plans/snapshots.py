"""Publishing complete snapshots: readers see the previous one or the new one, never a mix.

A snapshot is a new folder ``{root}/runs/{run_id}``.  Once it is complete, a
publish record ``{root}/published/{stamp}-{run_id}`` with the line
``{stamp} {run_id}`` makes it the current one.  Nothing is overwritten in place.
The snapshot before the current one is kept for readers that still use it; of
those before it, a process removes the ones it wrote itself.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.session import claim_folder, remove_folder

PUBLISHED = "published"


def _records(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.text(f"{root}/{PUBLISHED}/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _record_folder(root: str, stamp: str, run_id: str) -> str:
    return f"{root}/{PUBLISHED}/{stamp}-{run_id}"


def current_run(spark: SparkSession, root: str) -> str | None:
    """The run id of the latest published snapshot under ``root``, or None."""
    records = _records(spark, root)
    latest = records.agg(F.max("value").alias("v")).first().v if records is not None else None
    return latest.split(" ", 1)[1] if latest else None


def run_folder(root: str, run_id: str) -> str:
    """Where the snapshot ``run_id`` lies."""
    return f"{root}/runs/{run_id}"


def new_run(root: str, run_id: str | None = None) -> tuple[str, str]:
    """The id and folder of a snapshot about to be written."""
    if run_id:  # the caller's name may be taken, so the folder is not ours to remove later
        return run_id, run_folder(root, run_id)
    run_id = uuid.uuid4().hex
    return run_id, claim_folder(run_folder(root, run_id))


def publish_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Make a complete snapshot the current one and remove those it leaves two publications behind."""
    stamp = f"{time.time_ns():020d}"
    record = spark.createDataFrame([(f"{stamp} {run_id}",)], "value string").coalesce(1)
    record.write.mode("errorifexists").text(claim_folder(_record_folder(root, stamp, run_id)))
    for old in _records(spark, root).orderBy(F.desc("value")).offset(2).collect():
        stamp, run_id = old.value.split(" ", 1)
        remove_folder(spark, _record_folder(root, stamp, run_id))
        remove_folder(spark, run_folder(root, run_id))


def write_snapshot(df: DataFrame, root: str) -> str:
    """Store ``df`` as a snapshot of its own and publish it; returns its run id."""
    run_id, folder = new_run(root)
    df.write.mode("errorifexists").parquet(folder)
    publish_run(df.sparkSession, root, run_id)
    return run_id


def read_snapshot(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of the current snapshot; none when nothing is published."""
    run_id = current_run(spark, root)
    if run_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(run_folder(root, run_id))
