"""Session settings and shared working folders.

The catalog jobs rely on adaptive query execution: joins against per-dataset
tables are planned as broadcasts only when the measured size is small, and
skewed partitions (one datasource can hold a large share of all nodes) are
split at run time.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the catalog jobs are tuned for; a cluster deployment passes the same
# keys through spark-submit.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def create_session(
    master: str | None = None,
    app_name: str = "dossier",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a SparkSession with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, registering it if needed.

    The folder comes from the SparkContext or from ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a fresh temporary folder,
    since a machine-local path is useless to executors on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="dossier-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stable_root(spark: SparkSession) -> str:
    """The configured checkpoint folder itself, the same in every application.

    Spark keeps each application's checkpoints in a folder of their own below
    it; what later applications are to find must not lie there.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)


# Folders that this process made, the only ones it may remove.
_made: set[str] = set()
# Folders of the innermost ``working_tables`` block.
_working: ContextVar[list[str] | None] = ContextVar("working_tables", default=None)


def claim_folder(path: str) -> str:
    """Note ``path``, which the caller is about to create under a new name, as made by this process."""
    _made.add(path)
    return path


def remove_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder that this process made; any other path is left alone.  Returns whether it was deleted."""
    if path not in _made:
        return False
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _made.discard(path)
    return True


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return claim_folder(f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}")


# Spark's switch for removing a query's shuffle files when it ends, and how many writes rely on it now.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_writes = 0
_writes_lock = threading.Lock()


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of queries that end within the block; what they wrote is stored by then.

    Otherwise they stay until the driver happens to collect garbage, and a job
    of many steps fills the executors' disks.
    """
    global _writes
    with _writes_lock:
        _writes += 1
        spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        with _writes_lock:
            _writes -= 1
            if not _writes:
                spark.conf.unset(_REMOVE_SHUFFLES)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint root and return it read back.

    This cuts the lineage like a checkpoint but computes the input only once,
    and every later use of the result sees exactly the stored rows, even when
    the input holds nondeterministic columns.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, purpose)
    if (working := _working.get()) is not None:
        working.append(path)
    with _shuffles_removed(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` stores within the block when it ends.

    What is to outlive the block has to be stored by ``materialize_beyond``, since a
    DataFrame reads its tables only when it is used.
    """
    made: list[str] = []
    token = _working.set(made)
    try:
        yield
    finally:
        _working.reset(token)
        for path in made:
            remove_folder(spark, path)


def materialize_beyond(df: DataFrame, purpose: str) -> DataFrame:
    """``materialize`` within a ``working_tables`` block for a result that outlives it."""
    token = _working.set(None)
    try:
        return materialize(df, purpose)
    finally:
        _working.reset(token)
