"""Live build monitor: per dataset and status, what has finished so far, while run results arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dossier.functions import json as J
from dossier.functions.text import utc_timestamp
from dossier.plans.snapshots import read_snapshot, write_snapshot
from dossier.sources.inputs import keep_registered
from dossier.sources.tables import INPUT_SCHEMAS

MONITOR_SCHEMA = "datasource string, status string, results bigint, seconds double, last_completed_at timestamp"


def run_totals(results: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per registered datasource and status: results, their seconds, and when the last of them completed.

    Works on a stream and on a table alike.  Seconds are added as decimals, so
    the sum does not depend on the order of arrival; a missing time counts as 0.
    """
    v = F.col("v")
    completed = F.transform(J.elements(v, "timing"), lambda t: utc_timestamp(J.text(t, "completed_at")))
    seconds = F.coalesce(F.try_variant_get(v, "$.execution_time", "double"), F.lit(0.0)).cast("decimal(28,12)")
    parsed = keep_registered(results, registry).select("datasource", J.parse("result").alias("v"))
    return (
        parsed.select("datasource", J.text(v, "status").alias("status"), seconds.alias("s"), F.array_max(completed).alias("at"))
        .groupBy("datasource", "status")
        .agg(F.count(F.lit(1)).alias("results"), F.sum("s").cast("double").alias("seconds"), F.max("at").alias("last_completed_at"))
    )


def start_run_monitor(
    spark: SparkSession,
    results_path: str,
    registry: DataFrame,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the totals below ``output_path`` current while result files arrive at ``results_path``.

    The running totals are the stream's state, one row per datasource and
    status.  Each micro-batch stores them whole as a new snapshot, so a batch
    that a restart from ``checkpoint_path`` repeats writes the same totals again
    and counts nothing twice.  ``read_run_monitor`` gives the latest snapshot.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS["run_results"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def store(totals: DataFrame, batch_id: int) -> None:
        write_snapshot(totals, output_path)

    writer = (
        run_totals(reader.parquet(results_path), registry)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(store)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_run_monitor(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest totals; no rows before the first micro-batch."""
    return read_snapshot(spark, output_path, MONITOR_SCHEMA)


# DuckDB statement over the raw tables, used to test the Spark plan.
STREAM_RUN_MONITOR_SQL = r"""
SELECT r.datasource, json_extract_string(r.result, '$.status') AS status, count(*) AS results,
       CAST(sum(coalesce(CAST(json_extract_string(r.result, '$.execution_time') AS DECIMAL(28, 12)), 0)) AS DOUBLE) AS seconds,
       CAST(max((SELECT max(CAST(json_extract_string(t.value, '$.completed_at') AS TIMESTAMPTZ))
                 FROM json_each(json_extract(r.result, '$.timing')) t)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_completed_at
FROM run_results r
WHERE r.datasource IN (SELECT name FROM registry)
GROUP BY ALL
"""
