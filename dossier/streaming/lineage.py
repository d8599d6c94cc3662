"""Keeping the lineage-edge table current while parent-map entries arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dossier.operators.lineage import EDGE_COLUMNS, mart_lineage_edges
from dossier.sources.inputs import keep_registered
from dossier.sources.tables import INPUT_SCHEMAS


def lineage_edge_stream(parents_stream: DataFrame, registry: DataFrame) -> DataFrame:
    """Streaming edges: each arriving parent-map entry of a registered datasource, exploded.

    A stream-static semi join against the registry, then the same explode as
    the batch mart; it is stateless, so the sink's checkpoint alone makes the
    output exactly-once across restarts.
    """
    return mart_lineage_edges(keep_registered(parents_stream, registry)).select(*EDGE_COLUMNS)


def start_lineage_edge_stream(
    spark: SparkSession,
    parents_path: str,
    registry: DataFrame,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append edges from the parent-map Parquet files at ``parents_path`` to a Parquet table.

    The path may be a pattern, and a match may be a file or a folder of part
    files.  Files added later are picked up by the next trigger.

    The file sink commits each micro-batch atomically with the checkpoint,
    so a restart from ``checkpoint_path`` neither loses nor repeats edges.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS["manifest_parents"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    edges = lineage_edge_stream(reader.parquet(parents_path), registry)
    writer = (
        edges.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
