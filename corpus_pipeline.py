"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dossier.llm import jobs
from dossier.session import materialize

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("exact dedup", jobs.drop_exact_copies),
    ("near dedup", jobs.drop_near_copies),
    ("source mix", jobs.take_source_mix),
    ("packing", jobs.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each reads what the one before it has stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
