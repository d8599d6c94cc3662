"""Numbering rows within groups without gathering a group into one task.

A window partitioned by the group key sends every row of a group to one task,
which stalls when one group holds a large share of the data.  Here the rows are
range-sorted globally instead, so a large group spreads over many partitions;
each partition counts its rows per group, a running sum over those small counts
gives every (partition, group) its offset, and the offset plus the row's place
in its partition is its number.  The sorted rows with their partition and
position are written once, so the counts and the rows always agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dossier.session import materialize


def number_within_groups(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group under ``order``.

    ``order`` must be a total order within a group (end it with a unique key),
    so that every evaluation of the plan numbers rows identically.  Runs jobs
    that write the input and the sorted keys; keep ``df`` narrow.
    """
    # A range sort evaluates its input twice (once to sample bounds), so the
    # input is written first and both passes read the stored rows.
    source = materialize(df, "numbering-input")
    sorted_rows = source.sort(*[F.col(c).asc() for c in group_cols], *order)
    tagged = materialize(
        sorted_rows.select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_pos"),
        ),
        "numbering",
    )
    spans = tagged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "_part",
        *group_cols,
        "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
    )
    numbered = tagged.join(spans, ["_part", *group_cols])
    position = (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int")
    return numbered.select(*[F.col(c) for c in df.columns], position.alias(name))
