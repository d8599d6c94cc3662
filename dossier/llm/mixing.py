"""Mixing the sources of a corpus to target weights.

Each source's target is met by whole passes over its documents and, for the
rest, by the documents whose hash lies below a threshold.  The threshold comes
from histograms: words are summed by source and leading hash digits, the bucket
in which the budget runs out is found, and only the rows of that bucket are
split further, until it holds one document.  Nothing is sorted and no source is
gathered in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dossier.session import materialize

DIGITS = 3  # hex digits added by each histogram: 4,096 buckets a source


def cyclic_weights(docs: DataFrame, source_col: str, weights: Sequence[float]) -> DataFrame:
    """(source, weight): the sources by code point, null last, weigh ``weights`` in turn."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    # One row per source: the window holds names only, never their documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    return sources.select("source", weight.alias("weight"))


def share_budget(sources: DataFrame, budget: float, most: float) -> DataFrame:
    """Add ``target``: ``budget`` shared by weight, no source above ``most`` times its words.

    What a full source cannot take goes to the others by weight, again and
    again until none is above its limit.
    """
    limit = F.col("words") * most
    level = 0.0
    while True:
        full = (limit <= F.col("weight") * level) | (F.col("weight") <= 0)
        cap = F.when(F.col("weight") > 0, limit).otherwise(0.0)
        left = sources.agg(F.sum(F.when(full, cap)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not left["weight"]:
            level = math.inf
            break
        higher = (budget - (left["taken"] or 0.0)) / left["weight"]
        if higher <= level:
            break
        level = higher
    share = F.lit(0.0) if level == 0 else F.when(F.col("weight") > 0, F.least(F.col("weight") * level, limit)).otherwise(0.0)
    return sources.withColumn("target", share)


def mix_sources(
    docs: DataFrame, size: Column, weights: DataFrame, source_col: str = "source",
    budget_share: float = 1.5, most: int = 2,
) -> DataFrame:
    """How often the mix takes each row: (row, source, size, source_size, target, repeats).

    ``row`` holds the input row.  ``weights`` has one row (source, weight) per
    source; sources without one, or with none above 0, get nothing.  The budget
    is ``budget_share`` times all words.  A source's words differ from its
    target by at most half of one document.  A null source is a source; rows
    without words count as size 0.  Which rows are taken depends on their
    content alone, so a repeated run takes the same ones.
    """
    names = [c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    digits = lambda column: F.lpad(F.hex(column), 16, "0")
    rows = materialize(
        docs.select(
            F.struct("*").alias("row"),
            F.col(source_col).alias("source"),
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
            # Equal rows differ in the second half only, so it doesn't matter which of them is taken.
            F.concat(digits(F.xxhash64(*names)), digits(F.xxhash64(F.monotonically_increasing_id()))).alias("mark"),
        ),
        "mix-rows",
    )
    weighed = weights.select(F.col("source").alias("named"), "weight")
    totals = rows.groupBy("source").agg(F.sum("size").alias("words"))
    totals = materialize(
        totals.join(weighed, F.col("source").eqNullSafe(F.col("named")), "left").select(
            "source", "words", F.coalesce("weight", F.lit(0.0)).alias("weight")
        ),
        "mix-sources",
    )
    budget = budget_share * (totals.agg(F.sum("words")).first()[0] or 0)
    passes = F.floor(F.col("target") / F.col("words"))
    plan = materialize(
        share_budget(totals, budget, most)
        .withColumn("passes", F.when(F.col("words") > 0, passes).otherwise(0))
        .withColumn("need", F.col("target") - F.col("passes") * F.col("words")),
        "mix-plan",
    )
    bounds = _thresholds(rows, plan)
    known = plan.join(bounds, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), F.col("words").alias("source_size"), "target", "passes", "bucket", "last"
    )
    more = F.when(F.col("mark").startswith(F.col("bucket")), F.col("last")).otherwise(F.col("mark") < F.col("bucket"))
    return rows.join(known, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "source", "size", "source_size", "target",
        (F.col("passes") + F.coalesce(more, F.lit(False)).cast("int")).cast("int").alias("repeats"),
    )


def _thresholds(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Where each source's last, partial pass ends: (of, bucket, last).

    Marks below ``bucket`` are taken; the one document whose mark starts with
    it is taken if ``last``, when that comes nearer to the budget.
    """
    state = plan.filter("need > 0").select(F.col("source").alias("of"), "need", F.lit("").alias("bucket"))
    done = None
    for level in range(1, 32 // DIGITS + 1):
        inside = F.col("source").eqNullSafe(F.col("of")) & (
            F.substring("mark", 1, DIGITS * (level - 1)) == F.col("bucket")
        )
        words = rows.select("source", "size", "mark").join(state, inside).groupBy(
            "of", "need", F.substring("mark", 1, DIGITS * level).alias("bucket")
        ).agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        found = materialize(
            words.withColumn("need", F.col("need") - (upto - F.col("words")))
            .filter("need > 0 and need <= words"),
            "mix-bounds",
        )
        ended = found if level == 32 // DIGITS else found.filter("rows = 1")
        ended = ended.select("of", "bucket", (F.col("need") * 2 >= F.col("words")).alias("last"))
        done = ended if done is None else done.unionByName(ended)
        state = found.filter("rows > 1").select("of", "need", "bucket")
        if state.isEmpty():
            break
    return done
