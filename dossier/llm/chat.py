"""Logged conversations as training texts, one for each conversation that was not continued elsewhere.

Chat logs hold a conversation again after every turn.  Each turn has a hash of
its place, role and text; combining them by exclusive or gives a hash of every
prefix of a conversation.  A conversation whose hash is the hash of a longer
one's prefix is a snapshot of it and is left out, and of equal ones the
smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dossier.session import materialize

PART_TURNS = 256  # turns rendered in one row; few conversations have more
SPAN = 256  # turn numbers whose hashes are combined in one step


def render_turn(role: Column, text: Column) -> Column:
    """A turn between markers; "<|" within the text gets a backslash, one more where it has some."""
    safe = F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), safe, F.lit("<|im_end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text): conv_id, part, turns, text.

    A conversation has a row for each ``PART_TURNS`` turns, to be read in the
    order of ``part``; nearly all have one.  Repeated rows count once.
    Rows that share a turn number are ordered by role and text.  A null turn
    comes before all others, a null role is "unknown", a null text is empty.
    Rows without conversation id are left out.
    """
    turns = turns.filter("conv_id is not null").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("part", F.floor(F.greatest(F.col("turn"), F.lit(0)) / SPAN))
    hashes = turns.select(
        "conv_id", "part", "turn", F.xxhash64("turn", "role", "text").alias("one"), F.xxhash64("text", "role", "turn").alias("two")
    ).distinct()
    joined = [F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two")]
    by_turn = materialize(
        hashes.groupBy("conv_id", "part", "turn").agg(*joined, F.count(F.lit(1)).alias("n")), "turn-hashes"
    )
    by_part = by_turn.groupBy("conv_id", "part").agg(*joined, F.sum("n").alias("n"))
    whole = by_part.groupBy("conv_id").agg(*joined, F.sum("n").alias("n"))

    # The hash of a prefix: all earlier parts, then the turns of its own part so far.
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    combined = {"one": F.bit_xor("one"), "two": F.bit_xor("two"), "n": F.sum("n")}
    before = by_part.select(
        "conv_id", "part", *[F.coalesce(f.over(earlier), F.lit(0)).alias(f"{c}_before") for c, f in combined.items()]
    )
    turns_so_far = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = by_turn.select(
        "conv_id", "part", "turn", *[f.over(turns_so_far).alias(c) for c, f in combined.items()]
    ).join(before, ["conv_id", "part"]).select(
        "conv_id", "turn",
        F.col("one").bitwiseXOR(F.col("one_before")).alias("one"),
        F.col("two").bitwiseXOR(F.col("two_before")).alias("two"),
        (F.col("n") + F.col("n_before")).alias("n"),
    )
    longer = prefixes.join(whole.select("conv_id", F.col("n").alias("all")), "conv_id").filter("n < all")
    maximal = whole.groupBy("one", "two", "n").agg(F.min("conv_id").alias("conv_id")).join(
        longer.select("one", "two", "n").distinct(), ["one", "two", "n"], "left_anti"
    )
    # Turns that share a number stay together.
    kept = prefixes.select("conv_id", "turn", F.floor((F.col("n") - 1) / PART_TURNS).alias("part")).join(
        maximal.select("conv_id"), "conv_id", "left_semi"
    )
    parts = turns.drop("part").join(kept, ["conv_id", "turn"]).groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("rows")
    )
    text = F.array_join(F.transform("rows", lambda r: render_turn(r["role"], r["text"])), "")
    return parts.select("conv_id", F.col("part").cast("int").alias("part"), F.size("rows").alias("turns"), text.alias("text"))
