"""The prefix tree of logged conversations: what many of them share from the start.

Every turn gets an id from its place, role and text, and a conversation becomes
rows of a few such ids side by side.  One ROLLUP over these columns counts all
prefixes together, and grouping_id tells how many turns a group stands for.  A
longer conversation goes on in further rows, each keyed by the node where the
one before it ends; the id of a node is the sum of its turns' ids, so all rows
are counted at once, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dossier.session import materialize

WIDTH = 8  # turns side by side in one row
NODE = ["depth", "node"]  # a node's number of turns and its id
ID = "decimal(38,0)"


def _turn_id(*parts: Column) -> Column:
    """A number below 2 ** 96 from a cryptographic hash, so that sums of a billion of them stay exact."""
    digest = F.sha2(F.concat_ws(":", *parts), 256)
    high, low = (F.conv(F.substring(digest, at, 12), 16, 10).cast(ID) for at in (1, 13))
    return (high * F.lit(1 << 48).cast("decimal(16,0)") + low).cast(ID)


def number_turns(turns: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, a turn's number within its conversation from 1, by ``order`` and then role and text."""
    by_turn = Window.partitionBy("conv_id").orderBy(*order, "role", "text")
    return turns.withColumn("place", F.row_number().over(by_turn))


def _rows(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, top, t1 ... t8): ``top`` is the node before the row's first turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    ids = turns.select(
        "conv_id", "place",
        _turn_id(F.col("place").cast("string"), F.char_length(role).cast("string"), role, text).alias("id"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    block = F.floor((F.col("place") - 1) / WIDTH).cast("int")
    slot = (F.col("place") - 1) % WIDTH
    side_by_side = ids.withColumn("block", block).groupBy("conv_id", "block").agg(
        *[F.max(F.when(slot == i, F.struct("id", "bytes"))).alias(f"t{i + 1}") for i in range(WIDTH)],
        F.sum("id").cast(ID).alias("ids"), F.sum("bytes").alias("bytes"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    top = F.struct(
        (F.col("block") * WIDTH).alias("depth"),
        F.coalesce(F.sum("ids").over(earlier), F.lit(0)).cast(ID).alias("node"),
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).cast("long").alias("bytes"),
    )
    columns = [f"t{i + 1}" for i in range(WIDTH)]
    filled = side_by_side.select("conv_id", top.alias("top"), *columns)
    root = F.struct(F.lit(0).alias("depth"), F.lit(0).cast(ID).alias("node"), F.lit(0).cast("long").alias("bytes"))
    silent = conversations.join(ids.select("conv_id"), "conv_id", "left_anti").select(
        "conv_id", root.alias("top"), *[F.lit(None).cast(filled.schema[c].dataType).alias(c) for c in columns]
    )
    return filled.unionByName(silent)


def _roll_up(rows: DataFrame, *measures: Column) -> DataFrame:
    """Every node with its measures: depth, node, parent, before (bytes of the turns above its last one)."""
    columns = [f"t{i + 1}" for i in range(WIDTH)]
    grouped = rows.rollup("top", *columns).agg(F.grouping_id().alias("rolled"), *measures)
    # A bit is set for each column that was rolled up; with ``top`` itself it is the total of all rows.
    taken = WIDTH - F.bit_count("rolled")
    last = F.get(F.array(*columns), taken - 1)
    node = sum((F.coalesce(F.col(f"{c}.id"), F.lit(0).cast(ID)) for c in columns), F.col("top.node")).cast(ID)
    length = sum((F.coalesce(F.col(f"{c}.bytes"), F.lit(0)) for c in columns), F.col("top.bytes"))
    found = grouped.where(taken >= 0).select(
        "*", taken.alias("taken"), last.alias("last"), node.alias("node"), length.alias("length")
    )
    # Groups without a turn are the root, or repeat the node that a row continues; those with a null are past an end.
    real = F.when(F.col("taken") == 0, F.col("top.depth") == 0).otherwise(F.col("last").isNotNull())
    kept = [c for c in grouped.columns if c not in ("top", "rolled", *columns)]
    return found.where(real).select(
        (F.col("top.depth") + F.col("taken")).cast("long").alias("depth"), "node",
        F.when(F.col("taken") > 0, (F.col("node") - F.col("last.id")).cast(ID)).alias("parent"),
        (F.col("length") - F.coalesce("last.bytes", F.lit(0))).alias("before"), *kept,
    )


def _hash_ends(ends: DataFrame) -> DataFrame:
    """(depth, node, ends_sha256): the hash of the comma-joined ids of conversations that end at a node.

    Ids stream through in order, so a node where very many end needs no more memory than others.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.decimal128(38, 0), pa.string())
            return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate(kinds)], [*NODE, "ends_sha256"])

        for batch in batches:
            done = []
            for depth, node, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if (depth, node) != current:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = (depth, node), hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
            yield rows(done)
        if current:
            yield rows([(*current, state.hexdigest())])

    ordered = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.mapInArrow(digest, f"depth long, node {ID}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0).

    ``turns`` (conv_id, place, role, text) numbers each conversation's turns from 1
    (``number_turns``); null roles and texts count as empty.  ``conversations`` (conv_id)
    names all of them, those without a turn included; rows without conv_id are left out.
    No conversations give no rows.

    * conv_id: the smallest conversation that begins so; parent_conv_id: that of
      the beginning one turn shorter; n_convs: how many begin so
    * n_children: different next turns; n_leaves: ends below without a next turn
    * saved_tokens: bytes of turns that need not be stored again when this part is kept as a tree
    * ends_sha256: hash of the ascending, comma-joined ids of conversations that end here

    What is saved below a node is the sum, over its conversations, of the turns
    they share with a smaller one from the node on.  That needs only where each
    conversation leaves all smaller ones, so a second ROLLUP adds it up.
    """
    conversations = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    rows = materialize(_rows(turns.where("conv_id IS NOT NULL"), conversations), "turn-rows")
    firsts = materialize(_roll_up(rows, F.min("conv_id").alias("conv_id")), "first-members")

    # Each conversation's last row tells where it ends.
    turn_columns = [F.col(f"t{i + 1}") for i in range(WIDTH)]
    ends = rows.groupBy("conv_id").agg(F.max_by(F.struct("top", *turn_columns), "top.depth").alias("r")).select("conv_id", "r.*")
    turns_here = F.filter(F.array(*turn_columns), lambda t: t.isNotNull())
    ends = materialize(
        ends.select(
            "conv_id",
            (F.col("top.depth") + F.size(turns_here)).cast("long").alias("depth"),
            F.aggregate(turns_here, F.col("top.node"), lambda s, t: (s + t["id"]).cast(ID)).alias("node"),
            F.aggregate(turns_here, F.col("top.bytes"), lambda s, t: s + t["bytes"]).alias("length"),
        ),
        "conversation-ends",
    )
    inner = firsts.where("parent IS NOT NULL").select((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node"))
    leaves = firsts.join(inner.distinct(), NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # Bytes that a conversation shares with a smaller one: all before the first node where it is the smallest.
    leaving = firsts.groupBy("conv_id").agg(F.min_by("before", "depth").alias("shared"))
    per_conversation = ends.select("conv_id", "length").join(leaving, "conv_id", "left").join(leaves, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "length").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    measured = _roll_up(
        rows.join(per_conversation, "conv_id"),
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        F.sum(F.col("shared").cast(ID)).alias("shared"), F.min_by("shared", "conv_id").alias("own"),
    )
    nodes = materialize(measured, "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("own") - (F.col("n_convs") - 1) * F.col("before")
    return (
        nodes.join(children, NODE, "left").join(above, ["depth", "parent"], "left").join(_hash_ends(ends), NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
            saved.cast("long").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )
