"""Exact duplicates found by naming texts with integers, without trusting a hash.

Texts are cut into blocks of a fixed size.  Sorting the blocks gives equal
blocks the same integer name and different blocks different ones.  Then the
names of neighbouring blocks are paired and each distinct pair gets a name,
again and again, until every text has one name.  Two texts have the same number
of blocks and the same name exactly if they are equal.

Blocks are dealt out by a hash and sorted within its buckets.  Blocks so common
that they would crowd one bucket (over a thousandth of all, so under a thousand
different ones) are named apart: their copies are dropped before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dossier.llm.text import ascii_lower
from dossier.session import materialize

BUCKETS = 1 << 20


def _names(bucket: Column, *values: str) -> Column:
    """Rank of ``values`` within the bucket, joined with the bucket's number."""
    rank = F.dense_rank().over(Window.partitionBy(bucket).orderBy(*values))
    return rank.cast("long") * BUCKETS + bucket


def name_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 4096) -> DataFrame:
    """One row per input row: (id, text_sha256, blocks, name), equal in (blocks, name) if the texts are.

    Texts are compared after lower-casing A to Z only; null counts as empty.
    """
    text = ascii_lower(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    pieces = F.when(F.char_length("text") <= block_chars, F.array("text")).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    shared = texts.select(F.explode(pieces).alias("block")).groupBy(F.xxhash64("block").alias("hash")).count()
    shared = materialize(shared, "block-counts")
    total = shared.agg(F.sum("count")).first()[0] or 0
    common = [r["hash"] for r in shared.filter(F.col("count") > total / 1000).select("hash").collect()]

    blocks = texts.select(
        "id", F.unhex(F.sha2("text", 256)).alias("sha"), F.size(pieces).alias("blocks"), F.posexplode(pieces).alias("at", "block")
    ).withColumn("hash", F.xxhash64("block"))
    bucket = F.pmod("hash", F.lit(BUCKETS))
    often = F.col("hash").isin(common)
    rare = blocks.filter(~often).withColumn("name", _names(bucket, "block") * 2)
    few = blocks.filter(often).select("block", "hash").distinct()
    few = few.select("block", (_names(bucket, "block") * 2 + 1).alias("name"))
    often_named = blocks.filter(often).join(F.broadcast(few), "block")  # fewer than 1,000 blocks
    columns = ["id", "sha", "blocks", "at", "name"]
    named = materialize(rare.select(columns).unionByName(often_named.select(columns)), "block-names")
    return _name_pairs(named)


def _name_pairs(named: DataFrame) -> DataFrame:
    """Reduce each text's block names to one."""
    longest = named.agg(F.max("blocks")).first()[0] or 0
    level, width, ended = named.filter("blocks > 1"), 1, []
    while width < longest:
        width *= 2
        right = F.max(F.when(F.col("at") % 2 == 1, F.col("name")))
        pairs = level.groupBy("id", "sha", "blocks", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"), F.coalesce(right, F.lit(-1)).alias("right")
        )
        known = pairs.select("left", "right").distinct()
        known = known.withColumn("name", _names(F.pmod(F.xxhash64("left", "right"), F.lit(BUCKETS)), "left", "right"))
        level = materialize(
            pairs.join(known, ["left", "right"]).select("id", "sha", "blocks", "at", "name"), "pair-names"
        )
        ended.append(level.filter(F.col("blocks") <= width))
        level = level.filter(F.col("blocks") > width)
    rows = named.filter("at = 0").select("id", F.lower(F.hex("sha")).alias("text_sha256"), "sha", "blocks", "name")
    if not ended:
        return rows.drop("sha")
    whole = ended[0]
    for more in ended[1:]:
        whole = whole.unionByName(more)
    whole = whole.select(F.col("id").alias("of"), F.col("sha").alias("as"), F.col("name").alias("whole"))
    long_ = rows.filter("blocks > 1").join(whole, F.col("id").eqNullSafe(F.col("of")) & (F.col("sha") == F.col("as")))
    long_ = long_.select("id", "text_sha256", "blocks", F.col("whole").alias("name"))
    return rows.filter("blocks = 1").drop("sha").unionByName(long_)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id_col, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays.  Rows that are equal in
    id as well are copies of one document and share its fate; a null id stays
    only where the whole group has none.
    """
    named = materialize(name_texts(docs, id_col, text_col), "text-names")
    groups = named.groupBy("blocks", "name").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Between stored tables, a join can split the rows of a large group over tasks.
    groups = materialize(groups, "text-groups")
    return named.join(groups, ["blocks", "name"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )
