"""Corpus jobs: each reads whole tables below a folder and returns its result."""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm import exact_copies as copies
from dossier.llm import (
    chat,
    curve_packing,
    fingerprints,
    language_id,
    mixing,
    ngram_join,
    packing,
    surrogates,
    text,
    toxicity,
    url_filter,
)
from dossier.session import materialize


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn."""
    docs = _table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", text.word_count(F.col("text")).alias("size"))
    weights = mixing.cyclic_weights(docs, "source", (5, 2, 1))
    mixed = mixing.mix_sources(sized, F.col("size"), weights)
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    return copies.exact_copies(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file())


def curve_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1,024 that hold documents like each other."""
    return curve_packing.pack_along_curve(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def ngram_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by sharing nine tenths of their three-word shingles."""
    return ngram_join.near_copies(_table(spark, tables_dir, "documents"), words=3, percent=90)


def _toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Model:
    """Learned from the labelled documents that are not held out."""
    labels = _table(spark, tables_dir, "labels").filter(~text.held_out(F.col("doc_id")))
    chosen = materialize(toxicity.sample_labels(labels), "chosen-labels")
    # The sample is bounded, so it goes to the texts and they stay where they are.
    texts = _table(spark, tables_dir, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return toxicity.train(materialize(texts, "labelled-texts"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    model = _toxicity_model(spark, tables_dir)
    scored = toxicity.score_toxicity(_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return scored.select(
        "doc_id", text.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not judged toxic."""
    return toxicity.drop_toxic(docs, _toxicity_model(spark, tables_dir))


def _one_of_each(docs: DataFrame, group: Callable[[DataFrame, str], DataFrame], largest: bool) -> DataFrame:
    """The row with the largest or smallest doc_id of each group; a null id stays only where all are null.

    Ids may repeat or be null, so rows are told apart by a number that is stored with them.
    ``group`` gets the rows and the number's name and returns (number, group).
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    ids = rows.select(F.col(row).alias("row"), F.col("doc_id").alias("id"))
    members = materialize(group(rows, row).toDF("row", "group").join(ids, "row"), "copies")
    best = F.max_by("row", F.struct("id", "row")) if largest else F.min_by("row", F.struct(F.col("id").isNull(), "id", "row"))
    kept = members.groupBy("group").agg(best.alias("row"))
    dropped = materialize(members.join(kept, "row", "left_anti").select(F.col("row").alias(row)), "dropped-rows")
    return rows.join(dropped, row, "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each text, the one with the largest id."""
    return _one_of_each(docs, lambda rows, row: copies.exact_copies(rows, row).filter("group_size > 1").select(row, "keep_id"), largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group that shares four fifths of its five-word shingles, the one with the smallest id."""
    return _one_of_each(docs, lambda rows, row: ngram_join.near_copies(rows, row).select(row, "component_id"), largest=False)


def take_source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    weights = mixing.cyclic_weights(docs, "source", (5, 2, 1))
    mixed = mixing.mix_sources(docs, text.word_count(F.col("text")), weights)
    return mixed.select(F.explode(F.array_repeat("row", F.col("repeats"))).alias("taken")).select("taken.*")


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096."""
    return packing.pack(docs, tokenizer_file())


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as a training text."""
    return chat.format_conversations(_table(spark, tables_dir, "conversations"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far fingerprints tell a half-rewritten text from an unrelated one."""
    return fingerprints.compare_with_edits(_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled ones that are not held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.filter(~text.held_out(F.col("doc_id"))))
    found = language_id.identify(docs, model)
    return found.select("doc_id", text.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


PAGE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to leave out, by rule or by the words of their address."""
    pages = _table(spark, tables_dir, "pages")
    prose = F.regexp_replace("html", r"(?s)<[^>]*>", " ")
    split = pages.select(
        "page_id", url_filter.host_of(F.col("url")).alias("host"), url_filter.path_of(F.col("url")).alias("path"), prose.alias("text")
    )
    return url_filter.judge(split, url_filter.train(split), url_filter.Rules(PAGE_RULES))


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with look-alikes in place of personal data.

    The key comes from the session setting ``dossier.surrogateKey``; whoever has it can link a
    value to its surrogate.  Without it each run makes a key of its own and forgets it.
    """
    key = spark.conf.get("dossier.surrogateKey", None) or secrets.token_hex(32)
    return surrogates.replace_personal_data(_table(spark, tables_dir, "documents"), key)
