"""Ranked full-text search over the catalog's search entries, for a batch of phrases at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dossier.functions import json as J
from dossier.functions.text import ascii_lower
from dossier.session import materialize, materialize_beyond, working_tables

RESULT_COLUMNS = ("entry_type", "datasource", "schema_name", "table_name", "column_name", "href")
# Letters at a phrase's start by which entries that may hold it are found.
START = 4
# How soon more occurrences stop to count, and how much a long text takes off (BM25's k1 and b).
SATURATION, LENGTH_SHARE = 1.2, 0.75


def tag_phrases(published: DataFrame) -> DataFrame:
    """(phrase): every distinct tag of the published models that is more than white space."""
    tags = F.transform(J.elements(J.parse("tags_json")), lambda tag: J.text(tag))
    return published.select(F.explode(tags).alias("phrase")).where(r"phrase RLIKE '[^\\s\\x1C-\\x1F\\x85\\p{Z}]'").distinct()


def _starts(text: Column, sizes: list[int]) -> Column:
    """All distinct runs of ``sizes`` characters in a text."""
    runs = [F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in sizes]
    return F.array_distinct(F.concat(*runs))


def search_catalog(phrases: DataFrame, entries: DataFrame, best: int = 20) -> DataFrame:
    """The entries that fit each phrase best: one row per phrase and entry of rank ``best`` or better, ties included.

    An entry matches if its search text contains the phrase, ASCII letters in
    either case.  The score is BM25 with the phrase as a single term: it rises
    with the phrase's occurrences, its rarity and the text's shortness.

    Phrases meet only the entries that hold their first letters, by an
    equality join; no phrase is compared with all entries.
    """
    with working_tables(entries.sparkSession):
        numbered = materialize(entries.withColumn("entry", F.monotonically_increasing_id()), "search-entries")
        texts = numbered.select("entry", ascii_lower(F.col("search_text")).alias("text"), F.length("search_text").alias("length"))
        asked = materialize(phrases.select("phrase", ascii_lower(F.col("phrase")).alias("term")), "phrases")
        terms = asked.select("term", F.substring("term", 1, START).alias("start")).distinct()
        sizes = sorted(r[0] for r in terms.select(F.length("start")).distinct().collect())
        total = texts.agg(F.count(F.lit(1)).alias("entries"), F.avg("length").alias("length")).first()

        starts = texts.select("entry", F.explode(_starts(F.col("text"), sizes or [START])).alias("start"))
        maybe = starts.join(terms, "start").select("entry", "term")
        times = (F.length("text") - F.length(F.replace("text", F.col("term"), F.lit("")))) / F.length("term")
        matches = materialize(maybe.join(texts, "entry").select("term", "entry", "length", times.alias("times")).where("times > 0"), "matches")
        # Stored on its own, so that a phrase with very many matches can be split when joining.
        known = materialize(matches.groupBy("term").agg(F.count(F.lit(1)).alias("n")), "match-counts")

        rarity = F.log(1 + (total["entries"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
        longer = F.col("length") / F.lit(total["length"] or 1.0)
        score = (SATURATION + 1) * rarity * F.col("times") / (F.col("times") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * longer))
        ranked = (
            matches.join(known, "term").select("term", "entry", score.alias("score"))
            .withColumn("rank", F.rank().over(Window.partitionBy("term").orderBy(F.desc("score"))))
            .where(F.col("rank") <= best)
        )
        found = ranked.join(numbered, "entry").join(asked, "term")
        return materialize_beyond(found.select("phrase", "rank", "score", *RESULT_COLUMNS), "search-results")
