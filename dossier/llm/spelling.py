"""Spelling variants: words of the vocabulary that differ by one letter, and the common form behind each.

Two words one edit apart agree in their first or in their last half.  So the
vocabulary is sorted into blocks of words with one beginning, once as they are
and once reversed, and each block is scanned in order.  A word is compared with
those after it by an edit matrix of three diagonals.  Neighbours in sorted order
share a beginning, whose rows are kept; a run of words is skipped when already
the beginning they share takes more than one edit.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.llm.text import ascii_lower
from dossier.session import materialize

FAR = 9  # any distance over one edit


def words_in(docs: DataFrame, least: int = 6, text_col: str = "text") -> DataFrame:
    """Add ``word``: a row for each run of at least ``least`` Latin letters, A to Z in lower case.  A null text has none."""
    runs = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(rf"[a-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return docs.withColumn("word", F.explode(runs)).drop(text_col)


def vocabulary(words: DataFrame, least: int = 6, occurrences: int = 5) -> DataFrame:
    """(word, n): the words of at least ``least`` letters that occur often enough."""
    long_enough = words.where(F.char_length("word") >= least)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= occurrences)


def one_edit_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """Index pairs (i, j), i < j, of sorted distinct words that differ by one inserted, deleted or replaced letter."""
    shared = [0] + [len(commonprefix(pair)) for pair in zip(words, words[1:])]
    for i, word in enumerate(words):
        size = len(word)
        # rows[d]: edits from the first d letters of the scanned word to d - 1, d and d + 1 letters of this one.
        rows = [(FAR, 0, 1)] + [(1, 0, 1)] * size
        known = size  # rows that hold for the word before
        dead = FAR * size + FAR  # beginnings of so many letters already take more than one edit
        for j in range(i + 1, len(words)):
            same = shared[j]
            if same >= dead:
                continue
            other = words[j]
            depth, dead = min(same, known), FAR * size + FAR
            before, level, after = rows[depth]
            while depth < len(other):
                letter = other[depth]
                depth += 1
                first = min(before + (depth < 2 or depth - 2 >= size or letter != word[depth - 2]), level + 1)
                middle = min(level + (letter != word[depth - 1]), after + 1, first + 1) if depth <= size else FAR
                last = min(after + (letter != word[depth]), middle + 1) if depth < size else FAR
                before, level, after = first, middle, last
                if depth < len(rows):
                    rows[depth] = (before, level, after)
                else:
                    rows.append((before, level, after))
                if before > 1 and level > 1 and after > 1:
                    dead = depth
                    break
            known = depth
            if dead > len(other) and abs(size - len(other)) <= 1 and (before, level, after)[size - len(other) + 1] == 1:
                yield i, j


def near_words(counts: DataFrame, least: int = 6) -> DataFrame:
    """(word, n, near, near_n): each pair of words one edit apart, in both directions.

    ``counts`` (word, n) holds distinct words of at least ``least`` letters.  A pair
    belongs to the blocks of its shorter word's length, and to the reversed ones
    only if the beginnings differ, so it is found once.
    """
    size = F.char_length("word")
    blocks = (
        counts.select("word", "n", F.explode(F.array(size - 1, size)).alias("shorter"))
        .where(F.col("shorter") >= least)
        .withColumn("half", F.floor(F.col("shorter") / 2).cast("int"))
        .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("reversed"))
        .withColumn("key", F.when(F.col("reversed"), F.reverse("word")).otherwise(F.col("word")))
        .withColumn("block", F.substring("key", F.lit(1), F.col("half")))
    )
    by_block = ["reversed", "shorter", "block"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, words, counted = None, [], []

        def found() -> Iterator[tuple[str, int, str, int]]:
            backwards, shorter, block = current
            for i, j in one_edit_apart(words):
                one, other = words[i], words[j]
                if min(len(one), len(other)) != shorter:
                    continue
                if backwards:
                    one, other = one[::-1], other[::-1]
                    if one[: len(block)] == other[: len(block)]:
                        continue
                yield one, counted[i], other, counted[j]
                yield other, counted[j], one, counted[i]

        def batch_of(pairs: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array([p[k] for p in pairs], kind) for k, kind in enumerate(kinds)], ["word", "n", "near", "near_n"]
            )

        for batch in batches:
            pairs = []
            for *block, key, n in zip(*(c.to_pylist() for c in batch.columns)):
                if block != current:
                    if len(words) > 1:
                        pairs.extend(found())
                    current, words, counted = block, [], []
                words.append(key)
                counted.append(n)
            yield batch_of(pairs)
        if len(words) > 1:
            yield batch_of(list(found()))

    sorted_blocks = blocks.select(*by_block, "key", "n").repartition(*by_block).sortWithinPartitions(*by_block, "key")
    return sorted_blocks.mapInArrow(scan, "word string, n long, near string, near_n long")


def follow(links: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of ``links`` (word, form), which has no rings.

    Every round doubles the distance covered and is stored.
    """
    reached = materialize(links.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = materialize(
            reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots"
        )


def spelling_variants(counts: DataFrame, least: int = 6, times: int = 5) -> DataFrame:
    """Every word with the form it is likely a variant of: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent word one edit away (of equals the first in
    code-point order) if it is at least ``times`` as frequent, else null; ``root``
    is where the forms lead in the end, the word itself without a form;
    ``n_near`` counts the words one edit away.  No words give no rows.
    """
    counts = materialize(counts, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    nearest = near_words(counts, least).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = counts.join(nearest, "word", "left")
    likely = -F.col("best.order") >= times * F.col("n")
    found = materialize(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.order")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = follow(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
