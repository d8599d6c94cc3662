"""Fingerprints of documents from the places where common words meet content words.

Common words ("the", "und", "de") are spread evenly over running text and rare
in menus and other furniture of a page.  Each is an anchor: the two content
words that follow it form a signature.  Where no such place occurs for long, as
in lists, tables and other languages, each pair of words forms one instead.  A
document's fingerprint is the set of its signatures, so a changed passage
changes its own signatures only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dossier.session import materialize

# Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el las lo los para por se su una y"
).split()
SILENT = 12  # words without a signature that are left out at most


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column, anchors: list[str] = ANCHORS) -> Column:
    """Sorted distinct 32-bit signatures of a text.

    Words are runs of letters, lower-cased.  Stretches of more than ``SILENT``
    words where no anchor precedes a content word have every word as an anchor,
    and so has a text that is one such stretch, however short.  A text without
    letters has no signature.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")

    def places(words: Column) -> Column:
        spots = F.transform(words, lambda w, i: F.struct(w.alias("word"), F.get(words, i - 1).alias("before"), i.alias("at")))
        content = F.filter(spots, lambda s: ~s["word"].isin(anchors))
        return _let(content, lambda c: F.filter(
            F.transform(c, lambda s, i: F.struct(s["word"].alias("one"), F.get(c, i + 1)["word"].alias("two"), s["before"].alias("anchor"), s["at"].alias("at"))),
            lambda s: s["anchor"].isin(anchors),
        ))

    def pairs(words: Column, found: Column) -> Column:
        """Of the stretches before, between and after the places found."""
        starts = F.concat(F.array(F.lit(0)), F.transform(found, lambda s: s["at"] + 1))
        stretches = F.transform(starts, lambda start, i: F.struct(
            start.alias("start"), (F.coalesce(F.get(found, i)["at"], F.size(words)) - start).alias("length")
        ))
        long_ = F.filter(stretches, lambda s: (s["length"] > SILENT) | (F.size(found) == 0))
        return F.flatten(F.transform(long_, lambda s: F.transform(
            F.slice(words, s["start"] + 1, s["length"]), lambda w, i: F.hash(w, F.get(words, s["start"] + i + 1))
        )))

    def both(words: Column) -> Column:
        return _let(places(words), lambda found: F.concat(
            F.transform(found, lambda s: F.hash(s["anchor"], s["one"], s["two"])), pairs(words, found)
        ))

    return F.array_sort(F.array_distinct(_let(words, both)))


def likeness(one: Column, two: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two signature sets.

    It is at most the ratio of the set sizes; where that is below ``least``
    the sets are not compared and the likeness is 0.  Two empty sets are alike.
    """
    small, large = F.least(F.size(one), F.size(two)), F.greatest(F.size(one), F.size(two))
    shared = F.size(F.array_intersect(one, two))
    return (
        F.when(large == 0, 1.0).when(small < large * least, 0.0)
        .otherwise(_let(shared, lambda s: s / (small + large - s)))
    )


def as_text(found: Column) -> Column:
    """The set as a string: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


# Shares of the rows at which ranges of ids are cut: even steps, and ever smaller ones towards both ends,
# so that a few ids far away from all others share a range with few.
CUTS = sorted({k / 32 for k in range(33)} | {0.5**k for k in range(6, 16)} | {1 - 0.5**k for k in range(6, 16)})


def _ranges(docs: DataFrame, id_col: str, rows: int) -> Column:
    """The number of the range that a row's id lies in, for ranges of about ``rows`` rows."""
    found = docs.agg(F.percentile_approx(id_col, CUTS, 100_000), F.count(id_col)).first()
    ends, count = found[0] or [0] * len(CUTS), found[1]
    parts: dict[int, Column] = {}
    for k, (low, high) in enumerate(zip(ends, ends[1:])):
        width = max(1, int((high - low) * rows / max(1, count * (CUTS[k + 1] - CUTS[k]))))
        parts[low] = F.struct(F.lit(low).cast("long").alias("low"), F.lit(width).cast("long").alias("width"), F.lit(k).cast("long").alias("k"))
    own = F.element_at(F.filter(F.array(*parts.values()), lambda part: (part["low"] <= F.col(id_col)) | (part["low"] == ends[0])), -1)
    return _let(own, lambda part: part["k"] * (1 << 40) + F.floor((F.col(id_col) - part["low"]) / part["width"]))


def with_next(docs: DataFrame, id_col: str, columns: list[str], rows: int = 2000) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the row with the next larger id; the first one's for the last.

    Ids are cut into ranges of about ``rows`` rows by their distribution.  The
    first row of each range is sent to the range before it as well, so no range
    needs another one.  Of rows with the same id each but the last is followed by
    another of them.  A row without id has no next one.
    """
    unplaced = docs.filter(F.col(id_col).isNull())
    docs = docs.filter(F.col(id_col).isNotNull())
    block = _ranges(docs, id_col, rows)
    # One row per range, not per document.
    firsts = docs.groupBy(block.alias("block")).agg(F.min(id_col).alias("first"))
    order = Window.orderBy("block")
    back = F.coalesce(F.lag("block").over(order), F.max("block").over(Window.partitionBy()))
    firsts = materialize(firsts.select("first", back.alias("back")), "range-starts")
    placed = docs.join(firsts, F.col(id_col) == F.col("first"), "left").select(
        docs["*"], F.explode(F.when(F.col("back").isNull(), F.array(F.struct(block.alias("block"), F.lit(False).alias("guest")))).otherwise(
            F.array(F.struct(block.alias("block"), F.lit(False).alias("guest")), F.struct(F.col("back").alias("block"), F.lit(True).alias("guest")))
        )).alias("at"),
    )
    following = F.lead(F.struct(*columns)).over(Window.partitionBy("at.block").orderBy("at.guest", id_col))
    placed = placed.withColumn("next", following).filter(~F.col("at.guest")).drop("at")
    return placed.unionByName(unplaced, allowMissingColumns=True)


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited one whose second half comes from the next document.

    A null text counts as empty.  A row without id has no next one, so its edited
    text is its first half, and near_next is null.  Returns id_col, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    own = docs.select(F.col(id_col), text.alias("text")).withColumn("signs", signatures(F.col("text")))
    both = with_next(own, id_col, ["text", "signs"]).withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.coalesce(F.substring("next.text", F.lit(1), half), F.lit("")))
    both = both.withColumn("edited", edited).withColumn("edited_signs", signatures(F.col("edited")))
    return both.select(
        id_col, "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("signs")).alias("fingerprint"), as_text(F.col("edited_signs")).alias("edited_fingerprint"),
        likeness(F.col("signs"), F.col("edited_signs")).alias("near_edited"),
        F.when(F.col("next").isNotNull(), likeness(F.col("signs"), F.col("next.signs"))).alias("near_next"),
    )
