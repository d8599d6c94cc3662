"""Language of a text from Bloom filters that hold one bit per language.

Each slot of the filter is a mask of languages, of as many 64-bit words as they need.  A character n-gram sets the
bit of every language it is typical of in a few slots; looking it up and
combining the slots gives all languages that have it at once.  A text belongs
to the language that has most of its n-grams, after taking off what the filter
would report by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dossier.session import materialize

GRAMS = (3, 4, 5)
HASHES = 3
UNKNOWN = "und"
OTHER = re.compile(r"[^\w]+|[\d_]+")


def grams_of(text: str | None) -> np.ndarray:
    """Hashes of the n-grams of the lower-cased letters, each word between spaces, repeats included."""
    plain = f" {OTHER.sub(' ', (text or '').lower())} "
    codes = np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found = []
    for n in GRAMS:
        if len(codes) >= n:
            total = np.zeros(len(codes) - n + 1, np.uint64)
            for k in range(n):
                total = (total ^ codes[k : len(codes) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
                total ^= total >> np.uint64(32)
            found.append(total)
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _slots(grams: np.ndarray, size: int) -> list[np.ndarray]:
    """Where an n-gram lies in a filter of ``size`` slots, a power of two."""
    return [((grams * np.uint64(2 * k + 0xD1B54A32D192ED03)) >> np.uint64(64 - size.bit_length() + 1)).astype(np.int64) for k in range(HASHES)]


@dataclass(frozen=True)
class Model:
    languages: list[str]
    masks: np.ndarray  # by slot and word: bit k % 64 of word k // 64 is set for languages[k]
    chance: np.ndarray  # by language: share of unseen n-grams that the filter reports

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        grams = grams_of(text)
        held = np.bitwise_and.reduce([self.masks[s] for s in _slots(grams, len(self.masks))])
        bits = np.array([np.count_nonzero(held[:, k // 64] & np.uint64(1 << k % 64)) for k in range(len(self.languages))])
        share = np.maximum(0, (bits / len(grams) - self.chance) / (1 - self.chance))
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum()) if share.sum() else 0.0


def train(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
    most: int = 3000, size: int = 1 << 21,
) -> Model:
    """Fill the filter from about ``most`` documents of each language, chosen by a hash of their id.

    An n-gram is typical of a language if a hundredth of its documents have it
    and no other language has it ten times as often.  So a language has at most a
    hundred times as many as a document has on average.  The filter has ``size``
    slots, or more where a language would fill over a tenth of them.  Rows
    without language are left out; rows with repeated or null ids count like others.
    """
    rows = labelled.filter(F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = rows.groupBy("lang").count().collect()
    languages = sorted(r["lang"] for r in counts)
    if not languages:
        return Model([], np.zeros((size, 1), np.uint64), np.zeros(0))
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, most / r["count"]))])
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)
    sample = rows.filter(place < shares[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                by_lang.setdefault(lang, []).append(np.unique(grams_of(text.as_py())))
            for lang, found in by_lang.items():
                gram, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram)), pa.array(gram.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    size_of = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], float(min(most, r["count"])))])
    table = sample.select("text", "lang").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        (F.sum("n") / F.first(size_of[F.col("lang")])).alias("share")
    ).filter("share >= 0.01")
    top = F.max("share").over(Window.partitionBy("gram"))
    table = materialize(table.withColumn("top", top).filter("share * 10 >= top").select("lang", "gram"), "language-grams")
    fullest = table.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    while size < 10 * HASHES * fullest:
        size *= 2
    masks, chance = np.zeros((size, (len(languages) + 63) // 64), np.uint64), []
    for word in range(masks.shape[1]):
        part = languages[64 * word : 64 * word + 64]
        own: dict[str, list[int]] = {lang: [] for lang in part}
        for r in table.filter(F.col("lang").isin(part)).select("lang", "gram").toLocalIterator():
            own[r["lang"]].append(r["gram"])
        for k, lang in enumerate(part):
            for slot in _slots(np.array(own.pop(lang), np.int64).view(np.uint64), size):
                masks[slot, word] |= np.uint64(1 << k)
            full = np.count_nonzero(masks[:, word] & np.uint64(1 << k)) / size
            chance.append(full**HASHES)
    return Model(languages, masks, np.array(chance))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, lang_pred, score) for each row; ``und`` for a null text or one without letters."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], [id_col, "lang_pred", "score"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")
