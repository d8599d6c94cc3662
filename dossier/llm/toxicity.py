"""Toxic texts found by a string-kernel support vector machine.

Words are compared by the letter triples they hold in order, gaps allowed: two
words are close if they share many triples, each worth less the wider its gaps.
A word with characters put in between ("id-i.ot", "i d i o t") or an unseen
ending stays close to the word it comes from.

Sentences carry the label of their document.  A word's share in toxic and in
clean sentences says how far it counts for each side, and the machine learns
that from a few thousand words.  It sees a word through its kernel with a fixed
number of landmark words (Nyström's method), so scoring costs the same however
much it learned from.  A text is judged by its most toxic words.
"""

from __future__ import annotations

import re
import string
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.llm.worker_tables import worker_table
from dossier.session import materialize

SLOTS = 1 << 18  # that triples are hashed to
GAP_WORTH = 0.5  # what a triple loses with each skipped character
OFFSETS = [(a, b) for b in range(2, 5) for a in range(1, b)]
WINDOW, STEP = 24, 16  # longer words are read in overlapping windows
TOP = 3  # words that decide about a text
COST = 10.0
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
MARKS = string.punctuation + "«»„“”‘’…¡¿"


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words, letters that are spelled out one by one taken as a word too."""
    text = (text or "").lower()
    found = {w.strip(MARKS) for w in set(text.split())}
    found.update(m.group().replace(" ", "") for m in SPACED.finditer(text))
    found.discard("")
    return found


@cache
def _letters() -> np.ndarray:
    return np.array([chr(k).isalpha() or chr(k) in "^$" for k in range(0x110000)])


def _triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every triple in the words: the number of its word, its slot, and its worth."""
    codes = np.array([f"^{w}$" for w in words], f"U{WINDOW + 2}").view(np.uint32).reshape(len(words), -1)
    codes = np.where(_letters()[codes], codes, 0)[:, : max(map(len, words)) + 2].astype(np.uint64)
    width, found = codes.shape[1], []
    for a, b in OFFSETS:
        if b < width:
            one, two, three = codes[:, : width - b], codes[:, a : width - b + a], codes[:, b:]
            full = (one > 0) & (two > 0) & (three > 0)
            slot = (one[full] * np.uint64(0x9E3779B97F4A7C15) ^ two[full] * np.uint64(0xC2B2AE3D27D4EB4F)) + three[full] * np.uint64(0x165667B19E3779F9)
            found.append((np.nonzero(full)[0], (slot >> np.uint64(46)).astype(np.int64), np.full(len(slot), GAP_WORTH ** (b - 2))))
    word, slot, worth = map(np.concatenate, zip(*found))
    return word, slot, worth


def _windows(word: str) -> list[str]:
    """The word, or overlapping parts of a long one."""
    return [word[k : k + WINDOW] for k in range(0, len(word) - WINDOW + STEP, STEP)] if len(word) > WINDOW else [word]


class Landmarks:
    """Words whose kernel with any other word is looked up triple by triple."""

    def __init__(self, words: list[str]):
        word, slot, worth = _triples([w[:WINDOW] for w in words])
        self.size = len(words)
        # A triple occurs in few landmarks, so each slot lists those that have it.
        worth = worth / np.sqrt(np.bincount(word, worth * worth, self.size) + 1e-6)[word]
        pairs, place = np.unique(slot * self.size + word, return_inverse=True)
        self.worth = np.bincount(place, worth, len(pairs))
        self.mark = pairs % self.size
        self.many = np.bincount(pairs // self.size, minlength=SLOTS)
        self.first = np.cumsum(self.many) - self.many

    def kernel(self, words: list[str], rows: int = 1000) -> np.ndarray:
        out = np.zeros((len(words), self.size), np.float32)
        order = np.argsort([len(w) for w in words], kind="stable")
        for part in (order[k : k + rows] for k in range(0, len(order), rows)):
            word, slot, worth = _triples([words[k] for k in part])
            length = np.sqrt(np.bincount(word, worth * worth, len(part)) + 1e-6)
            many = self.many[slot]
            at = np.arange(many.sum()) + np.repeat(self.first[slot] - np.cumsum(many) + many, many)
            place = np.repeat(word * self.size, many) + self.mark[at]
            total = np.bincount(place, np.repeat(worth, many) * self.worth[at], len(part) * self.size)
            near = total.reshape(len(part), -1) / length[:, None]
            out[part] = near * near * near  # chance likeness counts little
        return out


def _svm(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton's method with shortened steps.

    Each row is an example of both sides, with the costs ``toxic`` and ``clean``.
    """

    def loss(weights: np.ndarray) -> float:
        side = x @ weights
        return float(weights @ weights + toxic @ np.maximum(0, 1 - side) ** 2 + clean @ np.maximum(0, 1 + side) ** 2)

    weights, now = np.zeros(x.shape[1]), loss(np.zeros(x.shape[1]))
    for _ in range(rounds):
        side = x @ weights
        up, down = toxic * (side < 1), clean * (side > -1)
        curve, slope = np.eye(x.shape[1]), x.T @ (up - down)
        for k in range(0, len(x), 1000):  # copies of a part only
            part = x[k : k + 1000]
            curve += (part * (up + down)[k : k + 1000, None]).T @ part
        step = np.linalg.solve(curve, slope) - weights
        while (after := loss(weights + step)) > now and np.abs(step).max() > 1e-6:
            step = step / 2
        weights = weights + step
        if now - after < 1e-6 * now:
            break
        now = after
    return weights


@dataclass(frozen=True)
class Model:
    landmarks: Landmarks | None
    weights: np.ndarray  # by landmark
    bias: float
    curve: np.ndarray  # turns a text's top word scores into a probability

    def words(self, words: list[str]) -> np.ndarray:
        """Above 0: nearer to toxic words than to clean ones."""
        if not words or self.landmarks is None:
            return np.zeros(len(words))
        parts = [_windows(w) for w in words]
        flat = [p for ps in parts for p in ps]
        flat = np.concatenate([self.landmarks.kernel(flat[k : k + 4000]) @ self.weights for k in range(0, len(flat), 4000)])
        return np.maximum.reduceat(flat, np.cumsum([0, *map(len, parts[:-1])])) + self.bias

    def probability(self, top: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(top @ self.curve[:-1] + self.curve[-1], -30, 30)))


def _fit_words(words: list[str], toxic: np.ndarray, trust: np.ndarray, landmarks: int) -> Model:
    """toxic: how far each word counts as toxic rather than clean, 0 to 1."""
    order = np.argsort(-toxic * trust, kind="stable")
    most = 3 * landmarks // 4
    chosen = [*order[:most], *order[most :: max(1, 4 * len(order) // landmarks)]][:landmarks]
    marks = Landmarks([words[k] for k in chosen])
    values, axes = np.linalg.eigh(marks.kernel([words[k][:WINDOW] for k in chosen], 100).astype(np.float64))
    root = axes[:, values > 1e-3] / np.sqrt(values[values > 1e-3])
    x = np.ones((len(words), root.shape[1] + 1))
    for k in range(0, len(words), 1000):  # the whole kernel is never held beside x
        x[k : k + 1000, :-1] = marks.kernel([w[:WINDOW] for w in words[k : k + 1000]], 100) @ root
    found = _svm(x, COST * toxic * trust, COST * (1 - toxic) * trust)
    return Model(marks, (root @ found[:-1]).astype(np.float32), float(found[-1]), np.zeros(TOP + 1))


def _top(texts: list[str | None], known: dict[str, float], model: Model, most: int = 400_000) -> np.ndarray:
    """Scores of each text's most toxic words, highest first."""
    found = [words_of(t) for t in texts]
    if len(known) > most:
        known.clear()
    fresh = list(set().union(*found) - known.keys())
    for k in range(0, len(fresh), 50_000):
        part = fresh[k : k + 50_000]
        known.update(zip(part, model.words(part).tolist()))
    top = np.full((len(texts), TOP), -1.0)
    for k, words in enumerate(found):
        scores = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
        scores = np.sort(np.partition(scores, len(scores) - TOP)[-TOP:] if len(scores) > TOP else scores)[::-1]
        top[k, : len(scores)] = scores
    return top


def _scored(docs: DataFrame, model: Model, text_col: str, column: str = "score", raw: bool = False, keep_text: bool = False) -> DataFrame:
    """Add ``column``: the probability, or the top word scores if ``raw``."""
    names, key = docs.columns, uuid.uuid4().hex
    kept = [n for n in names if keep_text or n != text_col]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = worker_table(key, dict)  # scores of the words seen so far
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                top = _top(part.column(names.index(text_col)).to_pylist(), known, model)
                out = pa.array(top.tolist(), pa.list_(pa.float64())) if raw else pa.array(model.probability(top))
                yield pa.RecordBatch.from_arrays([*(part.column(names.index(n)) for n in kept), out], [*kept, column])

    schema = docs.select(kept).withColumn(column, F.lit(None).cast("array<double>" if raw else "double")).schema
    return docs.mapInArrow(score, schema)


def _share_taken(label: Column, counts: dict[int, int], most: int) -> Column:
    return F.when(label == 1, min(1.0, most / max(1, counts.get(1, 0)))).otherwise(min(1.0, most / max(1, counts.get(0, 0))))


def _id_place(doc_id: Column) -> Column:
    """A place from 0 to 1 for an id, by its hash."""
    return F.pmod(F.xxhash64(doc_id), F.lit(1 << 20)) / float(1 << 20)


def sample_labels(labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", most: int = 8000) -> DataFrame:
    """The labels of at most about ``most`` documents of each label, chosen by a hash of their id.

    ``train`` would choose the same documents; choosing them before their texts are
    read leaves a table small enough to send to every executor.
    """
    labels = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias(label_col))
    counts = {r[label_col]: r["count"] for r in labels.groupBy(label_col).count().collect()}
    return labels.filter(_id_place(F.col(id_col)) < _share_taken(F.col(label_col), counts, most))


def train(
    labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
    most: int = 8000, words: int = 4000, landmarks: int = 256, rounds: int = 3,
) -> Model:
    """Fit on at most about ``most`` documents of each label, chosen by a hash of their id.

    ``words`` bounds how many words of each kind the machine sees.  Rows
    without label are left out.  Where a label does not occur at all, every
    text gets the probability 0 or 1 of the other one, or 0 without any row.
    """
    rows = labelled.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label")
    )
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return Model(None, np.zeros(0), 0.0, np.array([0.0] * TOP + [30.0 if 1 in counts else -30.0]))
    rows = materialize(rows.filter(_id_place(F.col("id")) < _share_taken(F.col("label"), counts, most)), "toxicity-sample")

    # Copies of a text would make its rare words look toxic, so every sentence counts once.
    sentences = rows.select("label", F.explode(F.split("text", r"[.!?\n]+")).alias("text")).groupBy("text").agg(F.max("label").alias("label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[label].update(part for word in words_of(text) for part in _windows(word))
            found = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), *(pa.array([seen[k][w] for w in found], pa.int64()) for k in (0, 1))], ["word", "clean", "toxic"]
            )

    table = sentences.mapInArrow(count, "word string, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    # A document's sentences are about as many on either side, so documents serve as the measure.
    size = {k: min(most, v) for k, v in counts.items()}
    toxic = F.col("toxic") / size[1]
    clean = F.col("clean") / size[0] + 2.0 / size[1]  # two documents' worth of doubt about rare words
    table = materialize(
        table.select("word", "clean", (toxic / (toxic + clean)).alias("share"), (F.col("clean") + F.col("toxic")).alias("n")), "toxicity-words"
    )
    trust = F.col("n") / (F.col("n") + 5)
    order = F.xxhash64("word")
    seen = {
        r["word"]: (r["share"], r["n"])
        for key in (F.desc("weight"), F.desc("n"), order)
        for r in table.withColumn("weight", (F.col("share") - 0.4) * trust).orderBy(key, "word").limit(words).collect()
    }
    for turn in range(rounds):
        names = list(seen)
        shares, n = np.array(list(seen.values()), np.float64).T
        model = _fit_words(names, shares, n / (n + 5), landmarks)
        if turn < rounds - 1:  # clean words that it takes for toxic teach it most
            wrong = _scored(table.filter("share < 0.5 and clean > 0").withColumn("text", F.col("word")), model, "text", raw=True)
            wrong = wrong.orderBy(F.desc(F.col("score")[0]), "word").limit(words // 2)
            seen |= {r["word"]: (r["share"], r["n"]) for r in wrong.collect()}

    tops = _scored(rows.select("text", "label"), model, "text", raw=True).collect()
    x = np.array([[*r["score"], 1.0] for r in tops])
    y = np.array([r["label"] for r in tops], np.float64)
    curve = np.zeros(TOP + 1)
    for _ in range(30):  # logistic regression by Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(TOP + 1), x.T @ (y - p) - 0.1 * curve)
        curve = curve + np.clip(step, -5, 5)
    return replace(model, curve=curve)


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by ``score``, 0 to 1; null and empty texts are judged as texts without words."""
    return _scored(docs, model, text_col)


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``least``, unchanged."""
    column = "score"
    while column in docs.columns:
        column += "_"
    return _scored(docs, model, text_col, column, keep_text=True).filter(F.col(column) < least).select(docs.columns)
