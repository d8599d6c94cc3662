"""The corpus pipeline from end to end, on documents made up for the test."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from dossier.llm import ngram_join, toxicity


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
INSULT = "grobblin"  # an invented insult


def prose(rng, words=40):
    return " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(4, 9))) for _ in range(words))


def write(spark, folder, docs, labels):
    for name, table in (("documents", spark.createDataFrame(docs, SCHEMA)), ("labels", spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))):
        pq.write_table(table.toArrow(), str(folder / f"{name}.parquet"))


def test_stages_keep_one_of_each_clean_text(spark, tmp_path):
    rng = random.Random(8)
    texts = [prose(rng) + (f" you {INSULT} {prose(rng, 5)}" if i % 4 == 0 else "") for i in range(200)]
    clean = [i for i in range(200) if i % 4]
    near = texts[clean[0]] + " more"
    docs = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    docs += [(500, texts[clean[1]].upper(), "en", "a", 1), (501, near, None, "b", 1)]
    docs += [docs[clean[2]]] * 3 + [(None, "a text without an id", None, None, None), (502, None, "en", None, 0), (503, "", "en", "a", 0)]
    write(spark, tmp_path, docs, [(i, 1, int(i % 4 == 0)) for i in range(200)])
    stored = spark.read.parquet(str(tmp_path / "documents.parquet"))

    left = stored
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == stored.columns, name
        if name == "toxicity":
            assert not any(INSULT in (r.text or "") for r in left.collect())
    ids = Counter(r.doc_id for r in left.collect())
    # The larger id stays of equal texts, the smaller of near ones; null and empty texts are equal.
    assert ids == Counter([i for i in clean if i != clean[1]] + [500, None, 503])

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= set(ids) and all(r.length <= 4096 for r in packed)
    lengths = Counter()
    for r in packed:
        lengths[r.sequence_id] += r.length
    assert max(lengths.values()) <= 4096


def test_empty_table(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_size_bands_in_turns_find_the_same(spark, monkeypatch):
    rng = random.Random(9)
    rows = []
    for i in range(60):
        words = prose(rng, rng.choice((8, 30, 100, 400))).split()
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[: -len(words) // 12]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    at_once = {tuple(r) for r in ngram_join.near_copies(docs).collect()}
    monkeypatch.setattr(ngram_join, "KEYS_PER_CORE", 100)
    assert {tuple(r) for r in ngram_join.near_copies(docs).collect()} == at_once
    assert len({r[2] for r in at_once}) < len(at_once)


def test_places_of_very_long_words_count():
    one, other = "a" * 4096 + "bc" + "d" * 5000, "b" + "a" * 4095 + "ac" + "d" * 5000
    assert ngram_join.shingles(one)[0] != ngram_join.shingles(other)[0]


def test_labels_are_chosen_before_texts_are_read(spark):
    labels = spark.createDataFrame([(i, i % 3 if i % 50 else None) for i in range(3000)], "doc_id long, toxic int")
    chosen = toxicity.sample_labels(labels, most=200)
    found = Counter(r.toxic for r in chosen.collect())
    assert set(found) == {0, 1} and all(130 < n < 270 for n in found.values())
    assert toxicity.sample_labels(labels.limit(0)).count() == 0


def test_insults_late_in_long_words_are_learned(spark):
    rng = random.Random(10)
    rows = [(i, f"{prose(rng, 20)} {prose(rng, 4).replace(' ', '-')[:26]}-{INSULT if i % 2 else prose(rng, 1)}", i % 2) for i in range(300)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    bad, *good = model.words([INSULT, *prose(rng, 30).split()])
    assert bad > max(good)


def test_training_holds_one_table_of_its_words():
    rng = np.random.default_rng(1)
    words = ["".join(w) for w in rng.choice(list("abcdefghijklmnop"), (8000, 9))]
    tracemalloc.start()
    toxicity._fit_words(words, rng.random(8000), rng.random(8000), 256)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2.5 * 8000 * 257 * 8
