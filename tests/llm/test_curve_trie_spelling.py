"""Packing along a curve, prefix trees and spelling variants against plain restatements, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from dossier.llm import curve_packing, prefix_trie, spelling


def test_curve_visits_every_cell_by_single_steps():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        number = curve_packing.hilbert_number(cells, bits)
        assert sorted(number) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(number)], axis=0)).sum(axis=1) == 1).all()


def test_sequences_hold_every_token_once(spark, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(3)
    # Two invented languages, white space of all kinds, a very long text, copies, null ids and texts.
    texts = [" ".join(rng.choices(words, k=rng.choice((3, 40, 900)))) for words in (["ba", "bo", "bi", "be"], ["zer", "zur", "zar"]) for _ in range(40)]
    texts += ["", None, " ", "a  b\n\n c \n d   e　 f\x1c g\t \t h", "<|endoftext|> x<|endoftext|>", "Ünï çödé's 12 345!?", "word " * 9000, "x" * 5000] + ["copy of a text"] * 30
    rows = [(None if i % 50 == 7 else i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(5)
    monkeypatch.setattr(curve_packing, "RANGE_TOKENS", 5000)
    pieces = curve_packing.pack_along_curve(docs, path).collect()

    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t, _ in rows if i is not None}
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length))
        if p.doc_id is not None:
            by_document[p.doc_id].append(p)
    assert set(by_document) == set(ids) and len({(p.doc_id, p.start) for p in pieces if p.doc_id is not None}) == sum(map(len, by_document.values()))
    for i, parts in by_document.items():
        at = 0
        for p in sorted(parts, key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids[i]))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[i][at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids[i])
    lengths = []
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        lengths.append(at)
    assert all(n <= 1024 and n & (n - 1) == 0 for n in lengths)  # nothing to pad
    # Documents of one language are packed together.
    kinds = [{p.doc_id // 40 for p in pieces if p.sequence_id == s and (p.doc_id or 99) < 80} for s in by_sequence]
    assert sum(len(k) > 1 for k in kinds) <= 3 < sum(len(k) == 1 for k in kinds)
    assert curve_packing.pack_along_curve(docs.limit(0), path).count() == 0


def test_new_words_are_tokenized_together(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    table, calls = curve_packing.ChunkIds(path, most=4000), []
    whole = table.tokenizer.encode
    rng = random.Random(5)
    marks = [" ", "\n", "\t", "\u3000", "\x1c", "\x85", "\0", "<|", "<|endoftext|>", "a", "B", "é", "'s", "'", "1", "23", ".", ",", "...", "日本", "word", "-"]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 12))) for _ in range(5000)] + ["", None]
    for k in range(0, len(texts), 500):
        for text, found in zip(texts[k : k + 500], table.of(pa.array(texts[k : k + 500], pa.string()))):
            assert found == np.array(whole(text or "", add_special_tokens=False).ids, table.kind).tobytes()
    encode = table.encode
    monkeypatch.setattr(table, "encode", lambda text: calls.append(text) or encode(text))
    words = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(3000)]
    assert table.of(pa.array([" ".join(words)])) == [np.array(whole(" ".join(words)).ids, table.kind).tobytes()]
    assert len(calls) < 10


def tree(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    below, out = {}, set()
    for p in sorted(members, key=len, reverse=True):
        saved = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        leaves = sum(below[c][1] for c in children[p]) or 1
        below[p] = saved + sum(below[c][0] for c in children[p]), leaves
        if p:
            children[p[:-1]].append(p)
        ends = ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
        above = min(members[p[:-1]]) if p else None
        out.add((min(members[p]), len(p), above, len(members[p]), len(children[p]), *below[p][::-1], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_prefix_tree_matches_one_built_in_memory(spark):
    rng = random.Random(4)
    # Invented turns: copies, continued conversations, ends at the edge of a row of turns, one of 60 turns, null values.
    talk = {i: tuple((rng.choice(("user", "")), rng.choice(("ä", "b", ""))) for _ in range(rng.choice((1, 2, 3, 8, 9, 16, 17)))) for i in range(60)}
    talk |= {100 + i: talk[i][: len(talk[i]) // 2] for i in range(20)} | {200 + i: talk[3] for i in range(12)}
    talk |= {300: talk[5] + (("user", "long"),) * 60, 301: (), 302: ()}
    turns = [(c, n, role or None, text or None, "x") for c, ts in talk.items() for n, (role, text) in enumerate(ts)] + [(None, 0, "user", "b", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, node string").repartition(4)
    numbered = prefix_trie.number_turns(table, ["turn"])
    everyone = spark.createDataFrame([(c,) for c in [*talk, 5]], "conv_id long")
    found = prefix_trie.prefix_trie(numbered, everyone).collect()
    assert {tuple(r) for r in found} == tree(talk) and len(found) == len(tree(talk))
    assert prefix_trie.prefix_trie(numbered.limit(0), everyone.limit(0)).count() == 0


def apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("letters", ["ab", "aéz"])
def test_one_edit_apart(letters):
    rng = random.Random(5)
    for _ in range(400):
        words = sorted({"".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(rng.randint(1, 25))})
        assert list(spelling.one_edit_apart(words)) == [(i, j) for i, j in itertools.combinations(range(len(words)), 2) if apart(words[i], words[j])]


def test_variants_match_comparison_of_all_words(spark):
    rng = random.Random(6)
    counts = {"".join(rng.choices("abé", k=rng.randint(6, 8))): rng.choice((5, 6, 30, 200, 1000)) for _ in range(300)}
    near = {w: [v for v in counts if apart(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    found = {tuple(r) for r in spelling.spelling_variants(table).collect()}
    assert found == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(root(w) != form[w] for w in counts if form[w])  # chains occur
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÀBCdef x_Garden's gardens2GARDENS"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.words_in(docs).collect()) == ["garden", "gardens", "gardens", "Àbcdef"]
    assert [tuple(r) for r in spelling.vocabulary(spelling.words_in(docs), occurrences=2).collect()] == [("gardens", 2)]
