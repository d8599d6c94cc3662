"""Documents whose word n-grams nearly agree, found without comparing all pairs.

A document is the set of its word n-grams (shingles).  Shingles are combined by
exclusive or into a sketch of several words, so those that two documents share
cancel out: where their sketches differ, at least one shingle differs.
Documents of similar size that are alike enough differ in at most D shingles;
in a sketch of D + 1 + s words they agree in s + 1 words at least.  So each
document can leave out its s most common words and joining on (size band, word
number, word) still misses no pair: the rarest word that two documents share is
never left out.  Empty words and common passages go that way.

Equal sets are merged first.  Among documents that share a sketch word, all are
first compared with one hub; those that link to it need no further comparison
with each other.  Where a group still holds several components, documents of
different components are compared by their sketches, in large groups after a
second hub.  Only documents that sketches do not rule out have their shingles
fetched, and the exact rule decides.  Large groups give no list of their pairs,
only as many as it takes to connect their documents.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.llm.components import components
from dossier.llm.worker_tables import drop_tables
from dossier.session import materialize, materialize_beyond, working_tables

SKETCH_BITS = 2048  # for up to a thousand shingles; twice as many each time that their number doubles
BAND = 1.4  # a size band ends at this many times its start
BAND_AT = 57  # lowest bit of the band in a key
SMALL_GROUP = 24  # documents under one key whose pairs are listed
CELL = 2000  # documents in one share of a larger group
CELL_SHINGLES = 2_000_000  # shingles in one share where whole sets are compared
KEYS_PER_CORE = 4_000_000  # join keys handled at once, for each core of the cluster
SEND_IDS = 1_000_000  # up to so many rows of ids or keys go to every executor instead of shuffling what they select


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = _mix(np.arange(1, 257, dtype=np.uint64))
_BYTES[65:91] = _BYTES[97:123]  # A to Z count as a to z
_PLACES = _mix(np.arange(1000, 1000 + 4096, dtype=np.uint64)) | np.uint64(1)
_SPACE = np.isin(np.arange(256), (0x20, 9, 10, 11, 12, 13))


def shingles(text: str | None, words: int = 3) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words, A to Z lower-cased.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    inside = ~_SPACE[raw]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(raw)))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, lengths)
    factors = _PLACES[place & 4095]
    far = place > 4095  # each further stretch of a very long word has factors of its own
    factors[far] = _mix(factors[far] + (place[far] >> 12).astype(np.uint64)) | np.uint64(1)
    values = _BYTES[raw[starts[0] :]] * factors
    values[~inside[starts[0] :]] = 0
    word = _mix(np.add.reduceat(values, starts - starts[0]))
    run = min(words, len(word))
    total = np.full(len(word) - run + 1, run, np.uint64)
    for k in range(run):
        total = _mix(total + word[k : len(word) - run + 1 + k])
    return np.unique(total)


def _sketch(found: np.ndarray) -> bytes:
    return _parity(found, SKETCH_BITS << max(0, (max(1, len(found)) - 1) // 1000).bit_length()).tobytes()


def _fold(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch that the same shingles have with fewer bits; works on rows of sketches too."""
    while sketch.shape[-1] > size:
        half = sketch.shape[-1] // 2
        sketch = sketch[..., :half] ^ sketch[..., half:]
    return sketch


@functools.cache
def _edges(percent: int) -> list[int]:
    """Where size bands begin; smaller sets are alike enough only if they are equal."""
    edges = [-(-percent // (100 - percent))]
    while edges[-1] < 1 << 31:  # no text holds as many words
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND)))
    return edges


def _band_words(band: int, percent: int) -> tuple[int, int]:
    """How many words a band's sketches have, and how many of them a document leaves out."""
    # Sets below the band's end differ in at most this many elements if they are alike enough.
    most = 2 * (_edges(percent)[band] - 1) * (100 - percent) // (100 + percent)
    spare = 2 + most // 6
    return most + 1 + spare, spare


def _parity(values: np.ndarray, bits: int) -> np.ndarray:
    """Sketch of so many bits (a multiple of 64), each flipped once for every value that falls on it."""
    return np.packbits((np.bincount((values % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(np.uint8))


def sketch_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Join keys, the band in the upper bits: sets that are alike enough share more of a band's than are left out."""
    n, edges, keys = len(found), _edges(percent), []
    band = int(np.searchsorted(edges, n, "right"))
    if not band:
        return np.zeros(0, np.int64)
    last = band
    while 100 * n >= percent * edges[last]:  # a larger set in the next band may still be alike enough
        last += 1
    for k in range(band, last + 1):
        size, _ = _band_words(k, percent)
        place = (found % np.uint64(size)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        filled = np.flatnonzero(np.diff(place[order], prepend=-1))
        words = np.zeros(size, np.uint64)
        words[place[order][filled]] = np.bitwise_xor.reduceat(_mix(found[order]), filled)
        mixed = _mix(words ^ _mix(np.arange(size, dtype=np.uint64)))
        keys.append(mixed >> np.uint64(64 - BAND_AT) | np.uint64(k << BAND_AT))
    return np.concatenate(keys).view(np.int64)


def _profiles(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_tables()
        for batch in (whole.slice(k, 1000) for whole in batches for k in range(0, whole.num_rows, 1000)):
            rows = []
            for text in batch.column(1):
                found = shingles(text.as_py(), words)
                one, two = (int(np.bitwise_xor.reduce(_mix(found + np.uint64(k)))) if len(found) else 0 for k in (1, 2))
                rows.append((len(found), one, two, sketch_keys(found, percent), _sketch(found)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([r[0] for r in rows], pa.int64()),
                    *(pa.array(np.array([r[k] for r in rows], np.uint64).view(np.int64)) for k in (1, 2)),
                    pa.array([r[3] for r in rows], pa.list_(pa.int64())),
                    pa.array([r[4] for r in rows], pa.binary()),
                ],
                ["id", "n", "one", "two", "keys", "sketch"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(
        profile, f"id {kind}, n long, one long, two long, keys array<long>, sketch binary"
    )


def _sent(stored: DataFrame) -> DataFrame:
    """Ask for a broadcast of a narrow stored table where its rows are few enough."""
    return F.broadcast(stored) if stored.count() <= SEND_IDS else stored


def _rarest(keyed: DataFrame, percent: int) -> DataFrame:
    """(id, key) without the keys that each document leaves out of a band, the most common ones."""
    spare = F.array(*[F.lit(_band_words(k, percent)[1]) for k in range(len(_edges(percent)))])
    found = keyed.groupBy("id", F.shiftrightunsigned("key", BAND_AT).cast("int").alias("band")).agg(
        F.sort_array(F.collect_set(F.struct("count", "key")), asc=False).alias("keys")
    )
    rest = F.slice("keys", F.get(spare, F.col("band")) + 1, F.size("keys"))
    return found.select("id", F.explode(rest).alias("kept")).select("id", "kept.key")


def _sketch_groups(keyed: DataFrame, total: int, percent: int) -> DataFrame:
    """(id, key) of keys that several documents share, from the stored rows (id, keys).

    Documents of one size band meet only under keys of that band, so bands are
    handled one after another, as many at once as the cluster's cores can hold.
    """
    cores = keyed.sparkSession.sparkContext.defaultParallelism
    turns = min(len(_edges(percent)), max(1, -(-total // (KEYS_PER_CORE * cores))))
    found = []
    for turn in range(turns):
        keys = F.filter("keys", lambda k: F.shiftrightunsigned(k, BAND_AT) % turns == turn) if turns > 1 else F.col("keys")
        rows = keyed.select("id", F.explode(keys).alias("key"))
        shared = materialize(rows.groupBy("key").count().filter("count > 1"), "shared-keys")
        found.append(materialize(_rarest(rows.join(_sent(shared), "key"), percent), "sketch-groups"))
    return functools.reduce(DataFrame.unionByName, found)


def _with_both(pairs: DataFrame, side: DataFrame) -> DataFrame:
    """Add the columns of ``side`` (id, ...) for a and for b, with that letter in front."""
    for end in ("a", "b"):
        pairs = pairs.join(side.select(*[F.col(c).alias(end if c == "id" else f"{end}_{c}") for c in side.columns]), end)
    return pairs


def _near(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches do not rule them out: the sets differ at least where the sketches do."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = []
            for one, two in zip(batch.column(3), batch.column(5)):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                size = min(len(one), len(two))
                differ.append(int(np.bitwise_count(_fold(one, size) ^ _fold(two, size)).sum()))
            sizes = (batch.column(2).to_numpy() + batch.column(4).to_numpy()) * (100 - percent)
            yield batch.select([0, 1]).filter(pa.array(np.array(differ, np.int64) * (100 + percent) <= sizes))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "a_n", "a_sketch", "b_n", "b_sketch").mapInArrow(keep, f"a {kind}, b {kind}")


def _near_in_small(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Near pairs of documents of different parts under one key, for keys with few documents."""
    other = members.select("key", F.col("id").alias("b"), F.col("part").alias("other"))
    pairs = members.join(other, "key").filter("id < b and part <> other").select(F.col("id").alias("a"), "b").distinct()
    return _near(_with_both(pairs, sketches), percent)


def _in_cells(rows: DataFrame, shares: Column) -> DataFrame:
    """Deal a group's documents into shares; each two shares, and each with itself, meet in one cell (i, j)."""
    dealt = rows.withColumn("own", F.pmod(F.xxhash64("id"), shares))
    other = F.explode(F.sequence(F.lit(0).cast("long"), shares - 1))
    return dealt.withColumn("other", other).select(
        *rows.columns, "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    )


def _connecting(
    table: pa.Table,
    n: np.ndarray,
    sketches: list[np.ndarray],
    percent: int,
    group: np.ndarray,
    fits: Callable[[int, int], bool],
) -> pa.Table:
    """Pairs of a cell that connect what near pairs of different parts connect.

    Near are those that sketches do not rule out and that fit.  Rows of one ``group`` count as connected.
    """
    own, low, high = (table.column(k).to_numpy() for k in ("own", "i", "j"))
    _, part = np.unique(table.column("part").to_pylist(), return_inverse=True)
    size = min(map(len, sketches))
    sketch = np.stack([_fold(x, size) for x in sketches])
    second = np.flatnonzero(own == high)
    right, found = sketch[second], []
    for k in np.flatnonzero(own == low):
        start = np.searchsorted(second, k, "right") if low[k] == high[k] else 0  # each pair once
        others = second[start:]
        differ = np.bitwise_count(right[start:] ^ sketch[k]).sum(1, dtype=np.int64)
        near = differ * (100 + percent) <= (n[others] + n[k]) * (100 - percent)
        for x in others[near & (part[others] != part[k]) & (group[others] != group[k])]:
            if group[x] != group[k] and fits(k, x):
                found.append((k, x))
                group[group == group[x]] = group[k]
    ids = table.column("id")
    a, b = (ids.take(pa.array([pair[end] for pair in found], pa.int64())) for end in (0, 1))
    return pa.table({"a": a, "b": b})


def _near_in_large(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs that connect each document with all near ones of other parts, for keys with many documents.

    These mostly share a common passage and no more.  A key's documents are
    dealt into shares of about ``CELL`` rows, a task holds two shares and
    compares their sketches.  It returns fewer pairs than it holds documents,
    and a pair only under the smallest key that its documents share.
    """

    def compare(table: pa.Table) -> pa.Table:
        smaller = [set(x) for x in table.column("smaller").to_pylist()]
        sketches = [np.frombuffer(x, np.uint64) for x in table.column("sketch").to_pylist()]
        return _connecting(
            table, table.column("n").to_numpy(), sketches, percent, np.arange(len(sketches)),
            lambda k, x: smaller[k].isdisjoint(smaller[x]),
        )

    name = members.schema["id"].dataType.simpleString()
    keys = members.groupBy("id").agg(F.collect_set("key").alias("keys"))
    rows = members.join(keys.join(sketches, "id"), "id").select(
        "key", "id", "part", "n", "sketch", "rows", F.filter("keys", lambda k: k < F.col("key")).alias("smaller")
    )
    cells = _in_cells(rows, F.ceil(F.col("rows") / CELL)).drop("rows")
    return cells.groupBy("key", "i", "j").applyInArrow(compare, f"a {name}, b {name}")


def _alike(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    union = len(np.union1d(one, two))
    return 100 * (len(one) + len(two) - union) >= percent * union


def _shingle_sets(ids: DataFrame, docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, set) of the documents with these stored ids, stored."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py(), words).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "set"])

    kind = docs.schema[id_col].dataType.simpleString()
    wanted = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(
        _sent(ids), "id", "left_semi"
    )
    return materialize(wanted.mapInArrow(sets, f"id {kind}, set binary"), "shingle-sets")


def _linked(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """The pairs that are alike enough, by their whole shingle sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [
                _alike(*(np.frombuffer(x.as_buffer(), np.uint64) for x in both), percent)
                for both in zip(batch.column(2), batch.column(3))
            ]
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    kind = docs.schema[id_col].dataType.simpleString()
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "linked-ids")
    both = _with_both(pairs, _shingle_sets(ids, docs, id_col, text_col, words)).select("a", "b", "a_set", "b_set")
    return both.mapInArrow(compare, f"a {kind}, b {kind}").distinct()


def _links_within(
    groups: DataFrame, docs: DataFrame, id_col: str, text_col: str, words: int, percent: int
) -> DataFrame:
    """Pairs that are alike enough and connect all parts that such pairs connect, from the stored (id, part, group)."""

    def compare(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in table.column("set").to_pylist()]
        sketches = [np.frombuffer(_sketch(x), np.uint64) for x in sets]
        _, connected = np.unique(table.column("part").to_pylist(), return_inverse=True)
        return _connecting(
            table, np.array([len(x) for x in sets]), sketches, percent, connected,
            lambda k, x: _alike(sets[k], sets[x], percent),
        )

    name = groups.schema["id"].dataType.simpleString()
    rows = groups.join(_shingle_sets(groups.select("id"), docs, id_col, text_col, words), "id")
    shares = F.ceil(F.greatest(F.count(F.lit(1)) / CELL, F.sum(F.length("set")) / 8 / CELL_SHINGLES, F.lit(1)))
    cells = _in_cells(rows.join(rows.groupBy("group").agg(shares.alias("shares")), "group"), F.col("shares")).drop("shares")
    return cells.groupBy("group", "i", "j").applyInArrow(compare, f"a {name}, b {name}")


def _open_groups(members: DataFrame, hubs: DataFrame, links: DataFrame) -> DataFrame:
    """(key, id, part, rows) of keys whose documents besides the hub are not all connected by ``links`` yet."""
    parts = components(links).select(F.col("node").alias("id"), "component")
    rest = members.join(hubs, "key").filter("id <> hub").join(parts, "id", "left").select(
        "id", "key", F.coalesce("component", "id").alias("part")
    )
    open_ = rest.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"), F.min("part").alias("one"), F.max("part").alias("two")
    ).filter("one < two").select("key", "rows")
    return materialize(rest.join(open_, "key"), "open-groups")


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: id_col, n_shingles, component_id.

    Two documents link if their shingle sets share ``percent`` of their union
    or more.  component_id is the smallest id that links lead to, the
    document's own included.  A document without words has an empty set and
    links with nothing.  Rows with the same id are one document; rows with a
    null id lend their links to nobody and get the component of equal sets, if any.
    """
    with working_tables(docs.sparkSession):
        return materialize_beyond(_near_copies(docs, id_col, text_col, words, percent), "near-copies")


def _near_copies(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    profiles = materialize(_profiles(docs, id_col, text_col, words, percent), "profiles")
    same = ["n", "one", "two"]
    classes = materialize(profiles.filter("n > 0").groupBy(same).agg(F.min("id").alias("first")), "equal-sets")
    others = materialize(
        profiles.select("id", *same).join(classes, same).filter("id <> first").select("id", *same).distinct(), "repeated-sets"
    )
    keyed = profiles.filter("id is not null").join(_sent(others), ["id", *same], "left_anti").select("id", "keys")
    total = profiles.agg(F.sum(F.size("keys"))).first()[0] or 0
    members = _sketch_groups(keyed, total, percent)
    sketches = profiles.select("id", "n", "sketch")

    hubs = members.groupBy("key").agg(F.min("id").alias("hub"))
    pairs = members.join(hubs, "key").filter("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    near = materialize(_near(_with_both(pairs, sketches), percent), "near-hubs")
    links = materialize(_linked(near, docs, id_col, text_col, words, percent), "hub-links")

    rest = _open_groups(members, hubs, links)
    large = rest.filter(F.col("rows") > SMALL_GROUP)
    # A second hub differs from key to key, so a document of a large group meets many.
    hubs = materialize(large.groupBy("key").agg(F.min_by(F.struct("id", "part"), F.xxhash64("key", "id")).alias("hub")), "hubs")
    pairs = large.join(hubs, "key").filter("part <> hub.part").select(
        F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")
    )
    near = _near_in_small(rest.filter(F.col("rows") <= SMALL_GROUP), sketches, percent).unionByName(
        _near(_with_both(pairs.distinct(), sketches), percent)
    )
    near = materialize(near.distinct(), "near-others")
    links = links.unionByName(materialize(_linked(near, docs, id_col, text_col, words, percent), "other-links"))

    rest = _open_groups(large.select("id", "key"), hubs.select("key", "hub.id").toDF("key", "hub"), links)
    near = materialize(_near_in_large(rest, sketches, percent), "near-in-large")
    if not near.isEmpty():
        groups = components(near).select(F.col("node").alias("id"), F.col("component").alias("group"))
        groups = materialize(groups.join(rest.select("id", "part").distinct(), "id"), "near-groups")
        links = links.unionByName(
            materialize(_links_within(groups, docs, id_col, text_col, words, percent), "links-in-large")
        )
    found = components(links)

    named = classes.join(found, F.col("first") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first").alias("component_id")
    )
    return profiles.select("id", *same).join(named, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
