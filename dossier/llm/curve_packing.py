"""Packing documents beside their likes: order them along a space-filling curve and fill sequences along it.

Each document's hashed token counts are projected to a few dimensions, and the
Hilbert curve through that space turns the place into one number.  Documents
with close numbers are alike, so sequences filled in this order hold related
text.  The documents form one stream of tokens that is cut every ``capacity``
tokens: nothing is padded but, if at all, the end of the corpus, and that is
split into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import string
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.llm.worker_tables import worker_table
from dossier.session import materialize

HASHED = 1024  # length of a document's vector of hashed token counts
DIMENSIONS = 4
BITS = 10  # cells along each dimension: 2 ** BITS
PART_BYTES = 8_000_000  # of documents are tokenized at once
RANGE_TOKENS = 4_000_000  # about so many tokens lie in one range of the curve
_SPACE = r"[\pZ\x09-\x0D\x1C-\x1F\x{85}]"
# Only in such runs of white space, or before a special token, could a token reach beyond a space or line break.
_LONG_RUN = rf"{_SPACE}{{2}}(?:{_SPACE}|\z)|<\||\x00"


class ChunkIds(dict):
    """Token ids of chunks of text that begin with a space or line break, as packed integers.

    A byte-level tokenizer joins no characters across the place before a space
    or line break unless white space surrounds it, so a text's ids are those of
    its chunks in turn.  The table starts anew when it is full, which costs time only.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.widths = np.array([len(self.tokenizer.id_to_token(k) or "") for k in range(size)])  # bytes of text by id

    def encode(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(found.ids, self.kind)

    def learn(self, chunks: list[str]) -> None:
        """Add chunks; those that touch each other like words in a text are tokenized at once."""
        stems = {c: stem for c in chunks if (stem := c.rstrip(string.punctuation)) != c and stem[:1] == " " and stem[1:].isalpha()}
        wanted = set(chunks).difference(stems).union(stems.values(), (c[len(stem) :] for c, stem in stems.items())).difference(self)
        words = [c for c in wanted if c[:1] in (" ", "\n") and not c[-1].isspace()]
        ids = self.encode("".join(words))
        ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum([len(c.encode()) for c in words])) + 1
        at, packed = [0, *(ends * self.kind.itemsize).tolist()], ids.tobytes()
        self.update(zip(words, (packed[i:j] for i, j in zip(at, at[1:]))))
        self.update((c, self.encode(c).tobytes()) for c in wanted.difference(words))
        self.update((c, self[stem] + self[c[len(stem) :]]) for c, stem in stems.items())  # no token holds letters and marks

    def of(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null has none."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _LONG_RUN)
        marked = pc.replace_substring(pc.replace_substring(pc.if_else(whole, "", texts), " ", "\0 "), "\n", "\0\n")
        split = pc.split_pattern(marked, "\0")
        chunks = split.flatten().dictionary_encode()
        names = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.get, names))
        if fresh := [c for c, known in zip(names, ids) if known is None]:
            if len(self) + len(fresh) > self.most:
                self.clear()
            self.learn(fresh)
            ids = [self[c] if known is None else known for c, known in zip(names, ids)]
        parts = pa.array(ids, pa.large_binary()).take(chunks.indices)
        _, ends, packed = parts.buffers()
        chunk_ends = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))
        cuts = np.frombuffer(ends, np.int64)[chunk_ends].tolist() if len(parts) else [0] * (len(texts) + 1)
        packed = packed.to_pybytes() if packed else b""
        found = [packed[i:j] for i, j in zip(cuts, cuts[1:])]
        for k in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            found[k] = self.encode(texts[k].as_py()).tobytes()
        return found


def _chunk_ids(path: str) -> ChunkIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return worker_table(("bytes", path), lambda: ChunkIds(path))


def _projection() -> np.ndarray:
    """A fixed random direction in the hashed space for each dimension."""
    return np.random.default_rng(11).standard_normal((HASHED, DIMENSIONS)) / np.sqrt(HASHED)


def hilbert_number(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points given as rows of whole numbers below 2 ** bits."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            high = (axis >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(high, below, swap)
            axis ^= swap
    for one, other in zip(x, x[1:]):
        other ^= one
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    number = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            number = (number << 1) | ((axis >> level) & 1)
    return number


def place_documents(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, end_id: int) -> DataFrame:
    """id_col, ids (packed), doc_tokens and a place in ``DIMENSIONS`` dimensions of every document."""
    axes = [f"axis{i}" for i in range(DIMENSIONS)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, projection = _chunk_ids(tokenizer_path), _projection()
        hashed = (np.arange(1 << 16 if table.kind.itemsize == 2 else table.tokenizer.get_vocab_size()) * 2654435761 >> 12) % HASHED
        end = np.array([end_id], table.kind).tobytes()
        for batch in batches:
            rows = max(1, min(2000, len(batch) * PART_BYTES // max(1, batch.nbytes)))  # long texts make large batches
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                ids = [found + end for found in table.of(part.column(1))]
                counts = np.stack([np.bincount(hashed[np.frombuffer(i, table.kind)], minlength=HASHED) for i in ids])
                vectors = np.sqrt(counts)
                places = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ projection
                lengths = pa.array([len(i) // table.kind.itemsize for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), lengths, *map(pa.array, places.T)], [id_col, "ids", "doc_tokens", *axes]
                )

    kind = docs.schema[id_col].dataType.simpleString()
    columns = ", ".join(f"{a} double" for a in axes)
    placed = docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        place, f"`{id_col}` {kind}, ids binary, doc_tokens long, {columns}"
    )
    return materialize(placed.withColumn("row", F.monotonically_increasing_id()), "placed-documents")


def _curve(placed: DataFrame):
    """A function of the place columns and row number: the document's number on the curve.

    Each dimension is spread evenly by the mean and deviation of all documents.
    The lowest bits come from the row number, which tells equal documents apart.
    """
    axes = [f"axis{i}" for i in range(DIMENSIONS)]
    spread = placed.agg(*[f(a) for a in axes for f in (F.avg, F.stddev_pop)]).first()
    means, widths = np.array(spread[::2], float), np.array(spread[1::2], float)
    spare = 63 - DIMENSIONS * BITS

    @F.pandas_udf("long")
    def number(row: pd.Series, *place: pd.Series) -> pd.Series:
        away = (np.column_stack(place) - means) / np.where(widths > 0, widths, 1)
        cells = np.floor((1 << BITS) / (1 + np.exp(-1.7 * away))).clip(0, (1 << BITS) - 1)
        mixed = (row.to_numpy(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - spare)
        return pd.Series((hilbert_number(cells, BITS) << spare) | mixed.astype(np.int64))

    return number("row", *axes)


def _ends(total: int, capacity: int) -> list[int]:
    """Where the sequences after the last full one end: their lengths are powers of two."""
    at, left, ends = total - total % capacity, total % capacity, []
    while left:
        at += 1 << (left.bit_length() - 1)
        left = total - at
        ends.append(at)
    return ends


def pack_along_curve(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens, like beside like; one row per piece.

    id_col, start (the document's tokens before the piece), length, ids_crc32
    (of little-endian 32-bit ids), doc_tokens, sequence_id and offset.  A
    document's ids are those of its whole text and then ``end_id``, which a null
    or empty text has alone.  Repeated rows and null ids are packed like others; an empty
    table gives no rows.  ``tokenizer_path`` is a byte-level tokenizer.

    Only the tokens of each range of the curve are counted first; then every
    range knows where in the stream it begins and is filled by itself.
    """
    placed = place_documents(docs, tokenizer_path, id_col, text_col, end_id)
    ordered = materialize(placed.select("row", "doc_tokens", _curve(placed).alias("place")), "curve-places")
    total = ordered.agg(F.sum("doc_tokens")).first()[0] or 0
    ranges = max(1, -(-total // RANGE_TOKENS))
    borders = ordered.select(F.percentile_approx("place", [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges + 1000)).first()[0]
    borders = np.unique(np.array(borders or [], np.int64))

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, place.to_numpy(), "right").astype(np.int32))

    sizes = dict(map(tuple, ordered.groupBy(range_of("place")).agg(F.sum("doc_tokens")).collect()))
    starts, at = {}, 0
    for k in sorted(sizes):
        starts[k], at = at, at + sizes[k]
    ends = _ends(total, capacity)
    full = total - total % capacity
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = _chunk_ids(tokenizer_path).kind
        current, at = None, 0
        for batch in batches:
            owners, rows = [], []
            for i, (ids, where) in enumerate(zip(batch.column(1), batch.column(2).to_pylist())):
                if where != current:
                    current, at = where, starts[where]
                ids = np.frombuffer(ids.as_py(), width).astype("<u4")
                start = 0
                while start < len(ids):
                    if at < full:
                        sequence, offset = divmod(at, capacity)
                        room = capacity - offset
                    else:
                        turn = bisect_right(ends, at)
                        sequence, offset = full // capacity + turn, at - (ends[turn - 1] if turn else full)
                        room = ends[turn] - at
                    part = ids[start : start + room]
                    owners.append(i)
                    rows.append((start, len(part), zlib.crc32(part), len(ids), sequence, offset))
                    start, at = start + len(part), at + len(part)
            columns = [batch.column(0).take(pa.array(owners, pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns + [pa.array([r[k] for r in rows], pa.int64()) for k in range(6)], names)

    kind = docs.schema[id_col].dataType.simpleString()
    stream = (
        placed.select(id_col, "ids", "row", _curve(placed).alias("place"))
        .withColumn("range", range_of("place"))
        .repartition(max(ranges, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "range")
        .sortWithinPartitions("range", "place", "row")
    )
    return stream.select(id_col, "ids", "range").mapInArrow(
        fill, f"`{id_col}` {kind}, " + ", ".join(f"{n} long" for n in names[1:])
    )
