"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized and cut into pieces on the executors.  How pieces
combine depends only on how many there are of each length, so the plan is made
from that histogram, which has at most ``capacity`` rows however large the
corpus is.  The plan is found by bin completion: take the longest piece left,
list the undominated ways to fill the rest of its sequence, try the least
wasteful first and give a branch up once its waste rules out beating the best
solution so far.  Best-fit decreasing supplies the first solution.  Each piece
then looks up its sequence from its length and its number among the pieces of
that length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dossier.llm.worker_tables import worker_table
from dossier.session import materialize

Plan = list[tuple[tuple[int, ...], int]]  # (lengths in one sequence, how many such sequences)

PIECES = "piece int, start long, length long, ids_crc32 long"


class ChunkIds(dict):
    """Token ids of text chunks without spaces, packed as little-endian 32-bit integers.

    The tokenizer never joins characters across a space or line break, so a
    text's ids are those of its chunks in turn.  The table starts anew when it
    is full, which costs time only.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most

    def __missing__(self, chunk: str) -> bytes:
        head = chunk[:-1]
        if chunk.isascii() and chunk != (lower := chunk.lower()) and "<|" not in chunk:
            ids = self[lower]
        elif chunk[-1:] in (".", ",") and head.isascii() and head.isalpha():
            ids = self[head] + self[chunk[-1]]
        else:
            found = self.tokenizer.encode(chunk, add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        if len(self) >= self.most:
            self.clear()
        self[chunk] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _chunk_ids(path: str) -> ChunkIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return worker_table(("words", path), lambda: ChunkIds(path))


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = 4096, end_id: int = 1,
) -> DataFrame:
    """Pieces of at most ``capacity`` ids: id_col, piece, start, length, ids_crc32.

    A document's ids are those of its whole text and then ``end_id``; a null or
    empty text has ``end_id`` alone.  Columns ``task`` and ``place`` number the
    pieces of each length within the task that made them.
    """
    end = int(end_id).to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = _chunk_ids(tokenizer_path), np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            owners, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = table.of(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    owners.append(i)
                    rows.append((piece, at // 4, length, zlib.crc32(part), task, int(seen[length])))
                    seen[length] += 1
            columns = [batch.column(0).take(pa.array(owners, pa.int64()))]
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            columns += [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [id_col, "piece", "start", "length", "ids_crc32", "task", "place"]
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        pieces, f"`{id_col}` {kind}, {PIECES}, task int, place long"
    )


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing; equal sequences are handled together."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    free: list[int] = []  # keys of open_, ascending

    def put(space: int, items: tuple[int, ...], copies: int) -> None:
        if copies:
            if space not in open_:
                open_[space] = []
                free.insert(bisect_right(free, space), space)
            open_[space].append((items, copies))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_right(free, length - 1)
            if at < len(free):
                space = free[at]
                items, copies = open_[space].pop()
                if not open_[space]:
                    del open_[space], free[at]
            else:
                space, items, copies = capacity, (), left
            each = min(space // length, left)
            full = min(copies, left // each)
            put(space - each * length, items + (length,) * each, full)
            left -= each * full
            if items:
                put(space, items, copies - full)
    return [x for space in free for x in open_[space]]


def _fillings(counts: dict[int, int], lengths: list[int], space: int, most: int, steps: int) -> list[tuple[int, ...]]:
    """Up to ``most`` fillings of ``space``, least waste first.

    ``lengths`` holds the lengths left, ascending.  A filling is dominated when
    a longer piece could take the place of one of its pieces, or one more
    would fit: the search takes longer pieces first and never stops early.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    budget = [steps]

    def grow(space: int, below: int, items: tuple[int, ...]) -> bool:
        at, closed = bisect_right(lengths, min(space, below)) - 1, True
        while at >= 0 and budget[0] > 0:
            length = lengths[at]
            if counts[length] > items.count(length):
                budget[0] -= 1
                closed = False
                if grow(space - length, length, items + (length,)):
                    return True
            at -= 1
            if found and len(found) >= most and space >= found[-1][0] and at >= 0 and lengths[at] * 2 < space:
                break  # what follows only splits the same space into smaller pieces
        if closed:
            found.append((space, items))
            found.sort(key=lambda x: x[0])
            del found[most:]
        return found[0][0] == 0 if found else False

    grow(space, space, ())
    return [items for _, items in found]


def plan_sequences(counts: dict[int, int], capacity: int, branches: int = 3, nodes: int = 20_000, steps: int = 400) -> Plan:
    """Fill as few sequences as possible with ``counts[length]`` pieces of each length.

    ``nodes`` bounds the search, ``branches`` the fillings tried for each longest
    piece and ``steps`` the work of listing them: the best plan found within these bounds
    stands, which is never worse than best-fit decreasing.  Every plan holds every piece.
    """
    counts = {k: v for k, v in counts.items() if v}
    total = sum(k * v for k, v in counts.items())
    least = max(-(-total // capacity), sum(v for k, v in counts.items() if 2 * k > capacity))
    best = best_fit(counts, capacity)
    size = sum(n for _, n in best)
    if size == least:
        return best

    def children(counts: dict[int, int]) -> list[tuple[tuple[int, ...], int]]:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        lengths = sorted(k for k, v in rest.items() if v)
        out = []
        for items in _fillings(rest, lengths, capacity - longest, branches, steps) or [()]:
            items = (longest, *items)
            out.append((items, min(counts[k] // items.count(k) for k in set(items))))
        return out[::-1]  # the last is taken first

    # One table of the pieces left serves the whole search: a step takes from it and puts back when given up.
    left, steps_taken = dict(counts), []

    def take(items: tuple[int, ...], copies: int) -> None:
        for k in items:
            left[k] = left.get(k, 0) - copies
            if not left[k]:
                del left[k]

    stack = [(0, 0, children(left))]  # sequences, waste, ways on
    while stack and nodes and size > least:
        used, waste, ways = stack[-1]
        if not ways:
            stack.pop()
            if steps_taken:
                items, copies = steps_taken.pop()
                take(items, -copies)
            continue
        nodes -= 1
        items, copies = ways.pop()
        lost = waste + copies * (capacity - sum(items))
        if lost > (size - 1) * capacity - total:
            continue  # could not save a sequence any more
        take(items, copies)
        steps_taken.append((items, copies))
        if left:
            stack.append((used + copies, lost, children(left)))
        else:
            size, best = used + copies, list(steps_taken)
            steps_taken.pop()
            take(items, -copies)
    return best


def _slots(plan: Plan) -> dict[int, tuple[np.ndarray, ...]]:
    """By length, for each kind of sequence with such pieces: the number of the first piece in
    it, how many each sequence takes, the first sequence, and where in it the first one lies."""
    out: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: dict[int, int] = {}
    first = 0
    for items, copies in plan:
        at = 0
        for length in sorted(set(items), reverse=True):
            each = items.count(length)
            out.setdefault(length, []).append((taken.get(length, 0), each, first, at))
            taken[length] = taken.get(length, 0) + each * copies
            at += each * length
        first += copies
    return {k: tuple(np.array(x, np.int64) for x in zip(*v)) for k, v in out.items()}


def pack(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = 4096, end_id: int = 1,
) -> DataFrame:
    """Pack all documents; one row per piece: the columns of ``tokenize_pieces``, sequence_id, offset.

    Only documents of more than ``capacity`` ids are cut.  Pieces lie in their
    sequence without gaps.  Repeated rows are packed as often as they occur; an
    empty table gives no rows.
    """
    made = materialize(tokenize_pieces(docs, tokenizer_path, id_col, text_col, capacity, end_id), "pieces")
    by_task = made.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(k).to_numpy(zero_copy_only=False) for k in (3, 5))
            sequence, offset = np.zeros((2, len(length)), np.int64)
            order = np.argsort(length, kind="stable")
            cuts = np.flatnonzero(np.diff(length[order])) + 1
            for rows in np.split(order, cuts) if len(order) else []:
                start, each, first, at = slots[int(length[rows[0]])]
                k = np.searchsorted(start, number[rows], "right") - 1
                copy, turn = np.divmod(number[rows] - start[k], each[k])
                sequence[rows] = first[k] + copy
                offset[rows] = at[k] + turn * length[rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], names)

    names = [id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        made.join(before, ["length", "task"])
        .select(*names[:5], (F.col("before") + F.col("place")).alias("number"))
        .mapInArrow(place, f"`{id_col}` {kind}, {PIECES}, sequence_id long, offset long")
    )
