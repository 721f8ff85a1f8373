"""Packing tokenized documents into fixed windows by best-fit decreasing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.bpe import encoded_batches, encoder_source
from ridgeline.llm.scratch import Scratch

#: What a sequence tells about each of its pieces.
_PLACE = ["doc_id", "start", "length", "doc_tokens", "offset"]
#: Token ids that a task packs at a time.
_HELD = 4 << 20
#: How full a sequence must be to be written by the task that packed it.
_FULL = 0.995
#: Sequences of a batch.
_ROWS = 256


class _OpenWindows:
    """Open windows by remaining capacity, with a segment tree over the
    capacities that finds the tightest one with room for a piece.

    Windows with equal capacity and consecutive numbers are kept as one run.
    """

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.any_open = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, capacity: int, first: int, count: int) -> None:
        if capacity and count:
            self.runs[capacity].append((first, count))
            self._mark(capacity, True)

    def take(self, capacity: int) -> tuple[int, int]:
        run = self.runs[capacity].pop()
        if not self.runs[capacity]:
            self._mark(capacity, False)
        return run

    def tightest(self, length: int) -> int | None:
        """The smallest capacity of at least ``length`` that is open."""
        node = length + self.leaves
        while not self.any_open[node]:
            while node & 1:  # a right child: go on to the right of its parent
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any_open[2 * node] else 2 * node + 1
        return node - self.leaves

    def _mark(self, capacity: int, value: bool) -> None:
        node = capacity + self.leaves
        self.any_open[node] = value
        while node > 1:
            node >>= 1
            self.any_open[node] = self.any_open[2 * node] or self.any_open[2 * node + 1]


def best_fit_plan(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over piece lengths, given how many pieces have each.

    Pieces of equal length are interchangeable, so the plan moves whole runs
    of windows and its size depends on the window alone, not on the number of
    documents. Each row ``(length, first, last, sequence, each, offset)`` puts
    the pieces numbered ``first`` to ``last - 1`` of that length into the
    windows from ``sequence`` on, ``each`` to a window, from ``offset`` on.
    """
    plan, windows, used = [], _OpenWindows(window), 0
    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            left = total - placed
            capacity = windows.tightest(length)
            if capacity is None:
                capacity, each = window, min(left, window // length)
                first, count = used, left // each
                used += count
            else:
                each = min(left, capacity // length)
                first, count = windows.take(capacity)
            filled = min(count, left // each)
            plan.append((length, placed, placed + filled * each, first, each, window - capacity))
            placed += filled * each
            windows.add(capacity, first + filled, count - filled)
            windows.add(capacity - each * length, first, filled)
    return plan


class _Piece(NamedTuple):
    """Part of a document, small enough for a sequence."""

    doc_id: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def packed_windows(pieces: list[_Piece], window: int) -> list[list[_Piece]]:
    """The pieces of each sequence of a best-fit decreasing packing, in order."""
    by_length: dict[int, list[_Piece]] = defaultdict(list)
    for piece in pieces:
        by_length[piece.length].append(piece)
    windows: dict[int, list[tuple[int, _Piece]]] = defaultdict(list)
    for length, first, last, sequence, each, offset in best_fit_plan({k: len(v) for k, v in by_length.items()}, window):
        for k, piece in enumerate(by_length[length][first:last]):
            windows[sequence + k // each].append((offset + k % each * length, piece))
    return [[piece for _, piece in sorted(w, key=lambda x: x[0])] for w in windows.values()]


def _settled(pieces: list[_Piece], window: int) -> tuple[list[list[_Piece]], list[_Piece]]:
    """Sequences that are nearly full, and the pieces of the others."""
    full, rest = [], []
    for own in packed_windows(pieces, window):
        if sum(p.length for p in own) >= _FULL * window:
            full.append(own)
        else:
            rest += own
    return full, rest


def _rows(
    numbers: list[int | None], sequences: list[list[_Piece]], task: int | None = None, places: list[int] | None = None
) -> pa.RecordBatch:
    """Sequences as rows. With ``task``, rows also say which task wrote them
    and, for single pieces, the place among those of their length."""
    pieces = [p for own in sequences for p in own]
    bounds = [0, *accumulate(map(len, sequences))]
    offsets = [n for own in sequences for n in accumulate((p.length for p in own[:-1]), initial=0)]
    columns = [*([getattr(p, c) for p in pieces] for c in _PLACE[:-1]), offsets]
    listed = pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_PLACE)
    )
    out = {
        "sequence_id": pa.array(numbers, pa.int64()),
        "ids": pa.array([b"".join(p.ids for p in own) for own in sequences], pa.binary()),
        "pieces": listed,
    }
    if task is not None:
        out["task"] = pa.array([task] * len(sequences), pa.int64())
        out["number"] = pa.array(places or [None] * len(sequences), pa.int64())
    return pa.RecordBatch.from_pydict(out)


def _sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join pieces, sorted by sequence and offset, to one row per sequence."""
    pieces = (r for batch in batches for r in batch.to_pylist())
    numbers, held = [], []
    for number, own in groupby(pieces, key=lambda r: r["sequence_id"]):
        numbers.append(number)
        held.append([_Piece(*(r[c] for c in _Piece._fields)) for r in own])
        if len(held) == _ROWS:
            yield _rows(numbers, held)
            numbers, held = [], []
    if held:
        yield _rows(numbers, held)


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    window: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write all documents as sequences of at most ``window`` token ids.

    Each text is tokenized whole and closed with ``end_id``. Documents longer
    than a window are first cut into full windows; the rest goes to the open
    window with the least room that still holds it, longest pieces first. Each
    task packs what it reads and writes the sequences that are nearly full.
    Only what lies in the others is moved and packed over all tasks, in the
    same way, of which the driver sees the number of pieces per length.

    Returns one row per sequence: ``sequence_id, ids`` (little-endian unsigned
    32-bit integers) and ``pieces``, which lists what the sequence holds from
    its beginning on, without gaps: ``doc_id, start`` (ids of the document
    before the piece), ``length, doc_tokens`` and ``offset`` (the piece's place
    in the sequence). Null and empty texts are a piece that holds only the end
    id. Rows that repeat an id are documents of their own. An empty table gives
    no sequences. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    encoder = encoder_source(spark, vocabulary_path)
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        number = (task + 1) << 32  # smaller ones are for what all tasks leave
        left: dict[int, int] = defaultdict(int)
        held: list[_Piece] = []
        size = 0

        def write(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, size, number
            full, held = _settled(held, window)
            for k in range(0, len(full), _ROWS):
                some = full[k : k + _ROWS]
                yield _rows(list(range(number, number + len(some))), some, task)
                number += len(some)
            size = sum(p.length for p in held)
            if last or size > _HELD // 2:  # pieces that don't fill windows here
                for k in range(0, len(held), _ROWS):
                    some = held[k : k + _ROWS]
                    places = []
                    for piece in some:
                        places.append(left[piece.length])
                        left[piece.length] += 1
                    yield _rows([None] * len(some), [[piece] for piece in some], task, places)
                held, size = [], 0

        for doc_ids, encoded in encoded_batches(encoder(), batches):
            for doc_id, ids in zip(doc_ids.to_pylist(), encoded, strict=True):
                ids += end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at : at + 4 * window]
                    held.append(_Piece(doc_id, at // 4, len(piece) // 4, len(ids) // 4, piece))
                size += len(ids) // 4
            if size >= _HELD:
                yield from write(last=False)
        yield from write(last=True)

    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    place = "array<struct<" + ", ".join(f"{c}: long" for c in _PLACE) + ">>"
    sequence = f"sequence_id long, ids binary, pieces {place}"
    with Scratch(spark) as scratch:
        written = scratch.keep(plain.mapInArrow(pack, f"{sequence}, task long, number long"), "packed", compression="zstd")
        rest = written.where("sequence_id is null").select("task", "number", "ids", F.col("pieces")[0].alias("piece"))
        rest = rest.select("piece.doc_id", "piece.start", "piece.length", "piece.doc_tokens", "task", "number", "ids")
        per_task = rest.groupBy("length", "task").agg(F.count("*").alias("n"))
        before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
        numbered = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
        counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
        plan = spark.createDataFrame(
            best_fit_plan(counts, window),
            "length long, first long, last long, sequence long, each long, base long",
        )
        at = F.col("number") + F.col("before")
        inside = at - F.col("first")
        placed = (
            rest.join(numbered, ["length", "task"])
            .join(F.broadcast(plan), "length")
            .where((at >= F.col("first")) & (at < F.col("last")))
            .select(
                (F.col("sequence") + F.floor(inside / F.col("each"))).alias("sequence_id"),
                (F.col("base") + inside % F.col("each") * F.col("length")).alias("offset"),
                *_Piece._fields,
            )
        )
        joined = scratch.keep(
            placed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset").mapInArrow(_sequences, sequence),
            "packed-rest",
            compression="zstd",
        )
    return written.where("sequence_id is not null").select(joined.columns).unionByName(joined)


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of packed sequences, with its own part of the ids:
    ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``."""
    own = F.expr("substring(ids, cast(4 * piece.offset + 1 as int), cast(4 * piece.length as int))")
    return sequences.select("sequence_id", "ids", F.explode("pieces").alias("piece")).select(
        "piece.doc_id", "piece.start", "piece.length", "piece.doc_tokens", "sequence_id", "piece.offset", own.alias("ids")
    )
