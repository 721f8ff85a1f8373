"""Compressing vectors to short codes by product quantization.

Vectors of integers are cut into parts, and each part position has a codebook
that Lloyd's rounds improve. In each round, every task builds a tree over its
parts and one over the codebook's entries. Bounds on the distance between two
nodes rule out entries for many parts at once. Where one entry is left for a
node, the node's stored sum goes to it as a whole; other leaves are compared
with what is left, in integers. So the result doesn't depend on how rows are
dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.scratch import Scratch

#: Parts in a leaf, at most.
_LEAF = 24
#: Larger components, after scaling, could overflow squared distances.
_LARGEST = 1 << 27
#: Vectors over which a task builds its trees.
_BATCH = 8192


class PointTree:
    """A balanced tree over integer points.

    Each level cuts all nodes at the median of their widest dimension. The
    last points are repeated, with weight 0, until all leaves are equally
    full, so a level is one array.
    """

    def __init__(self, points: np.ndarray, leaf: int) -> None:
        n = len(points)
        self.depth = max(0, int(np.ceil(np.log2(n / leaf))))
        size = -(-n // (1 << self.depth)) << self.depth
        order = np.minimum(np.arange(size), n - 1)[None]
        real = np.arange(size)[None] < n
        for _ in range(self.depth):
            inside = points[order]
            widest = np.ptp(inside, axis=1).argmax(1)
            by = np.take_along_axis(inside, widest[:, None, None], 2)[:, :, 0].argsort(1, kind="stable")
            half = order.shape[1] // 2
            order = np.take_along_axis(order, by, 1).reshape(-1, half)
            real = np.take_along_axis(real, by, 1).reshape(-1, half)
        self.order, self.real = order, real
        inside = points[order]
        low, high, total = inside.min(1), inside.max(1), (inside * real[:, :, None]).sum(1, dtype=np.int64)
        self.levels = [(low, high, total, real.sum(1))]
        while len(self.levels[0][0]) > 1:
            low, high, total, count = self.levels[0]
            self.levels.insert(0, (
                np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]),
                total[::2] + total[1::2], count[::2] + count[1::2],
            ))

    def rows(self, level: int, node: np.ndarray) -> np.ndarray:
        """Point numbers in each of some nodes of a level."""
        return self.order.reshape(1 << level, -1)[node]


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point, and each entry's sum and number of points.

    Points and entries are integers; of equally near entries the first counts.
    """
    parts, entries = PointTree(points, _LEAF), PointTree(book, 1)
    own = np.zeros(len(points), np.int64)
    sums, counts = np.zeros(book.shape, np.int64), np.zeros(len(book), np.int64)
    a = b = np.zeros(1, np.int64)
    i = j = 0
    while True:
        if i < parts.depth:
            i, a, b = i + 1, np.repeat(2 * a, 2) + np.tile((0, 1), len(a)), np.repeat(b, 2)
        elif j == entries.depth:
            break
        if j < entries.depth:
            j, a, b = j + 1, np.repeat(a, 2), np.repeat(2 * b, 2) + np.tile((0, 1), len(b))
        (low, high, total, count), (entry_low, entry_high, _, _) = parts.levels[i], entries.levels[j]
        over, under = entry_high[b] - low[a], high[a] - entry_low[b]
        far = (np.maximum(over, under) ** 2).sum(1)
        near = (np.maximum(np.maximum(-over, -under), 0) ** 2).sum(1)
        best = np.full(len(low), np.iinfo(np.int64).max)
        np.minimum.at(best, a, far)
        possible = near <= best[a]
        a, b = a[possible], b[possible]
        if j == entries.depth:
            settled = np.bincount(a, minlength=len(low))[a] == 1
            entry = entries.order[b[settled], 0]
            np.add.at(sums, entry, total[a[settled]])
            np.add.at(counts, entry, count[a[settled]])
            own[parts.rows(i, a[settled])] = entry[:, None]
            a, b = a[~settled], b[~settled]
    if len(a):
        _settle_leaves(points, book, parts, a, entries.order[b, 0], own, sums, counts)
    return own, sums, counts


def _settle_leaves(
    points: np.ndarray, book: np.ndarray, parts: PointTree, leaf: np.ndarray, entry: np.ndarray,
    own: np.ndarray, sums: np.ndarray, counts: np.ndarray,
) -> None:
    """Compare the points of leaves with the entries that may be their nearest."""
    by = np.lexsort((entry, leaf))
    leaf, entry = leaf[by], entry[by]
    starts = np.flatnonzero(np.concatenate(([True], leaf[1:] != leaf[:-1])))
    for at, first, last in zip(leaf[starts], starts, [*starts[1:], len(leaf)], strict=True):
        rows, possible = parts.order[at], entry[first:last]
        apart = points[rows][:, None] - book[possible][None]
        # argmin takes the first of equal distances, and entries are in order
        nearest = possible[np.einsum("ijk,ijk->ij", apart, apart).argmin(1)]
        own[rows] = nearest
        real = parts.real[at]
        np.add.at(sums, nearest[real], points[rows[real]])
        np.add.at(counts, nearest[real], 1)


def _scaled(vector: Column, scale: int) -> Column:
    """Components as integers, rounded down; null where one has no such value."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < _LARGEST / scale))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for k in range(0, batch.num_rows, _BATCH):
            part = batch.slice(k, _BATCH)
            flat = part.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield part, flat.reshape(part.num_rows, -1).astype(np.int64)


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, list[np.ndarray]]:
    """Learn a codebook for each part of the vectors, and code every vector.

    Components are multiplied by ``scale`` and rounded down. Codebooks begin
    with the parts of the ``entries`` smallest ids and take ``rounds`` rounds;
    an entry becomes the mean of its parts, rounded down, or stays if it has
    none. Only sums per entry reach the driver.

    Returns the codes and the codebooks. The codes have one row per vector,
    with the other columns of ``vectors`` and ``codes`` (the number of the
    nearest entry for each part) and ``error`` (the squared distance between
    the vector and what its code stands for); these two replace columns of the
    same name. Vectors that are null or empty, hold null or non-finite
    components or ones of 2**27 and more after scaling, or have another
    length than the one with the smallest id, have no row. Rows that repeat an
    id are vectors of their own. Without vectors there are no codes and no
    codebooks. With fewer than ``entries`` vectors, codebooks are smaller.
    """
    spark = vectors.sparkSession
    others = [c for c in vectors.columns if c not in (vector_col, "codes", "error")]
    usable = vectors.select(
        F.struct(F.col(f"`{id_col}`").alias("id"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others))).alias("row"),
        _scaled(F.col(f"`{vector_col}`"), scale).alias("vector"),
    ).where("vector is not null")
    with Scratch(spark) as scratch:
        usable = scratch.store(usable, "scaled-vectors")
        first = usable.orderBy("row.id", "vector").select("vector").first()
        size = len(first["vector"]) if first else parts
        if size % parts:
            raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
        usable = usable.where(F.size("vector") == size)
        start = usable.orderBy("row.id", "vector").limit(entries).select("vector").collect()
        books = np.split(np.array([r["vector"] for r in start], np.int64).reshape(-1, size), parts, axis=1)

        def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """One row per part and entry, with the sums and the number of its parts."""
            totals = None
            for _, x in _matrices(batches):
                found = [nearest_entries(p, book)[1:] for p, book in zip(np.split(x, parts, axis=1), shared.value, strict=True)]
                new = np.array([np.column_stack(f) for f in found])
                totals = new if totals is None else totals + new
            if totals is not None:
                part, entry = np.divmod(np.arange(totals.shape[0] * totals.shape[1]), totals.shape[1])
                rows = totals.reshape(len(part), -1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(entry), *map(pa.array, rows.T)], names=["part", "entry", *sums]
                )

        sums = [f"s{i}" for i in range(size // parts + 1)]
        schema = "part long, entry long, " + ", ".join(f"{s} long" for s in sums)
        for _ in range(rounds if start else 0):
            shared = spark.sparkContext.broadcast(books)
            # as many rows as the codebooks have entries
            rows = usable.select("vector").mapInArrow(add_up, schema).groupBy("part", "entry").agg(*(F.sum(s) for s in sums)).collect()
            books = [b.copy() for b in books]
            for part, entry, *total, count in rows:
                if count:
                    books[part][entry] = np.array(total) // count
        shared = spark.sparkContext.broadcast(books)

        def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, x in _matrices(batches):
                error, codes = np.zeros(len(x), np.int64), []
                for p, book in zip(np.split(x, parts, axis=1), shared.value, strict=True):
                    codes.append(nearest_entries(p, book)[0])
                    error += ((p - book[codes[-1]]) ** 2).sum(1)
                flat = pa.array(np.column_stack(codes).ravel(), pa.int32())
                bounds = pa.array(np.arange(len(x) + 1) * parts, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.ListArray.from_arrays(bounds, flat), pa.array(error)],
                    names=["row", "codes", "error"],
                )

        row_type = usable.schema["row"].dataType.simpleString()
        coded = scratch.keep(usable.mapInArrow(assign, f"row {row_type}, codes array<int>, error long"), "vector-codes")
    columns = (F.col(f"row.c{i}").alias(c) for i, c in enumerate(others))
    return coded.select(*columns, "codes", "error"), books if start else []
