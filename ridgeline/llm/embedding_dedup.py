"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector has its own codebook, and a pair of codewords is a cell
of the index. A vector lies in the cell of its nearest codewords and is
compared with the vectors in the cells nearest to it, in order of distance, up
to the slack that a fit has shown to reach the target recall.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.components import connected_components
from ridgeline.llm.groups import runs
from ridgeline.llm.scratch import Scratch

#: Vectors of a cell that one task compares with its queries.
_BLOCK = 4096
#: Distinct vectors that a cell holds on average, from which its number follows.
_PER_CELL = 512


def unit_vectors(values: list[list[float] | None]) -> tuple[np.ndarray, list[int]]:
    """Vectors scaled to length one, in double precision, and which of the
    values they are: null, zero, empty and non-finite ones have no direction."""
    rows, at = [], []
    for i, v in enumerate(values):
        x = np.array([np.nan if c is None else c for c in v or [np.nan]], float)
        norm = np.linalg.norm(x)
        if np.isfinite(norm) and norm > 0:
            rows.append(x / norm)
            at.append(i)
    return np.array(rows), at


class MultiIndex:
    """Codebooks of the two halves of vectors, fitted on a sample."""

    def __init__(self, sample: np.ndarray, codewords: int, cosine: float, recall: float, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.half = max(1, sample.shape[1] // 2)
        self.books = [self._fit(part, min(codewords, len(sample)), rng) for part in self._halves(sample)]
        # partners at exactly the wanted cosine, in random directions: the
        # hardest ones to find
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        near, far = self.distances(sample), self.cells(cosine * sample + np.sqrt(1 - cosine**2) * aside)
        rows = np.arange(len(sample))
        width = len(self.books[1])
        excess = sum(d[rows, c] - d.min(1) for d, c in zip(near, np.divmod(far, width), strict=True))
        self.slack = float(np.quantile(excess, recall, method="higher"))

    def _halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, : self.half], x[:, self.half :]

    def _fit(self, x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
        book = x[rng.choice(len(x), k, replace=False)]
        for _ in range(12):
            own = self._squares(x, book).argmin(1)
            for c in np.unique(own):
                book[c] = x[own == c].mean(0)
        return book

    @staticmethod
    def _squares(x: np.ndarray, book: np.ndarray) -> np.ndarray:
        return (x**2).sum(1)[:, None] - 2 * x @ book.T + (book**2).sum(1)

    def distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = self._halves(x)
        return self._squares(first, self.books[0]), self._squares(second, self.books[1])

    def cells(self, x: np.ndarray) -> np.ndarray:
        first, second = self.distances(x)
        return first.argmin(1) * len(self.books[1]) + second.argmin(1)

    def visits(self, x: np.ndarray) -> Iterator[list[int]]:
        """Cells to search for each vector, nearest first.

        Both codebooks are sorted by distance. A queue holds the next pairs of
        places, so cells come in order of their summed distance without
        looking at all of them.
        """
        width = len(self.books[1])
        for a, b in zip(*self.distances(x), strict=True):
            first, second = np.argsort(a), np.argsort(b)
            limit = a[first[0]] + b[second[0]] + self.slack
            queue, out = [(a[first[0]] + b[second[0]], 0, 0)], []
            while queue and queue[0][0] <= limit:
                _, i, j = heapq.heappop(queue)
                out.append(int(first[i] * width + second[j]))
                if j + 1 < width:
                    heapq.heappush(queue, (a[first[i]] + b[second[j + 1]], i, j + 1))
                if j == 0 and i + 1 < len(first):
                    heapq.heappush(queue, (a[first[i + 1]] + b[second[0]], i + 1, 0))
            yield out


def near_duplicate_embeddings(
    vectors: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.98,
    codewords: int | None = None,
    max_sample: int = 5000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group them.

    The codebooks, ``codewords`` for each half, are fitted on at most
    ``max_sample`` vectors, chosen by a hash of their id; every vector is
    indexed and searched for. ``recall`` is the share of partners at exactly
    the wanted cosine that the search reaches; closer ones are missed less.
    Equal vectors are compared once, and large cells in parts. Unless given,
    the codewords follow from the number of distinct vectors, so that a cell
    holds about as many of them at every size; a tenth of the sample is the
    most that it can teach.

    Returns one row per input row: ``vec_id, n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether
    that is its own). Null, zero and non-finite vectors link with nothing, nor
    do vectors of another length than most. Rows that repeat an id count as
    several vectors under one id. Other columns are ignored.
    """
    spark = vectors.sparkSession
    plain = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    with Scratch(spark) as scratch:
        distinct = scratch.store(
            plain.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")),
            "distinct-vectors",
        )
        chosen = distinct.orderBy(F.xxhash64("id"), "id").limit(max_sample).select("vector").collect()
        sizes = [len(r["vector"]) for r in chosen]
        dims = max(set(sizes), key=sizes.count) if sizes else 1
        sample, _ = unit_vectors([r["vector"] for r in chosen if len(r["vector"]) == dims])
        if not len(sample):
            return vectors.select(
                F.col(id_col).alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                F.col(id_col).cast("long").alias("component_id"), F.lit(True).alias("kept"),
            )
        if codewords is None:
            codewords = max(16, min(math.isqrt(distinct.count() // _PER_CELL), max_sample // 10))
        index = spark.sparkContext.broadcast(MultiIndex(sample, codewords, cosine, recall))

        def directed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
            for batch in batches:
                for k in range(0, batch.num_rows, 1024):
                    part = batch.slice(k, 1024)
                    values = part.column("vector").to_pylist()
                    x, at = unit_vectors([v if len(v) == dims else None for v in values])
                    if at:
                        yield part.take(pa.array(at)), x

        def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, x in directed(batches):
                visits = list(index.value.visits(x))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v[0] for v in visits], pa.int64()), pa.array(visits, pa.list_(pa.int64())),
                     part.column("id"), part.column("n"), part.column("vector")],
                    names=["cell", "visits", "id", "n", "vector"],
                )

        placed = scratch.store(
            distinct.mapInArrow(place, "cell long, visits array<long>, id long, n long, vector array<float>"), "cells"
        )
        # at most codewords squared rows
        sized = F.broadcast(placed.groupBy("cell").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks")))
        indexed = placed.join(sized, "cell").select(
            "cell", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"),
            F.lit(-1).cast("long").alias("from_cell"), "visits", "id", "n", "vector",
        )
        queries = (
            placed.select(F.explode("visits").alias("cell"), F.col("cell").alias("from_cell"), "id", "n", "vector")
            .join(sized, "cell")
            .select("cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                    "from_cell", F.lit(None).cast("array<long>").alias("visits"), "id", "n", "vector")
        )
        both = indexed.unionByName(queries)

        def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _compare(batches, cosine)

        found = scratch.store(
            both.repartition("cell", "block")
            .sortWithinPartitions("cell", "block", "from_cell")
            .mapInArrow(compare, "a long, b long, n long"),
            "links",
        )
        linked = connected_components(scratch, found.select("a", "b").where("b is not null"))
        counts = found.groupBy("a").agg(F.sum("n").alias("links"))
        of_vector = (
            distinct.join(counts, distinct["id"] == counts["a"], "left")
            .join(linked.withColumnRenamed("id", "linked_id"), F.col("id") == F.col("linked_id"), "left")
            .join(placed.select(F.col("id").alias("placed_id")), F.col("id") == F.col("placed_id"), "left")
            .where("placed_id is not null")
            .select(
                "vector",
                (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
                F.coalesce("component_id", "id").alias("component"),
            )
        )
        component = F.coalesce("component", "vec_id")
        return scratch.keep(
            plain.join(of_vector, "vector", "left").select(
                "vec_id",
                F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                component.alias("component_id"),
                F.col("vec_id").eqNullSafe(component).alias("kept"),
            ),
            "near-duplicate-vectors",
        )


def _compare(batches: Iterable[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Compare the queries of each block with its vectors, which come first.

    Gives each query with links its number of them and a link to one; further
    links only where they join vectors that were apart in this block. A vector
    whose own search doesn't visit the query's cell would not find the link, so
    it is counted here for that vector too, in a row without a partner.
    """
    last, ids = None, np.zeros(0, np.int64)
    x = weight = group = None
    visits: list[frozenset[int]] = []
    for run in _bounded_runs(batches):
        key = run.column("cell")[0].as_py(), run.column("block")[0].as_py()
        own = run.column("id").to_numpy()
        n = run.column("n").to_numpy()
        origin = run.column("from_cell").to_numpy()
        vectors, _ = unit_vectors(run.column("vector").to_pylist())
        if key != last:
            last, ids, visits = key, own[:0], []
        stored = origin < 0
        if stored.any():
            first = not len(ids)
            ids = np.concatenate((ids, own[stored]))
            x = vectors[stored] if first else np.vstack((x, vectors[stored]))
            weight = n[stored] if first else np.concatenate((weight, n[stored]))
            visits += [frozenset(v) for v in run.column("visits").to_pylist() if v is not None]
            group = np.arange(len(ids))
        if stored.all() or not len(ids):
            continue
        asked, q, copies, origin = own[~stored], vectors[~stored], n[~stored], origin[~stored]
        near = (q @ x.T >= cosine) & (asked[:, None] != ids)
        a, b, links = [], [], []
        unseen = np.zeros(len(ids), np.int64)
        for i in np.flatnonzero(near.any(1)):
            hits = np.flatnonzero(near[i])
            a.append(asked[i])
            b.append(ids[hits[0]])
            links.append(weight[hits].sum())
            if origin[i] != key[0]:
                unseen[[h for h in hits if origin[i] not in visits[h]]] += copies[i]
            apart = np.unique(group[hits])
            if len(apart) > 1:
                a += [ids[hits[0]]] * (len(apart) - 1)
                b += ids[[hits[group[hits] == g][0] for g in apart if g != group[hits[0]]]].tolist()
                links += [0] * (len(apart) - 1)
                group[np.isin(group, apart)] = apart[0]
        one_way = np.flatnonzero(unseen)
        a += ids[one_way].tolist()
        b += [None] * len(one_way)
        links += unseen[one_way].tolist()
        yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in (a, b, links)], names=["a", "b", "n"])


def _bounded_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one cell and block at a time, at most 2048 of them."""
    for batch in batches:
        for run in runs([batch], ["cell", "block"]):
            for part in run.to_batches():
                for k in range(0, part.num_rows, 2048):
                    yield part.slice(k, 2048)
