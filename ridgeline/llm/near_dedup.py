"""Near-duplicate documents by MinHash bands and odd sketches.

Documents whose MinHash values agree in a whole band are candidates. An odd
sketch, the parity bitmap of further MinHash samples, tells from the number of
differing bits how alike two candidates are. What passes is compared on its
full set of word shingles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.components import connected_components
from ridgeline.llm.groups import in_blocks, runs, spanning_links
from ridgeline.llm.scratch import Scratch

_ROWS = 4  # MinHash values of a band
_BITS = 1024  # of an odd sketch
_SAMPLES = 256  # MinHash samples folded into it
#: Over four standard errors of the similarity that a sketch estimates.
_SLACK = 0.12
#: Rows, and bytes of text, of a part of a group that is compared in one task.
_BLOCK_ROWS, _BLOCK_BYTES = 4096, 16 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_ODD = np.random.default_rng(7).integers(2**62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[0]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct runs of ``words`` words.

    Words are what white space (ASCII) sets apart, with A-Z in lower case. A
    text with fewer words is one run of all its words; one without words has
    none.
    """
    raw = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    blank = _BLANK[data]
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    ends = np.flatnonzero(blank & np.concatenate(([False], ~blank[:-1])))
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    sizes = ends - starts
    # each word's hash: its bytes times the powers of an odd number, summed
    powers = np.cumprod(np.full(int(sizes.max()), _ODD[2]))
    letters = np.flatnonzero(~blank)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    word = _mix(np.add.reduceat(_LOWER[data[letters]].astype(np.uint64) * powers[place], first) + sizes.astype(np.uint64))
    doc_ends = np.cumsum([len(r) + 1 for r in raw])
    bounds = np.searchsorted(starts, np.concatenate(([0], doc_ends))).tolist()
    full = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for k in range(words):
        full += word[k : k + len(full)] * _ODD[3 + k]
    full = _mix(full)
    out = []
    for a, b in zip(bounds, bounds[1:], strict=False):
        if b - a >= words:
            s = np.sort(full[a : b - words + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        else:
            out.append(_mix((word[a:b] * _ODD[3 : 3 + b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else word[:0])
    return out


def _minima(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for k in range(0, len(short), 4096):
        np.minimum(best, (multipliers[:, None] * short[k : k + 4096]).min(1), out=best)
    return best


def odd_sketch(shingles: np.ndarray) -> tuple[bytes, int]:
    """Parity bitmap of the smallest hash in each of 256 equal ranges, and how
    many ranges have one."""
    sample = shingles >> np.uint64(64 - 8)
    smallest = shingles[np.concatenate(([True], sample[1:] != sample[:-1]))]
    at = (_mix(smallest) >> np.uint64(64 - 10)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=_BITS).astype(np.uint8) & 1).tobytes(), len(smallest)


def sketch_similarity(bits: np.ndarray, samples: np.ndarray, x: int, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of row ``x`` and ``others``: the bits in which two
    sketches differ tell how many samples do."""
    differ = np.bitwise_count(bits[others] ^ bits[x]).sum(1)
    unlike = -_BITS / 2 * np.log(np.maximum(1 - 2 * differ / _BITS, 1e-9))
    return (samples[others] + samples[x] - unlike) / 2 / np.maximum(samples[others], samples[x])


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    missed: float = 1e-5,
) -> DataFrame:
    """Group documents that share at least ``percent`` % of their shingles.

    Similarity is the size of the common part of two shingle sets over that of
    their union. ``missed`` bounds the chance that no band brings together two
    documents of just that similarity; more alike ones are missed less still.
    Documents with equal sets are compared once, and groups of any size are
    compared in parts, of which any two meet in a task.

    Returns one row per input row: ``doc_id, n_shingles, component_id`` (the
    smallest id reachable by links) and ``kept`` (whether that is its own).
    Null and empty texts have no shingles and link with nothing. Rows that
    repeat an id count as one document. Other columns are ignored.
    """
    n_bands = math.ceil(math.log(missed) / math.log(1 - (percent / 100) ** _ROWS))
    multipliers = (np.random.default_rng(11).integers(2**31, size=n_bands * _ROWS) * 2 + 1).astype(np.uint32)
    band_salt = np.arange(n_bands, dtype=np.uint64) * _ODD[40]
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 128):
                part = batch.slice(k, 128)
                rows = []
                for s in shingle_sets(part.column("text").to_pylist(), words):
                    if not len(s):
                        rows.append((0, None, None, None, None))
                        continue
                    low = _minima(s, multipliers).astype(np.uint64).reshape(n_bands, _ROWS)
                    bands = _mix((low * _ODD[41 : 41 + _ROWS]).sum(1) + band_salt).view(np.int64)
                    rows.append((len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), bands, *odd_sketch(s)))
                columns = zip(*rows, strict=True)
                types = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                    names=["doc_id", "n_shingles", "shingle_set", "bands", "sketch", "samples"],
                )

    def alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["band", "low", "high"]):
            ids = group.column("id").to_numpy()
            size = group.column("n_shingles").to_numpy()
            samples = group.column("samples").to_numpy()
            bits = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)

            def linked(x: int, others: np.ndarray) -> np.ndarray:
                near = 100 * np.minimum(size[others], size[x]) >= percent * np.maximum(size[others], size[x])
                return near & (sketch_similarity(bits, samples, x, others) >= percent / 100 - _SLACK)

            yield _links(ids, *spanning_links(len(ids), linked))

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["group_id", "low", "high"]):
            sets = shingle_sets(group.column("text").to_pylist(), words)
            some = [i for i, s in enumerate(sets) if len(s)]  # a repeated id may have an empty text too
            ids, sets = group.column("id").to_numpy()[some], [sets[i] for i in some]
            yield _links(ids, *spanning_links(len(ids), _SetOverlap(sets, percent)))

    with Scratch(docs.sparkSession) as scratch:
        signed = scratch.store(
            plain.mapInArrow(
                sign,
                "doc_id long, n_shingles long, shingle_set binary, bands array<long>, sketch binary, samples int",
            ),
            "signatures",
        )
        sets = scratch.store(
            signed.where("n_shingles > 0")
            .groupBy("shingle_set")
            .agg(F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch", "samples"))),
            "shingle-sets",
        )
        keys = sets.select("id", F.explode("bands").alias("band"))
        shared = keys.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
        candidates = keys.join(shared, "band").join(sets.select("id", "n_shingles", "sketch", "samples"), "id")
        likely = in_blocks(candidates, "band", "id", F.ceil(F.col("n") / _BLOCK_ROWS)).mapInArrow(alike, "a long, b long")
        groups = scratch.store(
            connected_components(scratch, likely).withColumnRenamed("component_id", "group_id"), "groups"
        )
        members = scratch.store(
            plain.join(groups, plain["doc_id"] == groups["id"]).select("group_id", "id", "text"), "members"
        )
        blocks = members.groupBy("group_id").agg(
            F.ceil(
                F.greatest(F.count("*") / _BLOCK_ROWS, F.sum(F.octet_length("text")) / _BLOCK_BYTES)
            ).alias("blocks")
        )
        exact = in_blocks(members.join(blocks, "group_id"), "group_id", "id", "blocks").mapInArrow(confirm, "a long, b long")
        linked = connected_components(scratch, exact)
        of_set = sets.select("shingle_set", "id").join(linked, "id", "left").select(
            "shingle_set", F.coalesce("component_id", "id").alias("component_id")
        )
        component = F.coalesce("component_id", "doc_id")
        return scratch.keep(
            signed.select("doc_id", "n_shingles", "shingle_set")
            .join(of_set, "shingle_set", "left")
            .select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                F.col("doc_id").eqNullSafe(component).alias("kept"),
            ),
            "near-duplicates",
        )


def _links(ids: np.ndarray, a: list[int], b: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids[a], pa.int64()), pa.array(ids[b], pa.int64())], names=["a", "b"])


class _SetOverlap:
    """Which of the open rows have a set alike enough to that of one row."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        self.size = np.array([len(s) for s in sets])
        every = np.concatenate(sets)
        _, self.number = np.unique(every, return_inverse=True)
        self.start = np.cumsum(self.size) - self.size
        self.inside = np.zeros(len(every), bool)
        self.rows = np.arange(len(sets))
        self.flat = self.number

    def __call__(self, x: int, others: np.ndarray) -> np.ndarray:
        if 2 * len(others) <= len(self.rows):  # leave out rows that are done with
            self.rows = others
            self.flat = np.concatenate([self.number[self.start[o] : self.start[o] + self.size[o]] for o in others])
        own = self.number[self.start[x] : self.start[x] + self.size[x]]
        self.inside[own] = True
        size = self.size[self.rows]
        common = np.add.reduceat(self.inside[self.flat], np.cumsum(size) - size, dtype=np.int64)
        self.inside[own] = False
        common = common[np.searchsorted(self.rows, others)]
        return 100 * common >= self.percent * (self.size[x] + self.size[others] - common)
