"""Fill-in-middle training texts, cut at code points through shared chunks.

Texts are stored as UTF-8, where the byte of the n-th code point isn't known
without reading what lies before it. A rolling hash cuts each text into chunks
whose borders depend on their content alone, so copied passages give the same
chunks wherever they stand. What a chunk says about code points is kept under
its content; the counts of a text's chunks then lead to the chunk of each cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GEAR = np.random.default_rng(3).integers(2**32, size=256, dtype=np.uint32)
#: Bytes that the rolling hash looks back on.
_WINDOW = 32
#: Chunks have 2 to the power of this many bytes on average.
_CHUNK_BITS = 9
#: Bytes of chunks and summaries that a task remembers.
_CACHE_BYTES = 64 << 20


class Markers(NamedTuple):
    """What stands before each part of a text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places after which the bytes before a place end a chunk."""
    rolling = _GEAR[data]
    reach = 1
    while reach < _WINDOW:
        rolling[reach:] = rolling[reach:] + (rolling[:-reach] << np.uint32(reach))
        reach *= 2
    ends = np.flatnonzero(rolling >> np.uint32(32 - _CHUNK_BITS) == 0) + 1
    return ends[ends >= _WINDOW]


class BoundaryCache:
    """Where the code points of chunks begin, kept under the chunks' content.

    A chunk is looked up by its hash and compared byte by byte, so two chunks
    never share an entry by accident. A chunk of single-byte characters needs
    no list: its bytes are its code points.
    """

    def __init__(self) -> None:
        self._seen: dict[bytes, tuple[int, np.ndarray | None]] = {}
        self._held = 0

    def summary(self, chunk: bytes) -> tuple[int, np.ndarray | None]:
        found = self._seen.get(chunk)
        if found is None:
            begins = None
            if not chunk.isascii():
                begins = np.flatnonzero((np.frombuffer(chunk, np.uint8) & 0xC0) != 0x80).astype(np.int32)
            found = len(chunk) if begins is None else len(begins), begins
            if self._held > _CACHE_BYTES:
                self._seen.clear()
                self._held = 0
            self._seen[chunk] = found
            self._held += len(chunk) + 200 + (0 if begins is None else begins.nbytes)
        return found


class ChunkedText:
    """A UTF-8 text that finds the byte of any of its code points."""

    def __init__(self, raw: bytes, cache: BoundaryCache) -> None:
        ends = chunk_ends(np.frombuffer(raw, np.uint8)).tolist()
        self._bounds = [0, *ends, *([len(raw)] if not ends or ends[-1] < len(raw) else [])]
        self._chunks = [cache.summary(raw[a:b]) for a, b in pairwise(self._bounds)]
        self._before = list(accumulate((n for n, _ in self._chunks), initial=0))
        self.raw = raw
        self.length = self._before[-1]

    def byte_of(self, unit: int) -> int:
        """Where code point number ``unit`` begins, or the text's end."""
        if unit == self.length:
            return len(self.raw)
        k = int(np.searchsorted(self._before, unit, "right")) - 1
        begins = self._chunks[k][1]
        inside = unit - self._before[k]
        return self._bounds[k] + (inside if begins is None else int(begins[inside]))


def _draws(seed: int, id_col: str) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]


def fill_in_middle(
    docs: DataFrame,
    percent: int = 90,
    suffix_first: int = 20,
    markers: Markers = Markers(),
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rearrange texts so that a model learns to fill in their middle.

    Two cuts, drawn from ``seed`` and the document's id, part a text into
    prefix, middle and suffix; both may fall on the same place or an end.
    ``percent`` % of the texts are rearranged, and ``suffix_first`` % of those
    begin with their suffix. ``form`` tells which: ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain``, the text as it is.

    Returns one row per input row: ``doc_id, n`` (code points), ``form,
    prefix_chars, middle_chars`` (null where plain) and ``output``. Null texts
    count as empty; empty ones and those that contain a marker stay plain. A
    null id draws like an empty one, and rows that repeat an id draw the same.
    An empty table gives no rows. Texts of any length are taken whole. Other
    columns of ``docs`` are ignored.
    """
    prefix, suffix, middle = (m.encode() for m in markers)

    def arrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = BoundaryCache()
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                draws = zip(*(part.column(f"draw{i}").to_pylist() for i in range(4)), strict=True)
                rows = []
                for raw, (first, second, whether, order) in zip(
                    part.column("text").cast(pa.binary()).to_pylist(), draws, strict=True
                ):
                    text = ChunkedText(raw or b"", cache)
                    raw, n = text.raw, text.length
                    if not n or whether % 100 >= percent or any(m in raw for m in (prefix, suffix, middle)):
                        rows.append((n, "plain", None, None, raw))
                        continue
                    a, b = sorted((first % (n + 1), second % (n + 1)))
                    i, j = text.byte_of(a), text.byte_of(b)
                    if order % 100 < suffix_first:
                        form, parts = "spm", (suffix, raw[j:], prefix, raw[:i], middle, raw[i:j])
                    else:
                        form, parts = "psm", (prefix, raw[:i], suffix, raw[j:], middle, raw[i:j])
                    rows.append((n, form, a, b - a, b"".join(parts)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", *types])

    types = {
        "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()
    }
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *_draws(seed, id_col))
    id_type = plain.schema["doc_id"].dataType.simpleString()
    return plain.mapInArrow(
        arrange, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def original_text(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers), -1)
    first, second, middle = parts[1], parts[2], parts[3]
    return (
        F.when(form == "psm", F.concat(first, middle, second))
        .when(form == "spm", F.concat(second, middle, first))
        .otherwise(output)
    )
