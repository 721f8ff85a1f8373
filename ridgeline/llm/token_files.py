"""Token files: ids in patched frame-of-reference blocks.

A file row holds the ids of whole documents, in document order. Ids are cut
into blocks of 128. A block stores its smallest id, the differences to it in
as many bits as a set share of them needs, and the few larger differences in a
list of exceptions. An index of block starts allows reading any block alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.bpe import encoded_batches, encoder_source

BLOCK = 128

#: Ids that a file row gathers before it is written; a longer document is
#: still one row.
_ROW_IDS = 1 << 19

_ROW = (
    "part long, row long, first_doc {id}, n_ids long, minimum binary, width binary, starts binary, packed binary,"
    " exception_at binary, exception binary, doc_ids array<{id}>, doc_tokens array<long>"
)


def pack_blocks(ids: np.ndarray, share: float = 0.95) -> dict[str, bytes]:
    """Pack ids below 2**32. ``share`` of a block's differences fit its width;
    the rest are exceptions. The last block is filled up with its last id."""
    n = -(-len(ids) // BLOCK)
    padded = np.pad(ids.astype(np.int64), (0, n * BLOCK - len(ids)), mode="edge") if len(ids) else ids.astype(np.int64)
    blocks = padded.reshape(n, BLOCK)
    minimum = blocks.min(1) if n else np.zeros(0, np.int64)
    over = (blocks - minimum[:, None]).astype(np.uint64)
    at_share = np.partition(over, int(share * (BLOCK - 1)), axis=1)[:, int(share * (BLOCK - 1))]
    width = np.ceil(np.log2(at_share.astype(np.float64) + 1)).astype(np.int64)
    outside = np.flatnonzero((over >> width.astype(np.uint64)[:, None]).ravel())
    exception = over.ravel()[outside]
    words = width * BLOCK // 64
    starts = np.concatenate(([0], np.cumsum(words)))
    packed = np.zeros(starts[-1], np.uint64)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        values = np.ascontiguousarray(over[rows].T) & np.uint64((1 << w) - 1)
        out = np.zeros((w * BLOCK // 64, len(rows)), np.uint64)
        for k in range(BLOCK):
            word, bit = divmod(k * w, 64)
            out[word] |= values[k] << np.uint64(bit)
            if bit + w > 64:
                out[word + 1] |= values[k] >> np.uint64(64 - bit)
        packed[starts[rows][:, None] + np.arange(len(out))] = out.T
    return {
        "minimum": minimum.astype("<u4").tobytes(),
        "width": width.astype(np.uint8).tobytes(),
        "starts": starts.astype("<u4").tobytes(),
        "packed": packed.astype("<u8").tobytes(),
        "exception_at": outside.astype("<u4").tobytes(),
        "exception": exception.astype("<u4").tobytes(),
    }


def unpack_blocks(row: dict[str, bytes], n_ids: int) -> np.ndarray:
    """The ids that ``pack_blocks`` packed."""
    minimum = np.frombuffer(row["minimum"], "<u4").astype(np.int64)
    width = np.frombuffer(row["width"], np.uint8).astype(np.int64)
    starts = np.frombuffer(row["starts"], "<u4").astype(np.int64)
    packed = np.frombuffer(row["packed"], "<u8").astype(np.uint64)
    over = np.zeros((len(width), BLOCK), np.int64)
    for w in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == w)
        data = np.ascontiguousarray(packed[starts[rows][:, None] + np.arange(w * BLOCK // 64)].T)
        values = np.empty((BLOCK, len(rows)), np.uint64)
        for k in range(BLOCK):
            word, bit = divmod(k * w, 64)
            values[k] = data[word] >> np.uint64(bit)
            if bit + w > 64:
                values[k] |= data[word + 1] << np.uint64(64 - bit)
        over[rows] = (values & np.uint64((1 << w) - 1)).T
    over.ravel()[np.frombuffer(row["exception_at"], "<u4")] = np.frombuffer(row["exception"], "<u4")
    return (over + minimum[:, None]).ravel()[:n_ids].astype("<u4")


def write_token_files(
    docs: DataFrame, vocabulary_path: str, path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all texts, close each with ``end_id`` and write them to the new
    folder ``path`` in ascending order of document id.

    Documents are dealt out by ranges of ids, so each task writes its own
    range. Null and empty texts hold only the end id; rows that repeat an id
    are documents of their own; a null id comes first. Other columns of
    ``docs`` are ignored. No documents give a folder without rows.
    """
    encoder = encoder_source(docs.sparkSession, vocabulary_path)
    end = end_id.to_bytes(4, "little")
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = _ROW.format(id=plain.schema["doc_id"].dataType.simpleString())

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        held: list[bytes] = []
        size = 0

        def full_row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            record = {"part": part, "row": row, "first_doc": doc_ids[0], "n_ids": len(ids), **pack_blocks(ids)}
            record |= {"doc_ids": doc_ids, "doc_tokens": [len(x) // 4 for x in held]}
            return pa.RecordBatch.from_pylist([record], schema=arrow_schema)

        for ids_column, encoded in encoded_batches(encoder(), batches):
            for doc_id, ids in zip(ids_column.to_pylist(), encoded, strict=True):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(held[-1]) // 4
                if size >= _ROW_IDS:
                    yield full_row()
                    doc_ids, held, size, row = [], [], 0, row + 1
        if held:
            yield full_row()

    arrow_schema = _arrow_schema(docs.sparkSession, schema)
    plain.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, schema).write.option(
        "compression", "uncompressed"
    ).parquet(path)


def _arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], ddl).schema)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the folder, where
    ``start`` counts the ids of all documents before it."""
    rows = spark.read.parquet(path)
    # one row per file part reaches the task that adds up the parts
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("n_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n_part").over(before), F.lit(0)).alias("part_start"))
    row_sizes = rows.select("part", "row", "n_ids")
    earlier = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    row_starts = row_sizes.select(
        "part", "row", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("row_start")
    ).join(offsets, "part")
    id_type = rows.schema["first_doc"].dataType.simpleString()

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                raw = unpack_blocks(row, row["n_ids"]).tobytes()
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                for a in range(0, len(ends), 256):
                    part = slice(a, a + 256)
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([row["part"]] * len(ends[part]), pa.int64()),
                        "row": pa.array([row["row"]] * len(ends[part]), pa.int64()),
                        "doc_id": pa.array(row["doc_ids"][part], batch.schema.field("first_doc").type),
                        "in_row": pa.array(starts[part], pa.int64()),
                        "n_tokens": pa.array(row["doc_tokens"][part], pa.int64()),
                        "ids": pa.array([raw[4 * s : 4 * e] for s, e in zip(starts[part], ends[part], strict=True)]),
                    })

    docs = rows.mapInArrow(unpack, f"part long, row long, doc_id {id_type}, in_row long, n_tokens long, ids binary")
    return docs.join(F.broadcast(row_starts), ["part", "row"]).select(
        "doc_id", (F.col("part_start") + F.col("row_start") + F.col("in_row")).alias("start"), "n_tokens", "ids"
    )
