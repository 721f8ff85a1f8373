"""Sharding documents along a Hilbert curve through their metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ridgeline.llm.scratch import Scratch
from ridgeline.session import scratch_path


def hilbert_index(df: DataFrame, dims: list[str], bits: int, to: str) -> DataFrame:
    """Add the Hilbert curve's index of a grid cell as column ``to``.

    ``dims`` are integer columns from 0 to ``2**bits - 1``. Neighbours on the
    curve differ by one step in one dimension.
    """
    axes = [f"_x{i}" for i in range(len(dims))]
    df = df.withColumns({a: F.col(d).cast("long") for a, d in zip(axes, dims, strict=True)})
    # turn the coordinates into the curve's transposed index, highest bit first
    for bit in range(bits - 1, 0, -1):
        side, below = 1 << bit, (1 << bit) - 1
        for axis in axes:
            first, own = F.col(axes[0]), F.col(axis)
            swap = (first.bitwiseXOR(own)).bitwiseAND(F.lit(below))
            is_set = own.bitwiseAND(F.lit(side)) != 0
            changed = {axes[0]: F.when(is_set, first.bitwiseXOR(F.lit(below))).otherwise(first.bitwiseXOR(swap))}
            if axis != axes[0]:
                changed[axis] = F.when(is_set, own).otherwise(own.bitwiseXOR(swap))
            df = df.withColumns(changed)
    for before, axis in zip(axes, axes[1:], strict=False):
        df = df.withColumn(axis, F.col(axis).bitwiseXOR(F.col(before)))
    turn: Column = F.lit(0).cast("long")
    for bit in range(bits - 1, 0, -1):
        is_set = F.col(axes[-1]).bitwiseAND(F.lit(1 << bit)) != 0
        turn = turn.bitwiseXOR(F.when(is_set, F.lit((1 << bit) - 1)).otherwise(F.lit(0)))
    df = df.withColumn("_turn", turn)
    index: Column = F.lit(0).cast("long")
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            one = F.shiftright(F.col(axis).bitwiseXOR(F.col("_turn")), bit).bitwiseAND(F.lit(1))
            index = F.shiftleft(index, 1).bitwiseOR(one)
    return df.withColumn(to, index).drop("_turn", *axes)


def _as_number(df: DataFrame, column: str, bounds: dict) -> Column:
    """A number that sorts like the column: for strings, the seven bytes after
    the beginning that all values share."""
    if not isinstance(df.schema[column].dataType, StringType):
        return F.col(column).cast("double")
    low, high = bounds[f"low_{column}"] or "", bounds[f"high_{column}"] or ""
    shared = next((i for i, (a, b) in enumerate(zip(low, high, strict=False)) if a != b), min(len(low), len(high)))
    tail = F.substring(F.encode(F.substring(F.col(column), shared + 1, 7), "UTF-8"), 1, 7)
    return F.conv(F.rpad(F.hex(tail), 14, "0"), 16, 10).cast("double")


def _edges_below(value: Column, edges: list[float]) -> Column:
    """How many of the edges lie below a value; none for null."""
    if not edges:
        return F.lit(0)
    below = F.filter(F.array(*map(F.lit, edges)), lambda edge: edge < value)
    return F.when(value.isNull(), F.lit(0)).otherwise(F.size(below))


def _along_curve(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Range-partition and sort rows by ``keys``; ``_nth`` numbers equal ones."""
    return rows.repartitionByRange(*keys).withColumn("_nth", F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)))


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    dims: list[str],
    bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write documents as shards of equal row counts, alike ones together.

    Each of ``dims`` (numbers or strings of ``docs``) is quantised at its own
    quantiles into ``2**bits`` steps. Rows are sorted by the cell's index on
    the Hilbert curve and cut into runs, so a shard covers a narrow range of
    every dimension and a filter on any of them skips most files. Rows of one
    cell are ordered by text checksum, which keeps equal texts side by side.

    The folder gets one subfolder per shard, with whole rows and their
    ``hilbert_index`` in Parquet files that follow the curve. Row counts of
    shards differ by one at most. Null metadata sorts first.
    """
    strings = [d for d in dims if isinstance(docs.schema[d].dataType, StringType)]
    bounds = docs.agg(
        F.count("*"), *(f(d).alias(f"{n}_{d}") for d in strings for f, n in ((F.min, "low"), (F.max, "high")))
    ).first().asDict()
    numbers = {f"_d{i}": _as_number(docs, d, bounds) for i, d in enumerate(dims)}
    steps = 1 << bits
    edges = docs.select(*(c.alias(n) for n, c in numbers.items())).agg(
        *(F.percentile_approx(n, [k / steps for k in range(1, steps)]).alias(n) for n in numbers)
    ).first()
    cells = {n: _edges_below(c, edges[n] or []) for n, c in numbers.items()}
    rows = hilbert_index(docs.withColumns(cells), list(numbers), bits, "hilbert_index").drop(*numbers)
    rows = rows.withColumn("_crc32", F.crc32(F.coalesce(F.col(text_col), F.lit(""))))
    keys = ["hilbert_index", "_crc32", id_col]
    with Scratch(docs.sparkSession) as scratch:
        # the keys alone tell where each shard begins: each partition is a stretch
        # of the curve, and the number that Spark gives a row holds the partition
        # and the row's place in it
        place = F.monotonically_increasing_id()
        ordered = scratch.store(
            _along_curve(rows.select(*keys), keys)
            .withColumn("_place", place)
            .select(
                *keys,
                "_nth",
                F.shiftright("_place", 33).alias("_part"),
                F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"),
            ),
            "curve",
        )
        # one row per partition
        sizes = ordered.groupBy("_part").agg(F.count("*").alias("n"))
        before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
        at, total = F.col("_before") + F.col("_row"), ordered.count()
        # one row per shard
        first = (
            ordered.join(F.broadcast(offsets), "_part")
            .select(*keys, "_nth", at.alias("_at"), F.floor(at * shards / F.lit(total)).alias("shard"))
            .where((F.col("_at") == 0) | (F.col("shard") > F.floor((F.col("_at") - 1) * shards / F.lit(total))))
            .collect()
        )
    parts = [*keys, "_nth"]
    kinds = {"_nth": "int"} | {k: rows.schema[k].dataType for k in keys}
    own = F.struct(*parts)
    shard = F.when(F.lit(False), 0)
    for r in sorted(first, key=lambda r: -r["shard"]):
        begins = F.struct(*(F.lit(r[k]).cast(kinds[k]).alias(k) for k in parts))
        shard = shard.when(own >= begins, r["shard"])
    (
        _along_curve(rows, keys)
        .withColumn("shard", shard.cast("int"))
        .sortWithinPartitions("shard", *keys)
        .drop("_nth", "_crc32")
        .write.partitionBy("shard")
        .parquet(path)
    )


def read_shards(docs: DataFrame, path: str) -> DataFrame:
    """The rows of written shards: the columns of ``docs``, ``hilbert_index,
    shard`` and ``slot`` (the row's place in its shard, from 0)."""
    schema = StructType([*docs.schema.fields, StructField("hilbert_index", LongType()), StructField("shard", IntegerType())])
    rows = docs.sparkSession.read.schema(schema).parquet(path)
    rows = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # one row per file; the files of a shard are numbered along the curve
    files = rows.groupBy("shard", "_file").agg(F.count("*").alias("n"))
    number = F.regexp_extract("_file", r"part-(\d+)", 1).cast("long")
    before = Window.partitionBy("shard").orderBy(number, "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("shard", "_file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(offsets), ["shard", "_file"]).select(
        *(F.col(f"`{c}`") for c in docs.columns), "hilbert_index", "shard", (F.col("_before") + F.col("_row")).alias("slot")
    )


def shard_documents(docs: DataFrame, shards: int, dims: list[str], **options: object) -> DataFrame:
    """Write shards to the session's checkpoint folder and read them back; see
    ``write_shards`` for the options and ``read_shards`` for the columns."""
    path = scratch_path(docs.sparkSession, "shards")
    write_shards(docs, path, shards, dims, **options)
    return read_shards(docs, path)
