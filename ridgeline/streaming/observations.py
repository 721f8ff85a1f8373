"""Continuously running weather jobs over the observation feed.

Sources are any streaming DataFrame with the raw feed's columns (text
fields plus ``source_file`` and ``received_at``), for example a folder of
delivery files read with ``spark.readStream``. Each ``start_*`` function
starts a query with its own checkpoint folder, from which a restarted query
resumes without losing or double-counting rows; ``read_*`` functions give
the current result as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridgeline.functions.validation import parse_date, parse_int32, reject_reason
from ridgeline.operators.stations import (
    DAY_MICROS,
    READING_IDENTITY,
    is_reading,
    latest_versions,
    merge_versions,
    means_from_totals,
    station_totals,
)
from ridgeline.session import list_dir
from ridgeline.sources.observations import parse_observations
from ridgeline.streaming.sinks import batch_writer, read_appended, read_folded, read_latest, start, table_writer

# --- running station means ------------------------------------------------


def start_station_means(feed: DataFrame, output: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Keep per-station TMIN/TMAX sums and counts current. The running
    totals live in Spark's state store; each batch writes the stations it
    changed."""
    readings = feed.filter(is_reading()).select(
        "station_id", "element", parse_int32("value").alias("value"))
    totals = station_totals(readings)
    return start(
        totals.writeStream.outputMode("update")
        .foreachBatch(table_writer(output, ["station_id"])),
        checkpoint,
        available_now,
    )


def read_station_totals(spark: SparkSession, output: str) -> DataFrame:
    """``station_id`` and its latest sums and counts."""
    return read_latest(spark, output, ["station_id"])


def read_station_means(spark: SparkSession, output: str) -> DataFrame:
    """``station_id, mean_tmin, mean_tmax`` from the latest totals."""
    return means_from_totals(read_station_totals(spark, output))


# --- newest version of each reading ----------------------------------------


def start_latest_observations(feed: DataFrame, output: str, checkpoint: str,
                              available_now: bool = False) -> StreamingQuery:
    """Keep the newest delivered version of each valid reading current. An
    older arrival never replaces a newer one, so files may come in any order.

    Each batch writes its own newest versions, which are merged with those of
    the other batches. No reading is kept in executor memory, since there are
    nearly as many of them as rows."""
    merge = table_writer(output, READING_IDENTITY, fold=merge_versions)
    return start(
        feed.writeStream.foreachBatch(lambda batch, batch_id: merge(latest_versions(parse_observations(batch)), batch_id)),
        checkpoint,
        available_now,
    )


def read_latest_observations(spark: SparkSession, output: str) -> DataFrame:
    """One row per reading: its newest version and the number of versions."""
    return read_folded(spark, output, merge_versions)


# --- daily means, closed three days after the day -------------------------


_SUMS = ("tmin_sum", "tmin_n", "tmax_sum", "tmax_n")
#: Before the first day that a feed can name.
_NO_DAY = -800_000


def _date(day: int) -> Column:
    return F.date_from_unix_date(F.lit(day))


def _first_open_day(spark: SparkSession, output: str, before: int | None = None) -> int:
    """The first day, counted from 1970, not closed by the batches so far."""
    if not list_dir(spark, f"{output}/clock"):
        return _NO_DAY
    clock = spark.read.parquet(f"{output}/clock")
    if before is not None:
        clock = clock.filter(F.col("batch") < before)
    day = clock.agg(F.max("first_open")).first()[0]
    return _NO_DAY if day is None else day


def _daily(sums: DataFrame) -> DataFrame:
    """Means of the days that have a reading on time."""
    days = sums.filter(F.col("on_time") > 0).groupBy("station_id", "obs_date").agg(*(F.sum(c).alias(c) for c in _SUMS))
    return days.select(
        "station_id",
        "obs_date",
        F.try_divide(F.col("tmin_sum"), F.nullif(F.col("tmin_n"), F.lit(0))).alias("mean_tmin"),
        F.try_divide(F.col("tmax_sum"), F.nullif(F.col("tmax_n"), F.lit(0))).alias("mean_tmax"),
    )


def _close_days(output: str, close_hours: int, disorder_hours: int) -> Callable[[DataFrame, int], None]:
    close = close_hours * 3_600_000_000

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first_open = _first_open_day(spark, output, before=batch_id)
        day = parse_date("obs_date")
        closes = (F.unix_date(day).cast("long") + 1) * DAY_MICROS + close
        readings = batch.filter(is_reading()).select(
            "station_id",
            day.alias("obs_date"),
            "element",
            parse_int32("value").cast("long").alias("value"),
            "received_at",
            ((F.unix_micros("received_at") <= closes) & (day >= _date(first_open))).alias("on_time"),
        )
        sums = []
        for element in ("TMIN", "TMAX"):
            value = F.when(F.col("on_time") & (F.col("element") == element), F.col("value"))
            sums += [F.sum(value).alias(f"{element.lower()}_sum"), F.count(value).alias(f"{element.lower()}_n")]
        batch_writer(f"{output}/sums")(
            readings.groupBy("station_id", "obs_date").agg(
                *sums,
                F.count_if("on_time").alias("on_time"),
                F.count_if(~F.col("on_time")).alias("dropped"),
                F.max("received_at").alias("newest"),
            ),
            batch_id,
        )
        newest = spark.read.parquet(f"{output}/sums/batch={batch_id}").agg(F.unix_micros(F.max("newest"))).first()[0]
        still_open = first_open
        if newest is not None:
            clock = newest - disorder_hours * 3_600_000_000
            still_open = max(first_open, -((close - clock) // DAY_MICROS) - 1)
        closing = read_appended(spark, f"{output}/sums").filter(
            (F.col("obs_date") >= _date(first_open)) & (F.col("obs_date") < _date(still_open)))
        batch_writer(f"{output}/days")(_daily(closing), batch_id)
        # the clock moves last: a batch that fails before is done again as a whole
        batch_writer(f"{output}/clock")(spark.range(1).select(F.lit(still_open).alias("first_open")), batch_id)

    return add


def start_daily_means(feed: DataFrame, output: str, checkpoint: str, close_hours: int = 72, disorder_hours: int = 24,
                      available_now: bool = False) -> StreamingQuery:
    """Daily TMIN/TMAX per station, each day appended once, when it closes.

    A reading is on time when it arrives at most ``close_hours`` after the end
    of its day (midnight UTC after it); later readings are left out of their
    day and counted as ``dropped``. Arrival times alone are the clock, so a
    misdated reading touches no other day. ``disorder_hours`` says how far
    readings may stray from arrival order: a day is appended that long after
    its close, and what comes still later counts as dropped.

    Each batch keeps its sums per station and day, and appends the days that
    closed since the batch before it; only the sums of those days are read."""
    return start(feed.writeStream.foreachBatch(_close_days(output, close_hours, disorder_hours)), checkpoint, available_now)


def read_daily_means(spark: SparkSession, output: str, ended: bool = False) -> DataFrame:
    """``station_id, obs_date, mean_tmin, mean_tmax, dropped`` for every
    closed day with an on-time reading. When the feed has ``ended``, the days
    still open count as closed too."""
    sums = read_appended(spark, f"{output}/sums")
    days = read_appended(spark, f"{output}/days")
    if ended:
        days = days.unionByName(_daily(sums.filter(F.col("obs_date") >= _date(_first_open_day(spark, output)))))
    late = sums.filter(F.col("dropped") > 0).groupBy("station_id", "obs_date").agg(F.sum("dropped").alias("dropped"))
    return days.join(late, ["station_id", "obs_date"], "left").select(
        *days.columns, F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped"))


# --- quarantine -------------------------------------------------------------

def _split_batch(clean_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # the rows are read and checked for either table: keeping a whole batch costs far more
        flagged = batch.withColumn("reason", reject_reason("element", "value", "obs_date"))
        clean = flagged.filter(F.col("reason").isNull()).select(
            "station_id",
            parse_date("obs_date").alias("obs_date"),
            "element",
            parse_int32("value").alias("value"),
            *(c for c in ("m_flag", "q_flag", "s_flag", "obs_time", "source_file") if c in batch.columns),
            "received_at",
            F.col("obs_date").alias("obs_date_text"),
            F.col("value").alias("value_text"),
        )
        batch_writer(clean_path)(clean, batch_id)
        batch_writer(quarantine_path)(flagged.filter(F.col("reason").isNotNull()), batch_id)

    return write


def start_quarantine(feed: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Continuously split the feed: rows passing every check go, typed, to
    ``clean_path`` (with their original date and value text beside the typed
    columns); failing rows go, as written, to ``quarantine_path`` with the
    first failing check as ``reason``."""
    return start(
        feed.writeStream
        .foreachBatch(_split_batch(clean_path, quarantine_path)),
        checkpoint,
        available_now,
    )


def read_quarantine_report(spark: SparkSession, clean_path: str, quarantine_path: str) -> DataFrame:
    """Every input row once: ``station_id, obs_date, element, value,
    received_at, valid, reason`` with the text as written."""
    clean = read_appended(spark, clean_path).select(
        "station_id", F.col("obs_date_text").alias("obs_date"), "element", F.col("value_text").alias("value"),
        "received_at", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    bad = read_appended(spark, quarantine_path).select(
        "station_id", "obs_date", "element", "value", "received_at", F.lit(False).alias("valid"), "reason")
    return clean.unionByName(bad)
