"""Station statistics over the observation feed.

Every aggregate here is a ``groupBy`` whose partial (map-side) phase folds
the rows of each input partition to one row per key before the shuffle, so
the shuffle carries at most one row per key per partition however skewed the
feed is (one automated station can hold a large share of all rows). Sums and
counts are 64-bit and means are computed at the end from them, which keeps
the state mergeable: totals of separate deliveries can be added later
without rescanning (:func:`merge_totals`).

A *reading* is a row whose element is exactly ``TMIN`` or ``TMAX`` (case
sensitive, untrimmed), whose value is an integer that fits 32 bits and whose
date is a real ``yyyyMMdd`` date. Station ids are taken as written.
Repeated rows and corrections each count; sentinels such as -9999 are
ordinary values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.validation import is_calendar_date, is_int32_text, parse_date, parse_int32

TEMPERATURE_ELEMENTS = ("TMIN", "TMAX")
DAY_MICROS = 86_400_000_000


def select_elements(obs: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Rows whose element is one of ``elements``, matched exactly."""
    return obs.filter(F.col("element").isin(list(elements)))


def is_reading(elements: Sequence[str] = TEMPERATURE_ELEMENTS) -> Column:
    """Raw-row condition of a valid reading of one of ``elements``."""
    return (
        F.col("element").isin(list(elements))
        & is_int32_text("value")
        & is_calendar_date("obs_date")
    )


def temperature_readings(raw: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Typed readings ``station_id, obs_date date, element, value int`` from
    raw text rows; rows of other elements are ignored and malformed rows of
    these elements are dropped (see :func:`count_rejected_readings`)."""
    return raw.filter(is_reading(elements)).select(
        "station_id",
        parse_date("obs_date").alias("obs_date"),
        "element",
        parse_int32("value").alias("value"),
    )


def count_rejected_readings(raw: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS) -> int:
    """Rows of ``elements`` that are not readings (bad value or date)."""
    return select_elements(raw, elements).filter(~is_reading(elements)).count()


def element_mean(readings: DataFrame, element: str = "TMAX") -> DataFrame:
    """Sum, count and mean of one element's values per station:
    ``station_id, total bigint, n bigint, mean double``."""
    return (
        readings.filter(F.col("element") == F.lit(element))
        .groupBy("station_id")
        .agg(
            F.sum(F.col("value").cast("long")).alias("total"),
            F.count("value").alias("n"),
        )
        .withColumn("mean", F.try_divide(F.col("total"), F.col("n")))
    )


def station_totals(readings: DataFrame, keys: Sequence[str | Column] = ("station_id",)) -> DataFrame:
    """Mergeable mean state per key: 64-bit sums and counts of TMIN and TMAX
    (``tmin_sum, tmin_count, tmax_sum, tmax_count``), 0 where absent."""
    tmin = F.col("element") == F.lit("TMIN")
    tmax = F.col("element") == F.lit("TMAX")
    value = F.col("value").cast("long")
    return readings.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(tmin, value)), F.lit(0)).alias("tmin_sum"),
        F.count(F.when(tmin, value)).alias("tmin_count"),
        F.coalesce(F.sum(F.when(tmax, value)), F.lit(0)).alias("tmax_sum"),
        F.count(F.when(tmax, value)).alias("tmax_count"),
    )


def merge_totals(*totals: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Add several mean-state tables key by key. Merging in any grouping
    gives the totals of one pass over all rows."""
    if not totals:
        raise ValueError("merge_totals needs at least one table")
    stacked = totals[0]
    for t in totals[1:]:
        stacked = stacked.unionByName(t)
    return stacked.groupBy(*keys).agg(
        *(F.sum(c).cast("long").alias(c) for c in ("tmin_sum", "tmin_count", "tmax_sum", "tmax_count"))
    )


def means_from_totals(totals: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Means from mean state: ``mean_tmin``, ``mean_tmax`` (null for a
    count of 0)."""
    return totals.select(
        *keys,
        F.try_divide(F.col("tmin_sum"), F.nullif(F.col("tmin_count"), F.lit(0))).alias("mean_tmin"),
        F.try_divide(F.col("tmax_sum"), F.nullif(F.col("tmax_count"), F.lit(0))).alias("mean_tmax"),
    )


def station_means(readings: DataFrame) -> DataFrame:
    """Mean TMIN and TMAX per station in one pass:
    ``station_id, mean_tmin, mean_tmax``. A station with only one element has
    a null mean for the other; a station with neither has no row."""
    return means_from_totals(station_totals(readings))


def station_year_means(readings: DataFrame) -> DataFrame:
    """Mean TMIN and TMAX per station and calendar year:
    ``station_id, year, mean_tmin, mean_tmax``."""
    totals = station_totals(readings, keys=("station_id", F.year("obs_date").alias("year")))
    return means_from_totals(totals, keys=("station_id", "year"))


def station_series(year_means: DataFrame) -> DataFrame:
    """One row per station with its yearly means as an array of
    ``struct<year, mean_tmin, mean_tmax>``, years ascending, gaps not filled.

    The list per station holds one entry per calendar year with a reading,
    so its length is bounded by the date span of the feed, not by the
    number of rows."""
    entry = F.struct(
        F.col("year").cast("int").alias("year"),
        F.col("mean_tmin").cast("double").alias("mean_tmin"),
        F.col("mean_tmax").cast("double").alias("mean_tmax"),
    )
    return year_means.groupBy("station_id").agg(F.array_sort(F.collect_list(entry)).alias("series"))


def station_coverage(readings: DataFrame) -> DataFrame:
    """Per station: first and last calendar year of its readings, the number
    of distinct years with TMIN and with TMAX readings, and the number of
    readings. Distinct years are counted from one row per station, year and
    element, so the shuffle stays small."""
    per_year = readings.groupBy("station_id", F.year("obs_date").alias("year"), "element").agg(
        F.count("*").alias("n")
    )
    return per_year.groupBy("station_id").agg(
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.count(F.when(F.col("element") == F.lit("TMIN"), 1)).alias("tmin_years"),
        F.count(F.when(F.col("element") == F.lit("TMAX"), 1)).alias("tmax_years"),
        F.sum("n").cast("long").alias("readings"),
    )


def element_inventory(raw: DataFrame) -> DataFrame:
    """Feed profile per element as written (null is its own group): rows,
    distinct stations, and rows whose value is missing or not an integer.

    Distinct stations are counted from one row per element and station, so
    the hot element/station pairs are folded map-side first."""
    bad = (~is_int32_text("value")).cast("long")
    per_station = raw.groupBy("element", "station_id").agg(
        F.count("*").alias("rows"), F.sum(bad).alias("bad_values")
    )
    return per_station.groupBy("element").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("station_id").alias("stations"),
        F.sum("bad_values").cast("long").alias("bad_values"),
    )


def lateness_micros(obs_date_text: str = "obs_date", received_at: str = "received_at") -> Column:
    """Microseconds from the end of the observation day (midnight UTC after
    it) to arrival; null when the date text is not a real date. Computed on
    epoch numbers, so it does not depend on the session time zone."""
    day = parse_date(obs_date_text)
    end_of_day = (F.unix_date(day).cast("long") + F.lit(1)) * F.lit(DAY_MICROS)
    return F.unix_micros(F.col(received_at)) - end_of_day


def late_observation_report(raw: DataFrame, threshold_hours: int = 48) -> DataFrame:
    """Per delivery file: rows, rows describing a day more than
    ``threshold_hours`` before arrival, and the largest lateness of those in
    whole days (null when none)."""
    late = lateness_micros()
    is_late = F.coalesce(late > F.lit(threshold_hours * 3_600_000_000), F.lit(False))
    return raw.groupBy("source_file").agg(
        F.count("*").alias("rows"),
        F.count(F.when(is_late, 1)).alias("late_rows"),
        F.max(F.when(is_late, F.floor(late / F.lit(DAY_MICROS)))).cast("int").alias("max_late_days"),
    )


READING_IDENTITY = ("station_id", "obs_date", "element", "obs_time")


def latest_versions(valid_obs: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Newest delivered version of each reading.

    ``valid_obs`` are typed valid rows; identity is station, date, element
    and observation time (null equals null, as in any grouping). Keeps the
    version with the latest ``received_at`` (ties: the largest value) and
    counts all versions. ``prior`` is an earlier result of this function and
    is merged in (see :func:`merge_versions`)."""
    fresh = valid_obs.select(
        *READING_IDENTITY, "value", "received_at", "source_file", F.lit(1).cast("long").alias("versions")
    )
    return merge_versions(fresh, prior) if prior is not None else merge_versions(fresh)


def merge_versions(*tables: DataFrame) -> DataFrame:
    """Merge tables of newest versions (or raw versions with ``versions``
    1). The newest arrival wins whatever the merge order, so applying the
    feed in batches gives the same table and an older arrival never
    replaces a newer one."""
    columns = [*READING_IDENTITY, "value", "received_at", "source_file", "versions"]
    stacked = tables[0].select(*columns)
    for t in tables[1:]:
        stacked = stacked.unionByName(t.select(*columns))
    order = F.struct("received_at", "value")
    payload = F.struct("value", "received_at", "source_file")
    merged = stacked.groupBy(*READING_IDENTITY).agg(
        F.max_by(payload, order).alias("latest"), F.sum("versions").cast("long").alias("versions")
    )
    return merged.select(
        *READING_IDENTITY,
        F.col("latest.value").alias("value"),
        F.col("latest.received_at").alias("received_at"),
        F.col("latest.source_file").alias("source_file"),
        "versions",
    )


DAILY_ELEMENTS = ("TMAX", "TMIN", "PRCP", "SNOW", "SNWD")
MISSING_VALUE = -9999


def daily_weather(valid: DataFrame) -> DataFrame:
    """One row per station and day from typed observations: ``tmax`` and
    ``snwd`` (largest reading), ``tmin`` (smallest), ``prcp`` and ``snow``
    (sums), null where the day has none.

    Of readings delivered in several versions only the newest counts, ties
    going to the larger value and then to a flagged row. If that one failed
    quality control or says missing, the reading is left out. Rows are
    shuffled once, by station and day, which serves both aggregations."""
    flagged = F.coalesce(F.col("q_flag") != "", F.lit(False))
    newest = (
        valid.filter(F.col("element").isin(*DAILY_ELEMENTS))
        .select("station_id", "obs_date", "element", "obs_time", "received_at", "value", flagged.alias("flagged"))
        .repartition("station_id", "obs_date")
        .groupBy("station_id", "obs_date", "element", "obs_time")
        .agg(F.max(F.struct("received_at", "value", "flagged")).alias("newest"))
        .filter(~F.col("newest.flagged") & (F.col("newest.value") != MISSING_VALUE))
        .select("station_id", "obs_date", "element", F.col("newest.value").alias("value"))
    )

    def of(element: str) -> Column:
        return F.when(F.col("element") == element, F.col("value"))

    return newest.groupBy("station_id", "obs_date").agg(
        F.max(of("TMAX")).alias("tmax"),
        F.min(of("TMIN")).alias("tmin"),
        F.sum(of("PRCP")).alias("prcp"),
        F.sum(of("SNOW")).alias("snow"),
        F.max(of("SNWD")).alias("snwd"),
    )


def temperature_bounds(raw: DataFrame, spread: float = 3.0) -> DataFrame:
    """``station_id, element, month, low, high``: ``spread`` interquartile
    ranges outside the quartiles of a station's readings of an element in a
    calendar month.

    The exact quartiles come from counts per distinct value, merged across
    tasks, so a busy station's readings are never gathered."""
    key = ["station_id", "element", "month"]
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return _typed_readings(raw).groupBy(*key).agg(
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).alias("q")
    ).select(*key, (q1 - spread * (q3 - q1)).alias("low"), (q3 + spread * (q3 - q1)).alias("high"))


def _typed_readings(raw: DataFrame) -> DataFrame:
    return raw.filter(is_reading()).select(
        "station_id", parse_date("obs_date").alias("obs_date"), "element", parse_int32("value").alias("value"),
        "source_file", "received_at",
    ).withColumn("month", F.month("obs_date"))


def suspect_temperatures(raw: DataFrame, spread: float = 3.0) -> DataFrame:
    """Readings outside their station's usual range for the month, with the
    bounds ``low`` and ``high`` (see :func:`temperature_bounds`)."""
    bounds = temperature_bounds(raw, spread)
    return _typed_readings(raw).join(bounds, ["station_id", "element", "month"]).filter("value < low or value > high").select(
        "station_id", "obs_date", "element", "value", "source_file", "received_at", "low", "high")


def warming_trends(readings: DataFrame) -> DataFrame:
    """``station_id, trend_tmin, trend_tmax``: change per decade, as the
    median slope between every two years' means of the same calendar month.

    Only monthly means are compared, so a group holds one value per year
    however many readings a station has. Stations without two years of any
    month are left out."""
    monthly = readings.groupBy(
        "station_id", "element", F.month("obs_date").alias("month"), F.year("obs_date").alias("year")
    ).agg(F.avg("value").alias("mean"))
    years = monthly.groupBy("station_id", "element", "month").agg(
        F.collect_list(F.struct("year", "mean")).alias("years"))
    earlier_later = years.select("station_id", "element", "years", F.explode("years").alias("a")).select(
        "station_id", "element", "a", F.explode(F.filter("years", lambda b: b["year"] > F.col("a.year"))).alias("b"))
    slopes = earlier_later.withColumn(
        "slope", (F.col("b.mean") - F.col("a.mean")) / (F.col("b.year") - F.col("a.year")))

    def trend(element: str) -> Column:
        of_element = F.when(F.col("element") == element, F.col("slope"))
        return F.round(10 * F.percentile(of_element, F.lit(0.5)), 6)

    return slopes.groupBy("station_id").agg(trend("TMIN").alias("trend_tmin"), trend("TMAX").alias("trend_tmax"))
