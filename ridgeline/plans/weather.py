"""Weather jobs over the observation feed.

Each ``name(spark, data_dir)`` function runs one job over the stored
``observations`` table of a data folder and returns its result as a lazy
DataFrame. The ``run_*`` functions are the command-line jobs that read raw
CSV delivery files and write text; see ``python -m ridgeline.plans.weather
--help``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.validation import parse_int32
from ridgeline.operators import climate, history, stations
from ridgeline.operators.ordering import sort_within_groups
from ridgeline.plans.tables import load_table
from ridgeline.session import build_session, checkpoint_dir, scratch_path
from ridgeline.sources import observations as obs_io
from ridgeline.sources import weather_text


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "observations")


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the valid observations (invalid rows dropped)."""
    return obs_io.parse_observations(_raw(spark, data_dir))


def observation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of rows failing validation, with the first reason."""
    return obs_io.observation_rejects(_raw(spark, data_dir))


def station_temperature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMIN and TMAX of every station over all deliveries."""
    return stations.station_means(stations.temperature_readings(_raw(spark, data_dir)))


def station_means_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station means rendered as ``station,min, max`` text lines."""
    return weather_text.station_means_lines(station_temperature_means(spark, data_dir))


def station_tmax_totals(spark: SparkSession, data_dir: str, element: str = "TMAX") -> DataFrame:
    """Sum, count and mean of one element's readings per station."""
    readings = stations.temperature_readings(_raw(spark, data_dir), elements=(element,))
    return stations.element_mean(readings, element)


def station_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station and calendar year."""
    return stations.station_year_means(stations.temperature_readings(_raw(spark, data_dir)))


def station_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the year-ordered list of yearly means."""
    return stations.station_series(station_year_means(spark, data_dir))


def station_series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station series rendered as ``station,[(year, min, max), ...]``."""
    return weather_text.station_series_lines(station_yearly_series(spark, data_dir))


def station_year_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-year means laid out so each station sits in one partition
    (one output file when written), ordered by year within it."""
    return sort_within_groups(station_year_means(spark, data_dir), ["station_id"], ["year"])


def delivery_station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file and station, the TMIN/TMAX sums and counts the file
    adds: what a merge of that file contributes to the stored summary, for
    auditing a delivery before it is merged."""
    raw = _raw(spark, data_dir).filter(stations.is_reading()).select(
        "source_file", "station_id", "element", parse_int32("value").alias("value"))
    return stations.station_totals(raw, keys=("source_file", "station_id"))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, year span and years carrying TMIN and TMAX readings."""
    return stations.station_coverage(stations.temperature_readings(_raw(spark, data_dir)))


def element_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, stations and bad values per element as written."""
    return stations.element_inventory(_raw(spark, data_dir))


def late_observation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file, rows and rows more than two days late."""
    return stations.late_observation_report(_raw(spark, data_dir))


def station_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per station and day. The daily table and the quarantine
    of invalid rows are written below the checkpoint folder."""
    folder = scratch_path(spark, "daily-weather")
    write_daily_weather(_raw(spark, data_dir), folder)
    return spark.read.parquet(f"{folder}/daily")


def suspect_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperatures far outside their station's usual range for the month."""
    return stations.suspect_temperatures(_raw(spark, data_dir))


def station_warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each station's TMIN and TMAX per decade."""
    return stations.warming_trends(stations.temperature_readings(_raw(spark, data_dir)))


def _monthly_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    daily = stations.daily_weather(obs_io.parse_observations(raw))
    return climate.monthly_temperatures(daily, stations.temperature_bounds(raw))


def climate_anomaly_series(spark: SparkSession, data_dir: str, first_base_year: int = 1991,
                           last_base_year: int = 2020) -> DataFrame:
    """How far each month was warmer or colder than normal, over all
    stations."""
    checkpoint_dir(spark)
    monthly = _monthly_temperatures(spark, data_dir).checkpoint(eager=True)
    return climate.anomaly_series(monthly, first_base_year, last_base_year)


def station_change_points(spark: SparkSession, data_dir: str, penalty: float = 2.0) -> DataFrame:
    """Months in which a station's temperatures jump to another level."""
    return climate.change_points(_monthly_temperatures(spark, data_dir), penalty)


def station_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest run of rainless days at each station."""
    return climate.longest_dry_spells(stations.daily_weather(obs_io.parse_observations(_raw(spark, data_dir))))


def observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each reading and from when until when, written as
    a table below the checkpoint folder."""
    path = scratch_path(spark, "observation-history")
    write_observation_history(_raw(spark, data_dir), path)
    return spark.read.parquet(path)


def write_observation_history(raw: DataFrame, output_path: str, overwrite: bool = False) -> None:
    """Write the versions of every reading of a feed as a Parquet table, from
    which :func:`ridgeline.operators.history.known_at` takes any past state."""
    versions = history.observation_history(obs_io.parse_observations(raw))
    versions.write.mode("overwrite" if overwrite else "error").parquet(output_path)


def write_daily_weather(raw: DataFrame, output_path: str, overwrite: bool = False) -> None:
    """Write the daily weather of a feed to ``daily/`` and its invalid rows,
    each with the reason, to ``quarantine/``."""
    mode = "overwrite" if overwrite else "error"
    obs_io.observation_rejects(raw).write.mode(mode).parquet(f"{output_path}/quarantine")
    stations.daily_weather(obs_io.parse_observations(raw)).write.mode(mode).parquet(f"{output_path}/daily")


# --- command-line jobs ---------------------------------------------------

def run_station_means(spark: SparkSession, input_path: str, output_path: str,
                      overwrite: bool = False) -> int:
    """Read raw CSV deliveries, write ``station,min, max`` lines; returns the
    number of rejected TMIN/TMAX rows."""
    raw = obs_io.read_observations(spark, input_path)
    rejected = stations.count_rejected_readings(raw)
    means = stations.station_means(stations.temperature_readings(raw))
    weather_text.write_station_means(means, output_path, "overwrite" if overwrite else "error")
    return rejected


def run_station_series(spark: SparkSession, input_path: str, output_path: str,
                       overwrite: bool = False) -> int:
    """Read raw CSV deliveries, write one series line per station; returns
    the number of rejected TMIN/TMAX rows."""
    raw = obs_io.read_observations(spark, input_path)
    rejected = stations.count_rejected_readings(raw)
    series = stations.station_series(stations.station_year_means(stations.temperature_readings(raw)))
    weather_text.write_station_series(series, output_path, "overwrite" if overwrite else "error")
    return rejected


def write_station_year_layout(year_means: DataFrame, output_path: str, overwrite: bool = False) -> None:
    """Write station-year means as CSV so each station's rows sit in one
    file, ordered by year."""
    laid_out = sort_within_groups(year_means, ["station_id"], ["year"])
    (laid_out.select("station_id", F.col("year").cast("string").alias("year"), "mean_tmin", "mean_tmax")
     .write.mode("overwrite" if overwrite else "error")
     # keep blanks in station ids exactly as written
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(output_path))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ridgeline.plans.weather", description=__doc__)
    parser.add_argument("job", choices=["station-means", "station-series", "daily-weather"])
    parser.add_argument("input", help="CSV delivery file or folder of files")
    parser.add_argument("output", help="output folder (must not exist unless --overwrite)")
    parser.add_argument("--overwrite", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session("ridgeline-weather")
    if args.job == "daily-weather":
        write_daily_weather(obs_io.read_observations(spark, args.input), args.output, args.overwrite)
        return 0
    run = run_station_means if args.job == "station-means" else run_station_series
    rejected = run(spark, args.input, args.output, args.overwrite)
    print(f"rejected TMIN/TMAX rows: {rejected}", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())
