"""Weather jobs: DuckDB oracles on the stored feed and small known cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridgeline.operators import stations
from ridgeline.plans import weather
from tests.oracle import oracle_sql

ORACLE_QUERIES = [
    "station_temperature_means",
    "station_year_means",
    "station_year_layout",
    "station_tmax_totals",
    "station_coverage",
    "element_inventory",
    "late_observation_report",
    "parse_observations",
    "observation_rejects",
]


# Invented station lines: lower-case element, a year gap, PRCP only.
SMALL_FEED = [
    "ST1,19920101,TMAX,300,,,X,",
    "ST1,19900101,TMAX,100,,,X,",
    "ST1,19900102,TMAX,200",
    "ST1,19900101,TMIN,-15,,,X,",
    "ST2,19900101,TMAX,50,,,X,",
    "ST2,19900101,tmin,7,,,X,",
    "ST3,19900101,PRCP,9,,,X,",
]


def test_merged_totals_equal_one_pass(spark, sf001):
    raw = weather._raw(spark, sf001)
    readings = stations.temperature_readings(raw)
    one_pass = stations.station_totals(readings)
    halves = [stations.station_totals(readings.filter(F.col("obs_date") < "2000-01-01")),
              stations.station_totals(readings.filter(F.col("obs_date") >= "2000-01-01"))]
    merged = stations.merge_totals(*halves)
    assert sorted(merged.collect()) == sorted(one_pass.collect())
    # averaging means would be wrong; merged totals give the one-pass means
    assert sorted(stations.means_from_totals(merged).collect()) == sorted(stations.station_means(readings).collect())


def test_csv_job_round_trip(spark, tmp_out):
    src = os.path.join(os.path.dirname(tmp_out), "feed")
    os.makedirs(src)
    with open(os.path.join(src, "19900102.csv"), "w") as f:
        f.write("\n".join(SMALL_FEED) + "\n")
    rejected = weather.run_station_means(spark, src, tmp_out)
    assert rejected == 0
    lines = sorted(spark.read.text(tmp_out).collect())
    assert [r.value for r in lines] == ["ST1,-15.0, 200.0", "ST2,NaN, 50.0"]
    with pytest.raises(Exception):
        weather.run_station_means(spark, src, tmp_out)
    weather.run_station_means(spark, src, tmp_out, overwrite=True)


def test_layout_one_file_per_station(spark, sf001, tmp_out):
    year_means = weather.station_year_means(spark, sf001)
    weather.write_station_year_layout(year_means, tmp_out)
    seen = {}
    for name in sorted(os.listdir(tmp_out)):
        if not name.startswith("part-"):
            continue
        years = {}
        with open(os.path.join(tmp_out, name)) as f:
            for line in f:
                station, year = line.split(",")[:2]
                assert station not in seen, "station split over files"
                years.setdefault(station, []).append(int(year))
        for station, ys in years.items():
            assert ys == sorted(ys)
            seen[station] = name
    assert len(seen) == year_means.select("station_id").distinct().count()


def test_delivery_totals_merge_to_station_totals(spark, sf001):
    per_file = weather.delivery_station_totals(spark, sf001).drop("source_file")
    merged = stations.merge_totals(per_file)
    one_pass = stations.station_totals(stations.temperature_readings(weather._raw(spark, sf001)))
    assert sorted(merged.collect()) == sorted(one_pass.collect())


def test_daily_weather_writes_quarantine(spark, sf0001, tmp_out):
    raw = spark.read.parquet(f"{sf0001}/observations.parquet")
    weather.write_daily_weather(raw, tmp_out)
    daily, bad = (spark.read.parquet(f"{tmp_out}/{t}") for t in ("daily", "quarantine"))
    assert daily.count() == daily.select("station_id", "obs_date").distinct().count() > 0
    assert bad.count() == weather.observation_rejects(spark, sf0001).count() > 0
