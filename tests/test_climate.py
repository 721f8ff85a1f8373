"""Monthly series, jumps, dry spells and the history of readings, on made-up
observations and against direct versions."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.operators import climate, history
from ridgeline.plans import weather


def _cost(x, cuts, penalty):
    parts = np.split(x, cuts)
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(cuts)


@pytest.mark.parametrize("seed", range(12))
def test_segments_equal_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=13) + np.repeat([0, rng.normal() * 3], [6, 7])
    penalty = float(rng.uniform(0, 4))
    every = [
        list(c)
        for k in range(5)
        for c in itertools.combinations(range(3, 11), k)
        if all(b - a >= 3 for a, b in itertools.pairwise([0, *c, 13]))
    ]
    assert climate.best_segments(x, penalty, 3) == min(every, key=lambda c: _cost(x, c, penalty))


def test_segments_of_equal_cost():
    assert climate.best_segments(np.zeros(60), 0.0) == []
    assert climate.best_segments(np.repeat([0.0, 5.0], 30), 1.0) == [30]


def _months(station, element, levels):
    rng = np.random.default_rng(3)
    return [
        (station, element, 1990 + i // 12, i % 12 + 1, float(10 * (i % 12) + level + rng.normal()))
        for i, level in enumerate(levels)
    ]


def test_planted_jumps_are_found(spark):
    schema = "station_id string, element string, year int, month int, mean double"
    rows = _months("A", "TMAX", [0] * 50 + [20] * 70) + _months("B", "TMIN", [0] * 120) + _months("C", "TMIN", [0] * 9)
    found = climate.change_points(spark.createDataFrame(rows, schema)).collect()
    assert [(r.station_id, r.element, r.month) for r in found] == [("A", "TMAX", dt.date(1994, 3, 1))]
    assert 15 < found[0].shift < 25
    turned = spark.createDataFrame(rows, schema).withColumn("mean", -F.col("mean"))
    assert climate.change_points(turned).collect()[0]["shift"] == pytest.approx(-found[0]["shift"])
    assert climate.change_points(spark.createDataFrame([], schema)).count() == 0


def test_change_points_use_clean_months(spark, sf0001):
    monthly = weather._monthly_temperatures(spark, sf0001)
    stations_seen = {r.station_id for r in monthly.select("station_id").distinct().collect()}
    found = weather.station_change_points(spark, sf0001).collect()
    assert {r.station_id for r in found} <= stations_seen
    assert all(r.month.day == 1 and r.element in ("TMIN", "TMAX") for r in found)


def test_dry_spells_end_at_gaps(spark):
    def days(station, first, rain):
        start = dt.date.fromisoformat(first)
        return [(station, start + dt.timedelta(i), r) for i, r in enumerate(rain)]

    rows = days("A", "1999-12-30", [0, 0, 0, 5, 0, 0, 0, None, 0]) + days("A", "2000-01-20", [0, 0])
    rows += days("A", "2000-01-23", [0]) + days("B", "2000-01-01", [3, None])
    daily = spark.createDataFrame(rows, "station_id string, obs_date date, prcp long")
    spell = climate.longest_dry_spells(daily).collect()
    assert [tuple(r) for r in spell] == [("A", dt.date(1999, 12, 30), dt.date(2000, 1, 1), 3)]


def test_returning_values_open_versions(spark):
    schema = "station_id string, obs_date date, element string, obs_time string, received_at timestamp, value int, q_flag string"
    day = dt.date(2000, 1, 1)
    deliveries = [(1, 5, None), (2, 5, ""), (3, 7, None), (3, 6, "X"), (4, 5, None), (5, 5, "G")]
    rows = [("A", day, "TMAX", None, dt.datetime(2000, 1, d), v, q) for d, v, q in reversed(deliveries)]
    found = history.observation_history(spark.createDataFrame(rows, schema)).orderBy("known_from").collect()
    assert [(r.value, r.q_flag, r.known_from.day, r.known_to and r.known_to.day) for r in found] == [
        (5, None, 1, 3), (7, None, 3, 4), (5, None, 4, 5), (5, "G", 5, None),
    ]
