"""Long series of a station: monthly temperatures, their anomalies and jumps,
and spells of dry days.

Readings are folded to months and days before anything is gathered, so what
one task holds of a station is bounded by the calendar, not by how often the
station reports.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Months that a level must last to count as one.
SHORTEST_SEGMENT = 12


def monthly_temperatures(daily: DataFrame, bounds: DataFrame) -> DataFrame:
    """``station_id, element, year, month, mean`` of the daily ``tmin`` and
    ``tmax``, without values outside the ``bounds`` (inclusive) of their
    station, element and calendar month."""
    values = daily.select(
        "station_id",
        "obs_date",
        F.explode(F.create_map(F.lit("TMIN"), F.col("tmin"), F.lit("TMAX"), F.col("tmax"))).alias("element", "value"),
    ).filter("value is not null")
    key = ["station_id", "element", "month"]
    # sums per month and value first: the bounds then meet a fraction of the rows
    sums = values.groupBy("station_id", "element", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"), "value").agg(
        F.count("*").alias("n")
    )
    return (
        sums.join(bounds, key)
        .filter("value >= low and value <= high")
        .groupBy("station_id", "element", "year", "month")
        .agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"))
    )


def anomaly_series(monthly: DataFrame, first_base_year: int = 1991, last_base_year: int = 2020,
                   min_base_years: int = 5) -> DataFrame:
    """How far each month was from normal, as the mean over all stations:
    ``year, month, anomaly_tmin, stations_tmin, anomaly_tmax, stations_tmax``.

    A station's normal for a calendar month is the mean of its months in the
    base years and needs ``min_base_years`` of them. Each station is compared
    with itself, so stations that open or close don't shift the series."""
    in_base = F.col("year").between(first_base_year, last_base_year)
    normals = monthly.filter(in_base).groupBy("station_id", "element", "month").agg(
        F.avg("mean").alias("normal"), F.count("*").alias("years")
    ).filter(F.col("years") >= min_base_years)
    anomalies = monthly.join(normals, ["station_id", "element", "month"]).withColumn(
        "anomaly", F.col("mean") - F.col("normal"))
    columns = []
    for element in ("tmin", "tmax"):
        own = F.when(F.col("element") == element.upper(), F.col("anomaly"))
        columns += [F.avg(own).alias(f"anomaly_{element}"), F.count(own).alias(f"stations_{element}")]
    return anomalies.groupBy("year", "month").agg(*columns)


def best_segments(x: np.ndarray, penalty: float, shortest: int = SHORTEST_SEGMENT) -> list[int]:
    """Where to cut ``x`` so that the squared distances to each segment's mean
    plus ``penalty`` per cut are smallest: the first places after the cuts.

    Dynamic programming from the end: the best cuts of what follows a place
    don't depend on what lies before it. Of equally good solutions the one
    with the fewest cuts counts, then the one that cuts earliest."""
    n = len(x)
    total, squares = np.concatenate(([0.0], np.cumsum(x))), np.concatenate(([0.0], np.cumsum(x * x)))
    tolerance = 1e-9 * (1 + squares[-1])
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for i in range(n - shortest, -1, -1):
        ends = np.append(np.arange(i + shortest, n - shortest + 1), n)
        spread = squares[ends] - squares[i] - (total[ends] - total[i]) ** 2 / (ends - i)
        further = (ends < n).astype(int)
        costs, numbers = spread + penalty * further + cost[ends], cuts[ends] + further
        best = np.flatnonzero(costs <= costs.min() + tolerance)
        k = best[numbers[best].argmin()]  # the first of the fewest
        cost[i], cuts[i], following[i] = costs[k], numbers[k], ends[k]
    out, place = [], int(following[0])
    while place < n:
        out.append(place)
        place = int(following[place])
    return out


def _jumps(penalty: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def find(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values(["year", "month"])
        x = (months["mean"] - months.groupby("month")["mean"].transform("mean")).to_numpy()
        cuts = []
        if len(x) >= 2 * SHORTEST_SEGMENT:
            noise = np.mean(np.diff(x) ** 2) / 2
            cuts = best_segments(x, penalty * noise * np.log(len(x)))
        levels = [part.mean() for part in np.split(x, cuts)]
        at = months.iloc[cuts]
        return pd.DataFrame({
            "station_id": at["station_id"],
            "element": at["element"],
            "month": pd.to_datetime({"year": at["year"], "month": at["month"], "day": 1}).dt.date,
            "shift": np.diff(levels),
        })

    return find


def change_points(monthly: DataFrame, penalty: float = 2.0) -> DataFrame:
    """``station_id, element, month, shift``: months from which on a station's
    temperatures lie on another level, as after a moved instrument.

    The seasons are taken out by each calendar month's mean. A level lasts
    :data:`SHORTEST_SEGMENT` months or more, and a jump must explain more than
    ``penalty`` times the noise between neighbouring months (times the log of
    their number). One task gets one station's months of one element."""
    return monthly.groupBy("station_id", "element").applyInPandas(
        _jumps(penalty), "station_id string, element string, month date, shift double"
    )


def longest_dry_spells(daily: DataFrame) -> DataFrame:
    """``station_id, first_day, last_day, days``: each station's longest run of
    consecutive days without rain, the earliest of equally long ones. A day
    without a row or without ``prcp`` ends a run."""
    dry = daily.filter("prcp = 0").select("station_id", "obs_date")
    by_day = Window.partitionBy("station_id").orderBy("obs_date")
    # consecutive days keep their distance from the row number
    run = F.date_sub("obs_date", F.row_number().over(by_day))
    runs = dry.withColumn("run", run).groupBy("station_id", "run").agg(
        F.min("obs_date").alias("first_day"), F.max("obs_date").alias("last_day"), F.count("*").cast("int").alias("days")
    )
    longest = F.struct("days", -F.unix_date("first_day"), "first_day", "last_day")
    return runs.groupBy("station_id").agg(F.max(longest).alias("s")).select(
        "station_id", "s.first_day", "s.last_day", "s.days")
