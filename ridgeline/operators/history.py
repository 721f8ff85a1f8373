"""What was known about each reading, and from when until when."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.operators.stations import READING_IDENTITY


def observation_history(valid_obs: DataFrame) -> DataFrame:
    """Versions of each reading with the time in which they held:
    ``station_id, obs_date, element, obs_time, value, q_flag, known_from,
    known_to`` (null while a version still holds).

    A delivery opens a version if its value or quality flag differs from the
    delivery before it; repeated deliveries open none. Of deliveries that
    arrived at once the largest value counts, then a flagged one. The result
    depends on arrival times alone, not on the order in which files are read.
    Rows are shuffled once, by reading."""
    flag = F.nullif(F.col("q_flag"), F.lit(""))
    deliveries = (
        valid_obs.select(*READING_IDENTITY, "received_at", "value", flag.alias("q_flag"))
        .repartition(*READING_IDENTITY)
        .groupBy(*READING_IDENTITY, "received_at")
        .agg(F.max(F.struct("value", "q_flag")).alias("now"))
    )
    by_arrival = Window.partitionBy(*READING_IDENTITY).orderBy("received_at")
    before = F.lag("now").over(by_arrival)
    versions = deliveries.withColumn("opens", before.isNull() | (F.col("now") != before)).filter("opens")
    return versions.select(
        *READING_IDENTITY,
        "now.value",
        "now.q_flag",
        F.col("received_at").alias("known_from"),
        F.lead("received_at").over(by_arrival).alias("known_to"),
    )


def known_at(history: DataFrame, time: datetime | Column) -> DataFrame:
    """The readings as known at a time: one row for each reading delivered by
    then, with the version that held."""
    time = time if isinstance(time, Column) else F.lit(time)
    holds = (F.col("known_from") <= time) & (F.col("known_to").isNull() | (F.col("known_to") > time))
    return history.filter(holds).drop("known_from", "known_to")
