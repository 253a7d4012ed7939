"""Station completeness scoring and the qualified-station filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashwx.functions.nulls import all_present
from crashwx.operators.sizing import materialize
from crashwx.schema import QUALIFY_THRESHOLD, REQUIRED

# Qualified-station lists up to this many names are broadcast; longer ones are shuffled.
MAX_BROADCAST_STATIONS = 200_000


def station_completeness(readings: DataFrame, key: str = "station_name",
                         required: Sequence[str] = REQUIRED,
                         by: Sequence[str] = ()) -> DataFrame:
    """Per station (and optional extra grouping columns): rows, complete rows and their share.

    A row is complete when every ``required`` measure is neither NULL nor NaN. Rows without a
    station name form no group. Repeats count. Partial aggregation runs before the shuffle, so
    a station holding most rows costs one combined row per task.
    """
    complete = all_present(required)
    return (readings.where(F.col(key).isNotNull())
            .groupBy(key, *by)
            .agg(F.count(F.lit(1)).alias("total_records"),
                 F.count_if(complete).alias("complete_records"))
            .withColumn("completeness",
                        F.coalesce(F.try_divide(F.col("complete_records").cast("double"),
                                                F.col("total_records")), F.lit(0.0))))


def qualified_stations(report: DataFrame, threshold: float = QUALIFY_THRESHOLD) -> DataFrame:
    """Stations whose completeness is at least ``threshold``."""
    return report.where(F.col("completeness") >= F.lit(threshold))


def rank_by_completeness(qualified: DataFrame, key: str = "station_name") -> DataFrame:
    """Adds ``rank``: 1 for the highest completeness, ties by name; over a small, filtered list."""
    w = Window.orderBy(F.desc("completeness"), F.asc(key))
    return qualified.withColumn("rank", F.row_number().over(w))


def keep_stations(readings: DataFrame, stations: DataFrame, key: str = "station_name",
                  max_broadcast: int = MAX_BROADCAST_STATIONS) -> DataFrame:
    """Every reading of the listed stations, incomplete rows too (a left-semi join)."""
    names = materialize(stations.select(key).distinct(), max_broadcast)
    return readings.join(names.for_join(), key, "left_semi").select(*readings.columns)


def qualified_readings(readings: DataFrame, threshold: float = QUALIFY_THRESHOLD,
                       required: Sequence[str] = REQUIRED,
                       key: str = "station_name") -> DataFrame:
    """The readings of stations complete enough to serve as weather sources, unchanged."""
    report = station_completeness(readings, key, required)
    return keep_stations(readings, qualified_stations(report, threshold), key)


def complete_rows(df: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Rows in which every ``required`` column is neither NULL nor NaN."""
    return df.where(all_present(required))
