"""Crash-record checks: duplicates, lateness, validity and scope flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashwx.functions.geo import in_box, in_window, inside_box
from crashwx.schema import STUDY_BOX, STUDY_WINDOW, Box, DateWindow

# Validation outcomes, in the order they are tested.
STATUS_ORDER = ("no_date", "no_latitude", "zero_location", "no_longitude", "outside_box",
                "outside_window", "ok")


def duplicate_report(crashes: DataFrame, key: str = "collision_id",
                     order: str = "updated_at") -> DataFrame:
    """Keys delivered more than once: rows, distinct versions, identical copies, first/last time.

    Exact copies are counted by grouping whole rows first (arrays compare element by element),
    so no join is needed. Rows move once, to their key's task, where all steps take place.
    """
    per_row = crashes.repartition(key).groupBy(*crashes.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (per_row.groupBy(key)
            .agg(F.sum("__n").alias("row_count"),
                 F.count_distinct(order).alias("versions"),
                 F.count(F.lit(1)).alias("__distinct"),
                 F.min(order).alias("first_updated_at"),
                 F.max(order).alias("last_updated_at"))
            .where(F.col("row_count") >= 2)
            .select(key, "row_count", "versions",
                    (F.col("row_count") - F.col("__distinct")).alias("identical_copies"),
                    "first_updated_at", "last_updated_at"))


def delay_seconds(date: str = "crash_date", ts: str = "updated_at") -> Column:
    """Seconds, with fractions, from midnight UTC starting ``date`` to ``ts``, in any session zone."""
    return F.unix_micros(F.col(ts)) / 1_000_000 - F.unix_date(F.col(date)).cast("bigint") * 86400


def lateness_by_month(crashes: DataFrame, late_days: int = 30) -> DataFrame:
    """Per crash month: rows, rows published more than ``late_days`` after the day, max delay."""
    d = delay_seconds()
    return (crashes.where(F.col("crash_date").isNotNull())
            .groupBy(F.year("crash_date").alias("year"), F.month("crash_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(d > late_days * 86400).alias("late_rows"),
                 F.max(F.floor(d / 86400)).cast("bigint").alias("max_delay_days")))


def validation_status(box: Box = STUDY_BOX, window: DateWindow = STUDY_WINDOW) -> Column:
    """The first reason a crash cannot be matched to a station, or ``ok``."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (F.when(F.col("crash_date").isNull(), "no_date")
            .when(lat.isNull() | F.isnan(lat), "no_latitude")
            .when(lat == 0, "zero_location")
            .when(lon.isNull() | F.isnan(lon), "no_longitude")
            .when(~in_box(lat, lon, box), "outside_box")
            .when(~in_window("crash_date", window), "outside_window")
            .otherwise("ok"))


def match_input(crashes: DataFrame, box: Box = STUDY_BOX) -> DataFrame:
    """Id, date and coordinates of crashes with a date and a location strictly inside ``box``."""
    return (crashes.where(F.col("crash_date").isNotNull()
                          & inside_box("latitude", "longitude", box))
            .select("collision_id", "crash_date", "latitude", "longitude"))
