"""Jobs over the station readings: scoring, cleaning, profiling and daily means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashwx.functions.nulls import is_missing
from crashwx.jobs.common import cleaned, qualified
from crashwx.operators import stations as st
from crashwx.operators.calendar import calendar_days
from crashwx.operators.impute import daily_means
from crashwx.operators.neighbours import level_shifts, neighbour_differences, outliers
from crashwx.operators.quality import (qualified_stations as keep_qualified, rank_by_completeness,
                                       station_completeness as completeness)
from crashwx.operators.regression import ols_fit, predict
from crashwx.schema import MEASURES, QUALIFY_THRESHOLD, STUDY_WINDOW
from crashwx.sources import tables
from crashwx.sources.sinks import write_table
from crashwx.sources.workspace import fresh_work_path

CLEAN_COLUMNS = ("station_id", "station_name", "obs_date", "latitude", "longitude", *MEASURES)


def station_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each station's rows carrying all four required measures."""
    return completeness(tables.station_days(spark, folder))


def qualified_stations(spark: SparkSession, folder: str,
                       threshold: float = QUALIFY_THRESHOLD) -> DataFrame:
    """Stations complete enough to serve as weather sources, ranked best first."""
    report = keep_qualified(completeness(tables.station_days(spark, folder)), threshold)
    return rank_by_completeness(report.select("station_name", "completeness"))


def keep_qualified_readings(spark: SparkSession, folder: str,
                            output: str | None = None) -> DataFrame:
    """Every reading of the qualified stations, written as a table for later steps."""
    path = output or fresh_work_path(spark, "qualified_readings")
    write_table(qualified(spark, folder), path)
    return spark.read.parquet(path)


def clean_readings_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Qualified readings with missing measures as 0 and a zero average as the midpoint."""
    return cleaned(spark, folder, "zero_fill").select(*CLEAN_COLUMNS)


def clean_readings_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Qualified readings with a guarded midpoint, then -99 temperatures and 0 elsewhere."""
    return cleaned(spark, folder, "sentinel").select(*CLEAN_COLUMNS)


def station_reporting_span(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's first and last day, days reported and coverage of its span."""
    return st.reporting_span(tables.station_days(spark, folder))


def station_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's positions over time, exposing stations that moved."""
    return st.station_positions(tables.station_days(spark, folder)).select(
        "station_id", "latitude", "longitude", "first_date", "last_date", "row_count",
        "positions")


def station_completeness_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's completeness per calendar year."""
    report = completeness(tables.station_days(spark, folder),
                          by=[F.year("obs_date").alias("year")])
    return report.select("station_name", "year", "total_records", "complete_records",
                         "completeness")


def station_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of 7 or more missing days inside each qualified station's reporting span."""
    return st.day_gaps(qualified(spark, folder), min_days=7)


def station_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Station names that differ only by case or blanks."""
    return st.name_variants(tables.station_days(spark, folder))


def dedupe_station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Station days with exact repeated rows removed (NULLs and NaNs compare equal)."""
    return tables.station_days(spark, folder).distinct()


def duplicate_station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Station days present more than once, and whether the copies agree."""
    return st.duplicate_keys(tables.station_days(spark, folder), ["station_id", "obs_date"])


def flag_reading_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with untrustworthy values, one row per anomaly."""
    return st.reading_anomalies(tables.station_days(spark, folder))


def daily_weather_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per day in the study window: mean of each zero-filled measure over qualified stations."""
    return daily_means(cleaned(spark, folder, "zero_fill"), STUDY_WINDOW).select(
        "obs_date", *MEASURES)


def daily_weather_means_unbiased(spark: SparkSession, folder: str) -> DataFrame:
    """Per day in the study window: mean of each measure over the stations that reported it."""
    return daily_means(qualified(spark, folder), STUDY_WINDOW, skip_nan=True,
                       count_as="reporting_rows").select("obs_date", *MEASURES,
                                                         "reporting_rows")


def daily_reporting_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Every study-window day with its count of reporting qualified stations and crash rows."""
    days = calendar_days(spark, STUDY_WINDOW.first_day, STUDY_WINDOW.last_day, "obs_date")
    stations = (qualified(spark, folder).groupBy("obs_date")
                .agg(F.count_distinct("station_name").alias("stations")))
    crashes = (tables.crashes(spark, folder).where(F.col("crash_date").isNotNull())
               .groupBy(F.col("crash_date").alias("obs_date"))
               .agg(F.count(F.lit(1)).alias("crash_rows")))
    return (days.join(stations, "obs_date", "left").join(crashes, "obs_date", "left")
            .select("obs_date", F.coalesce("stations", F.lit(0)).alias("stations"),
                    F.coalesce("crash_rows", F.lit(0)).alias("crash_rows")))


def avg_temp_model_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a missing or zero average temperature from the day's maximum and minimum."""
    q = qualified(spark, folder)
    train = q.where(~is_missing("avg_temp") & ~is_missing("max_temp") & ~is_missing("min_temp")
                    & (F.col("avg_temp") != 0))
    coef, _ = ols_fit(train, "avg_temp", ["max_temp", "min_temp"])
    need = q.where((is_missing("avg_temp") | (F.col("avg_temp") == 0))
                   & ~is_missing("max_temp") & ~is_missing("min_temp"))
    return need.select("station_name", "obs_date", "max_temp", "min_temp",
                       predict(coef).alias("predicted"))


def neighbour_reading_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Temperatures that the stations around contradict: the likely entry errors of any station."""
    return outliers(neighbour_differences(tables.station_days(spark, folder), ("max_temp", "min_temp")))


def station_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The day on which each station's temperatures most likely moved to another level."""
    return level_shifts(neighbour_differences(tables.station_days(spark, folder), ("max_temp", "min_temp")))
