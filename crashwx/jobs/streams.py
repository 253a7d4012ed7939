"""Streaming jobs: the published crash records read as a stream and merged into state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashwx.schema import CRASH_COLUMNS
from crashwx.sources import tables
from crashwx.sources.tables import table_path
from crashwx.sources.workspace import fresh_work_path
from crashwx.streaming.crash_stream import (stream_current_state, stream_daily_counts,
                                            stream_enriched)
from crashwx.streaming.weather_stream import WeatherIntake


def _feed(spark: SparkSession, folder: str):
    return table_path(folder, "crashes"), tables.crashes(spark, folder).schema


def stream_crash_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every crash maintained from the stream of published records."""
    path, schema = _feed(spark, folder)
    out = stream_current_state(spark, path, schema, fresh_work_path(spark, "stream_state"))
    return out.select(*CRASH_COLUMNS)


def stream_daily_crash_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Collisions per crash day, corrected as late records and revisions arrive."""
    path, schema = _feed(spark, folder)
    out = stream_daily_counts(spark, path, schema, fresh_work_path(spark, "stream_counts"))
    return out.select("crash_date", "crashes")


def stream_enrich_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched current state of every crash, upserted as records are published."""
    path, schema = _feed(spark, folder)
    return stream_enriched(spark, path, schema, tables.station_days(spark, folder),
                           fresh_work_path(spark, "stream_enriched"))


def stream_weather_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and quarantined lines of the weather files, taken in as a stream of lines."""
    intake = WeatherIntake(spark, fresh_work_path(spark, "weather_intake"))
    intake.run(table_path(folder, "weather_batch_lines"))
    return intake.lines()
