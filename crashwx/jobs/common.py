"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashwx.operators.cleaning import clean_readings
from crashwx.operators.quality import qualified_readings
from crashwx.operators.versions import latest_versions
from crashwx.plans.keyed_table import suggested_buckets
from crashwx.sources import tables


def qualified(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of stations with completeness at least 0.9, unchanged."""
    return qualified_readings(tables.station_days(spark, folder))


def cleaned(spark: SparkSession, folder: str, preset: str = "zero_fill") -> DataFrame:
    return clean_readings(qualified(spark, folder), preset)


def latest_crashes(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The current state of each collision: its most recently published row.

    Naming the ``columns`` a job needs keeps the scan, the partial aggregation and the shuffle
    to those columns (the packed row cannot be pruned after the fact); with none, all columns.
    """
    crashes = tables.crashes(spark, folder)
    tasks = suggested_buckets(spark, tables.table_path(folder, "crashes"), minimum=1)
    if not columns:
        return latest_versions(crashes, tasks=tasks)
    keep = ["collision_id", "updated_at", *[c for c in columns
                                            if c not in ("collision_id", "updated_at")]]
    return latest_versions(crashes, columns=keep, tasks=tasks)
