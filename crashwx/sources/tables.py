"""Loading the stored tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def crashes(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "crashes")


def station_days(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "station_days")


def station_assignments(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "station_assignments")


def weather_batch_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "weather_batch_lines")
