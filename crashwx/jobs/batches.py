"""Jobs over the landing folder of downloaded weather batch files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from crashwx.plans.readings import conform, prepare_readings as prepare
from crashwx.schema import TEXT_CODES
from crashwx.sources import tables
from crashwx.sources.batch_lines import (bad_lines, header_codes, inventory, output_name,
                                         parse_lines)
from crashwx.sources.sinks import write_csv, write_table
from crashwx.sources.workspace import fresh_work_path


def parse_batch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch file parsed under its own header into typed rows."""
    return parse_lines(tables.weather_batch_lines(spark, folder))


def quarantine_bad_batch_lines(spark: SparkSession, folder: str,
                               output: str | None = None) -> DataFrame:
    """Malformed data lines with their reason, written to a quarantine table."""
    path = output or fresh_work_path(spark, "batch_quarantine")
    write_table(bad_lines(tables.weather_batch_lines(spark, folder)), path)
    return spark.read.parquet(path)


def weather_batch_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch file: header, BOM, line counts, stations and date range."""
    return inventory(tables.weather_batch_lines(spark, folder))


def combine_weather_batches(spark: SparkSession, folder: str,
                            output: str | None = None) -> DataFrame:
    """All batch files stacked into one combined CSV, columns aligned by name.

    The combined file has a header and replaces earlier output; a destination that is also an
    input is refused. The written file is read back as the result.
    """
    lines = tables.weather_batch_lines(spark, folder)
    if lines.where("batch_file LIKE '%.csv' AND batch_file NOT LIKE '%/%'").limit(1).count() == 0:
        raise ValueError(f"no batch file (*.csv) in the landing folder {folder!r}")
    codes = header_codes(lines)
    combined = parse_lines(lines, codes).drop("batch_file", "line_no")
    path = output or fresh_work_path(spark, "combined_batches")
    write_csv(combined, path)
    schema = StructType([StructField(output_name(c),
                                     StringType() if c in TEXT_CODES else DoubleType())
                         for c in codes])
    return (spark.read.option("header", True).option("escape", '"').schema(schema).csv(path))


def conform_weather_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed batch rows mapped to the typed reading schema."""
    return conform(parse_lines(tables.weather_batch_lines(spark, folder)))


def prepare_readings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The qualified-readings table built from the raw batches, written for later steps."""
    path = output or fresh_work_path(spark, "prepared_readings")
    write_table(prepare(tables.weather_batch_lines(spark, folder)), path)
    return spark.read.parquet(path)
