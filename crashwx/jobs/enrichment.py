"""Jobs that enrich crashes with station weather, in batch, incrementally and by imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashwx.functions.geo import in_box, in_window
from crashwx.jobs.common import cleaned, latest_crashes, qualified
from crashwx.jobs.crash_records import reporting_days
from crashwx.operators.impute import mean_columns
from crashwx.operators.sizing import materialize
from crashwx.plans.enrich import enrich, run_enrichment, weather_days
from crashwx.plans.from_batches import enrich_from_readings
from crashwx.plans.incremental import (enrich_increment, merge_daily_batches, publish_days,
                                       read_enriched)
from crashwx.plans.keyed_table import KeyedTable, suggested_buckets
from crashwx.plans.readings import conform, prepare_readings
from crashwx.plans.refresh import EnrichedState
from crashwx.schema import (CRASH_COLUMNS, ENRICHED_COLUMNS, FIFTEEN_MILES_KM, MEASURES,
                            STUDY_WINDOW)
from crashwx.sources import tables
from crashwx.sources.batch_lines import parse_lines
from crashwx.sources.sinks import replace_changed_partitions, write_table
from crashwx.sources.tables import table_path
from crashwx.sources.workspace import fresh_work_path

# Day tables (one row per day) up to this many rows are broadcast.
MAX_BROADCAST_DAYS = 1_000_000


def enrich_crashes_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: every crash row enriched as the update script does, written and read back."""
    return run_enrichment(spark, table_path(folder, "crashes"),
                          table_path(folder, "station_days"),
                          fresh_work_path(spark, "enriched_zero_fill"), preset="zero_fill")


def enrich_crashes_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Every crash row enriched as the method notes do, written and read back."""
    return run_enrichment(spark, table_path(folder, "crashes"),
                          table_path(folder, "station_days"),
                          fresh_work_path(spark, "enriched_sentinel"), preset="sentinel")


def enrich_with_assignment_file(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes enriched from the imported match file instead of a fresh match.

    The match file is first loaded into a table of its own, as the update script imports it.
    """
    loaded = fresh_work_path(spark, "match_file_table")
    write_table(tables.station_assignments(spark, folder), loaded)
    return run_enrichment(spark, table_path(folder, "crashes"),
                          table_path(folder, "station_days"),
                          fresh_work_path(spark, "enriched_from_match_file"),
                          assignments_path=loaded)


def enrich_distance_capped(spark: SparkSession, folder: str,
                           max_km: float = FIFTEEN_MILES_KM) -> DataFrame:
    """Crashes enriched without stations beyond ``max_km``; the day's means take their place."""
    enriched = enrich(tables.crashes(spark, folder), tables.station_days(spark, folder),
                      max_km=max_km, means_for="unmatched", keep=("distance_km",))
    return enriched.select("collision_id", "crash_date", "latitude", "longitude",
                           "closest_station", "distance_km", *MEASURES, "weather_source")


def enrich_faulty_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes enriched with the day's means wherever the location is missing or faulty."""
    return enrich(tables.crashes(spark, folder), tables.station_days(spark, folder),
                  means_for="faulty")


def enrich_from_weather_batches(spark: SparkSession, folder: str) -> DataFrame:
    """From the downloaded weather files to enriched crashes in one run, through named tables."""
    return enrich_from_readings(spark, prepare_readings(tables.weather_batch_lines(spark, folder)),
                                tables.crashes(spark, folder), fresh_work_path(spark, "from_batches"))


def enriched_latest(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    """The latest version of each collision, enriched (zero-fill preset), as a lazy plan."""
    latest = latest_crashes(spark, folder, "crash_date", "latitude", "longitude", *keep)
    return enrich(latest, tables.station_days(spark, folder), keep=keep)


def enrich_latest_crashes(spark: SparkSession, folder: str, output: str | None = None
                          ) -> DataFrame:
    """Current state of each collision enriched, stored partitioned by crash year.

    Undated crashes land in their own partition. A run to an existing ``output`` writes only the years
    whose rows differ, and empties those that no crash falls into any more.
    """
    path = output or fresh_work_path(spark, "enriched_latest")
    df = enriched_latest(spark, folder).withColumn("crash_year", F.year("crash_date"))
    replace_changed_partitions(df, path, "crash_year")
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


def refresh_enrichment_new_readings(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The enriched current state after further weather files arrived, and which crashes they changed.

    The state is built from the stored readings, then takes in the readings of the downloaded files.
    """
    enriched = EnrichedState(spark, state or fresh_work_path(spark, "enriched_state"),
                             buckets=suggested_buckets(spark, table_path(folder, "crashes")))
    enriched.build(tables.crashes(spark, folder), tables.station_days(spark, folder))
    enriched.refresh(conform(parse_lines(tables.weather_batch_lines(spark, folder))))
    return enriched.read().select(*ENRICHED_COLUMNS, (F.col("revision") > 0).alias("changed"))


def _scope_days(spark: SparkSession, folder: str):
    """Per reporting day: the day's windowed means of cleaned rows (NULL outside the window)."""
    days = (cleaned(spark, folder).groupBy(F.col("obs_date").alias("__day"))
            .agg(F.struct(*mean_columns()).alias("m")))
    days = days.select("__day", F.when(in_window("__day", STUDY_WINDOW), F.col("m"))
                       .alias("means"))
    return materialize(days, MAX_BROADCAST_DAYS)


def impute_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes in the imputation scope get the day's all-station mean of each measure."""
    days = _scope_days(spark, folder)
    crashes = tables.crashes(spark, folder).select("collision_id", "crash_date", "latitude",
                                                   "longitude")
    df = crashes.join(days.for_join(), F.col("crash_date") == F.col("__day"), "left")
    no_station = F.col("__day").isNull()
    scope = (F.col("latitude").isNull()
             | (in_window("crash_date", STUDY_WINDOW) & in_box("latitude", "longitude")
                & no_station))
    hit = scope & F.col("means").isNotNull()
    return df.select("collision_id", "crash_date",
                     *[F.when(hit, F.col("means")[m]).alias(m) for m in MEASURES],
                     hit.alias("imputed"))


def needed_weather_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Qualified readings restricted to days some crash in the imputation scope needs."""
    days = reporting_days(spark, folder)
    crashes = tables.crashes(spark, folder).join(
        days.for_join(), F.col("crash_date") == F.col("__day"), "left")
    scope = (F.col("latitude").isNull()
             | (in_window("crash_date", STUDY_WINDOW) & in_box("latitude", "longitude")
                & F.col("__reported").isNull()))
    needed = materialize(crashes.where(scope & F.col("crash_date").isNotNull())
                         .select(F.col("crash_date").alias("obs_date")).distinct(),
                         MAX_BROADCAST_DAYS)
    q = qualified(spark, folder)
    return q.join(needed.for_join(), "obs_date", "left_semi").select(*q.columns)


def _split_points(records: DataFrame, parts: int) -> list:
    """``parts - 1`` publication-time cut points spreading the records over runs."""
    lo, hi = records.agg(F.min("updated_at"), F.max("updated_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / parts
    return [lo + step * i for i in range(1, parts)]


def incremental_enrichment_restart(spark: SparkSession, folder: str,
                                   table: str | None = None, runs: int = 4) -> DataFrame:
    """Enrich newly published records run by run and merge them into the enriched table.

    The runs here replay the published feed in ``runs`` time slices; one run stops after writing
    but before its commit and is restarted, and the last run is repeated, to show that the
    table ends equal to enriching the latest version of every collision.
    """
    records = tables.crashes(spark, folder)
    readings = tables.station_days(spark, folder)
    t = KeyedTable(spark, table or fresh_work_path(spark, "enriched_incremental"),
                   buckets=suggested_buckets(spark, table_path(folder, "crashes")))
    days = weather_days(readings)
    cuts = _split_points(records, runs)
    for i, cut in enumerate(cuts):
        enrich_increment(t, records, readings, upto=cut, commit=(i != 1), days=days)
        if i == 1:
            enrich_increment(t, records, readings, upto=cut, days=days)
    enrich_increment(t, records, readings, days=days)
    enrich_increment(t, records, readings, days=days)
    return read_enriched(t)


def merge_crash_updates_incremental(spark: SparkSession, folder: str,
                                    table: str | None = None, runs: int = 4) -> DataFrame:
    """Keep the current-state crash table up to date from daily load batches.

    Pending days are applied in order, several per run; each run records its days, so a
    restart or a rerun skips them.
    """
    records = tables.crashes(spark, folder)
    t = KeyedTable(spark, table or fresh_work_path(spark, "crashes_current"),
                   buckets=suggested_buckets(spark, table_path(folder, "crashes")))
    days = publish_days(spark, records)
    step = max(1, -(-len(days) // runs))
    for start in range(0, len(days), step):
        merge_daily_batches(t, records, days[:start + step])
    merge_daily_batches(t, records, days)
    return t.read().select(*CRASH_COLUMNS)

