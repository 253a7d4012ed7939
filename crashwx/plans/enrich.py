"""Crash enrichment: nearest reporting station, then daily means, then scoped defaults.

The whole enrichment is one lazy plan. Readings are scored, filtered to qualified stations,
cleaned, and folded into one row per day carrying the day's candidate stations (with their
cleaned measures) and the day's all-station means. That day table is checkpointed and measured;
crashes then join it once on their date (broadcast when small) and every rule is a projection:

1. ``station``: the nearest same-day qualified station's cleaned values (or, given a match file,
   the assigned station's values that day);
2. ``daily_mean``: the day's mean of each cleaned measure, for crashes in the imputation scope;
3. ``default``: -99 for temperatures and 0 for the rest, for crashes in the fill scope;
4. ``none``: all measures NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashwx.functions.geo import in_box, in_window
from crashwx.operators.cleaning import clean_readings, default_values
from crashwx.operators.impute import mean_columns
from crashwx.operators.quality import qualified_readings
from crashwx.operators.scopes import fill_scope
from crashwx.operators.sizing import Materialized, spread
from crashwx.operators.spatial import (MAX_BROADCAST_CANDIDATES, day_candidates, entry_at,
                                       has_candidates, hoisted_point, materialize_days,
                                       with_nearest)
from crashwx.operators.update import latest_assignments
from crashwx.schema import (ENRICHED_COLUMNS, MEASURES, QUALIFY_THRESHOLD, REQUIRED,
                            SOURCE_DAILY_MEAN, SOURCE_DEFAULT, SOURCE_NONE, SOURCE_STATION,
                            STUDY_BOX, STUDY_WINDOW, Box, DateWindow)
from crashwx.sources.sinks import write_table

PRESETS = ("zero_fill", "sentinel")


def _mean_scopes(box: Box) -> dict[str, Column]:
    """Which crashes without a station get the day's means, by the name of the rule."""
    inside, no_latitude = in_box("latitude", "longitude", box), F.col("latitude").isNull()
    return {"no_latitude": no_latitude, "unmatched": no_latitude | inside, "faulty": ~inside}


def weather_days(readings: DataFrame, preset: str = "zero_fill",
                 threshold: float = QUALIFY_THRESHOLD, required: Sequence[str] = REQUIRED,
                 max_broadcast: int = MAX_BROADCAST_CANDIDATES) -> Materialized:
    """Day table of cleaned qualified readings: ``day``, ``stations`` (with measures), ``means``.

    ``means`` averages all of the day's cleaned rows, repeats counted; ``stations`` holds each
    distinct cleaned row once.
    """
    cleaned = clean_readings(qualified_readings(readings, threshold, required), preset)
    days = day_candidates(cleaned, carry=MEASURES,
                          extra_aggs=[F.struct(*mean_columns()).alias("means")])
    return materialize_days(days, max_broadcast)


def _attach_days(crashes: DataFrame, days: Materialized) -> DataFrame:
    day_df = days.for_join().withColumnRenamed("day", "__day")
    return spread(crashes).join(day_df, F.col("crash_date") == F.col("__day"), "left").drop("__day")


def _apply_rules(df: DataFrame, station: Column, has_station: Column, station_name: Column,
                 mean_rule: Column, window: DateWindow, box: Box,
                 keep: Sequence[str]) -> DataFrame:
    # ``has_station`` is decided from cheap columns, so that a later filter on the source does
    # not repeat the candidate scan behind ``station``.
    source = (F.when(has_station, F.lit(SOURCE_STATION))
              .when(mean_rule & F.col("means").isNotNull(), F.lit(SOURCE_DAILY_MEAN))
              .when(fill_scope(window=window, box=box), F.lit(SOURCE_DEFAULT))
              .otherwise(F.lit(SOURCE_NONE)))
    df = df.withColumns({"__station": station, "weather_source": source})
    src = F.col("weather_source")
    defaults = default_values()
    measures = {
        m: (F.when(src == SOURCE_STATION, F.col("__station")[m])
            .when(src == SOURCE_DAILY_MEAN, F.col("means")[m])
            .when(src == SOURCE_DEFAULT, F.lit(defaults[m]))
            .otherwise(F.lit(None).cast("double")))
        for m in MEASURES
    }
    return df.select(*[F.col(c) for c in keep if c not in ENRICHED_COLUMNS],
                     "collision_id", "crash_date", "latitude", "longitude",
                     station_name.alias("closest_station"),
                     *[measures[m].alias(m) for m in MEASURES], "weather_source")


def enrich(crashes: DataFrame, readings: DataFrame, *, preset: str = "zero_fill",
           threshold: float = QUALIFY_THRESHOLD, window: DateWindow = STUDY_WINDOW,
           box: Box = STUDY_BOX, keep: Sequence[str] = (),
           max_broadcast: int = MAX_BROADCAST_CANDIDATES,
           days: Materialized | None = None, max_km: float | None = None,
           means_for: str = "no_latitude", search: Column | None = None) -> DataFrame:
    """Enrich every crash row (repeats kept) with the weather of its nearest reporting station.

    ``preset="zero_fill"`` follows the update script: readings zero-filled with the zero-average
    midpoint, and daily means only for NULL-latitude crashes inside the window.
    ``preset="sentinel"`` follows the method notes: guarded midpoint, -99 temperature defaults on
    readings, and daily means for NULL-latitude crashes of any date. ``keep`` names extra crash
    columns to carry through. ``days`` reuses a day table already built by :func:`weather_days`
    with the same preset and threshold (as a stream does for every micro-batch).

    Stations farther than ``max_km`` are ignored. ``means_for`` widens the daily means: ``unmatched``
    adds crashes in the box that got no station, ``faulty`` takes every crash whose location is missing
    or not in the box. ``keep`` may name ``distance_km``, the distance to the station used.

    ``search`` gives, for each crash, the part of its day's ``stations`` that is known to hold the nearest.
    """
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; use one of {PRESETS}")
    if days is None:
        days = weather_days(readings, preset, threshold, max_broadcast=max_broadcast)
    df = _attach_days(crashes, days)
    if search is not None:
        df = df.withColumn("stations", search)
    matchable = (F.col("crash_date").isNotNull() & in_box("latitude", "longitude", box))
    df = with_nearest(hoisted_point(df, "latitude", "longitude"), F.col("stations"), "__best",
                      matchable)
    best = F.col("__best")
    has_station = matchable & has_candidates(F.col("stations"))
    if max_km is not None:
        df = df.withColumn("__best", F.when(best["distance_km"] <= max_km, best))
        has_station = best.isNotNull()
    if "distance_km" in keep:
        df = df.withColumn("distance_km", best["distance_km"])
    station = entry_at(F.col("stations"), best)
    mean_rule = _mean_scopes(box)[means_for]
    if preset == "zero_fill":
        mean_rule = mean_rule & in_window("crash_date", window)
    return _apply_rules(df, station, has_station, F.col("__station.name"), mean_rule, window,
                        box, keep)


def enrich_with_assignments(crashes: DataFrame, readings: DataFrame, assignments: DataFrame,
                            *, threshold: float = QUALIFY_THRESHOLD,
                            window: DateWindow = STUDY_WINDOW, box: Box = STUDY_BOX,
                            max_broadcast: int = MAX_BROADCAST_CANDIDATES) -> DataFrame:
    """Enrich crashes from an imported match file instead of a fresh nearest-station match.

    Each crash takes the station of its latest assignment (exact name). Its cleaned reading that
    day, when one exists, gives the measures with no date or box limit; crashes in the window
    with a NULL latitude, or in the box without an assigned station, get the daily means; the
    fill scope gets defaults.
    """
    days = weather_days(readings, "zero_fill", threshold, max_broadcast=max_broadcast)
    assigned = latest_assignments(assignments).select(
        F.col("collision_id").alias("__aid"), F.col("closest_station").alias("__assigned"))
    df = crashes.join(assigned, F.col("collision_id") == F.col("__aid"), "left").drop("__aid")
    return _from_assigned(df, days, window, box)


def enrich_with_matches(crashes: DataFrame, readings: DataFrame, matches: DataFrame, *,
                        threshold: float = QUALIFY_THRESHOLD, window: DateWindow = STUDY_WINDOW,
                        box: Box = STUDY_BOX) -> DataFrame:
    """Enrich crashes from the table of an earlier matching step.

    ``matches`` holds ``closest_station`` once for every matched id, date and place, so that each
    version of a crash record finds its own match.
    """
    keys = ["collision_id", "crash_date", "latitude", "longitude"]
    same = F.lit(True)
    for key in keys:
        same = same & F.col(f"c.{key}").eqNullSafe(F.col(f"m.{key}"))
    df = (crashes.select(*keys).alias("c").join(matches.alias("m"), same, "left")
          .select("c.*", F.col("m.closest_station").alias("__assigned")))
    return _from_assigned(df, weather_days(readings, "zero_fill", threshold), window, box)


def _from_assigned(df: DataFrame, days: Materialized, window: DateWindow, box: Box) -> DataFrame:
    """Enrich crashes that carry the name of their station in ``__assigned``."""
    df = _attach_days(df, days)
    same = F.filter(F.col("stations"), lambda s: s["name"] == F.col("__assigned"))
    station = F.when(F.col("__assigned").isNotNull(), F.array_min(same))
    mean_rule = in_window("crash_date", window) & (
        F.col("latitude").isNull()
        | (in_box("latitude", "longitude", box) & F.col("__assigned").isNull()))
    has_station = F.coalesce(F.exists(F.col("stations"),
                                      lambda s: s["name"] == F.col("__assigned")), F.lit(False))
    return _apply_rules(df, station, has_station, F.col("__assigned"), mean_rule, window, box,
                        ())


def run_enrichment(spark: SparkSession, crashes_path: str, readings_path: str, output_path: str,
                   *, preset: str = "zero_fill", threshold: float = QUALIFY_THRESHOLD,
                   window: DateWindow = STUDY_WINDOW, box: Box = STUDY_BOX,
                   assignments_path: str | None = None,
                   partition_by_year: bool = False) -> DataFrame:
    """Entry point over stored tables: enrich and write the result, replacing earlier output.

    Reads Parquet crashes and station readings (and optionally an imported match file), writes
    Parquet to ``output_path`` and returns the written table read back.
    """
    crashes = spark.read.parquet(crashes_path)
    readings = spark.read.parquet(readings_path)
    if assignments_path:
        enriched = enrich_with_assignments(crashes, readings,
                                           spark.read.parquet(assignments_path),
                                           threshold=threshold, window=window, box=box)
    else:
        enriched = enrich(crashes, readings, preset=preset, threshold=threshold,
                          window=window, box=box)
    partition = None
    if partition_by_year:
        enriched = enriched.withColumn("crash_year", F.year("crash_date"))
        partition = ["crash_year"]
    write_table(enriched, output_path, partition_by=partition,
                inputs=filter(None, (crashes_path, readings_path, assignments_path)))
    out = spark.read.parquet(output_path)
    return out.drop("crash_year") if partition_by_year else out
