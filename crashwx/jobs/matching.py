"""Jobs that match crashes to weather stations and audit the matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType)

from crashwx.functions.geo import in_box, inside_box, inside_window
from crashwx.functions.nulls import nan_to_null
from crashwx.jobs.common import cleaned, latest_crashes, qualified
from crashwx.operators.crash_records import match_input
from crashwx.operators.groups import sort_by_date
from crashwx.operators.interpolation import interpolate, withheld_errors
from crashwx.operators.quality import keep_stations, station_completeness
from crashwx.operators.reports import street
from crashwx.operators.sizing import materialize, spread, stage
from crashwx.operators.spatial import (MAX_BROADCAST_CANDIDATES, candidate_pairs, candidate_terms, day_candidates,
                                       entry_at, hoisted_point, materialize_days,
                                       nearest_station, places_with, term_km, with_nearest)
from crashwx.operators.spatial_grid import approx_nearest
from crashwx.operators.thresholds import threshold_tradeoff
from crashwx.operators.update import latest_assignments
from crashwx.schema import FIFTEEN_MILES_KM, MEASURES, QUALIFY_THRESHOLD
from crashwx.sources import tables
from crashwx.sources.sinks import write_csv
from crashwx.sources.workspace import fresh_work_path

MATCH_SCHEMA = StructType([
    StructField("collision_id", LongType()), StructField("crash_date", DateType()),
    StructField("latitude", DoubleType()), StructField("longitude", DoubleType()),
    StructField("closest_station", StringType()), StructField("distance_km", DoubleType()),
])

# Measures in which skipped stations are compared with the weather used.
TESTED_MEASURES = ("precipitation", "snowfall", "snow_depth", "avg_temp", "max_temp", "min_temp")
TEN_MILES_KM = 16.09344

# Distinct station names up to this many are broadcast for membership checks.
MAX_BROADCAST_NAMES = 1_000_000


def station_days_table(spark: SparkSession, folder: str):
    """Day table of the qualified stations' distinct positions, measured for broadcast."""
    return materialize_days(day_candidates(qualified(spark, folder)))


def nearest_matches(spark: SparkSession, folder: str, matched_only: bool = False) -> DataFrame:
    """Every crash row inside the box with its nearest same-day qualified station and distance.

    ``matched_only`` keeps only rows that get a station.
    """
    crashes = tables.crashes(spark, folder).where(inside_box("latitude", "longitude"))
    matched = nearest_station(crashes.select("collision_id", "crash_date", "latitude",
                                             "longitude"),
                              station_days_table(spark, folder), matched_only=matched_only)
    return matched.select("collision_id", "crash_date", "latitude", "longitude",
                          F.col("nearest.name").alias("closest_station"),
                          F.col("nearest.distance_km").alias("distance_km"))


def nearest_station_match(spark: SparkSession, folder: str,
                          output: str | None = None) -> DataFrame:
    """Nearest reporting qualified station per in-box crash, written as the CSV match file.

    The file has a header, is ordered by crash date with missing dates last, and replaces any
    earlier output; the written file is read back as the result.
    """
    path = output or fresh_work_path(spark, "match_file")
    ordered = sort_by_date(nearest_matches(spark, folder), "crash_date", "collision_id")
    write_csv(ordered, path)
    return (spark.read.option("header", True).option("escape", '"')
            .schema(MATCH_SCHEMA).csv(path))


def same_day_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every matchable crash paired with every qualified station reporting that day."""
    pairs = candidate_pairs(match_input(tables.crashes(spark, folder)),
                            station_days_table(spark, folder))
    return pairs.select("collision_id", "crash_date", "station_name", "distance_km")


def approx_nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """A near reporting station per matchable crash, pruning candidates with a grid."""
    crashes = match_input(tables.crashes(spark, folder))
    matched = approx_nearest(crashes, qualified(spark, folder))
    return matched.select("collision_id", "crash_date",
                          F.col("nearest.name").alias("station_name"),
                          F.col("nearest.distance_km").alias("distance_km"))


def _measured_days(spark: SparkSession, folder: str):
    """Day table of the qualified stations' raw values; NaN and a zero average temperature are missing."""
    raw = qualified(spark, folder).withColumns({m: nan_to_null(m) for m in TESTED_MEASURES})
    raw = raw.withColumn("avg_temp", F.nullif(F.col("avg_temp"), F.lit(0.0)))
    return materialize_days(day_candidates(raw, carry=TESTED_MEASURES))


def interpolate_crash_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather at every matchable crash from the four nearest stations that reported each measure."""
    crashes = match_input(tables.crashes(spark, folder)).select("collision_id", "crash_date", "latitude", "longitude")
    return interpolate(crashes, _measured_days(spark, folder), TESTED_MEASURES)


def weather_estimate_errors(spark: SparkSession, folder: str) -> DataFrame:
    """How far three estimates of local weather lie from readings withheld from them."""
    return withheld_errors(_measured_days(spark, folder).df, TESTED_MEASURES)


def nearest_station_per_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Per matchable crash and measure, the value of the nearest station that reported it.

    Mostly that is the nearest station of all. Only where it lacks a measure are the others searched, by the day's
    list of those that reported it.
    """
    raw = qualified(spark, folder).withColumns({m: nan_to_null(m) for m in MEASURES})
    days = materialize_days(day_candidates(raw, carry=MEASURES).withColumn(
        "reporting", F.struct(*[places_with(F.col("stations"), m).alias(m) for m in MEASURES])))
    crashes = match_input(tables.crashes(spark, folder)).select(
        "collision_id", "crash_date", "latitude", "longitude")
    df = spread(crashes).join(days.for_join().withColumnRenamed("day", "__day"),
                              F.col("crash_date") == F.col("__day"), "left")
    # Candidates are ranked by the haversine term; only each measure's winner becomes km.
    df = hoisted_point(df, "latitude", "longitude").withColumn("__terms", candidate_terms(F.col("stations")))
    df = df.withColumn("__nearest", F.array_min("__terms"))
    df = df.withColumn("__reading", entry_at(F.col("stations"), F.col("__nearest")))

    def per_measure(m: str):
        others = F.transform(F.col("reporting")[m], lambda place: F.element_at("__terms", place))
        return F.when(F.col("__reading")[m].isNotNull(), F.col("__nearest")).otherwise(F.array_min(others)).alias(m)

    df = df.select("collision_id", "stations", *[per_measure(m) for m in MEASURES])

    def row(m: str):
        best = F.col(m)
        return F.struct(F.lit(m).alias("measure"), best["name"].alias("station_name"),
                        entry_at(F.col("stations"), best)[m].alias("value"),
                        term_km(best["term"]).alias("distance_km"))

    return df.select("collision_id", F.inline(F.array(*[row(m) for m in MEASURES])))


def _matched(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_matches(spark, folder, matched_only=True)


def station_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes served per station in the nearest-station match, with share and mean distance."""
    per = (_matched(spark, folder).groupBy(F.col("closest_station").alias("station_name"))
           .agg(F.count(F.lit(1)).alias("crashes"), F.avg("distance_km").alias("mean_km")))
    total = F.sum("crashes").over(Window.partitionBy())
    return per.select("station_name", "crashes", (F.col("crashes") / total).alias("share"),
                      "mean_km")


def crashes_beyond_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, matched crashes farther than 15 miles and the largest distance."""
    return (_matched(spark, folder).groupBy(F.col("closest_station").alias("station_name"))
            .agg(F.count(F.lit(1)).alias("matched"),
                 F.count_if(F.col("distance_km") > FIFTEEN_MILES_KM).alias("beyond"),
                 F.max("distance_km").alias("max_km")))


def match_distance_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per crash year: matched rows, approximate distance percentiles and the exact mean."""
    pct = F.percentile_approx("distance_km", [0.5, 0.9, 0.99], 10000)
    return (_matched(spark, folder).groupBy(F.year("crash_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("matched"), pct.alias("__p"),
                 F.avg("distance_km").alias("mean_km"))
            .select("year", "matched", F.col("__p")[0].alias("p50_km"),
                    F.col("__p")[1].alias("p90_km"), F.col("__p")[2].alias("p99_km"),
                    "mean_km"))


def _with_assignment(spark: SparkSession, folder: str, crashes: DataFrame) -> DataFrame:
    assigned = latest_assignments(tables.station_assignments(spark, folder)).select(
        F.col("collision_id").alias("__aid"), F.col("closest_station").alias("__assigned"),
        F.lit(True).alias("__has_assignment"))
    return crashes.join(assigned, F.col("collision_id") == F.col("__aid"), "left").drop("__aid")


def apply_station_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Each crash row with the station named by its latest imported assignment."""
    df = _with_assignment(spark, folder, tables.crashes(spark, folder))
    return df.select("collision_id", "updated_at", F.col("__assigned").alias("closest_station"))


def attach_station_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Each crash row with its assigned station's cleaned measures that day, if reported."""
    days = materialize_days(day_candidates(cleaned(spark, folder), carry=MEASURES))
    crashes = _with_assignment(spark, folder, tables.crashes(spark, folder).select(
        "collision_id", "crash_date"))
    df = crashes.join(days.for_join().withColumnRenamed("day", "__day"),
                      F.col("crash_date") == F.col("__day"), "left")
    same = F.filter(F.col("stations"), lambda s: s["name"] == F.col("__assigned"))
    df = df.withColumn("__r", F.when(F.col("__assigned").isNotNull(), F.array_min(same)))
    return df.select("collision_id", "crash_date", F.col("__assigned").alias("closest_station"),
                     *[F.col("__r")[m].alias(m) for m in MEASURES],
                     F.col("__r").isNotNull().alias("has_reading"))


def audit_station_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each crash's imported assignment with a fresh nearest-station match."""
    days = station_days_table(spark, folder)
    crashes = _with_assignment(spark, folder, tables.crashes(spark, folder).select(
        "collision_id", "crash_date", "latitude", "longitude"))
    crashes = crashes.where(F.col("__has_assignment"))
    df = crashes.join(days.for_join().withColumnRenamed("day", "__day"),
                      F.col("crash_date") == F.col("__day"), "left")
    matchable = F.col("crash_date").isNotNull() & in_box("latitude", "longitude")
    df = with_nearest(hoisted_point(df, "latitude", "longitude"), F.col("stations"), "__best",
                      matchable)
    nearest = F.col("__best.name")
    reported = F.coalesce(F.exists(F.col("stations"),
                                   lambda s: s["name"] == F.col("__assigned")), F.lit(False))
    df = df.withColumn("nearest_station", nearest)
    verdict = (F.when(F.col("__assigned").isNull(), "none_assigned")
               .when(F.col("__assigned") == F.col("nearest_station"), "nearest")
               .when(~reported, "not_reporting")
               .otherwise("farther"))
    return df.select("collision_id", F.col("__assigned").alias("assigned_station"),
                     "nearest_station", verdict.alias("verdict"))


def assignment_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Imported assignments naming an unknown collision or a station no reading carries."""
    assignments = tables.station_assignments(spark, folder)
    ids = (tables.crashes(spark, folder).select(F.col("collision_id").alias("__cid"))
           .distinct().withColumn("__known_crash", F.lit(True)))
    names = materialize(tables.station_days(spark, folder)
                        .where(F.col("station_name").isNotNull())
                        .select(F.col("station_name").alias("__name")).distinct()
                        .withColumn("__known_station", F.lit(True)), MAX_BROADCAST_NAMES)
    df = (assignments.join(ids, F.col("collision_id") == F.col("__cid"), "left")
          .join(names.for_join(), F.col("closest_station") == F.col("__name"), "left"))
    problem = (F.when(F.col("__known_crash").isNull(), "unknown_crash")
               .when(F.col("closest_station").isNotNull() & F.col("__known_station").isNull(),
                     "unknown_station"))
    return (df.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("collision_id", "closest_station", "matched_at", "problem"))


def fallback_station_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Matchable crashes whose nearest qualified station did not report on the crash day.

    A station's home position is its position on its last reported day. For every dated crash
    inside the box, the nearest home position over all qualified stations is compared with the
    station actually used (the nearest one reporting that day); rows where they differ show
    both, with the extra distance the same-day rule costs (NULL when no station reported).
    """
    q = qualified(spark, folder)
    home = (q.groupBy("station_name")
            .agg(F.max(F.struct("obs_date", "latitude", "longitude")).alias("__p"))
            .select("station_name", F.col("__p.latitude").alias("latitude"),
                    F.col("__p.longitude").alias("longitude"), F.lit(1).alias("__all")))
    homes = materialize(day_candidates(home, day="__all").select(
        F.col("stations").alias("homes"), F.lit(1).alias("__all")), MAX_BROADCAST_NAMES,
        F.size("homes"))
    crashes = spread(match_input(tables.crashes(spark, folder)))
    # Every crash day gets the home list, including days on which no station reported.
    crash_days = crashes.select(F.col("crash_date").alias("day")).distinct()
    days = materialize(
        crash_days.join(day_candidates(q), "day", "left").withColumn("__all", F.lit(1))
        .join(homes.for_join(), "__all").drop("__all")
        .withColumn("stations", F.coalesce("stations", F.array().cast(
            day_candidates(q).schema["stations"].dataType))),
        MAX_BROADCAST_CANDIDATES, F.size("stations") + F.size("homes"))
    df = crashes.join(days.for_join().withColumnRenamed("day", "__day"),
                      F.col("crash_date") == F.col("__day"), "left")
    df = hoisted_point(df, "latitude", "longitude")
    df = with_nearest(df, F.col("homes"), "__home")
    df = with_nearest(df, F.col("stations"), "__used")
    # Written before filtering: a filter on the two results would be pushed below them and
    # repeat both candidate scans.
    pairs = materialize(df.select("collision_id", "crash_date", "__home", "__used"),
                        MAX_BROADCAST_NAMES).df
    differs = F.col("__used").isNull() | (F.col("__used.name") != F.col("__home.name"))
    return (pairs.where(F.col("__home").isNotNull() & differs)
            .select("collision_id", "crash_date",
                    F.col("__home.name").alias("nearest_station"),
                    F.col("__home.distance_km").alias("nearest_km"),
                    F.col("__used.name").alias("used_station"),
                    F.col("__used.distance_km").alias("used_km"),
                    (F.col("__used.distance_km") - F.col("__home.distance_km"))
                    .alias("extra_km")))


def station_reading_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """How long each qualified station had been silent before each crash day.

    Every report opens a stretch of days that lasts to the station's next report. The stretches are
    laid out day by day and joined with the crash days, so no station meets a day twice.
    """
    reports = qualified(spark, folder).select("station_name", "obs_date").distinct()
    crash_days = tables.crashes(spark, folder).select("crash_date").where("crash_date IS NOT NULL")
    first, last = crash_days.agg(F.min("crash_date"), F.max("crash_date")).first()
    following = F.lead("obs_date").over(Window.partitionBy("station_name").orderBy("obs_date"))
    after = (reports.where("obs_date IS NOT NULL")
             .select("station_name", F.col("obs_date").alias("last_report"), following.alias("next_report")))
    before = reports.groupBy("station_name").agg(F.min("obs_date").alias("next_report")).select(
        "station_name", F.lit(None).cast("date").alias("last_report"), "next_report")
    end = F.lit(last).cast("date")
    stretches = after.union(before).select(
        "*", F.greatest(F.date_add("last_report", 1), F.lit(first).cast("date")).alias("from"),
        F.least("next_report", end).alias("to")).where("from <= to")
    silent = stretches.select("station_name", "last_report", "next_report",
                              F.explode(F.sequence("from", "to")).alias("crash_date"))
    matches = (_matched(spark, folder).groupBy(F.col("closest_station").alias("station_name"), "crash_date")
               .agg(F.count(F.lit(1)).alias("matches")))
    return (silent.join(crash_days.distinct(), "crash_date")
            .join(matches, ["station_name", "crash_date"], "left")
            .select("station_name", "crash_date", "last_report",
                    F.date_diff("crash_date", "last_report").alias("days_since"),
                    F.coalesce(F.col("crash_date") == F.col("next_report"), F.lit(False)).alias("reported"),
                    F.coalesce("matches", F.lit(0)).alias("matches")))


def recover_crash_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes without a valid location, placed at the mean position of crashes at their corner.

    A corner is a pair of streets in either order and any spelling of case and blanks.
    """
    latest = latest_crashes(spark, folder, "crash_date", "latitude", "longitude", "on_street", "cross_street")
    streets = F.array(street("on_street"), street("cross_street"))
    corner = F.when(streets[0].isNotNull() & streets[1].isNotNull() & (streets[0] != streets[1]),
                    F.to_json(F.array_sort(streets)))
    crashes = stage(latest.select("collision_id", "crash_date", "latitude", "longitude", corner.alias("corner"),
                                  in_box("latitude", "longitude").alias("located")), "crash_corners")
    corners = (crashes.where("located AND corner IS NOT NULL").groupBy("corner")
               .agg(F.count(F.lit(1)).alias("corner_crashes"), F.avg("latitude").alias("latitude"),
                    F.avg("longitude").alias("longitude")))
    # Crashes without a corner get a key of their own, so that they do not all meet in one task.
    lost = crashes.where("NOT located").select(
        "collision_id", "crash_date", F.coalesce("corner", F.col("collision_id").cast("string")).alias("corner"))
    placed = nearest_station(lost.join(corners, "corner", "left"), station_days_table(spark, folder), box=None)
    return placed.select("collision_id", "crash_date", F.coalesce("corner_crashes", F.lit(0)).alias("corner_crashes"),
                         "latitude", "longitude", F.col("nearest.name").alias("closest_station"))


def skipped_station_error(spark: SparkSession, folder: str) -> DataFrame:
    """How far readings of the skipped stations lie from the weather a crash there would be given.

    Each reading is compared with the nearest qualified station of its day and with the day's mean,
    by measure and distance band.
    """
    used = cleaned(spark, folder).where(inside_window("obs_date"))
    places = (used.groupBy("station_name", "obs_date")
              .agg(F.collect_set(F.struct("latitude", "longitude")).alias("__at"),
                   *[F.avg(m).alias(m) for m in TESTED_MEASURES])
              .select("station_name", "obs_date", F.inline("__at"), *TESTED_MEASURES))
    means = used.groupBy(F.col("obs_date").alias("day")).agg(
        F.struct(*[F.avg(m).alias(m) for m in TESTED_MEASURES]).alias("means"))
    days = materialize_days(day_candidates(places, carry=TESTED_MEASURES).join(means, "day"))
    readings = tables.station_days(spark, folder)
    skipped = station_completeness(readings).where(F.col("completeness") < QUALIFY_THRESHOLD)
    tested = keep_stations(readings, skipped).where(
        inside_box("latitude", "longitude") & inside_window("obs_date"))
    df = tested.join(days.for_join(), F.col("obs_date") == F.col("day"))
    df = with_nearest(hoisted_point(df, "latitude", "longitude"), F.col("stations"), "__best")
    given, km = entry_at(F.col("stations"), F.col("__best")), F.col("__best.distance_km")

    def compared(m: str):
        value = nan_to_null(m)
        if m == "avg_temp":
            value = F.when(value != 0, value)
        return F.struct(F.lit(m).alias("measure"), F.abs(value - F.col("__given")[m]).alias("station"),
                        F.abs(value - F.col("means")[m]).alias("mean"))

    band = (F.when(km <= TEN_MILES_KM, "to 10 miles").when(km <= FIFTEEN_MILES_KM, "10 to 15 miles")
            .otherwise("over 15 miles"))
    errors = df.withColumns({"__given": given, "band": band}).select(
        "band", F.inline(F.array(*[compared(m) for m in TESTED_MEASURES])))
    return (errors.where(F.col("station").isNotNull()).groupBy("measure", "band")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("station").alias("station_error"),
                 F.avg("mean").alias("mean_error")))


def completeness_threshold_tradeoff(spark: SparkSession, folder: str,
                                    thresholds: tuple[float, ...] = (0, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 1)) -> DataFrame:
    """What each completeness threshold costs in stations, distance and gaps, to choose one by."""
    crashes = match_input(tables.crashes(spark, folder)).select("crash_date", "latitude", "longitude")
    return threshold_tradeoff(crashes, tables.station_days(spark, folder), thresholds)
