"""Keeping the enriched crash table up to date as further weather files arrive.

New readings can change a crash's weather in three ways: another station reported that day, the day's means
moved, or a station gained or lost its place among the complete ones, which touches all of its days. All three
show in the table of weather days, so it is built anew (one row a day) and compared with the one of the last run.
Only crashes on days that differ are enriched again, and only those whose weather then differs are written.
A crash keeps its nearest station unless that one is gone or a station new on the day is nearer, so only these are
searched.

A state folder holds the enriched table, and for each run its new readings and its weather days. A run counts once
the enriched table records its commit; one that stops earlier is redone with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashwx.operators.sizing import materialize, stage
from crashwx.operators.versions import latest_versions
from crashwx.plans.enrich import enrich, weather_days
from crashwx.plans.keyed_table import KeyedTable
from crashwx.schema import ENRICHED_COLUMNS, MEASURES, QUALIFY_THRESHOLD

#: Measures that differ by less are the same: means may be summed in another order.
TOLERANCE = 1e-9
MAX_BROADCAST_DAYS = 1_000_000
#: A weather day as a run leaves it to the next: a digest of all of it, and one of every station's entry. Days stored
#: without the latter are read with NULL there.
_DAY_SCHEMA = "day date, digest long, names array<string>, entries array<long>"
_READING_COLUMNS = ("station_name", "obs_date", "latitude", "longitude", *MEASURES)


def weather_differs(before: str, after: str) -> Column:
    """Whether two enriched rows, held in the structs ``before`` and ``after``, give other weather."""
    def moved(old: Column, new: Column) -> Column:
        return F.coalesce(F.abs(old - new) > TOLERANCE, old.isNotNull() | new.isNotNull())

    # One function over all measures: spelled out for each, the generated code would pass the size up to which the
    # JVM compiles a method, and the whole enrichment would run interpreted.
    old, new = (F.array(*[F.col(side)[m] for m in MEASURES]) for side in (before, after))
    return (~F.col(before)["closest_station"].eqNullSafe(F.col(after)["closest_station"])
            | (F.col(before)["weather_source"] != F.col(after)["weather_source"])
            | F.exists(F.zip_with(old, new, moved), lambda x: x))


def compare_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """The days that differ between two runs: ``crash_date``, ``added`` and ``lost``.

    ``added`` holds where the new entries stand among the day's stations (from 0), or NULL if the earlier entries are
    not known; ``lost`` names the stations of which an entry is gone.
    """
    old = before.select("day", *[F.col(c).alias(f"old_{c}") for c in ("digest", "names", "entries")])
    added = F.transform("entries", lambda e, i: F.when(~F.array_contains("old_entries", e), i))
    lost = F.transform("old_names", lambda name, i: F.when(~F.array_contains("entries", F.get("old_entries", i)), name))
    return (after.join(old, "day", "full").where(~F.col("old_digest").eqNullSafe(F.col("digest")) & F.col("day").isNotNull())
            .select(F.col("day").alias("crash_date"), F.when(F.col("old_entries").isNotNull(), F.array_compact(added)).alias("added"),
                    F.array_compact(lost).alias("lost")))


def stations_to_search(nearest: Column, known: Column) -> Column:
    """Those of a day's ``stations`` that can be the nearest now, if ``nearest`` was before and ``known`` holds.

    Needs the columns of :func:`compare_days`.
    """
    stations = F.col("stations")
    same = F.filter(stations, lambda s: s["name"] == nearest)
    new = F.transform("added", lambda i: F.get(stations, i))
    kept = known & F.col("added").isNotNull() & ~F.coalesce(F.array_contains("lost", nearest), F.lit(False))
    return F.when(kept, F.concat(same, new)).otherwise(stations)


class EnrichedState:
    """The enriched current state of all crashes, with the readings that it was made from."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64, threshold: float = QUALIFY_THRESHOLD):
        self.spark, self.path, self.threshold = spark, path.rstrip("/"), threshold
        self.table = KeyedTable(spark, f"{self.path}/enriched", order="revision", buckets=buckets)

    def _run_path(self, kind: str, run: int) -> str:
        return f"{self.path}/{kind}/run={run:012d}"

    def _readings(self, upto: int) -> DataFrame:
        """All readings of the committed runs, each with the file that it came from."""
        return self.spark.read.parquet(f"{self.path}/readings").where(F.col("run") <= upto).drop("run")

    def _days(self, run: int, readings: DataFrame):
        days = weather_days(readings, threshold=self.threshold)
        digest = days.df.select("day", F.xxhash64("stations", "means").alias("digest"), F.col("stations.name").alias("names"),
                                F.transform("stations", lambda s: F.xxhash64(s)).alias("entries"))
        digest.write.mode("overwrite").parquet(self._run_path("days", run))
        return days

    def build(self, crashes: DataFrame, readings: DataFrame) -> None:
        """Enrich the newest version of every crash, unless a committed run did so before."""
        if self.table.last_commit() is not None:
            return
        rows = readings.select(F.lit(None).cast("string").alias("batch_file"), *_READING_COLUMNS)
        rows.write.mode("overwrite").parquet(self._run_path("readings", 0))
        latest = latest_versions(crashes, columns=["collision_id", "updated_at", "crash_date", "latitude", "longitude"])
        enriched = enrich(latest, readings, days=self._days(0, self.spark.read.parquet(self._run_path("readings", 0))))
        # All crashes fill all buckets, so the rows need not be read for the buckets that they touch.
        self.table.upsert(enriched.withColumn("revision", F.lit(0).cast("long")), range(self.table.buckets))
        self.table.commit(0)

    def refresh(self, readings: DataFrame) -> int:
        """Take in the ``readings`` of files not seen before; returns the number of crashes rewritten.

        ``readings`` carries ``batch_file``. Files of earlier runs are skipped, so a repeated refresh does nothing.
        """
        last = int(self.table.last_commit()["run"])
        run = last + 1
        known = self._readings(last)
        files = materialize(known.select("batch_file").distinct().filter("batch_file IS NOT NULL"), MAX_BROADCAST_DAYS)
        new = readings.select("batch_file", *_READING_COLUMNS).join(files.for_join(), "batch_file", "left_anti")
        new.write.mode("overwrite").parquet(self._run_path("readings", run))
        if not self.spark.read.parquet(self._run_path("readings", run)).take(1):
            return 0
        days = self._days(run, self._readings(run))
        before, after = (self.spark.read.schema(_DAY_SCHEMA).parquet(self._run_path("days", r)) for r in (last, run))
        size = F.lit(1) + F.coalesce(F.size("added"), F.lit(0)) + F.coalesce(F.size("lost"), F.lit(0))
        touched = materialize(compare_days(before, after), MAX_BROADCAST_DAYS, size)
        values = F.struct("closest_station", *MEASURES, "weather_source")
        stored = (self.table.read().join(touched.for_join(), "crash_date")
                  .select("collision_id", "crash_date", "latitude", "longitude", values.alias("before"), "revision", "added", "lost"))
        # A run that stopped before its commit may have left rows that do not fit the days of the last one.
        search = stations_to_search(F.col("before.closest_station"), F.col("revision") <= last)
        again = enrich(stored, None, days=days, keep=("before",), search=search).withColumn("after", values)
        # Written before filtering: the filter names every measure, and pushed below the enrichment it would repeat
        # the search for the nearest station with each of them.
        again = stage(again.select(*ENRICHED_COLUMNS, weather_differs("before", "after").alias("changed")), "enriched-again")
        changed = again.where("changed").select(*ENRICHED_COLUMNS, F.lit(run).cast("long").alias("revision"))
        counts = self.table.rows_by_bucket(changed)
        if counts:
            self.table.upsert(changed, counts)
        self.table.commit(run)
        return sum(counts.values())

    def read(self) -> DataFrame:
        """The enriched crashes, with the ``revision`` (run) that wrote each last."""
        return self.table.read().select(*ENRICHED_COLUMNS, "revision")
