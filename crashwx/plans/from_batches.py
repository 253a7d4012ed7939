"""From downloaded weather files to enriched crashes in one run, through named tables.

Three tables are replaced by every run: the readings of the qualified stations, the station matched
to each crash, and the enriched crashes. Each step reads the tables of the steps before it by name, so
any of them can be inspected, or the run taken up from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashwx.functions.geo import inside_box
from crashwx.operators.spatial import day_candidates, materialize_days, nearest_station
from crashwx.plans.enrich import enrich_with_matches
from crashwx.schema import STUDY_BOX, STUDY_WINDOW, Box, DateWindow
from crashwx.sources.named_tables import save_table

READINGS = "qualified_readings"
MATCHES = "crash_station_matches"
ENRICHED = "enriched_crashes"


def enrich_from_readings(spark: SparkSession, readings: DataFrame, crashes: DataFrame,
                         location: str | None = None, window: DateWindow = STUDY_WINDOW,
                         box: Box = STUDY_BOX) -> DataFrame:
    """Store ``readings``, match ``crashes`` to their stations, enrich them; returns the last table.

    ``location`` is the folder for the three tables (Spark's warehouse without it).
    """
    def save(df: DataFrame, name: str) -> None:
        save_table(df, name, f"{location.rstrip('/')}/{name}" if location else None)

    save(readings, READINGS)
    days = materialize_days(day_candidates(spark.table(READINGS)))
    dated = crashes.where(inside_box("latitude", "longitude", box) & F.col("crash_date").isNotNull())
    matched = nearest_station(dated.select("collision_id", "crash_date", "latitude", "longitude"),
                              days, box=box, matched_only=True)
    save(matched.select("collision_id", "crash_date", "latitude", "longitude",
                        F.col("nearest.name").alias("closest_station")).distinct(), MATCHES)
    # The stored readings are those of qualified stations already.
    save(enrich_with_matches(crashes, spark.table(READINGS), spark.table(MATCHES), threshold=0.0,
                             window=window, box=box), ENRICHED)
    return spark.table(ENRICHED)
