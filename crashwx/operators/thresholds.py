"""What each completeness threshold costs: stations left, distance to them, and gaps in what they report."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashwx.functions.nulls import all_present, is_missing
from crashwx.operators.day_search import column, distances_km, neighbourhoods, points, search_by_day, within_reach
from crashwx.operators.quality import MAX_BROADCAST_STATIONS, station_completeness
from crashwx.operators.sizing import materialize
from crashwx.schema import FIFTEEN_MILES_KM, REQUIRED


def threshold_tradeoff(crashes: DataFrame, readings: DataFrame, thresholds: Sequence[float],
                       far_km: float = FIFTEEN_MILES_KM) -> DataFrame:
    """One row per threshold, for ``crashes`` with a date and a location.

    The nearest stations are searched once for each threshold, among those complete enough, and each group of
    crashes returns only its counts and the sum of its distances.
    """
    scores = materialize(station_completeness(readings).select("station_name", "completeness"), MAX_BROADCAST_STATIONS)
    whole_day = F.max(all_present(REQUIRED)).over(Window.partitionBy("station_name", "obs_date"))
    known = (readings.where("station_name IS NOT NULL").withColumn("whole_day", whole_day)
             .where(~is_missing("latitude") & ~is_missing("longitude")).join(scores.for_join(), "station_name")
             .select(F.col("obs_date").alias("day"), "station_name", "latitude", "longitude", "completeness", "whole_day")
             .distinct())

    def search(events: pa.Table, stations: pa.Table) -> pa.Table:
        stations = stations.sort_by("station_name")
        places, at = (points(column(t, "latitude"), column(t, "longitude")) for t in (events, stations))
        completeness, whole = column(stations, "completeness"), column(stations, "whole_day") > 0
        enough = [np.flatnonzero(completeness >= t) for t in thresholds]
        found = np.zeros((len(thresholds), 4))
        for block, centre, radius in neighbourhoods(places):
            from_centre = distances_km(centre, at)[0]
            for k, usable in enumerate(enough):
                if len(usable):
                    near = usable[within_reach(from_centre[usable], radius, 1)]
                    km = distances_km(places[block], at[near])
                    # Stations are in the order of their names, and the first of equal distances counts.
                    best = km.argmin(axis=1)
                    km = km[np.arange(len(block)), best]
                    found[k] += len(block), km.sum(), (km > far_km).sum(), (~whole[near[best]]).sum()
        matched, total, beyond, gaps = found.T
        return pa.table({"threshold": np.array(thresholds, float), "crashes": np.full(len(thresholds), len(events)),
                         "matched": matched.astype(int), "km": total, "beyond": beyond.astype(int), "gaps": gaps.astype(int)})

    matches = search_by_day(crashes, known, search, "threshold double, crashes long, matched long, km double, beyond long, gaps long")
    costs = matches.groupBy("threshold").agg(
        F.sum("matched").alias("matched"), F.sum(F.col("crashes") - F.col("matched")).alias("unmatched"),
        (F.sum("km") / F.nullif(F.sum("matched"), F.lit(0))).alias("mean_km"),
        F.sum("beyond").alias("beyond_15_miles"), F.sum("gaps").alias("with_gaps"))
    kept = scores.df.agg(*[F.count_if(F.col("completeness") >= t).alias(f"t{i}") for i, t in enumerate(thresholds)])
    stations = kept.select(F.explode(F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"t{i}").alias("stations"))
                                               for i, t in enumerate(thresholds)])).alias("s")).select("s.*")
    counts = ("matched", "unmatched", "beyond_15_miles", "with_gaps")
    return (stations.join(costs, "threshold", "left").fillna(0, list(counts))
            .select("threshold", "stations", "matched", "unmatched", "mean_km", "beyond_15_miles", "with_gaps"))
