"""Weather at a place from several stations around it, weighted by inverse squared distance.

Works on the day's candidate list of :func:`crashwx.operators.spatial.day_candidates`. Every measure has its own
stations: those that reported it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from crashwx.operators.day_search import column, distances_km, neighbourhoods, points, search_by_day, within_reach
from crashwx.operators.sizing import Materialized, spread
from crashwx.operators.spatial import candidate_terms, hoisted_point, term_km

#: Points closer than this stand at the event's own place.
SAME_PLACE_KM = 0.001


def nearest_points(terms: Column, stations: Column, value: str, count: int, without: Column | None = None) -> Column:
    """The ``count`` nearest distinct points that hold ``value``, as ``struct(term, name, value, lat, lon)``.

    ``terms`` are the :func:`candidate_terms` of ``stations``. Ties go to the smaller name, then the smaller
    value. Stations named ``without`` are left out.
    """
    def usable(term):
        found = F.get(stations, term["idx"])[value].isNotNull()
        return found if without is None else found & (term["name"] != without)

    def point(term):
        station = F.get(stations, term["idx"])
        return F.struct(term["term"].alias("term"), term["name"].alias("name"), station[value].alias("value"),
                        station["lat"].alias("lat"), station["lon"].alias("lon"))

    return F.slice(F.array_sort(F.array_distinct(F.transform(F.filter(terms, usable), point))), 1, count)


def weighted_value(points: Column) -> Column:
    """The mean of the points' values with weights 1/d²; points at the event's own place decide alone.

    Lies between the smallest and the largest value; NULL without points.
    """
    zero = F.lit(0.0)
    here = F.filter(points, lambda p: term_km(p["term"]) <= SAME_PLACE_KM)
    mean_here = F.aggregate(here, zero, lambda s, p: s + p["value"]) / F.size(here)
    sums = F.aggregate(points, F.struct(zero.alias("v"), zero.alias("w")), lambda s, p: F.struct(
        (s["v"] + p["value"] / F.pow(term_km(p["term"]), 2)).alias("v"),
        (s["w"] + 1 / F.pow(term_km(p["term"]), 2)).alias("w")), lambda s: s["v"] / s["w"])
    values = F.transform(points, lambda p: p["value"])
    found = F.when(F.size(here) > 0, mean_here).when(F.size(points) > 0, sums)
    return F.when(found.isNotNull(), F.greatest(F.array_min(values), F.least(F.array_max(values), found)))


def weighted_means(km: np.ndarray, values: np.ndarray) -> np.ndarray:
    """:func:`weighted_value` of many places at once, one per row, from the distances and values of their points."""
    here = km <= SAME_PLACE_KM
    weights = np.where(here.any(axis=1, keepdims=True), here, 1 / np.maximum(km, SAME_PLACE_KM) ** 2)
    return np.clip((weights * values).sum(axis=1) / weights.sum(axis=1), values.min(axis=1), values.max(axis=1))


def interpolate(events: DataFrame, days: Materialized, measures: Sequence[str], date: str = "crash_date",
                lat: str = "latitude", lon: str = "longitude", count: int = 4) -> DataFrame:
    """Add an estimate of every measure from the ``count`` nearest stations that reported it on the event's day."""
    readings = days.df.select("day", F.inline("stations")).select("day", "name", "lat", "lon", *measures)
    kept = events.columns

    def search(group: pa.Table, stations: pa.Table) -> pa.Table:
        places = points(column(group, lat), column(group, lon))
        name = np.unique(stations["name"].to_numpy(), return_inverse=True)[1]
        estimates = np.full((len(measures), len(group)), np.nan)
        reported = []
        for measure in measures:
            rows = np.column_stack([name, *[column(stations, c) for c in (measure, "lat", "lon")]])
            # Each point once, by name and value, which is how ties are decided.
            rows = np.unique(rows[~np.isnan(rows[:, 1])], axis=0)
            reported.append((points(rows[:, 2], rows[:, 3]), rows[:, 1]))
        for block, centre, radius in neighbourhoods(places):
            for estimate, (at, values) in zip(estimates, reported):
                if len(values):
                    near = within_reach(distances_km(centre, at)[0], radius, count)
                    km = distances_km(places[block], at[near])
                    first = np.argsort(km, axis=1, kind="stable")[:, :count]
                    estimate[block] = weighted_means(np.take_along_axis(km, first, axis=1), values[near][first])
        group = group.select(kept)
        for measure, estimate in zip(measures, estimates):
            group = group.append_column(measure, pa.array(estimate, from_pandas=True))
        return group

    schema = StructType([*events.schema.fields, *[StructField(m, DoubleType()) for m in measures]])
    return search_by_day(events, readings, search, schema, date)


def withheld_errors(days: DataFrame, measures: Sequence[str], count: int = 4) -> DataFrame:
    """Withhold every reading in turn, estimate it from the day's other stations, and report the errors.

    Returns a row for each measure and method (``nearest``, ``interpolated``, ``daily_mean``): the number of
    ``readings`` tested, ``mean_error`` and ``rms_error``. Work grows with the square of a day's stations.
    """
    def distinct_points(m):
        return F.array_distinct(F.transform(F.filter("stations", lambda s: s[m].isNotNull()), lambda s: F.struct(
            *[s[c].alias(c) for c in ("name", "lat", "lon", "rlat", "rlon", "clat")], s[m].alias("value"))))

    rows = days.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), distinct_points(m).alias("points"))
                                           for m in measures])).alias("day")).select("day.*")
    tests = (spread(rows).select("measure", "points", F.explode("points").alias("held"))
             .withColumns({f"__{c}": F.col(f"held.{c}") for c in ("rlat", "rlon", "clat")})
             .withColumn("terms", candidate_terms(F.col("points"))))
    name = F.col("held.name")
    others = F.filter("points", lambda p: p["name"] != name)
    tests = tests.select("measure", F.col("held.value").alias("value"),
                         nearest_points(F.col("terms"), F.col("points"), "value", count, name).alias("near"),
                         (F.aggregate(others, F.lit(0.0), lambda s, p: s + p["value"]) / F.nullif(F.size(others), F.lit(0)))
                         .alias("mean")).where(F.size("near") > 0)
    methods = {"nearest": F.get("near", F.lit(0))["value"], "interpolated": weighted_value(F.col("near")), "daily_mean": F.col("mean")}
    errors = tests.select("measure", F.explode(F.array(*[
        F.struct(F.lit(method).alias("method"), (estimate - F.col("value")).alias("error"))
        for method, estimate in methods.items()])).alias("test"))
    return errors.groupBy("measure", "test.method").agg(
        F.count("*").alias("readings"), F.avg(F.abs("test.error")).alias("mean_error"),
        F.sqrt(F.avg(F.pow("test.error", F.lit(2)))).alias("rms_error"))
