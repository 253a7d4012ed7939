"""Same-day nearest-station matching.

Readings are few per day (one per reporting station) while crashes are many, so the readings
are grouped into one row per day holding the day's candidate stations as an array. Crashes join
that day table on their date; when the day table is measured small enough it is broadcast and
crashes are matched in the task that scans them, with no shuffle of crash rows. The nearest
candidate is ``array_min`` over ``struct(distance, name, ...)``, so equal distances go to the
smaller name and a crash row never multiplies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashwx.functions.geo import in_box
from crashwx.operators.sizing import Materialized, materialize, spread
from crashwx.schema import EARTH_RADIUS_KM, STUDY_BOX, Box

# Day tables with up to this many candidate entries in all are broadcast: with the 14 measures
# carried an entry takes about 250 bytes in memory, so the limit keeps a broadcast near 125 MB.
MAX_BROADCAST_CANDIDATES = 500_000


def day_candidates(readings: DataFrame, carry: Sequence[str] = (), name: str = "station_name",
                   day: str = "obs_date", lat: str = "latitude", lon: str = "longitude",
                   extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per day: ``day``, ``stations`` = sorted distinct structs of name, position and
    ``carry``.

    Each entry also holds its position in radians and the cosine of its latitude, computed once
    per station-day instead of once per crash. Readings without a usable position can never be
    chosen and are left out of the array (but still feed ``extra_aggs``, such as daily means
    over all of the day's rows).
    """
    usable = (F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
              & F.col(name).isNotNull())
    entry = F.struct(F.col(name).alias("name"), F.col(lat).alias("lat"),
                     F.col(lon).alias("lon"), F.radians(lat).alias("rlat"),
                     F.radians(lon).alias("rlon"), F.cos(F.radians(lat)).alias("clat"),
                     *[F.col(c) for c in carry])
    return (readings.groupBy(F.col(day).alias("day"))
            .agg(F.array_sort(F.collect_set(F.when(usable, entry))).alias("stations"),
                 *extra_aggs))


def materialize_days(days: DataFrame,
                     max_candidates: int = MAX_BROADCAST_CANDIDATES) -> Materialized:
    """Checkpoint the day table and decide from its candidate count whether to broadcast it."""
    return materialize(days, max_candidates, F.size("stations"))


def hoisted_point(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Adds the event's latitude and longitude in radians and its latitude's cosine."""
    return df.withColumns({"__rlat": F.radians(lat), "__rlon": F.radians(lon),
                           "__clat": F.cos(F.radians(lat))})


def _haversine_term(s: Column) -> Column:
    """``sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)`` from the hoisted event point to entry ``s``."""
    return (F.pow(F.sin((s["rlat"] - F.col("__rlat")) / 2), 2)
            + F.col("__clat") * s["clat"] * F.pow(F.sin((s["rlon"] - F.col("__rlon")) / 2), 2))


def _km(term: Column) -> Column:
    clamped = F.when(term > 1.0, F.lit(1.0)).otherwise(term)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.asin(F.sqrt(clamped))


def scored(stations: Column) -> Column:
    """Every candidate as ``struct(distance_km, name, idx)`` from the hoisted event point.

    ``radius * 2 * asin(sqrt(sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)))`` in the same
    operation order as :func:`crashwx.functions.geo.haversine_km`, so distances are identical.
    """
    return F.transform(stations, lambda s, i: F.struct(
        _km(_haversine_term(s)).alias("distance_km"), s["name"].alias("name"), i.alias("idx")))


def candidate_terms(stations: Column) -> Column:
    """Every candidate as ``struct(term, name, idx)``: the haversine term, which orders
    candidates exactly as their distance does. Needs :func:`hoisted_point` columns."""
    return F.transform(stations, lambda s, i: F.struct(
        _haversine_term(s).alias("term"), s["name"].alias("name"), i.alias("idx")))


def term_km(term: Column) -> Column:
    """Great-circle km from a haversine term."""
    return _km(term)


def nearest_term(stations: Column) -> Column:
    """The nearest candidate as ``struct(term, name, idx)``, ranked by the haversine term,
    which orders candidates exactly as the distance does (ties to the smaller name, then the
    earlier entry); NULL when there is none. Needs :func:`hoisted_point` columns."""
    return F.array_min(F.transform(stations, lambda s, i: F.struct(
        _haversine_term(s).alias("term"), s["name"].alias("name"), i.alias("idx"))))


def with_nearest(df: DataFrame, stations: Column, out: str,
                 when: Column | None = None) -> DataFrame:
    """Adds ``out`` = ``struct(distance_km, name, idx)`` of the nearest entry of ``stations``.

    The scan over the candidates runs once per row (staged in its own column) and only the
    winner's term is turned into km.
    """
    term = nearest_term(stations)
    df = df.withColumn("__nt", term if when is None else F.when(when, term))
    best = F.col("__nt")
    return df.withColumn(out, F.when(best.isNotNull(), F.struct(
        _km(best["term"]).alias("distance_km"), best["name"].alias("name"),
        best["idx"].alias("idx")))).drop("__nt")


def has_candidates(stations: Column) -> Column:
    """True when a day's candidate list is present and not empty; never NULL."""
    return F.coalesce(F.size(stations) > 0, F.lit(False))


def entry_at(stations: Column, best: Column) -> Column:
    """The full candidate entry chosen by ``best`` (a struct with ``idx``)."""
    return F.when(best.isNotNull(), F.element_at(stations, best["idx"] + 1))


def places_with(stations: Column, field: str) -> Column:
    """Where in ``stations`` (from 1) the entries with a value of ``field`` stand."""
    return F.array_compact(F.transform(stations, lambda s, i: F.when(s[field].isNotNull(), i + 1)))


def nearest_station(events: DataFrame, days: Materialized | DataFrame,
                    carry: Sequence[str] = (), date: str = "crash_date",
                    lat: str = "latitude", lon: str = "longitude",
                    box: Box | None = STUDY_BOX, out: str = "nearest",
                    matched_only: bool = False) -> DataFrame:
    """Adds ``out`` = nearest same-day candidate struct (``distance_km``, ``name``, ``carry``).

    Only events with a date (and inside ``box`` when one is given) are matched; the others get
    NULL. One output row per input row; duplicate events stay duplicated. ``matched_only``
    keeps just the events that get a station, deciding that from the day's candidate list
    before the scan (a filter on the result would be pushed below it and repeat the scan).
    """
    day_df = days.for_join() if isinstance(days, Materialized) else days
    joined = spread(events).join(day_df.withColumnRenamed("day", "__day"),
                                 F.col(date) == F.col("__day"), "left")
    eligible = F.col(date).isNotNull() & F.col(lat).isNotNull() & F.col(lon).isNotNull()
    if box is not None:
        eligible = eligible & in_box(lat, lon, box)
    if matched_only:
        joined = joined.where(eligible & has_candidates(F.col("stations")))
    joined = with_nearest(hoisted_point(joined, lat, lon), F.col("stations"), "__best", eligible)
    best = F.col("__best")
    picked = entry_at(F.col("stations"), best)
    result = F.when(best.isNotNull(), F.struct(best["distance_km"].alias("distance_km"),
                                                best["name"].alias("name"),
                                                *[picked[c].alias(c) for c in carry]))
    return (joined.withColumn(out, result)
            .drop("__day", "stations", "__best", "__rlat", "__rlon", "__clat"))


def candidate_pairs(events: DataFrame, days: Materialized | DataFrame,
                    date: str = "crash_date", lat: str = "latitude",
                    lon: str = "longitude") -> DataFrame:
    """Every event paired with every candidate of its day, with the distance in km."""
    day_df = days.for_join() if isinstance(days, Materialized) else days
    joined = spread(events).join(day_df.withColumnRenamed("day", "__day"),
                                 F.col(date) == F.col("__day"), "inner")
    pairs = hoisted_point(joined, lat, lon).withColumn("__c", F.explode(scored(F.col("stations"))))
    return (pairs.withColumn("distance_km", F.col("__c.distance_km"))
            .withColumn("station_name", F.col("__c.name"))
            .drop("__day", "stations", "__c", "__rlat", "__rlon", "__clat"))
