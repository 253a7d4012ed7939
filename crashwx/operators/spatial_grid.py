"""Grid-pruned nearest-station matching for large station networks.

Each day's candidate stations are also bucketed into square grid cells. A crash first looks only
at the stations in its own cell and the 8 around it; any station outside that block is at least
``bound`` km away, so a block result within ``bound`` (plus the accepted ``tolerance``) is
final, and only the rare crash without one falls back to the full list of the day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashwx.operators.sizing import materialize, spread
from crashwx.operators.spatial import MAX_BROADCAST_CANDIDATES, hoisted_point, with_nearest
from crashwx.schema import EARTH_RADIUS_KM

_SPAN = 1_000_000  # cell-key stride: longitude cell indices stay far below this


def _cell_key(lat: Column, lon: Column, cell_deg: float, di: int = 0, dj: int = 0) -> Column:
    ci = F.floor(lat / cell_deg).cast("long") + di
    cj = F.floor(lon / cell_deg).cast("long") + dj
    return ci * _SPAN + cj


def grid_day_table(readings: DataFrame, cell_deg: float, name: str = "station_name",
                   day: str = "obs_date") -> DataFrame:
    """One row per day: the full candidate list and a map from grid cell to its candidates."""
    usable = readings.where(F.col(name).isNotNull() & F.col("latitude").isNotNull()
                            & F.col("longitude").isNotNull() & ~F.isnan("latitude")
                            & ~F.isnan("longitude"))
    entry = F.struct(F.col(name).alias("name"), F.col("latitude").alias("lat"),
                     F.col("longitude").alias("lon"), F.radians("latitude").alias("rlat"),
                     F.radians("longitude").alias("rlon"),
                     F.cos(F.radians("latitude")).alias("clat"))
    per_cell = (usable.groupBy(F.col(day).alias("day"),
                               _cell_key(F.col("latitude"), F.col("longitude"),
                                         cell_deg).alias("cell"))
                .agg(F.array_sort(F.collect_set(entry)).alias("members")))
    return (per_cell.groupBy("day")
            .agg(F.map_from_entries(F.collect_list(F.struct("cell", "members"))).alias("cells"),
                 F.flatten(F.collect_list("members")).alias("stations")))


def block_bound_km(lat: Column, cell_deg: float) -> Column:
    """Least distance from a point to any point outside the 3x3 block of cells around it."""
    c = math.radians(cell_deg)
    phi = F.radians(F.abs(lat))
    by_lat = F.lit(EARTH_RADIUS_KM * c)
    cos_far = F.greatest(F.cos(phi + F.lit(c)), F.lit(0.0))
    by_lon = F.lit(EARTH_RADIUS_KM * 2) * F.asin(F.sqrt(F.cos(phi) * cos_far) * math.sin(c / 2))
    return F.least(by_lat, by_lon)


def approx_nearest(events: DataFrame, readings: DataFrame, cell_deg: float = 0.1,
                   tolerance_km: float = 0.5, date: str = "crash_date", lat: str = "latitude",
                   lon: str = "longitude", out: str = "nearest") -> DataFrame:
    """Adds ``out`` = struct(distance_km, name) of a same-day station within ``tolerance_km`` of
    the nearest one (the block search returns the exact nearest whenever it is final)."""
    days = materialize(grid_day_table(readings, cell_deg), MAX_BROADCAST_CANDIDATES,
                       F.size("stations"))
    element = days.df.schema["cells"].dataType.valueType
    joined = spread(events).join(days.for_join().withColumnRenamed("day", "__day"),
                         F.col(date) == F.col("__day"), "left")
    la, lo = F.col(lat), F.col(lon)
    empty = F.array().cast(element)
    block = F.flatten(F.array(*[
        F.coalesce(F.try_element_at(F.col("cells"), _cell_key(la, lo, cell_deg, di, dj)), empty)
        for di in (-1, 0, 1) for dj in (-1, 0, 1)]))
    usable = F.col("stations").isNotNull() & la.isNotNull() & lo.isNotNull()
    joined = with_nearest(hoisted_point(joined, lat, lon), block, "__near", usable)
    near = F.col("__near")
    final = near.isNotNull() & (near["distance_km"] <= block_bound_km(la, cell_deg)
                                + F.lit(tolerance_km))
    joined = with_nearest(joined, F.col("stations"), "__full", usable & ~final)
    result = F.when(final, near).otherwise(F.col("__full"))
    return joined.withColumn(out, result).drop("__day", "cells", "stations", "__near", "__full",
                                               "__rlat", "__rlon", "__clat")
