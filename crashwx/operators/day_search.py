"""Nearest stations of the day, searched for many events at once.

Events and stations meet by day, in groups of bounded size. Within a group, events that lie close together share
their candidates: a station too far from all of them is never compared with any. The more events a day has, the
closer they lie and the fewer stations each is compared with, so the work grows with the events alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwx.operators.sizing import materialize
from crashwx.schema import EARTH_RADIUS_KM

#: Events of a day that one group holds, about; a day with more is divided.
MAX_EVENTS = 100_000
#: Neighbouring events that share their candidates, at most.
BLOCK = 256
#: Days with more events than a group holds are broadcast up to this number.
MAX_BROADCAST_DAYS = 1_000_000
#: Added to every bound, so that rounding never leaves out a station.
ROUNDING_KM = 1e-6


def search_by_day(events: DataFrame, stations: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
                  schema, date: str = "crash_date") -> DataFrame:
    """The rows that ``search`` returns for the events of each day and all ``stations`` with that ``day``.

    Events without a date, or on a day without stations, meet an empty table.
    """
    large = (events.groupBy(F.col(date).alias("__day")).agg(F.ceil(F.count("*") / MAX_EVENTS).alias("__parts"))
             .where("__parts > 1"))
    large, parts = materialize(large, MAX_BROADCAST_DAYS).for_join(), F.coalesce("__parts", F.lit(1))
    dealt = (events.join(large, F.col(date).eqNullSafe(F.col("__day")), "left")
             .select(*events.columns, (F.monotonically_increasing_id() % parts).alias("__part")))
    copied = (stations.where("day IS NOT NULL").join(large, F.col("day") == F.col("__day"), "left")
              .select(*stations.columns, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("__part")))
    return dealt.groupBy(date, "__part").cogroup(copied.groupBy("day", "__part")).applyInArrow(search, schema)


def column(table: pa.Table, name: str) -> np.ndarray:
    """A numeric column; NULL becomes NaN."""
    return table[name].cast(pa.float64()).to_numpy()


def points(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Places in radians, one per row."""
    return np.radians(np.column_stack([lat, lon]))


def distances_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle km from every place of ``a`` (rows) to every place of ``b`` (columns)."""
    lat, lon = a[:, :1], a[:, 1:]
    term = np.sin((b[:, 0] - lat) / 2) ** 2 + np.cos(lat) * np.cos(b[:, 0]) * np.sin((b[:, 1] - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(term, 1)))


def neighbourhoods(places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """The rows of ``places`` in blocks of neighbours, each with a centre and the distance that holds them all.

    Places are cut into strips by latitude and each strip by longitude. Those without a position are left out.
    """
    rows = np.flatnonzero(np.isfinite(places).all(axis=1))
    if not len(rows):
        return
    cuts = int(np.ceil(np.sqrt(len(rows) / BLOCK)))
    for strip in np.array_split(rows[np.argsort(places[rows, 0])], cuts):
        for block in np.array_split(strip[np.argsort(places[strip, 1])], cuts):
            centre = (places[block].min(axis=0, keepdims=True) + places[block].max(axis=0, keepdims=True)) / 2
            yield block, centre, distances_km(centre, places[block]).max()


def within_reach(from_centre: np.ndarray, radius: float, count: int) -> np.ndarray:
    """Which stations can be among the ``count`` nearest of a place at most ``radius`` km from the centre."""
    if len(from_centre) <= count:
        return np.arange(len(from_centre))
    bound = np.partition(from_centre, count - 1)[count - 1] + 2 * radius + ROUNDING_KM
    return np.flatnonzero(from_centre <= bound)
