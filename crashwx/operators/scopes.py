"""Scope flags deciding which crashes receive default and daily-mean weather."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashwx.functions.geo import in_box, in_window
from crashwx.schema import STUDY_BOX, STUDY_WINDOW, Box, DateWindow


def missing_location(lat: str = "latitude") -> Column:
    """Latitude NULL or 0 (the longitude is not examined); never NULL."""
    return F.coalesce(F.col(lat).isNull() | (F.col(lat) == 0), F.lit(False))


def fill_scope(date: str = "crash_date", lat: str = "latitude", lon: str = "longitude",
               window: DateWindow = STUDY_WINDOW, box: Box = STUDY_BOX) -> Column:
    """Rows that may receive defaults: in the window and (in the box or without a location)."""
    return in_window(date, window) & (in_box(lat, lon, box) | missing_location(lat))


def impute_scope(no_station: Column, date: str = "crash_date", lat: str = "latitude",
                 lon: str = "longitude", window: DateWindow = STUDY_WINDOW,
                 box: Box = STUDY_BOX) -> Column:
    """Rows that receive daily means: ``(in window and in box and no station) or latitude NULL``.

    The NULL-latitude branch is not limited to the window, as written in the update script.
    """
    return ((in_window(date, window) & in_box(lat, lon, box) & F.coalesce(no_station, F.lit(True)))
            | F.col(lat).isNull())
