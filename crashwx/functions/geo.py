"""Geographic and calendar predicates and the great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashwx.schema import EARTH_RADIUS_KM, STUDY_BOX, STUDY_WINDOW, Box, DateWindow


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str,
                 lon2: Column | str, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    ``radius * 2 * asin(sqrt(sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)))``. Any NULL coordinate
    gives NULL. The haversine term is clamped to 1 with ``when`` (``least`` would turn a NULL
    into 1 and so into half the earth's circumference).
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    l1, l2 = F.radians(_col(lon1)), F.radians(_col(lon2))
    a = (F.pow(F.sin((p2 - p1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2))
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(radius_km) * 2 * F.asin(F.sqrt(a))


def inside_box(lat: Column | str, lon: Column | str, box: Box = STUDY_BOX) -> Column:
    """:func:`in_box` for filters: plain comparisons, which the file reader can apply (NULL fails)."""
    lat, lon = _col(lat), _col(lon)
    return ((lat > box.lat_min) & (lat < box.lat_max)
            & (lon > box.lon_min) & (lon < box.lon_max))


def inside_window(day: Column | str, window: DateWindow = STUDY_WINDOW) -> Column:
    """:func:`in_window` for filters, as plain comparisons."""
    day = _col(day)
    return (day > F.lit(window.after)) & (day < F.lit(window.before))


def in_box(lat: Column | str, lon: Column | str, box: Box = STUDY_BOX) -> Column:
    """True when the point lies strictly inside ``box``; never NULL (a NULL or NaN fails)."""
    # NaN sorts above every number, so it fails the upper bounds.
    return F.coalesce(inside_box(lat, lon, box), F.lit(False))


def in_window(day: Column | str, window: DateWindow = STUDY_WINDOW) -> Column:
    """True when ``window.after < day < window.before``; never NULL."""
    return F.coalesce(inside_window(day, window), F.lit(False))
