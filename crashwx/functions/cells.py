"""Cubes around the earth's surface, for joins of points within a distance.

A point's place in space (km from the earth's centre) falls into one cube. The straight line between two points
is never longer than the great circle, so every point within a distance lies in a cube that a ball of that radius
touches. This holds everywhere, at the poles and the date line too, with cubes of one size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashwx.schema import EARTH_RADIUS_KM

#: Added to every radius, so that rounding never separates points at exactly the distance asked for.
ROUNDING_KM = 1e-6


def axes(lat: str, lon: str) -> tuple[Column, Column, Column]:
    """The point's place in space, in km from the earth's centre."""
    phi, lam = F.radians(lat), F.radians(lon)
    return (F.lit(EARTH_RADIUS_KM) * F.cos(phi) * F.cos(lam), F.lit(EARTH_RADIUS_KM) * F.cos(phi) * F.sin(lam),
            F.lit(EARTH_RADIUS_KM) * F.sin(phi))


def chord_km(distance_km: float) -> float:
    """Length of the straight line between two points that are ``distance_km`` apart on the surface."""
    return 2 * EARTH_RADIUS_KM * math.sin(distance_km / (2 * EARTH_RADIUS_KM))


def _cube(x: Column, y: Column, z: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"), z.alias("z"))


def cell_of(lat: str, lon: str, size_km: float) -> Column:
    """The cube of edge ``size_km`` that holds the point."""
    return _cube(*[F.floor(axis / size_km) for axis in axes(lat, lon)])


def cells_within(lat: str, lon: str, radius_km: float, size_km: float) -> Column:
    """All cubes that may hold a point within ``radius_km``, as an array; about 3 with cubes four times the radius."""
    reach = radius_km + ROUNDING_KM
    xs, ys, zs = [F.sequence(F.floor((axis - reach) / size_km), F.floor((axis + reach) / size_km))
                  for axis in axes(lat, lon)]
    return F.flatten(F.transform(xs, lambda x: F.flatten(F.transform(
        ys, lambda y: F.transform(zs, lambda z: _cube(x, y, z))))))
