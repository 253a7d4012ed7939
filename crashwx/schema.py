"""Shared names, bounds and defaults of the enrichment model."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# The 14 daily weather measures carried from a station reading onto a crash, in output order.
MEASURES: tuple[str, ...] = (
    "precipitation", "snowfall", "snow_depth", "avg_temp", "max_temp", "min_temp",
    "fog", "heavy_fog", "thunder", "sleet", "hail", "glaze_rime", "smoke_haze", "high_winds",
)

# Temperature measures (degrees F); their missing-value default is -99 instead of 0.
TEMPERATURES: tuple[str, ...] = ("avg_temp", "max_temp", "min_temp")

# Measures a station row must carry to count as complete when scoring station completeness.
REQUIRED: tuple[str, ...] = ("precipitation", "snowfall", "max_temp", "min_temp")

# Measures reported as conditions: present on a crash or day when the value is above 0.
CONDITIONS: tuple[str, ...] = tuple(m for m in MEASURES if m not in TEMPERATURES)

# Sentinel written for a missing temperature by the default fills.
TEMPERATURE_DEFAULT = -99.0

# Mean earth radius in km used by the great-circle distance.
EARTH_RADIUS_KM = 6371.0

# Completeness a station needs to serve as a weather source (the method notes also use 0.95).
QUALIFY_THRESHOLD = 0.9

# 15 miles in km: the radius within which every crash is claimed to lie from its station.
FIFTEEN_MILES_KM = 24.14016

# Crash columns, in the order of the delivered records.
CRASH_COLUMNS: tuple[str, ...] = (
    "collision_id", "crash_date", "crash_time", "borough", "zip_code", "latitude", "longitude",
    "on_street", "cross_street", "persons_injured", "persons_killed", "vehicle_types",
    "contributing_factors", "updated_at",
)

# Station-day columns, in stored order.
READING_COLUMNS: tuple[str, ...] = (
    "station_id", "station_name", "obs_date", "latitude", "longitude", "elevation", *MEASURES,
)

# Columns of an enriched crash.
ENRICHED_COLUMNS: tuple[str, ...] = (
    "collision_id", "crash_date", "latitude", "longitude", "closest_station", *MEASURES,
    "weather_source",
)


@dataclass(frozen=True)
class DateWindow:
    """Open date interval ``after < d < before``; both bounds strict."""

    after: _dt.date = _dt.date(2012, 12, 31)
    before: _dt.date = _dt.date(2024, 1, 1)

    @property
    def first_day(self) -> _dt.date:
        return self.after + _dt.timedelta(days=1)

    @property
    def last_day(self) -> _dt.date:
        return self.before - _dt.timedelta(days=1)


@dataclass(frozen=True)
class Box:
    """Open latitude/longitude rectangle; all four comparisons strict."""

    lat_min: float = 40.0
    lat_max: float = 41.0
    lon_min: float = -74.5
    lon_max: float = -73.0


STUDY_WINDOW = DateWindow()
STUDY_BOX = Box()

# Weather-source labels of an enriched crash, in the order the rules are tried.
SOURCE_STATION = "station"
SOURCE_DAILY_MEAN = "daily_mean"
SOURCE_DEFAULT = "default"
SOURCE_NONE = "none"

# Source codes of the downloaded station CSV files mapped to reading columns.
SOURCE_CODES: dict[str, str] = {
    "STATION": "station_id",
    "NAME": "station_name",
    "LATITUDE": "latitude",
    "LONGITUDE": "longitude",
    "ELEVATION": "elevation",
    "PRCP": "precipitation",
    "SNOW": "snowfall",
    "SNWD": "snow_depth",
    "TAVG": "avg_temp",
    "TMAX": "max_temp",
    "TMIN": "min_temp",
    "WT01": "fog",
    "WT02": "heavy_fog",
    "WT03": "thunder",
    "WT04": "sleet",
    "WT05": "hail",
    "WT06": "glaze_rime",
    "WT08": "smoke_haze",
    "WT11": "high_winds",
}

# Header codes whose values are text; every other code holds a decimal number.
TEXT_CODES: tuple[str, ...] = ("STATION", "NAME", "DATE")

# All header codes of a batch file, in the order of the combined output.
BATCH_CODES: tuple[str, ...] = (
    "STATION", "NAME", "LATITUDE", "LONGITUDE", "ELEVATION", "DATE", "PRCP", "SNOW", "SNWD",
    "TAVG", "TMAX", "TMIN", "WT01", "WT02", "WT03", "WT04", "WT05", "WT06", "WT08", "WT11",
)

# Field tokens that mean a missing value in a batch file.
MISSING_TOKENS: tuple[str, ...] = ("", "NA", "NULL")
