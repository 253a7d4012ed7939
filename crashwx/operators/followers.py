"""Crashes that followed another one nearby, traced back to the first of each chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashwx.functions.geo import haversine_km
from crashwx.operators.chains import chain_ends
from crashwx.operators.sizing import stage

ONE_MILE_KM = 1.609344


def minute_of(day: str, time: str) -> Column:
    """Minutes since 1970-01-01 of a date and a clock time ``H:MM``; NULL for anything but 0:00 to 23:59."""
    hour, minute = (F.regexp_extract(time, r"^([01]?[0-9]|2[0-3]):([0-5][0-9])$", part) for part in (1, 2))
    return F.when(hour != "", F.unix_date(day).cast("long") * 1440 + hour.cast("int") * 60 + minute.cast("int"))


def secondary_crashes(crashes: DataFrame, minutes: int = 60, max_km: float = ONE_MILE_KM) -> DataFrame:
    """Crashes with an earlier one on their street, at most ``minutes`` before and ``max_km`` away.

    ``crashes`` holds ``collision_id`` (unique), ``street``, ``minute``, ``latitude`` and ``longitude``; rows with
    a NULL take no part. ``primary_id`` is the latest such crash, then the nearest, then the smallest id;
    ``first_id`` is the one that began the chain. The join runs on street and time span, so a street with a tenth
    of all crashes is dealt out over its hours.
    """
    span = F.floor(F.col("minute") / minutes)
    stored = stage(crashes.dropna(), "located-crashes")
    later = stored.withColumn("span", span)
    earlier = (stored.select(*[F.col(c).alias(f"primary_{c}") for c in stored.columns], span.alias("own"))
               .withColumn("primary_span", F.explode(F.array(F.col("own"), F.col("own") + 1))).drop("own"))
    after = F.col("minute") - F.col("primary_minute")
    distance = haversine_km("primary_latitude", "primary_longitude", "latitude", "longitude")
    pairs = later.join(earlier, (F.col("street") == F.col("primary_street")) & (F.col("span") == F.col("primary_span"))
                       & after.between(1, minutes) & (distance <= max_km))
    best = F.min(F.struct(after.alias("minutes"), distance.alias("km"), F.col("primary_collision_id").alias("id")))
    links = stage(pairs.groupBy("collision_id").agg(best.alias("p")).select(
        "collision_id", F.col("p.id").alias("primary_id"), F.col("p.minutes").cast("int").alias("minutes_after"),
        F.col("p.km").alias("distance_km")), "secondary")
    return links.join(chain_ends(links, "collision_id", "primary_id", "first_id"), "collision_id")
