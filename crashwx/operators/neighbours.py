"""Checks of station readings against the stations around: single outliers and lasting shifts.

A station's own climate cancels out in the difference between its reading and the median of its neighbours' on
the same day. What remains is noise, entry errors, and steps where the station moved or changed its instrument.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashwx.functions.cells import axes, cell_of, cells_within, chord_km
from crashwx.functions.nulls import is_missing

#: Turns a median absolute deviation into the scale of a standard deviation.
NORMAL_SCALE = 0.6745
#: Differences of readings closer than this are equal; readings have one decimal place.
SAME_VALUE = 1e-9
SERIES = ("station_name", "measure")


def sorted_median(ordered: Column) -> Column:
    """The median of a sorted array that holds no NULL; the mean of the middle two for an even number."""
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def neighbour_differences(readings: DataFrame, measures: Sequence[str], radius_km: float = 50.0,
                          min_neighbours: int = 3) -> DataFrame:
    """Each distinct reading with its ``difference`` to the median of its ``neighbours`` of that day.

    Neighbours are other names' readings within ``radius_km``; readings with fewer than ``min_neighbours`` have
    no row, nor have those without name, day, position or value. A reading is copied to the few cells that its
    radius touches, so a task holds one day's stations of one area, however many stations there are in all.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    points = (readings.where(F.col("station_name").isNotNull() & F.col("obs_date").isNotNull()
                             & ~is_missing("latitude") & ~is_missing("longitude"))
              .select("station_name", "obs_date", "latitude", "longitude", F.explode(values).alias("v"))
              .select("station_name", "obs_date", "latitude", "longitude", "v.*")
              .where(~is_missing("value")).distinct())
    size_km = 4 * radius_km
    place = [axis.alias(name) for name, axis in zip("xyz", axes("latitude", "longitude"))]
    point = F.struct("station_name", "value", *place,
                     (F.col("cell") == cell_of("latitude", "longitude", size_km)).alias("home"))
    areas = (points.withColumn("cell", F.explode(cells_within("latitude", "longitude", radius_km, size_km)))
             .groupBy("obs_date", "measure", "cell").agg(F.collect_list(point).alias("points")))

    def is_neighbour(other: Column) -> Column:
        # Straight lines compare as great circles do, without a sine for each pair.
        dx, dy, dz = (other[axis] - F.col(f"p.{axis}") for axis in "xyz")
        return (dx * dx + dy * dy + dz * dz <= chord_km(radius_km) ** 2) & (other["station_name"] != F.col("p.station_name"))

    around = F.sort_array(F.transform(F.filter("points", is_neighbour), lambda other: other["value"]))
    found = (areas.select("*", F.explode(F.filter("points", lambda p: p["home"])).alias("p"))
             .select("obs_date", "measure", "p.station_name", "p.value", around.alias("around")))
    # The size test is part of the result, since a filter on it would scan the neighbours twice.
    difference = F.when(F.size("around") >= min_neighbours, F.col("value") - sorted_median(F.col("around")))
    return (found.select("station_name", "obs_date", "measure", "value",
                         F.size("around").cast("long").alias("neighbours"), difference.alias("difference")))


def outliers(differences: DataFrame, min_score: float = 3.5) -> DataFrame:
    """Readings whose difference lies far from their station's usual one, by a score that outliers don't move.

    ``score`` is 0.6745 times the distance from the series' median difference, over the median of such distances.
    A series with more than half its differences equal has no spread, and no outliers.
    """
    series = Window.partitionBy(*SERIES)
    away = F.abs(F.col("difference") - F.col("centre"))
    return (differences.where("difference IS NOT NULL")
            .withColumn("centre", F.median("difference").over(series)).withColumn("away", away)
            .withColumn("spread", F.median("away").over(series)).where(F.col("spread") > SAME_VALUE)
            .withColumn("score", NORMAL_SCALE * F.col("away") / F.col("spread")).where(F.col("score") > min_score)
            .select("station_name", "obs_date", "measure", "value", "neighbours", "difference", "score"))


def level_shifts(differences: DataFrame) -> DataFrame:
    """The most likely day on which each series of differences moved to another level.

    Every split of the standardised series into two parts is scored by how far their means lie from zero (the
    standard normal homogeneity test). Running sums score all splits in one pass over a station's days. Series
    of equal values have no row.
    """
    series = Window.partitionBy(*SERIES)
    so_far = series.orderBy("obs_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = differences.where("difference IS NOT NULL").groupBy(*SERIES, "obs_date").agg(F.avg("difference").alias("d"))
    splits = (daily.withColumns({"days": F.count("d").over(series), "mean": F.avg("d").over(series),
                                 "deviation": F.stddev_samp("d").over(series),
                                 "range": F.max("d").over(series) - F.min("d").over(series)})
              .where(F.col("range") > SAME_VALUE)
              .withColumns({"i": F.count("d").over(so_far), "sum": F.sum(F.col("d") - F.col("mean")).over(so_far),
                            "shift_date": F.lead("obs_date").over(series.orderBy("obs_date"))})
              .where("shift_date IS NOT NULL"))
    # Deviations from the mean add up to zero, so the second part's sum is the first one's with the other sign.
    rest = F.col("days") - F.col("i")
    score = F.pow(F.col("sum") / F.col("deviation"), 2) * (1 / F.col("i") + 1 / rest)
    scored = (splits.withColumn("score", score).withColumn("statistic", F.max("score").over(series))
              .where(F.col("score") >= F.col("statistic") - SAME_VALUE)
              .withColumn("shift", -F.col("sum") / rest - F.col("sum") / F.col("i")))
    first = F.min(F.struct("shift_date", "shift", "days", "statistic")).alias("s")
    return scored.groupBy(*SERIES).agg(first).select(*SERIES, "s.days", "s.shift_date", "s.shift", "s.statistic")
