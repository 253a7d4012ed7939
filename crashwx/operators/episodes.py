"""Spells of consecutive days, compared with ordinary days of the same weekdays around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The same weekday, up to four weeks before and after.
CONTROL_OFFSETS = (-28, -21, -14, -7, 7, 14, 21, 28)


def episodes(days: DataFrame, amount: str, offsets: Sequence[int] = CONTROL_OFFSETS) -> DataFrame:
    """Longest runs of calendar days with ``amount`` above 0, with their crashes and those to be expected.

    ``days`` has one row per day: ``obs_date``, ``amount`` and ``crashes``; a day without a row ends a run.
    A day's controls are the days at ``offsets`` that have a row and no amount; ``expected`` adds up the mean
    crashes of each day's controls, and is NULL if a day has none.
    """
    hit = days.where(F.col(amount) > 0)
    ordinary = days.where(F.coalesce(F.col(amount) <= 0, F.lit(True))).select(F.col("obs_date").alias("control"), F.col("crashes").alias("usual"))
    offset = F.explode(F.array(*[F.lit(o) for o in offsets]))
    compared = (hit.withColumn("offset", offset).withColumn("control", F.date_add("obs_date", F.col("offset")))
                .join(ordinary, "control", "left")
                .groupBy("obs_date", amount, "crashes").agg(F.avg("usual").alias("usual")))
    # One row per calendar day at most, so a single window over all of them stays small. Days of one run are as
    # far apart as their numbers.
    number = F.row_number().over(Window.orderBy("obs_date"))
    return (compared.withColumn("run", F.date_sub("obs_date", number)).groupBy("run")
            .agg(F.min("obs_date").alias("first_day"), F.max("obs_date").alias("last_day"), F.count("*").alias("days"),
                 F.sum(amount).alias(amount), F.sum("crashes").alias("crashes"),
                 F.when(F.count("usual") == F.count("*"), F.sum("usual")).alias("expected")).drop("run"))
