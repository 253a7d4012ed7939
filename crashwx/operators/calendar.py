"""Calendar spines: one row per day, bounded by the span asked for, never by the data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def calendar_days(spark: SparkSession, first: dt.date, last: dt.date,
                  name: str = "day") -> DataFrame:
    """Every day from ``first`` to ``last`` inclusive."""
    n = (last - first).days + 1
    return spark.range(n).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))
