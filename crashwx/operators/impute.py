"""Daily all-station means: the fallback weather for crashes without a station."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashwx.functions.geo import inside_window
from crashwx.functions.nulls import nan_to_null
from crashwx.schema import MEASURES, DateWindow


def mean_columns(measures: Sequence[str] = MEASURES, skip_nan: bool = False) -> list[Column]:
    """``avg`` of each measure, named after it; ``skip_nan`` ignores NaN as well as NULL."""
    return [F.avg(nan_to_null(m) if skip_nan else F.col(m)).alias(m) for m in measures]


def daily_means(readings: DataFrame, window: DateWindow | None = None, day: str = "obs_date",
                measures: Sequence[str] = MEASURES, skip_nan: bool = False,
                count_as: str | None = None) -> DataFrame:
    """One row per day with the unweighted mean of each measure over the day's rows.

    Repeated rows count. With ``window``, only days strictly inside it are kept (the filter is
    applied before the aggregation and reaches the scan).
    """
    if window is not None:
        readings = readings.where(inside_window(day, window))
    aggs = mean_columns(measures, skip_nan)
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return readings.groupBy(day).agg(*aggs)
