"""Single-table fills of missing measures, expressed as one projection each."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashwx.functions.nulls import is_missing
from crashwx.schema import MEASURES, TEMPERATURE_DEFAULT, TEMPERATURES


def default_values(measures: Sequence[str] = MEASURES,
                   temperatures: Sequence[str] = TEMPERATURES) -> dict[str, float]:
    """-99 for temperatures and 0 for every other measure."""
    return {m: (TEMPERATURE_DEFAULT if m in temperatures else 0.0) for m in measures}


def fill_defaults(df: DataFrame, defaults: Mapping[str, float],
                  where: Column | None = None) -> DataFrame:
    """Replace NULL or NaN in each column with its default, optionally only where ``where`` holds.

    Rows outside ``where`` (including rows where it is NULL) keep their values.
    """
    def filled(c: str, v: float) -> Column:
        missing = is_missing(c)
        cond = missing if where is None else (missing & F.coalesce(where, F.lit(False)))
        return F.when(cond, F.lit(float(v))).otherwise(F.col(c))

    return df.withColumns({c: filled(c, v) for c, v in defaults.items()})


def fill_midpoint(df: DataFrame, target: str = "avg_temp", low: str = "min_temp",
                  high: str = "max_temp", on: str = "zero") -> DataFrame:
    """Derive ``target`` as the midpoint of ``high`` and ``low``.

    ``on="zero"`` replaces a target equal to 0 (whatever the bounds hold, as the update script
    does after zero-filling); ``on="null"`` fills a NULL or NaN target only when both bounds are
    present.
    """
    mid = (F.col(high) + F.col(low)) / 2
    if on == "zero":
        expr = F.when(F.col(target) == 0, mid).otherwise(F.col(target))
    elif on == "null":
        both = ~is_missing(high) & ~is_missing(low)
        expr = F.when(is_missing(target) & both, mid).otherwise(F.col(target))
    else:
        raise ValueError(f"on must be 'zero' or 'null', not {on!r}")
    return df.withColumn(target, expr)


def clean_zero_fill(readings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Missing measures become 0; then a zero average temperature becomes the midpoint."""
    filled = fill_defaults(readings, {m: 0.0 for m in measures})
    return fill_midpoint(filled, on="zero")


def clean_sentinel(readings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Guarded midpoint for a missing average, then -99 for temperatures and 0 for the rest."""
    guarded = fill_midpoint(readings, on="null")
    return fill_defaults(guarded, default_values(measures))


CLEANERS = {"zero_fill": clean_zero_fill, "sentinel": clean_sentinel}


def clean_readings(readings: DataFrame, preset: str = "zero_fill") -> DataFrame:
    """Clean readings with the ``zero_fill`` (update script) or ``sentinel`` (method notes) rule."""
    try:
        return CLEANERS[preset](readings)
    except KeyError:
        raise ValueError(f"unknown preset {preset!r}; use one of {sorted(CLEANERS)}") from None
