"""Missing-value helpers: NaN is treated as missing everywhere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """The value, with NaN turned into NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str) -> Column:
    """True for NULL or NaN; never NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def all_present(columns) -> Column:
    """True when every column is neither NULL nor NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(c)
    return cond
