"""Generic per-group selections and orderings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwx.functions.nulls import is_missing


def argmin(df: DataFrame, keys: Sequence[str], label: str, by: str) -> DataFrame:
    """Per group of ``keys``: the ``label`` with the smallest ``by`` (ties to the smaller label).

    Rows whose ``by`` is NULL or NaN never win; a group without any usable row is absent. The
    minimum of ``struct(by, label)`` is combined map-side before the shuffle.
    """
    best = (df.where(~is_missing(by)).groupBy(*keys)
            .agg(F.min(F.struct(F.col(by).alias("by"), F.col(label).alias("label")))
                 .alias("__m")))
    return best.select(*keys, F.col("__m.label").alias(label), F.col("__m.by").alias(by))


def sort_by_date(df: DataFrame, date: str, *tie_break: str) -> DataFrame:
    """Rows ordered by ``date`` with missing dates last, then by ``tie_break`` columns.

    A distributed range-partitioned sort; use it where order is part of the output, such as an
    exported file.
    """
    return df.orderBy(F.asc_nulls_last(date), *[F.asc(c) for c in tie_break])


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL`` aligned by column name; absent columns become NULL and repeats stay."""
    if not frames:
        raise ValueError("nothing to stack: no input tables")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
