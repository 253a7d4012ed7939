"""Size-checked broadcasting of small derived tables."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashwx.sources.workspace import fresh_work_path


@dataclass(frozen=True)
class Materialized:
    """A derived table written to the checkpoint folder, with its measured size."""

    df: DataFrame
    rows: int
    units: int
    small: bool

    def for_join(self) -> DataFrame:
        """The table, hinted for broadcast only when its measured size is under the limit."""
        return F.broadcast(self.df) if self.small else self.df


def materialize(df: DataFrame, max_units: int, units: Column | None = None) -> Materialized:
    """Write ``df`` as a table under the checkpoint folder, measure it, decide on broadcasting.

    The written table cuts the lineage (a lost executor re-reads the files instead of
    recomputing the aggregation behind them) and gives an exact size: ``rows`` and the sum of
    ``units`` per row (for example the length of a candidate array). Tables over ``max_units``
    are joined with a shuffle instead, where adaptive execution splits skewed keys.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, "derived")
    df.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    unit_expr = units if units is not None else F.lit(1)
    row = stored.agg(F.count(F.lit(1)).alias("n"), F.sum(unit_expr).alias("u")).first()
    rows, total = int(row["n"]), int(row["u"] or 0)
    return Materialized(stored, rows, total, total <= max_units)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan with fewer partitions than the cluster has cores before CPU-heavy work.

    A large input already arrives in many splits and is returned unchanged (no shuffle); a small
    file read as one split would otherwise leave all but one core idle.
    """
    # Counting the partitions of an aggregated or joined input would run its shuffle, and the query
    # would then run it again; such an input is spread by that shuffle already.
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    if re.search(r"\b(Aggregate|Join|Window|Sort|Repartition|Deduplicate|Distinct)\b", plan):
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def stage(df: DataFrame, name: str = "staged") -> DataFrame:
    """Write ``df`` under the checkpoint folder and return the stored copy.

    For an expensive intermediate read by several later steps: it is computed once, and its
    lineage ends at files that survive the loss of an executor.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
