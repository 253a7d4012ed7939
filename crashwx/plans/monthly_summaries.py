"""One small summary of the crash records of each month, from which trailing figures are combined.

A summary holds the exact number of records, a sketch of their distinct street corners and one of their delays.
Sketches merge without loss, so new and late records are added to their month without reading old ones again, and
twelve months combine into a year.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashwx.operators.reports import street
from crashwx.plans.keyed_table import path_exists

#: Distinct counts from 2^14 registers are off by about 0.8 %.
CORNER_REGISTERS = 14
#: Quantiles from sketches of this size are off by about 0.3 % of the ranks.
DELAY_ITEMS = 1000
DAY_MICROS = 86_400_000_000


def corner() -> Column:
    """The two streets of a record in either order; NULL if one is missing or both are the same."""
    a, b = street("on_street"), street("cross_street")
    return F.when(a != b, F.concat_ws("\n", F.least(a, b), F.greatest(a, b)))


class MonthlySummaries:
    """Summaries stored at ``path``, a new complete table for each run that brings new records.

    A run is one folder that counts once it is written in full, so a stopped run changes nothing. The table has
    one row per month; older tables stay, unread, until the owner clears them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _runs(self) -> list[str]:
        """Names of the complete tables, oldest first."""
        if not path_exists(self.spark, self.path):
            return []
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = sorted(entry.getPath().getName() for entry in fs.listStatus(folder))
        return [name for name in names if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS")]

    def read(self) -> DataFrame:
        """The current summaries: ``month``, ``records``, ``corners``, ``delays``, ``newest``."""
        return self.spark.read.parquet(f"{self.path}/{self._runs()[-1]}")

    def add(self, records: DataFrame) -> bool:
        """Summarise the records published after those already summarised; False if there are none.

        The newest publication time seen is stored with the summaries and filters the scan of the next run.
        Records without a crash date have no month. Those without a publication time count in the first run
        only, since nothing tells later whether they are new.
        """
        runs = self._runs()
        if runs:
            newest = self.read().agg(F.max("newest")).first()[0]
            records = records.where(F.col("updated_at") > F.lit(newest)) if newest else records.limit(0)
        delay = (F.unix_micros("updated_at") - F.unix_date("crash_date").cast("long") * DAY_MICROS) / DAY_MICROS
        fresh = (records.where("crash_date IS NOT NULL").groupBy(F.trunc("crash_date", "month").alias("month"))
                 .agg(F.count("*").alias("records"), F.hll_sketch_agg(corner(), CORNER_REGISTERS).alias("corners"),
                      F.kll_sketch_agg_double(delay, DELAY_ITEMS).alias("delays"), F.max("updated_at").alias("newest")))
        target = f"{self.path}/{len(runs):08d}-{uuid.uuid4().hex}"
        if not runs:
            fresh.write.parquet(target)
            return True
        fresh = fresh.persist()
        try:
            if fresh.isEmpty():
                return False
            combine(self.read().unionByName(fresh), "month").write.parquet(target)
            return True
        finally:
            fresh.unpersist()


def combine(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge all summaries of each key into one."""
    return summaries.groupBy(*keys).agg(
        F.sum("records").alias("records"), F.hll_union_agg("corners").alias("corners"),
        F.kll_merge_agg_double("delays", DELAY_ITEMS).alias("delays"), F.max("newest").alias("newest"))


def trailing(summaries: DataFrame, months: int = 12) -> DataFrame:
    """For each month with records, the figures of that month and the ``months - 1`` before it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    reaching = summaries.withColumn("ahead", ahead).withColumn("month", F.add_months("month", F.col("ahead")))
    own = summaries.select("month")
    merged = combine(reaching.join(own, "month", "left_semi"), "month")
    known = F.kll_sketch_get_n_double("delays") > 0

    def delay(share: float) -> Column:
        return F.when(known, F.kll_sketch_get_quantile_double("delays", F.lit(share)))

    return merged.select("month", "records", F.hll_sketch_estimate("corners").alias("corners"),
                         delay(0.5).alias("delay_p50"), delay(0.9).alias("delay_p90"))
