"""Reducing versioned records to their current state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "collision_id", order: str = "updated_at",
                    columns: Sequence[str] | None = None, within: Sequence[str] = (),
                    tasks: int = 1) -> DataFrame:
    """One row per ``key``: the whole row with the greatest ``order``.

    Implemented as ``max(struct(order, *rest))`` per key, so ties on ``order`` resolve to the same
    whole row however the input is partitioned, and an older version can never win.

    Rows move to their key's task before anything is sorted. Nearly every key has a single row, so combining
    rows before the move would sort all of a scan's rows in memory and save next to nothing.

    ``within`` names columns that follow from the key, and rows come out ordered by them. The last one is the number
    of a row's task, below ``tasks``. Dealt out by its hash, several numbers would meet in one task, which then sorts
    all of their rows at once, while others stay empty.

    ``tasks`` is the least number of tasks that rows are dealt to. A task sorts its rows in memory, so it should
    grow with the input.
    """
    cols = list(columns) if columns is not None else df.columns
    rest = [c for c in cols if c not in (key, order, *within)]
    packed = F.struct(F.col(order).alias("__order"), *[F.col(c) for c in rest])
    dealt = df.select(key, order, *rest, *within)
    if within:
        dealt = dealt.repartitionById(tasks, F.col(within[-1]))
    else:
        # Without a number, Spark takes its usual one and merges small tasks.
        number = [tasks] if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
        dealt = dealt.repartition(*number, key)
    latest = dealt.groupBy(*within, key).agg(F.max(packed).alias("__v"))
    return latest.select(
        *[F.col(c) if c in (key, *within) else
          (F.col("__v.__order").alias(order) if c == order else F.col(f"__v.{c}").alias(c))
          for c in cols])
