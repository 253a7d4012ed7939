"""Following links from row to row to where they end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwx.operators.sizing import stage


def chain_ends(links: DataFrame, key: str, target: str, end: str = "end") -> DataFrame:
    """For every ``key``, the ``end`` reached by going from ``target`` to ``target`` until one is no key.

    Keys must be unique and links free of cycles. Each pass doubles the steps covered, so a chain of a million
    links takes 20 passes; every pass is stored, and finished keys are still there to jump through.
    """
    ends = stage(links.select(key, F.col(target).alias(end)), "links")
    while True:
        ahead = ends.select(F.col(key).alias("__at"), F.col(end).alias("__next"))
        jumped = stage(ends.join(ahead, F.col(end) == F.col("__at"), "left").select(
            key, F.coalesce("__next", end).alias(end), F.col("__at").isNotNull().alias("__moved")), "links")
        ends = jumped.drop("__moved")
        if jumped.where("__moved").isEmpty():
            return ends
