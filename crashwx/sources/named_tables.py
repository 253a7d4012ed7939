"""Handing results from one step to the next through tables with names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashwx.sources.sinks import refuse_self_overwrite


def save_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Store ``df`` as the table ``name``, replacing an earlier one, and return the stored table.

    The table lies in Spark's warehouse, or at ``location``. Later steps, or other sessions on the
    same catalog, read it with ``spark.table(name)``.
    """
    writer = df.write.mode("overwrite")
    if location:
        refuse_self_overwrite(df, location)
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
