"""Keys for rows whose own ids may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashwx.operators.sizing import stage


def unused_name(name: str, docs: DataFrame) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def number_rows(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a unique number for each row, in a stored copy so that every reader sees the same ones."""
    return stage(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")
