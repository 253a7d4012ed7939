"""Running values over long sequences of rows, and joins with very frequent keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Steps of the leading order column that one task handles at once.
BLOCK = 10_000
#: Rows of a key from which on its facts are broadcast instead of shuffled.
FREQUENT = 1_000_000
_FIRST = -(2**62)

#: How to combine values over rows, and the results of two runs of rows.
SUM = (F.sum, add)
XOR = (F.bit_xor, Column.bitwiseXOR)


def running(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
            values: dict[str, tuple[tuple[Callable, Callable], Column]]) -> DataFrame:
    """Add a column for each of ``values``: its combination over the key's rows up to this one.

    The rows of a key are cut into blocks of ``BLOCK`` steps of the first ``order`` column (a whole number;
    null comes first), and only the totals of blocks meet in one task, so a key may hold any share of all rows.
    """
    rows = rows.withColumn("block", F.coalesce(F.floor(F.col(order[0]) / BLOCK), F.lit(_FIRST)))
    own = (Window.partitionBy(*keys, "block").orderBy(*order)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    past = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy(*keys, "block").agg(*[how(value).alias(f"{name}_before")
                                                 for name, ((how, _), value) in values.items()])
    earlier = earlier.select(*keys, "block", *[how(f"{name}_before").over(past).alias(f"{name}_before")
                                               for name, ((how, _), _) in values.items()])
    earlier = earlier.filter(F.col(f"{next(iter(values))}_before").isNotNull())
    here = rows.select("*", *[how(value).over(own).alias(name) for name, ((how, _), value) in values.items()])
    for name, ((_, both), _) in values.items():
        here = here.withColumnRenamed(name, f"{name}_here")
    joined = here.join(earlier, [*keys, "block"], "left")
    return joined.select(*[c for c in rows.columns if c != "block"], *[
        both(F.col(f"{name}_here"), F.coalesce(f"{name}_before", F.lit(0))).alias(name)
        for name, ((_, both), _) in values.items()])


def join_weighted(rows: DataFrame, facts: DataFrame, keys: Sequence[str], weight: str,
                  frequent: int = FREQUENT) -> DataFrame:
    """Join ``rows`` with the one fact of their key, without gathering the rows of a frequent key in one task.

    ``weight`` says how many rows have the key. Fewer facts than rows / ``frequent`` are frequent, so those
    are broadcast and the rest is shuffled.
    """
    keys = list(keys)
    heavy = F.broadcast(facts.filter(F.col(weight) >= frequent))
    light = facts.filter(F.col(weight) < frequent)
    return (rows.join(heavy, keys)
            .unionByName(rows.join(heavy.select(keys), keys, "left_anti").join(light, keys)))
