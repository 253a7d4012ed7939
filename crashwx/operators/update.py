"""Update-by-key semantics of ``UPDATE ... FROM ... JOIN`` as left joins.

Unmatched target rows survive unchanged, a matched NULL overwrites the old value, and the target's
row count never changes: a source with repeated keys is first reduced to one whole row per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row_per_key(source: DataFrame, keys: Sequence[str], order: str | None = None,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Reduce ``source`` to one whole row per key: the row with the greatest ``order``.

    Without ``order`` the greatest row by value wins, which is deterministic. Runs as a map-side
    combined aggregation.
    """
    cols = [c for c in (columns or source.columns) if c not in keys]
    head = [F.col(order).alias("__o")] if order else []
    packed = F.struct(*head, *[F.col(c) for c in cols])
    return (source.groupBy(*keys).agg(F.max(packed).alias("__v"))
            .select(*keys, *[F.col(f"__v.{c}").alias(c) for c in cols]))


def update_from(target: DataFrame, source: DataFrame, on: Sequence[str],
                assign: Mapping[str, str], where: Column | None = None,
                source_unique: bool = False, order: str | None = None,
                broadcast: bool = False) -> DataFrame:
    """Set ``target[t] = source[s]`` for each ``t: s`` in ``assign`` on rows matched by ``on``.

    ``where`` restricts which target rows may be updated. An assigned column absent from the
    target is created (NULL where not updated).
    """
    src = source if source_unique else one_row_per_key(source, on, order,
                                                       list(assign.values()))
    src = src.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(on)],
                     *[F.col(s).alias(f"__s_{t}") for t, s in assign.items()],
                     F.lit(True).alias("__matched"))
    if broadcast:
        src = F.broadcast(src)
    cond = None
    for i, k in enumerate(on):
        c = target[k] == src[f"__k{i}"]
        cond = c if cond is None else cond & c
    joined = target.join(src, cond, "left")
    hit = F.coalesce(F.col("__matched"), F.lit(False))
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    updates = {}
    for t in assign:
        old = F.col(t) if t in target.columns else F.lit(None)
        updates[t] = F.when(hit, F.col(f"__s_{t}")).otherwise(old)
    drop = [f"__k{i}" for i in range(len(on))] + [f"__s_{t}" for t in assign] + ["__matched"]
    return joined.withColumns(updates).drop(*drop)


def latest_assignments(assignments: DataFrame, key: str = "collision_id",
                       order: str = "matched_at", label: str = "closest_station") -> DataFrame:
    """One assignment per key: the row with the greatest ``order`` (its label may be NULL)."""
    return one_row_per_key(assignments, [key], order, [label])
