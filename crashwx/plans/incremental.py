"""Incremental maintenance of the current-state crash table and the enriched crash table.

Both keep a :class:`KeyedTable` keyed by ``collision_id`` in which a newer ``updated_at`` wins.

* :func:`merge_daily_batches` applies load batches (the rows published on one UTC day) in day
  order. Upserts are associative, so one run may apply several pending days in a single merge;
  the run's commit names every day it applied and a restart skips them.
* :func:`enrich_increment` takes the rows published after the last committed high-water mark,
  enriches them and upserts the result; the commit records the new high-water mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashwx.plans.enrich import enrich
from crashwx.plans.keyed_table import KeyedTable
from crashwx.schema import ENRICHED_COLUMNS

_EPOCH = dt.date(1970, 1, 1)


def publish_day(ts: str = "updated_at"):
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_add(F.lit(_EPOCH), F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def merge_daily_batches(table: KeyedTable, records: DataFrame, days: list[dt.date],
                        run: int | None = None) -> list[str]:
    """Upsert the load batches of ``days`` that no committed run has applied yet.

    Returns the names of the batches applied. ``days`` must be in order; a rerun of applied
    batches changes nothing.
    """
    done = table.applied_batches()
    todo = [d.isoformat() for d in days if d.isoformat() not in done]
    if not todo:
        return []
    # The plain range reaches the reader, which then skips files and row groups of other days.
    first, last = (dt.datetime.combine(dt.date.fromisoformat(d), dt.time(), dt.timezone.utc) for d in (todo[0], todo[-1]))
    batch = records.where((F.col("updated_at") >= F.lit(first)) & (F.col("updated_at") < F.lit(last + dt.timedelta(days=1)))
                          & publish_day().isin([dt.date.fromisoformat(d) for d in todo]))
    table.upsert(batch)
    table.commit(table.next_run() if run is None else run, batches=todo)
    return todo


def enrich_increment(table: KeyedTable, records: DataFrame, readings: DataFrame,
                     upto=None, commit: bool = True, **enrich_options) -> int:
    """Enrich the records published after the last commit (up to ``upto``) and upsert them.

    Returns the run number used. With ``commit=False`` the data is written but the run is not
    recorded, as when a job stops before its commit; the next run redoes the same rows.
    """
    last = table.last_commit()
    rows = records
    if last is not None and last["high_water"] is not None:
        rows = rows.where(F.col("updated_at") > F.lit(last["high_water"]))
    if upto is not None:
        rows = rows.where(F.col("updated_at") <= F.lit(upto))
    run = table.next_run()
    high = rows.agg(F.max("updated_at")).first()[0]
    if high is None:
        return run
    rows = rows.select("collision_id", "updated_at", "crash_date", "latitude", "longitude")
    enriched = enrich(rows, readings, keep=("updated_at",), **enrich_options)
    table.upsert(enriched.select(*ENRICHED_COLUMNS, "updated_at"))
    if commit:
        table.commit(run, high_water=high)
    return run


def read_enriched(table: KeyedTable) -> DataFrame:
    return table.read().select(*ENRICHED_COLUMNS)


def publish_days(spark: SparkSession, records: DataFrame) -> list[dt.date]:
    """The distinct UTC publication days of ``records``, in order (one date per day)."""
    return [r[0] for r in records.select(publish_day().alias("d")).distinct()
            .orderBy("d").collect()]
