"""Trailing figures from stored summaries against exact ones over all records."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashwx.plans.monthly_summaries import MonthlySummaries, trailing
from crashwx.sources import tables


def exact(records):
    """Per month: records, distinct corners and sorted delays of the month and the eleven before it."""
    def fold(text):
        return " ".join((text or "").split()).upper()

    months = {}
    for r in records:
        if r.crash_date:
            months.setdefault(r.crash_date.year * 12 + r.crash_date.month - 1, []).append(r)
    for month in months:
        rows = [r for m in range(month - 11, month + 1) for r in months.get(m, [])]
        corners = {frozenset((fold(r.on_street), fold(r.cross_street))) for r in rows}
        yield (dt.date(month // 12, month % 12 + 1, 1), len(rows), sum(len(c) == 2 and "" not in c for c in corners),
               np.sort([r.delay for r in rows if r.delay is not None]))


def test_two_runs_stay_within_the_stated_error(spark, sf_dir, scratch):
    crashes = tables.crashes(spark, sf_dir)
    state = MonthlySummaries(spark, os.path.join(scratch, "summaries"))
    assert state.add(crashes.where("updated_at < '2019-05-05'"))
    assert state.add(crashes)
    assert not state.add(crashes)
    found = {r.month: r for r in trailing(state.read()).collect()}
    delay = (F.unix_micros("updated_at") / 86.4e9 - F.unix_date("crash_date")).alias("delay")
    expected = list(exact(crashes.select("crash_date", "on_street", "cross_street", delay).collect()))
    assert len(found) == len(expected)
    for month, records, corners, delays in expected:
        row = found[month]
        assert row.records == records and row.corners == pytest.approx(corners, rel=0.05)
        for share, value in ((0.5, row.delay_p50), (0.9, row.delay_p90)):
            low, high = int((share - 0.01) * records), int(np.ceil((share + 0.01) * records))
            assert delays[max(low, 1) - 1] - 1e-6 <= value <= delays[min(high, records) - 1] + 1e-6


def test_records_without_times_or_streets(spark, scratch):
    # Made-up records.
    rows = [(dt.date(2020, 1, 5), None, "A", "b "), (dt.date(2020, 1, 6), None, " B", "a"), (None, None, "A", "C"),
            (dt.date(2020, 3, 1), None, "A", "a"), (dt.date(2020, 3, 1), None, None, "")]
    table = spark.createDataFrame(rows, "crash_date date, updated_at timestamp, on_street string, cross_street string")
    state = MonthlySummaries(spark, os.path.join(scratch, "summaries"))
    assert state.add(table) and not state.add(table)
    found = trailing(state.read()).orderBy("month").collect()
    assert [tuple(r) for r in found] == [(dt.date(2020, 1, 1), 2, 1, None, None), (dt.date(2020, 3, 1), 4, 1, None, None)]
