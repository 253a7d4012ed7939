"""Interpolated weather against numpy, on the stored odd rows' kind of readings. All rows are made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from crashwx.operators.interpolation import interpolate, withheld_errors
from crashwx.operators.spatial import day_candidates, materialize_days

DAYS = [dt.date(2020, 1, d) for d in range(1, 5)]


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 6371 * 2 * math.asin(math.sqrt(h))


def estimate(place, points):
    """Of (name, lat, lon, value) points: nearest value, interpolated value and plain mean."""
    near = sorted((km(place, p[1:3]), p[0], p[3]) for p in points)[:4]
    here = [v for d, _, v in near if d <= 0.001]
    weights = [] if here else [1 / d**2 for d, _, _ in near]
    value = float(np.mean(here)) if here else float(np.average([v for _, _, v in near], weights=weights))
    return near[0][2], value, float(np.mean([p[3] for p in points]))


@pytest.fixture(scope="module")
def readings():
    rng = random.Random(4)
    rows = [(f"S{k}", DAYS[k % 3], 40 + rng.random(), -74 + rng.random() / 2, rng.choice([None, rng.uniform(0, 90)]),
             float(rng.randrange(60))) for k in range(60)]
    rows += [("S1", DAYS[1], 40.5, -73.9, 7.0, 3.0), ("twin", DAYS[1], 40.5, -73.9, 9.0, 4.0), ("lone", DAYS[3], 40.2, -73.9, 1.0, None)]
    return rows + rows[:9]


def days_of(spark, readings):
    table = spark.createDataFrame(readings, "station_name string, obs_date date, latitude double, longitude double, a double, b double")
    return materialize_days(day_candidates(table, carry=("a", "b")))


def test_interpolation_equals_numpy(spark, readings):
    rng = random.Random(8)
    places = [(40 + rng.random(), -74 + rng.random() / 2) for _ in range(40)] + [(40.5, -73.9)] * 4
    events = [(i, (DAYS + [dt.date(2021, 1, 1)])[i % 5] if i < 40 else DAYS[1], *place) for i, place in enumerate(places)]
    table = spark.createDataFrame(events, "id long, crash_date date, latitude double, longitude double")
    found = {row.id: row for row in interpolate(table, days_of(spark, readings), ("a", "b")).collect()}
    assert len(found) == len(events)
    for i, day, *place in events:
        for column, name in ((4, "a"), (5, "b")):
            points = {(*r[:1], *r[2:4], r[column]) for r in readings if r[1] == day and r[column] is not None}
            expected = estimate(place, points)[1] if points else None
            assert found[i][name] == (pytest.approx(expected, rel=1e-6) if points else None)


def test_withheld_readings(spark, readings):
    errors = {}
    for column, measure in ((4, "a"), (5, "b")):
        points = {(r[1], *r[:1], *r[2:4], r[column]) for r in readings if r[column] is not None}
        for day, name, lat, lon, value in points:
            others = [p[1:] for p in points if p[0] == day and p[1] != name]
            if others:
                for method, guess in zip(("nearest", "interpolated", "daily_mean"), estimate((lat, lon), others)):
                    errors.setdefault((measure, method), []).append(guess - value)
    found = withheld_errors(days_of(spark, readings).df, ("a", "b")).collect()
    assert {(r.measure, r.method): r.readings for r in found} == {key: len(e) for key, e in errors.items()}
    for r in found:
        error = np.array(errors[r.measure, r.method])
        assert (r.mean_error, r.rms_error) == pytest.approx((np.abs(error).mean(), np.sqrt((error**2).mean())), rel=1e-6)


def test_events_without_place_day_or_stations_stay(spark):
    days = materialize_days(day_candidates(spark.createDataFrame(
        [("A", DAYS[0], 40.1, -73.9, 3.0), ("A", None, 40.1, -73.9, 8.0)],
        "station_name string, obs_date date, latitude double, longitude double, a double"), carry=("a",)))
    events = [(1, DAYS[0], 40.2, -73.8), (1, DAYS[0], 40.2, -73.8), (2, DAYS[0], None, -73.8), (3, None, 40.2, -73.8), (4, DAYS[1], 40.2, -73.8)]
    table = spark.createDataFrame(events, "id long, crash_date date, latitude double, longitude double")
    found = interpolate(table, days, ("a",))
    # No event goes through the day's whole list of stations.
    assert "lambda" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, found.select("id", "a").collect()), key=str) == [(1, 3.0), (1, 3.0), (2, None), (3, None), (4, None)]
