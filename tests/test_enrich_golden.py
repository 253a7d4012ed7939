"""Hand-derived enrichment results for every branch of the rules, under both presets.

The stations, readings and crashes below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashwx.plans.enrich import enrich, enrich_with_assignments
from crashwx.schema import MEASURES

D = dt.date
SHOWN = ("precipitation", "avg_temp", "max_temp", "min_temp", "fog")
A = ("A", 40.70, -74.00)
B = ("B", 40.80, -73.80)
READINGS = [  # station, date, precipitation, avg_temp, max_temp, min_temp, fog
    (A, D(2020, 1, 1), 0.5, None, 41.0, 30.0, 1.0),
    (B, D(2020, 1, 1), None, 40.0, 44.0, 36.0, None),
    (B, D(2020, 1, 2), 0.0, None, 80.0, None, None),
    (A, D(2020, 1, 4), 0.0, 0.0, 10.0, -4.0, None),
    (B, D(2020, 1, 4), 0.0, 5.0, 12.0, None, None),
    (A, D(2012, 12, 31), 1.0, 20.0, 25.0, 15.0, None),
]
IN = (40.71, -74.01)
NONE = (None,) * 5
DEF = (0.0, -99.0, -99.0, -99.0, 0.0)
MEAN_0101 = (0.25, 37.75, 42.5, 33.0, 0.5)
CRASHES = [  # id, date, (lat, lon), zero_fill, sentinel, source
    (1, D(2020, 1, 1), IN, (0.5, 35.5, 41.0, 30.0, 1.0), None, "station"),
    (2, D(2020, 1, 2), IN, (0.0, 40.0, 80.0, 0.0, 0.0), (0.0, -99.0, 80.0, -99.0, 0.0), "station"),
    (3, D(2020, 1, 3), IN, DEF, None, "default"),
    (4, D(2020, 1, 3), (40.79, -73.81), DEF, None, "default"),
    (5, D(2020, 1, 1), (None, None), MEAN_0101, None, "daily_mean"),
    (6, D(2020, 1, 1), (0.0, 0.0), DEF, None, "default"),
    (7, D(2020, 1, 1), (42.5, -74.0), NONE, None, "none"),
    (8, D(2020, 1, 1), (41.0, -74.0), NONE, None, "none"),
    (9, D(2020, 1, 1), (40.7, None), NONE, None, "none"),
    (10, D(2012, 12, 31), (None, None), NONE, (1.0, 20.0, 25.0, 15.0, 0.0), "none"),
    (11, D(2012, 12, 31), IN, (1.0, 20.0, 25.0, 15.0, 0.0), None, "station"),
    (12, D(2020, 1, 4), IN, (0.0, 3.0, 10.0, -4.0, 0.0), (0.0, 0.0, 10.0, -4.0, 0.0), "station"),
    (14, None, IN, NONE, None, "none"),
    (15, D(2020, 1, 3), (None, None), DEF, None, "default"),
    (16, D(2020, 1, 4), (None, None), (0.0, 4.0, 11.0, -2.0, 0.0), (0.0, 2.5, 11.0, -51.5, 0.0),
     "daily_mean"),
    (17, D(2024, 1, 1), (0.0, 0.0), NONE, None, "none"),
    (18, D(2024, 1, 1), IN, NONE, None, "none"),
]
STATION_OF = {1: "A", 2: "B", 11: "A", 12: "A"}


def _readings(spark):
    rows = []
    for (name, lat, lon), day, p, avg, mx, mn, fog in READINGS:
        values = dict.fromkeys(MEASURES)
        values.update(precipitation=p, avg_temp=avg, max_temp=mx, min_temp=mn, fog=fog)
        rows.append((name, day, lat, lon, *[values[m] for m in MEASURES]))
    schema = ("station_name string, obs_date date, latitude double, longitude double, "
              + ", ".join(f"{m} double" for m in MEASURES))
    return spark.createDataFrame(rows, schema)


def _crashes(spark, extra=()):
    rows = [(i, d, lat, lon) for i, d, (lat, lon), *_ in list(CRASHES) + list(extra)]
    return spark.createDataFrame(
        rows, "collision_id bigint, crash_date date, latitude double, longitude double")


def _result(df):
    return {r["collision_id"]: r for r in df.collect()}


@pytest.mark.parametrize("preset", ["zero_fill", "sentinel"])
def test_every_rule_branch(spark, preset):
    out = _result(enrich(_crashes(spark), _readings(spark), preset=preset, threshold=0.0))
    assert len(out) == len(CRASHES)
    for i, _, _, zero, sentinel, source in CRASHES:
        expected = zero if preset == "zero_fill" or sentinel is None else sentinel
        if preset == "sentinel" and i == 10:
            source = "daily_mean"
        row = out[i]
        assert tuple(row[m] for m in SHOWN) == expected, (preset, i)
        assert row["weather_source"] == source, (preset, i)
        assert row["closest_station"] == STATION_OF.get(i), (preset, i)


def test_match_file_withheld_row_gets_the_daily_mean(spark):
    """An in-box crash missing from the imported match file falls back to the daily mean."""
    extra = [(13, D(2020, 1, 1), (40.79, -73.81), MEAN_0101, None, "daily_mean")]
    crashes = _crashes(spark, extra)
    matches = spark.createDataFrame(
        [(i, s, dt.datetime(2024, 7, 1)) for i, s in STATION_OF.items()],
        "collision_id bigint, closest_station string, matched_at timestamp")
    out = _result(enrich_with_assignments(crashes, _readings(spark), matches, threshold=0.0))
    for i, _, _, zero, _, source in list(CRASHES) + extra:
        assert tuple(out[i][m] for m in SHOWN) == zero, i
        assert out[i]["weather_source"] == source, i


def test_fresh_match_gives_the_nearest_station_and_keeps_repeats(spark):
    crashes = _crashes(spark, [(13, D(2020, 1, 1), (40.79, -73.81), None, None, None)] * 2)
    out = enrich(crashes, _readings(spark), threshold=0.0).where(F.col("collision_id") == 13)
    rows = out.collect()
    assert len(rows) == 2
    assert all(r["closest_station"] == "B" and r["avg_temp"] == 40.0 for r in rows)
