"""Street spellings, chains and distance cells against plain Python. All rows are made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from crashwx.functions.cells import cell_of, cells_within
from crashwx.functions.geo import haversine_km
from crashwx.operators.chains import chain_ends
from crashwx.operators.followers import minute_of, secondary_crashes
from crashwx.operators.neighbours import level_shifts, neighbour_differences, outliers
from crashwx.operators.street_names import group_misspellings, one_edit_apart


def edits(word, letters="abc"):
    """All words one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}) - {word}


def test_one_edit_apart_equals_all_edits(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(60)]
    pairs = spark.createDataFrame([(a, b) for a in words for b in words], "a string, b string")
    for a, b, found in pairs.select("a", "b", one_edit_apart(F.col("a"), F.col("b"))).collect():
        assert found == (b in edits(a)), (a, b)


def test_misspellings_follow_to_the_last_name(spark):
    streets = [("MADISON AVENUE", 1000), ("MADISSON AVENUE", 100), ("MADISSOON AVENUE", 10), ("MADISON AVENEU", 101),
               ("MAIDSON AVENUE", 3), ("MADISON STREET", 2), ("EAST STREET", 900), ("WEST STREET", 1), ("STREET", 1),
               ("ROUTE1234", 500), ("ROUTE1235", 1), ("É" * 5, 1), ("É" * 6, 10), ("x" * 3000, 1)]
    found = {r.street: (r.street_group, r.group_crashes)
             for r in group_misspellings(spark.createDataFrame(streets, "street string, crashes long")).collect()}
    madison = {name for name, (group, _) in found.items() if group == "MADISON AVENUE"}
    assert madison == {"MADISON AVENUE", "MADISSON AVENUE", "MADISSOON AVENUE", "MAIDSON AVENUE"}
    assert found["MADISON AVENUE"][1] == 1113
    assert found["MADISON AVENEU"] == ("MADISON AVENEU", 101)  # a tenth of the crashes is not enough
    assert found["É" * 5] == ("É" * 6, 11)
    assert all(found[name][0] == name for name in ("EAST STREET", "WEST STREET", "ROUTE1235", "STREET", "x" * 3000))
    assert len(found) == len(streets)


def test_chains_of_any_length_and_none(spark):
    links = spark.range(1, 1001).select("id", (F.col("id") - 1).alias("to"))
    assert {r.end for r in chain_ends(links, "id", "to").collect()} == {0}
    assert chain_ends(links.limit(0), "id", "to").isEmpty()


def test_cells_hold_every_point_within_the_radius(spark):
    rng = random.Random(3)
    rows = []
    for lat, lon in [(40.7, -74.0), (89.95, 10.0), (-12.0, 179.99), (0.0, 0.0)] * 40:
        turn, km = rng.uniform(0, 2 * math.pi), rng.uniform(0, 9.9)
        dlat = math.degrees(km / 6371) * math.cos(turn)
        dlon = math.degrees(km / 6371) * math.sin(turn) / max(math.cos(math.radians(lat)), 1e-3)
        rows.append((lat, lon, lat + dlat, (lon + dlon + 180) % 360 - 180))
    points = spark.createDataFrame(rows, "a double, b double, lat double, lon double")
    near = points.where(haversine_km("a", "b", "lat", "lon") <= 10)
    assert near.count() > 100
    assert near.where(~F.array_contains(cells_within("a", "b", 10, 40), cell_of("lat", "lon", 40))).isEmpty()


@pytest.fixture(scope="module")
def readings(spark):
    """Six stations over 120 days: one steps up by 4 degrees on day 70, another has one reading typed wrongly."""
    rng = random.Random(5)
    rows = []
    for day in range(120):
        weather = rng.uniform(20, 80)
        for k in range(6):
            value = weather + k + rng.gauss(0, 0.5) + (4 if k == 2 and day >= 70 else 0)
            rows.append((f"S{k}", dt.date(2020, 1, 1) + dt.timedelta(day), 40.5 + k / 100, -74.0,
                         value + (30 if (k, day) == (4, 33) else 0)))
    rows += [(None, rows[0][1], 40.5, -74.0, 1.0), ("S0", rows[0][1], None, -74.0, 1.0), ("far", rows[0][1], 45.0, -74.0, 1.0),
             ("S0", rows[0][1], 40.5, -74.0, float("nan")), *rows[:50]]
    return spark.createDataFrame(rows, "station_name string, obs_date date, latitude double, longitude double, t double")


def test_planted_outlier_and_shift_are_found(readings):
    differences = neighbour_differences(readings, ["t"])
    worst = outliers(differences).orderBy(F.desc("score")).first()
    assert (worst.station_name, worst.obs_date) == ("S4", dt.date(2020, 2, 3))
    shifts = {r.station_name: r for r in level_shifts(differences).collect()}
    assert set(shifts) == {f"S{k}" for k in range(6)}
    assert shifts["S2"].shift_date == dt.date(2020, 3, 11) and shifts["S2"].shift == pytest.approx(4, abs=0.7)
    assert max(shifts.values(), key=lambda r: r.statistic).station_name == "S2"
    assert outliers(neighbour_differences(readings.limit(0), ["t"])).isEmpty()


def test_secondary_crashes_across_midnight_and_ties(spark):
    day, night = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    rows = [(1, "A", day, "23:10", 40.5, -74.0), (2, "A", day, "23:59", 40.5, -74.0), (3, "A", night, "0:59", 40.5, -74.0),
            (4, "A", night, "0:59", 40.5, -74.0), (5, "A", night, "1:10", 40.6, -74.0), (6, "B", day, "23:30", 40.5, -74.0),
            (7, "A", night, "24:00", 40.5, -74.0), (8, None, day, "23:20", 40.5, -74.0), (9, "A", night, "1:59", 40.5, -74.0)]
    table = spark.createDataFrame(rows, "collision_id long, street string, d date, t string, latitude double, longitude double")
    found = secondary_crashes(table.withColumn("minute", minute_of("d", "t")).drop("d", "t")).collect()
    assert {(r.collision_id, r.primary_id, r.minutes_after, r.first_id) for r in found} == {
        (2, 1, 49, 1), (3, 2, 60, 1), (4, 2, 60, 1), (9, 3, 60, 1)}
