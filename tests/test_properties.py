"""Properties of matching, fills and updates over generated inputs."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashwx.functions.geo import haversine_km
from crashwx.operators.cleaning import clean_sentinel, clean_zero_fill
from crashwx.plans.enrich import enrich
from crashwx.schema import MEASURES

DAYS = [dt.date(2020, 1, d) for d in range(1, 5)]
lat = st.floats(40.01, 40.99, allow_nan=False)
lon = st.floats(-74.49, -73.01, allow_nan=False)
value = st.one_of(st.none(), st.sampled_from([0.0, 0.25, 1.0, 30.0, 55.5]))
station = st.tuples(st.sampled_from(["A", "B", "C", "D"]), st.sampled_from(DAYS), lat, lon,
                    value, value, value, value)
crash = st.tuples(st.integers(1, 50), st.one_of(st.none(), st.sampled_from(DAYS)),
                  st.one_of(st.none(), lat), st.one_of(st.none(), lon))
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
READING_SCHEMA = ("station_name string, obs_date date, latitude double, longitude double, "
                  + ", ".join(f"{m} double" for m in MEASURES))


def _readings(spark, rows):
    full = []
    for name, day, la, lo, p, s, mx, mn in rows:
        v = dict.fromkeys(MEASURES)
        v.update(precipitation=p, snowfall=s, max_temp=mx, min_temp=mn)
        full.append((name, day, la, lo, *[v[m] for m in MEASURES]))
    return spark.createDataFrame(full, READING_SCHEMA)


def key(row):
    return tuple((x is None, str(x)) for x in row)


def _crashes(spark, rows):
    return spark.createDataFrame(rows, "collision_id long, crash_date date, latitude double, "
                                       "longitude double")


@SETTINGS
@given(st.lists(station, min_size=1, max_size=12), st.lists(crash, min_size=1, max_size=15))
def test_chosen_station_is_nearest_and_rows_are_kept(spark, stations, crashes):
    out = enrich(_crashes(spark, crashes), _readings(spark, stations), threshold=0.0).collect()
    assert len(out) == len(crashes)
    for r in out:
        if r["closest_station"] is None:
            continue
        same_day = [(s[0], s[2], s[3]) for s in stations if s[1] == r["crash_date"]]
        dists = {}
        for name, la, lo in same_day:
            d = _km(r["latitude"], r["longitude"], la, lo)
            dists[name] = min(d, dists.get(name, math.inf))
        best = min(dists.values())
        assert math.isclose(dists[r["closest_station"]], best, rel_tol=1e-12, abs_tol=1e-12)
        assert r["closest_station"] == min(n for n, d in dists.items()
                                           if math.isclose(d, best, rel_tol=1e-12, abs_tol=1e-12))


def _km(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2)
    return 6371.0 * 2 * math.asin(math.sqrt(min(x, 1.0)))


@SETTINGS
@given(st.lists(station, min_size=1, max_size=12), st.lists(crash, min_size=1, max_size=15))
def test_result_does_not_depend_on_input_order(spark, stations, crashes):
    a = enrich(_crashes(spark, crashes), _readings(spark, stations), threshold=0.0)
    b = enrich(_crashes(spark, crashes[::-1]).repartition(3),
               _readings(spark, stations[::-1]).repartition(2), threshold=0.0)
    assert sorted(a.collect(), key=key) == sorted(b.collect(), key=key)


@SETTINGS
@given(st.lists(station, min_size=1, max_size=12))
def test_cleaning_is_idempotent(spark, stations):
    df = _readings(spark, stations)
    for clean in (clean_zero_fill, clean_sentinel):
        once = clean(df)
        twice = clean(once)
        assert sorted(once.collect(), key=key) == sorted(twice.collect(), key=key)


@SETTINGS
@given(st.lists(st.tuples(lat, lon, lat, lon), min_size=1, max_size=20))
def test_distance_is_symmetric(spark, pairs):
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    rows = df.select(haversine_km("a", "b", "c", "d").alias("x"),
                     haversine_km("c", "d", "a", "b").alias("y")).collect()
    assert all(math.isclose(r["x"], r["y"], rel_tol=1e-12, abs_tol=1e-9) for r in rows)
