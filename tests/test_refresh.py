"""Refreshing stored enriched crashes. All crashes and readings are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from crashwx.operators.sizing import stage
from crashwx.plans import refresh
from crashwx.plans.enrich import enrich
from crashwx.plans.refresh import EnrichedState, compare_days, stations_to_search, weather_differs
from crashwx.schema import ENRICHED_COLUMNS, MEASURES
from crashwx.sources.sinks import replace_changed_partitions

DAYS = [dt.date(2020, 3, d) for d in range(1, 11)]


def readings_of(spark, rows):
    """Rows of (file, station, day, latitude, value); a value of None leaves the required measures out."""
    columns = ["batch_file", "station_name", "obs_date", "latitude", "longitude", *MEASURES]
    full = [(file, name, day, lat, None if lat is None else -74.0, *[value] * len(MEASURES))
            for file, name, day, lat, value in rows]
    return spark.createDataFrame(full, ", ".join(
        f"{c} {'string' if c in ('batch_file', 'station_name') else 'date' if c == 'obs_date' else 'double'}" for c in columns))


def crashes_of(spark):
    rows = [(i, DAYS[i % 10], lat, -74.0 if lat else None, dt.datetime(2020, 4, 1))
            for i, lat in enumerate([40.5, 40.9, None, 0.0] * 10)]
    return spark.createDataFrame(rows, "collision_id long, crash_date date, latitude double, longitude double, updated_at timestamp")


def values(df):
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.select(*ENRICHED_COLUMNS).collect()}


def test_refresh_equals_a_full_rebuild(spark, scratch):
    base = readings_of(spark, [(None, "A", day, 40.5, 1.0) for day in DAYS] + [(None, "B", day, 40.9, 2.0) for day in DAYS])
    crashes = crashes_of(spark)
    state = EnrichedState(spark, f"{scratch}/state", buckets=4)
    state.build(crashes, base)
    assert values(state.read()) == values(enrich(crashes, base))

    nearer = readings_of(spark, [("one.csv", "C", DAYS[3], 40.88, 5.0), ("one.csv", "D", DAYS[4], None, 7.0)])
    changed = state.refresh(nearer)
    assert values(state.read()) == values(enrich(crashes, base.unionByName(nearer)))
    touched = {row.crash_date for row in state.read().where("revision = 1").collect()}
    assert 0 < changed < 40 and touched <= {DAYS[3], DAYS[4]}
    assert state.refresh(nearer) == 0 and state.read().where("revision > 1").count() == 0

    # Five incomplete rows cost station B its place, on all of its days.
    gaps = readings_of(spark, [("two.csv", "B", dt.date(2021, 1, d), 40.9, None) for d in range(1, 6)])
    assert EnrichedState(spark, f"{scratch}/state").refresh(gaps) > 0
    found = EnrichedState(spark, f"{scratch}/state").read()
    assert values(found) == values(enrich(crashes, base.unionByName(nearer).unionByName(gaps)))
    assert found.where("closest_station = 'B'").count() == 0


def test_a_run_that_stopped_before_its_commit_is_redone(spark, scratch, monkeypatch):
    base = readings_of(spark, [(None, "A", day, 40.5, 1.0) for day in DAYS])
    more = readings_of(spark, [("one.csv", "C", day, 40.88, 5.0) for day in DAYS])
    state = EnrichedState(spark, f"{scratch}/state", buckets=2)
    state.build(crashes_of(spark), base)
    with monkeypatch.context() as stopped:
        stopped.setattr(state.table, "commit", lambda run: None)
        state.refresh(more)
    state.refresh(more)
    assert values(state.read()) == values(enrich(crashes_of(spark), base.unionByName(more)))
    assert state.refresh(more) == 0


def test_only_changed_years_are_written(spark, scratch):
    path = f"{scratch}/years"
    first = spark.createDataFrame([(1, 0.5, 2015), (2, None, 2016), (3, 1.0, None), (4, 2.0, 2017)], "id long, v double, y int")
    assert replace_changed_partitions(first, path, "y") == [2015, 2016, 2017, None]
    before = {f: os.stat(f"{path}/y=2017/{f}").st_mtime_ns for f in os.listdir(f"{path}/y=2017")}
    moved = first.withColumn("y", F.when(F.col("id") == 1, 2016).when(F.col("id") == 3, 2015).otherwise(F.col("y")))
    assert replace_changed_partitions(moved, path, "y") == [2015, 2016, None]
    stored = spark.read.parquet(path).select("id", "v", "y")
    assert sorted(map(tuple, stored.collect())) == [(1, 0.5, 2016), (2, None, 2016), (3, 1.0, 2015), (4, 2.0, 2017)]
    assert before == {f: os.stat(f"{path}/y=2017/{f}").st_mtime_ns for f in os.listdir(f"{path}/y=2017")}
    assert replace_changed_partitions(moved, path, "y") == []


def test_a_refresh_searches_the_stations_once(spark, scratch, monkeypatch):
    base = readings_of(spark, [(None, "A", day, 40.5, 1.0) for day in DAYS])
    state = EnrichedState(spark, f"{scratch}/state", buckets=2)
    state.build(crashes_of(spark), base)
    searches = []

    def counted(df, *name):
        searches.append(df._jdf.queryExecution().optimizedPlan().toString().count("array_min("))
        return stage(df, *name)

    monkeypatch.setattr(refresh, "stage", counted)
    assert state.refresh(readings_of(spark, [("one.csv", "C", day, 40.88, 5.0) for day in DAYS])) > 0
    assert searches == [1]


def test_only_new_stations_and_the_nearest_so_far_are_searched(spark):
    schema = "day date, digest long, names array<string>, entries array<long>"
    before = spark.createDataFrame([(DAYS[0], 1, ["A", "B", "D"], [10, 20, 40]), (DAYS[1], 1, ["A"], [10]), (DAYS[2], 1, ["A"], [10]),
                                    (DAYS[3], 1, None, None), (None, 1, ["A"], [10])], schema)
    after = spark.createDataFrame([(DAYS[0], 2, ["A", "A", "B", "C"], [10, 11, 20, 30]), (DAYS[1], 1, ["A"], [10]),
                                   (DAYS[3], 2, ["A"], [10]), (DAYS[4], 2, ["A"], [10]), (None, 2, ["A"], [11])], schema)
    days = {row.crash_date: (row.added, row.lost) for row in compare_days(before, after).collect()}
    assert days.pop(DAYS[0]) == ([1, 3], ["D"])
    # A day that is gone, one stored without entries, and a new one.
    assert {day: added for day, (added, _) in days.items()} == {DAYS[2]: None, DAYS[3]: None, DAYS[4]: None}

    stations = "array(named_struct('name', 'A', 'v', 1), named_struct('name', 'A', 'v', 2), named_struct('name', 'B', 'v', 3), named_struct('name', 'C', 'v', 4))"
    rows = spark.createDataFrame([("B", True), ("A", True), ("D", True), (None, True), ("B", False)], "nearest string, known boolean")
    rows = rows.selectExpr("*", f"{stations} AS stations", "array(1, 3) AS added", "array('D') AS lost")
    found = [[s.v for s in row[0]] for row in rows.select(stations_to_search(F.col("nearest"), F.col("known"))).collect()]
    assert found == [[3, 2, 4], [1, 2, 2, 4], [1, 2, 3, 4], [2, 4], [1, 2, 3, 4]]


def test_weather_differs_by_station_source_or_any_measure(spark):
    def differs(old, new):
        sides = [F.struct(F.lit(name).cast("string").alias("closest_station"), F.lit(source).alias("weather_source"),
                          *[F.lit(value if m == "hail" else 1.0).cast("double").alias(m) for m in MEASURES]).alias(side)
                 for side, (name, source, value) in (("before", old), ("after", new))]
        return spark.range(1).select(*sides).select(weather_differs("before", "after")).first()[0]

    same = ("A", "station", 1.0)
    assert not differs(same, ("A", "station", 1.0 + 1e-12)) and not differs((None, "none", None), (None, "none", None))
    for other in (("B", "station", 1.0), (None, "station", 1.0), ("A", "default", 1.0), ("A", "station", 1.1), ("A", "station", None)):
        assert differs(same, other) and differs(other, same)
