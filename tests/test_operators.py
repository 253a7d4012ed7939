"""Single-operator cases: distance, completeness, update-by-key, sinks, approximate jobs, plans."""

import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from crashwx.functions.geo import haversine_km, in_box
from crashwx.jobs import batches, matching, reports, stations
from crashwx.jobs.reference_sql import NEAREST_STATION_MATCH_SQL
from crashwx.operators.crash_records import duplicate_report
from crashwx.operators.quality import station_completeness
from crashwx.operators.update import update_from
from crashwx.plans.enrich import enrich
from crashwx.schema import MEASURES
from crashwx.sources import tables
from crashwx.sources.sinks import write_table


def test_haversine_cases(spark):
    rows = [(0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 1.0), (0.0, 179.5, 0.0, -179.5),
            (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0
    assert math.isclose(got[1], 111.194927, abs_tol=1e-6)
    assert math.isclose(got[2], 111.194927, abs_tol=1e-6)
    assert math.isclose(got[3], 20015.086796, abs_tol=1e-6)
    assert got[4] is None


def test_box_is_strict_and_null_safe(spark):
    df = spark.createDataFrame([(40.5, -74.0), (41.0, -74.0), (None, -74.0), (float("nan"), -74.0)],
                               "lat double, lon double")
    assert [r[0] for r in df.select(in_box("lat", "lon")).collect()] == [True, False, False, False]


def test_completeness_counts_nan_as_missing_and_skips_null_names(spark):
    rows = [("S", 1.0, 1.0, 1.0, 1.0)] * 9 + [("S", 1.0, None, 1.0, 1.0)]
    rows += [("T", float("nan"), 1.0, 1.0, 1.0), ("T", 1.0, None, 1.0, 1.0),
             ("T", 1.0, 1.0, None, 1.0), ("T", 1.0, 1.0, 1.0, None), (None, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "station_name string, precipitation double, snowfall double,"
                                     " max_temp double, min_temp double")
    got = {r["station_name"]: r for r in station_completeness(df).collect()}
    assert set(got) == {"S", "T"}
    assert got["S"]["completeness"] == 0.9 and got["T"]["complete_records"] == 0


def test_update_from_semantics(spark):
    target = spark.createDataFrame([(1, "old"), (2, "old"), (3, "old"), (3, "old")],
                                   "id long, v string")
    source = spark.createDataFrame([(1, None, 1), (2, "x", 1), (2, "y", 2)],
                                   "id long, v string, seq int")
    out = update_from(target, source, ["id"], {"v": "v"}, order="seq")
    assert sorted((r["id"], r["v"]) for r in out.collect()) == [
        (1, None), (2, "y"), (3, "old"), (3, "old")]


def test_sink_refuses_to_overwrite_its_input(spark, scratch):
    path = f"{scratch}/t"
    spark.range(3).write.parquet(path)
    with pytest.raises(ValueError):
        write_table(spark.read.parquet(path), path)
    assert spark.read.parquet(path).count() == 3


def test_enrichment_plan_keeps_crashes_in_place(spark, sf_dir):
    """Crashes are matched where they are scanned: no sort-merge join and no Python."""
    plan = enrich(tables.crashes(spark, sf_dir), tables.station_days(spark, sf_dir)
                  )._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("crashes", "station_days"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def test_approx_nearest_is_within_tolerance(spark, sf_dir):
    exact = _duck(sf_dir, NEAREST_STATION_MATCH_SQL)
    exact = exact[exact["crash_date"].notna()]
    got = matching.approx_nearest_station(spark, sf_dir).toPandas()
    assert len(got) == len(exact)
    key = ["collision_id", "crash_date"]
    e = exact.groupby(key)["distance_km"].apply(lambda s: sorted(s.fillna(-1))).to_dict()
    g = got.groupby(key)["distance_km"].apply(lambda s: sorted(s.fillna(-1))).to_dict()
    e = {(k[0], str(k[1])[:10]): v for k, v in e.items()}
    g = {(k[0], str(k[1])[:10]): v for k, v in g.items()}
    assert e.keys() == g.keys()
    for k in e:
        for a, b in zip(g[k], e[k]):
            assert (a == -1) == (b == -1) and a <= b + 0.5 + 1e-9 and a >= b - 1e-9, k


def test_approx_distinct_streets_within_five_percent(spark, sf_dir):
    got = {r["district"]: r for r in reports.approx_distinct_streets(spark, sf_dir).collect()}
    fold = "upper(regexp_replace(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"
    exact = _duck(sf_dir, f"""
        SELECT CASE WHEN coalesce({fold.format('borough')}, '') = '' THEN 'UNKNOWN'
                    ELSE {fold.format('borough')} END AS district,
               count(DISTINCT {fold.format('on_street')}) AS streets, count(*) AS rows
        FROM crashes WHERE coalesce({fold.format('on_street')}, '') <> '' GROUP BY 1""")
    assert set(got) == set(exact["district"])
    for _, r in exact.iterrows():
        assert got[r["district"]]["rows"] == r["rows"]
        assert abs(got[r["district"]]["streets"] - r["streets"]) <= 0.05 * r["streets"]


def test_distance_percentiles_within_rank_tolerance(spark, sf_dir):
    exact = _duck(sf_dir, NEAREST_STATION_MATCH_SQL)
    exact = exact[exact["closest_station"].notna()]
    exact["year"] = [d.year for d in exact["crash_date"]]
    got = {r["year"]: r for r in matching.match_distance_percentiles(spark, sf_dir).collect()}
    for year, grp in exact.groupby("year"):
        d = np.sort(grp["distance_km"].to_numpy())
        n = len(d)
        r = got[year]
        assert r["matched"] == n and math.isclose(r["mean_km"], d.mean(), rel_tol=1e-9)
        for q, col in ((0.5, "p50_km"), (0.9, "p90_km"), (0.99, "p99_km")):
            target = math.ceil(q * n)
            ranks = np.nonzero(np.isclose(d, r[col], rtol=0, atol=1e-9))[0] + 1
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks), (year, q)


def test_avg_temp_model_matches_least_squares(spark, sf_dir):
    q = stations.keep_qualified_readings(spark, sf_dir).toPandas()
    ok = q[["avg_temp", "max_temp", "min_temp"]].notna().all(axis=1) & (q["avg_temp"] != 0)
    t = q[ok]
    x = np.column_stack([np.ones(len(t)), t["max_temp"], t["min_temp"]])
    a, b, c = np.linalg.lstsq(x, t["avg_temp"].to_numpy(), rcond=None)[0]
    got = stations.avg_temp_model_imputation(spark, sf_dir).toPandas()
    need = q[(q["avg_temp"].isna() | (q["avg_temp"] == 0))
             & q["max_temp"].notna() & q["min_temp"].notna()]
    assert len(got) == len(need)
    pred = a + b * got["max_temp"] + c * got["min_temp"]
    assert np.allclose(got["predicted"], pred, rtol=1e-9, atol=1e-7)


def test_combined_csv_round_trips_the_parsed_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    combined = batches.combine_weather_batches(spark, folder)
    parsed = batches.parse_batch_lines(spark, folder).drop("batch_file", "line_no")
    assert combined.columns == parsed.columns
    assert combined.exceptAll(parsed).count() == 0 and parsed.exceptAll(combined).count() == 0


def test_prepared_readings_keep_only_complete_enough_stations(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    conformed = batches.conform_weather_batches(spark, folder)
    report = station_completeness(conformed).where(F.col("completeness") >= 0.9)
    names = {r[0] for r in report.select("station_name").collect()}
    prepared = batches.prepare_readings(spark, folder)
    assert {r[0] for r in prepared.select("station_name").distinct().collect()} == names
    expected = conformed.where(F.col("station_name").isin(*names))
    assert prepared.exceptAll(expected).count() == 0 and expected.exceptAll(prepared).count() == 0


def test_argmin_skips_missing_and_breaks_ties_by_label(spark):
    from crashwx.operators.groups import argmin
    df = spark.createDataFrame([(1, "b", 2.0), (1, "a", 2.0), (1, "c", float("nan")),
                                (2, "x", None), (3, "z", 5.0), (3, "y", 1.0)],
                               "k int, name string, d double")
    got = {r["k"]: r["name"] for r in argmin(df, ["k"], "name", "d").collect()}
    assert got == {1: "a", 3: "y"}


def test_union_all_aligns_by_name(spark):
    from crashwx.operators.groups import union_all
    a = spark.createDataFrame([(1, 2.0)], "k int, x double")
    b = spark.createDataFrame([(1, 3.0)], "k int, y double")
    out = union_all([a, b, a])
    assert out.columns == ["k", "x", "y"] and out.count() == 3
    with pytest.raises(ValueError):
        union_all([])


def test_date_text_formats_and_strict_mode(spark):
    from crashwx.functions.dates import parse_date_text
    df = spark.createDataFrame([("2020-03-04",), ("2020-03-04 00:00:00.0000000",), ("03/04/2020",),
                                ("3/4/2020",), (None,), ("junk",)], "t string")
    got = [r[0] for r in df.select(parse_date_text("t")).collect()]
    assert [str(d) for d in got[:4]] == ["2020-03-04"] * 4 and got[4] is None and got[5] is None
    with pytest.raises(Exception):
        df.select(parse_date_text("t", strict=True)).collect()
    ok = df.where("t <> 'junk'").select(parse_date_text("t", strict=True)).collect()
    assert len(ok) == 4


def test_read_single_csv_with_missing_tokens(spark, scratch):
    from crashwx.sources.csv_files import read_csv
    # Made-up file: quoting with a doubled quote, and three spellings of a missing number.
    with open(f"{scratch}/w.csv", "w", encoding="utf-8-sig") as f:
        f.write('NAME,PRCP\n"A, ""B""",1.5\nC,\nD,NA\nE,NULL\n')
    df = read_csv(spark, f"{scratch}/w.csv")
    assert df.columns == ["NAME", "PRCP"]
    assert dict(df.dtypes)["PRCP"] == "double"
    assert sorted((r[0], r[1]) for r in df.collect()) == [
        ('A, "B"', 1.5), ("C", None), ("D", None), ("E", None)]


def test_complete_rows_drop_nan_and_null(spark):
    from crashwx.operators.quality import complete_rows
    df = spark.createDataFrame([(1.0, 1.0, 1.0, 1.0), (float("nan"), 1.0, 1.0, 1.0),
                                (1.0, None, 1.0, 1.0)],
                               "precipitation double, snowfall double, max_temp double, "
                               "min_temp double")
    assert complete_rows(df).count() == 1


def test_match_file_is_ordered_by_date_with_missing_dates_last(spark, sf_dir, scratch):
    import csv
    import glob
    out = f"{scratch}/match"
    matching.nearest_station_match(spark, sf_dir, output=out)
    dates = []
    for part in sorted(glob.glob(f"{out}/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as f:
            dates += [r["crash_date"] for r in csv.DictReader(f)]
    present = [d for d in dates if d]
    assert present == sorted(present)
    assert all(d == "" for d in dates[len(present):])
    assert len(dates) == tables.crashes(spark, sf_dir).where(
        in_box("latitude", "longitude")).count()


def test_qualified_stations_rank_best_first(spark, sf_dir):
    rows = stations.qualified_stations(spark, sf_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["completeness"], r["station_name"]) for r in rows]
    assert keys == sorted(keys) and all(r["completeness"] >= 0.9 for r in rows)


@pytest.mark.parametrize("job", ["same_day_candidates", "approx_nearest_station",
                                 "nearest_station_per_measure", "audit_station_assignments"])
def test_matching_jobs_broadcast_the_day_table(spark, sf_dir, job):
    """Crash rows stay where they are scanned: the small day table is broadcast, no pairs are
    formed by a cartesian product and no row goes through Python."""
    df = getattr(matching, job)(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_enrichment_without_broadcast_gives_the_same_rows(spark):
    """Past the broadcast limit the day table is joined with a shuffle; results are unchanged."""
    from tests.compare import assert_same
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    crashes, readings = tables.crashes(spark, folder), tables.station_days(spark, folder)
    small = enrich(crashes, readings).toPandas()
    shuffled = enrich(crashes, readings, max_broadcast=0)
    assert_same(shuffled.toPandas(), small)


def test_duplicate_report_moves_rows_once(spark):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 5, "a"), (1, 6, None), (2, 5, "b")], "collision_id long, updated_at long, note string")
    report = duplicate_report(rows)
    assert [tuple(r) for r in report.collect()] == [(1, 3, 2, 1, 5, 6)]
    assert duplicate_report(rows)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_other_stations_are_searched_only_for_measures_that_the_nearest_lacks(spark, scratch):
    """Going through all stations again for every measure would take most of the time."""
    from datetime import date, timedelta
    day, gaps = date(2020, 1, 1), {"near": ("snowfall", "fog"), "b": ("fog",), "a": ("fog",), "far": ()}
    rows = []
    for n, (name, missing) in enumerate(gaps.items()):
        place = 40.5 + (0.01, 0.1, 0.1, 0.2)[n]
        rows += [(name, day + timedelta(k), place, -74.0, *[None if k == 0 and m in missing else float(n) for m in MEASURES])
                 for k in range(12)]
    spark.createDataFrame(rows, "station_name string, obs_date date, latitude double, longitude double, "
                          + ", ".join(f"{m} double" for m in MEASURES)).write.parquet(f"{scratch}/station_days.parquet")
    spark.createDataFrame([(1, day, 40.5, -74.0), (2, date(2019, 1, 1), 40.5, -74.0)],
                          "collision_id long, crash_date date, latitude double, longitude double"
                          ).write.parquet(f"{scratch}/crashes.parquet")
    found = matching.nearest_station_per_measure(spark, scratch)
    used = {(r["collision_id"], r["measure"]): (r["station_name"], r["value"]) for r in found.collect()}
    others = {"snowfall": ("a", 2.0), "fog": ("far", 3.0)}
    assert used == ({(1, m): others.get(m, ("near", 0.0)) for m in MEASURES} | {(2, m): (None, None) for m in MEASURES})
    assert "filter(__terms" not in found._jdf.queryExecution().executedPlan().toString()
