"""Incremental, restartable and streaming jobs end in the same state as the batch reduction."""

import duckdb

from crashwx.jobs import enrichment, reports, streams
from crashwx.jobs.reference_sql import ENRICH_LATEST_CRASHES_SQL, LATEST_CRASH_VERSIONS_SQL
from crashwx.sources import tables
from tests.compare import assert_same


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("crashes", "station_days", "station_assignments"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def test_daily_batches_merge_to_latest_versions(spark, sf_dir):
    actual = enrichment.merge_crash_updates_incremental(spark, sf_dir).toPandas()
    assert_same(actual, duck(sf_dir, LATEST_CRASH_VERSIONS_SQL))


def test_restarted_incremental_enrichment_equals_enriched_latest(spark, sf_dir):
    actual = enrichment.incremental_enrichment_restart(spark, sf_dir).toPandas()
    assert_same(actual, duck(sf_dir, ENRICH_LATEST_CRASHES_SQL))


def test_stream_upserts_equal_latest_versions(spark, sf_dir):
    actual = streams.stream_crash_upserts(spark, sf_dir).toPandas()
    assert_same(actual, duck(sf_dir, LATEST_CRASH_VERSIONS_SQL))


def test_stream_daily_counts_follow_latest_versions(spark, sf_dir):
    actual = streams.stream_daily_crash_counts(spark, sf_dir).toPandas()
    expected = duck(sf_dir, f"""SELECT crash_date, count(*) AS crashes
                                FROM ({LATEST_CRASH_VERSIONS_SQL})
                                WHERE crash_date IS NOT NULL GROUP BY 1""")
    assert_same(actual, expected)


def test_stream_enrichment_equals_enriched_latest(spark, sf_dir):
    actual = streams.stream_enrich_crashes(spark, sf_dir).toPandas()
    assert_same(actual, duck(sf_dir, ENRICH_LATEST_CRASHES_SQL))


def test_crash_counts_regression_matches_least_squares(spark, sf_dir):
    import numpy as np
    got = {r["term"]: r for r in reports.crash_count_weather_regression(spark, sf_dir).collect()}
    samples = duck(sf_dir, """
        WITH q AS (SELECT station_name FROM station_days WHERE station_name IS NOT NULL
                   GROUP BY 1 HAVING count(*) FILTER (WHERE precipitation IS NOT NULL
                     AND NOT isnan(precipitation) AND snowfall IS NOT NULL
                     AND NOT isnan(snowfall) AND max_temp IS NOT NULL AND NOT isnan(max_temp)
                     AND min_temp IS NOT NULL AND NOT isnan(min_temp))::DOUBLE / count(*) >= 0.9),
        f AS (SELECT obs_date,
                     CASE WHEN isnan(precipitation + 0) THEN 0 ELSE coalesce(precipitation, 0) END p,
                     CASE WHEN isnan(snowfall + 0) THEN 0 ELSE coalesce(snowfall, 0) END s,
                     CASE WHEN isnan(avg_temp + 0) THEN 0 ELSE coalesce(avg_temp, 0) END a,
                     CASE WHEN isnan(max_temp + 0) THEN 0 ELSE coalesce(max_temp, 0) END mx,
                     CASE WHEN isnan(min_temp + 0) THEN 0 ELSE coalesce(min_temp, 0) END mn,
                     CASE WHEN isnan(fog + 0) THEN 0 ELSE coalesce(fog, 0) END fo,
                     CASE WHEN isnan(thunder + 0) THEN 0 ELSE coalesce(thunder, 0) END th
              FROM station_days JOIN q USING (station_name)),
        m AS (SELECT obs_date, avg(p) p, avg(s) s,
                     avg(CASE WHEN a = 0 THEN (mx + mn) / 2 ELSE a END) a, avg(fo) fo, avg(th) th
              FROM f WHERE obs_date BETWEEN DATE '2013-01-01' AND DATE '2023-12-31' GROUP BY 1),
        l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY collision_id
                                                          ORDER BY updated_at DESC) rn
                             FROM crashes) WHERE rn = 1),
        n AS (SELECT crash_date, count(*) c FROM l GROUP BY 1)
        SELECT m.*, coalesce(n.c, 0) AS y FROM m LEFT JOIN n ON n.crash_date = m.obs_date""")
    x = np.column_stack([np.ones(len(samples)), samples[["p", "s", "a", "fo", "th"]].to_numpy()])
    beta = np.linalg.lstsq(x, samples["y"].to_numpy(dtype=float), rcond=None)[0]
    terms = ["intercept", "precipitation", "snowfall", "avg_temp", "fog", "thunder"]
    for t, b in zip(terms, beta):
        assert abs(got[t]["coefficient"] - b) <= 1e-6 * max(1.0, abs(b)), t
        assert got[t]["n_days"] == len(samples)


def _feed_in_parts(spark, folder, feed, parts):
    """Write the stored crash records into ``parts`` files, in stored order."""
    import pyarrow.parquet as pq
    table = pq.read_table(f"{folder}/crashes.parquet")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{feed}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_streams_restart_from_their_checkpoints(spark, scratch):
    """Two runs over a growing feed, several micro-batches each, end at the batch result."""
    import os
    import shutil
    from crashwx.streaming.crash_stream import stream_current_state, stream_daily_counts
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    staged, feed = f"{scratch}/staged", f"{scratch}/feed"
    os.makedirs(staged)
    os.makedirs(feed)
    parts = _feed_in_parts(spark, folder, staged, 4)
    schema = tables.crashes(spark, folder).schema
    for p in parts[:2]:
        shutil.copy(p, feed)
    stream_daily_counts(spark, feed, schema, f"{scratch}/counts", max_files_per_trigger=1)
    stream_current_state(spark, feed, schema, f"{scratch}/state", max_files_per_trigger=1)
    for p in parts[2:]:
        shutil.copy(p, feed)
    counts = stream_daily_counts(spark, feed, schema, f"{scratch}/counts",
                                 max_files_per_trigger=1)
    state = stream_current_state(spark, feed, schema, f"{scratch}/state",
                                 max_files_per_trigger=1)
    expected = duck(folder, f"""SELECT crash_date, count(*) AS crashes
                                FROM ({LATEST_CRASH_VERSIONS_SQL})
                                WHERE crash_date IS NOT NULL GROUP BY 1""")
    assert_same(counts.select("crash_date", "crashes").toPandas(), expected)
    assert_same(state.toPandas(), duck(folder, LATEST_CRASH_VERSIONS_SQL))
