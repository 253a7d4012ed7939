"""The day's nearest stations for many events, against plain comparisons of all pairs. All rows are made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from crashwx.operators import day_search
from crashwx.operators.thresholds import threshold_tradeoff

DAYS = [dt.date(2020, 1, d) for d in range(1, 5)]
READINGS = "station_name string, obs_date date, latitude double, longitude double, precipitation double, snowfall double, max_temp double, min_temp double"


def some_places(n, seed):
    rng = np.random.default_rng(seed)
    return day_search.points(40 + rng.random(n), -74 + rng.random(n))


@pytest.mark.parametrize("count", [1, 4])
def test_blocks_keep_the_nearest_and_compare_few(count):
    compared = {}
    for size in (1, 4):
        places, stations = some_places(8000 * size, 1), some_places(200 * size, 2)
        seen, compared[size] = [], 0
        for block, centre, radius in day_search.neighbourhoods(places):
            near = day_search.within_reach(day_search.distances_km(centre, stations)[0], radius, count)
            compared[size] += len(block) * len(near)
            seen.extend(block)
            nearest = np.sort(day_search.distances_km(places[block], stations), axis=1)[:, :count]
            assert np.array_equal(np.sort(day_search.distances_km(places[block], stations[near]), axis=1)[:, :count], nearest)
        assert sorted(seen) == list(range(len(places)))
    # 4 times the events and 4 times the stations: the comparisons grow with the events, not with both.
    assert compared[4] < 1.5 * 4 * compared[1]


def test_thresholds_equal_all_pairs_in_divided_days(spark, monkeypatch):
    monkeypatch.setattr(day_search, "MAX_EVENTS", 7)
    rng = np.random.default_rng(3)
    readings = [(f"S{k % 12:02}", DAYS[k % 3], 40 + (k % 12) / 13, -73.5 - (k % 5) / 7,
                 *[None if rng.random() < (k % 12) / 40 else 1.0 for _ in range(4)]) for k in range(90)]
    readings += [(None, DAYS[0], 40.5, -73.5, 1.0, 1.0, 1.0, 1.0), ("twin", DAYS[0], 40.0, -73.5, 1.0, 1.0, 1.0, 1.0)]
    crashes = [(DAYS[0] if k < 40 else DAYS[k % 4], 40 + rng.random(), -74 + rng.random()) for k in range(80)] + [(DAYS[0], 40.0, -73.5)] * 3
    whole, stations = {}, {}
    for name, day, lat, lon, *values in readings:
        if name:
            whole.setdefault(name, []).append((None not in values, day))
            stations.setdefault(day, set()).add((name, lat, lon))
    share = {name: np.mean([w for w, _ in rows]) for name, rows in whole.items()}
    found = threshold_tradeoff(spark.createDataFrame(crashes, "crash_date date, latitude double, longitude double"),
                               spark.createDataFrame(readings, READINGS), (0, 0.6, 0.9, 1.1)).collect()
    assert [r.threshold for r in sorted(found)] == [0, 0.6, 0.9, 1.1]
    for row in found:
        best = []
        for day, *place in crashes:
            usable = [s for s in stations.get(day, ()) if share[s[0]] >= row.threshold]
            best += [min((day_search.distances_km(day_search.points(*place), day_search.points(*s[1:]))[0, 0], s[0], day)
                         for s in usable)] if usable else []
        gaps = sum((True, day) not in whole[name] for _, name, day in best)
        assert row.stations == sum(s >= row.threshold for s in share.values())
        assert (row.matched, row.unmatched, row.with_gaps) == (len(best), len(crashes) - len(best), gaps)
        assert row.beyond_15_miles == sum(km > 24.14016 for km, *_ in best)
        assert row.mean_km == (pytest.approx(np.mean([b[0] for b in best])) if best else None)
