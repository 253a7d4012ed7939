"""Jobs that plain SQL cannot state, against brute-force versions on the stored tables."""

import numpy as np
import pandas as pd

from crashwx.jobs import common, matching, reports
from crashwx.jobs.enrichment import enrich_from_weather_batches
from crashwx.plans.enrich import enrich
from crashwx.plans.readings import prepare_readings
from crashwx.schema import MEASURES
from crashwx.sources import tables
from tests.compare import assert_same


def test_adjusted_months_match_a_dummy_variable_fit(spark, sf_dir):
    got = reports.weather_adjusted_months(spark, sf_dir).toPandas().sort_values("month")
    days = reports._weather_day_samples(spark, sf_dir).toPandas()
    month = pd.to_datetime(days["day"]).dt.month
    terms = days[list(reports.REGRESSION_TERMS)].to_numpy(float)
    levels = (month.to_numpy()[:, None] == np.arange(1, 13)).astype(float)
    fit = np.linalg.lstsq(np.hstack([levels, terms]), days["crashes"].to_numpy(float), rcond=None)[0]
    assert list(got["month"]) == list(range(1, 13))
    assert list(got["days"]) == list(month.value_counts().sort_index())
    np.testing.assert_allclose(got["adjusted_per_day"], fit[:12] + terms.mean(axis=0) @ fit[12:], rtol=1e-6)
    np.testing.assert_allclose(np.average(got["adjusted_per_day"], weights=got["days"]), days["crashes"].mean())


def test_lost_crashes_take_the_mean_position_of_their_corner(spark, sf_dir):
    got = matching.recover_crash_locations(spark, sf_dir).toPandas().set_index("collision_id")
    crashes = common.latest_crashes(spark, sf_dir, "latitude", "longitude", "on_street", "cross_street").toPandas()

    def corner(row):
        pair = {" ".join(s.split()).upper() for s in (row.on_street, row.cross_street) if isinstance(s, str)}
        return tuple(sorted(pair)) if len(pair) == 2 and "" not in pair else None

    crashes["corner"] = [corner(r) for r in crashes.itertuples()]
    inside = crashes["latitude"].between(40, 41, "neither") & crashes["longitude"].between(-74.5, -73, "neither")
    known = crashes[inside & crashes["corner"].notna()].groupby("corner")[["latitude", "longitude"]]
    size, mean = known.size().to_dict(), known.mean()
    lost = crashes[~inside]
    assert set(lost["collision_id"]) == set(got.index) and len(lost) == len(got)
    for row in lost.itertuples():
        found = got.loc[row.collision_id]
        assert found["corner_crashes"] == size.get(row.corner, 0)
        if found["corner_crashes"]:
            np.testing.assert_allclose(found[["latitude", "longitude"]].astype(float), mean.loc[[row.corner]].iloc[0])
        else:
            assert pd.isna(found["latitude"]) and found["closest_station"] is None
    assert got["closest_station"].notna().any()


def test_enrichment_through_named_tables_equals_the_direct_one(spark, sf_dir):
    direct = enrich(tables.crashes(spark, sf_dir), prepare_readings(tables.weather_batch_lines(spark, sf_dir)),
                    means_for="unmatched")
    for _ in range(2):  # a second run replaces the tables
        stored = enrich_from_weather_batches(spark, sf_dir)
    assert_same(stored.toPandas(), direct.toPandas())
    assert spark.table("crash_station_matches").count() > 0
    assert set(MEASURES) <= set(spark.table("qualified_readings").columns)
