"""Steps whose tasks must stay small as tables grow. All rows are made up for the tests."""

from crashwx.jobs.reports import vehicle_type_counts


def test_vehicle_types_are_counted_where_the_crash_is(spark, scratch):
    rows = [(1, 5, ["Bus"]), (1, 6, ["taxi ", None, "TAXI", " ", "Bus"]), (2, 5, ["Taxi", "big  van"]), (3, 5, None), (4, 5, [])]
    (spark.createDataFrame(rows, "collision_id long, updated_at long, vehicle_types array<string>")
     .write.parquet(f"{scratch}/crashes.parquet"))
    counts = vehicle_type_counts(spark, scratch)
    assert sorted(map(tuple, counts.collect())) == [("BIG VAN", 1, 1), ("BUS", 1, 1), ("TAXI", 3, 2)]
    # Rows move to their crash, and then only sums by type.
    assert vehicle_type_counts(spark, scratch)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
