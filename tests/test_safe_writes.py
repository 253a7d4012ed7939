"""State tables, sinks and the line parser in the cases that could lose or change data."""

import datetime
import os

import pytest
from crashwx.functions.dates import parse_date_text
from crashwx.functions.geo import inside_box
from crashwx.operators.versions import latest_versions
from crashwx.sources.batch_lines import bad_lines, parse_lines
from crashwx.sources.sinks import write_csv, write_table
from pyspark.sql import functions as F


def versions(spark, rows):
    at = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, at + datetime.timedelta(days=d), v) for i, d, v in rows],
                                 "collision_id long, updated_at timestamp, note string")


def notes(table):
    return sorted((r["collision_id"], r["note"]) for r in table.read().collect())


def test_inputs_are_never_overwritten(spark, scratch):
    source = f"{scratch}/a table+x"
    spark.range(5).write.parquet(source)
    df = spark.read.parquet(source)
    staged = f"{scratch}/staged"
    df.write.parquet(staged)
    for path in (source, os.path.relpath(source), f"{source}/", scratch):
        with pytest.raises(ValueError):
            write_table(df, path)
        with pytest.raises(ValueError):
            write_csv(df, path)
    with pytest.raises(ValueError):
        write_table(spark.read.parquet(staged), source, inputs=[source])
    assert spark.read.parquet(source).count() == 5


def test_csv_keeps_outer_blanks(spark, scratch):
    rows = [("B ",), (" B",), ('say "B"',)]
    write_csv(spark.createDataFrame(rows, "name string"), f"{scratch}/names")
    back = spark.read.option("header", True).option("escape", '"').csv(f"{scratch}/names")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_fields_of_odd_lines(spark):
    long = "n" * 100_000
    # Lines made up for the test, some of them broken on purpose.
    cases = {2: (",S1,1", (None, "S1", 1.0)), 3: ('a,X "A" Y,2', ("a", 'X "A" Y', 2.0)), 4: (f'a,"{long}",3', ("a", long, 3.0)),
             5: ('a,"b, ""c""",4', ("a", 'b, "c"', 4.0)), 6: ("a,,", ("a", None, None)), 7: ('a,"open,5', None), 8: ('a,b "open,5', None),
             9: ("a,b", None), 10: (f'a,"{chr(34) * 40_000}",6', ("a", '"' * 20_000, 6.0))}
    lines = spark.createDataFrame([("f.csv", 1, "STATION,NAME,PRCP")] + [("f.csv", n, line) for n, (line, _) in cases.items()],
                                  "batch_file string, line_no int, line string")
    good = {r["line_no"]: (r["station"], r["name"], r["prcp"]) for r in parse_lines(lines).collect()}
    assert good == {n: row for n, (_, row) in cases.items() if row}
    assert {r["line_no"]: r["reason"] for r in bad_lines(lines).collect()} == {
        7: "unclosed_quote", 8: "unclosed_quote", 9: "field_count"}


def test_only_a_time_may_follow_a_date(spark):
    texts = {"2020-03-04": True, "2020-03-04 00:00:00.0000000": True, "2020-03-04T05:06": True, "2020-03-04 junk": False, "3/4/2020": True}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_date_text("t").alias("d")).collect()
    assert {r["t"]: r["d"] is not None for r in rows} == texts


def test_box_bounds_reach_the_file_reader(spark, scratch, capsys):
    spark.createDataFrame([(40.7, -74.0)], "latitude double, longitude double").write.parquet(f"{scratch}/points")
    spark.read.parquet(f"{scratch}/points").where(inside_box(F.col("latitude"), F.col("longitude"))).explain()
    pushed = capsys.readouterr().out.split("PushedFilters")[1]
    assert "GreaterThan(latitude" in pushed and "LessThan(latitude" in pushed


def test_newest_versions_are_sorted_only_after_their_move(spark):
    plan = latest_versions(versions(spark, [(1, 0, "old"), (1, 1, "new")]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
