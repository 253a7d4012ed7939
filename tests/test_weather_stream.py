"""The stream of weather file lines against reading the same lines at once. The lines are made up for the tests."""

import os

from pyspark.sql import functions as F

from crashwx.plans.readings import conform
from crashwx.sources.batch_lines import bad_lines, parse_lines
from crashwx.streaming.weather_stream import LINE_SCHEMA, WeatherIntake


def made_up_lines():
    rows = []
    for k in range(6):
        head = ["STATION,NAME,DATE,PRCP,TMAX", '﻿"DATE","STATION","NAME","TMAX"'][k % 2]
        rows.append((f"f{k}.csv", 1, head))
        for n in range(2, 9):
            rows.append((f"f{k}.csv", n, f'S{n},"X {k}, NJ",2020-03-0{n},0.{n},{n}' if k % 2 == 0 else
                         f'"3/{n}/2020","S{n}","Y ""{k}""","{n}"'))
        rows += [(f"f{k}.csv", 9, ""), (f"f{k}.csv", 10, 'S1,"open,2020-03-01,1,1'), (f"f{k}.csv", 11, "too,few")]
    rows += [("f0.csv", 12, "S1,A,2020-03-01,x,1"), ("notes.txt", 2, "a note"), ("sub/f0.csv", 2, "S1,A,2020-03-01,1,1"),
             ("headless.csv", 2, "S1,A,2020-03-01,1,1")]
    return rows


def test_stream_in_portions_equals_one_read(spark, scratch, monkeypatch):
    lines = made_up_lines()
    feed = f"{scratch}/feed"

    def deliver(part):
        mine = [row for i, row in enumerate(reversed(lines)) if i % 4 == part]
        spark.createDataFrame(mine, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)

    deliver(0), deliver(1)
    WeatherIntake(spark, f"{scratch}/out").run(feed, max_files_per_trigger=1)
    deliver(2), deliver(3)
    stopping = WeatherIntake(spark, f"{scratch}/out")
    with monkeypatch.context() as stopped:  # stops after the readings of a batch, before its other tables
        stopped.setattr(stopping, "_write", lambda rows, kind, batch: 1 / 0 if kind == "quarantine" else
                        WeatherIntake._write(stopping, rows, kind, batch))
        try:
            stopping.run(feed, max_files_per_trigger=1)
        except Exception as error:
            assert "division by zero" in str(error)
        else:
            raise AssertionError("the run should have stopped")
    intake = WeatherIntake(spark, f"{scratch}/out")
    intake.run(feed, max_files_per_trigger=1)
    intake.run(feed)

    table = spark.createDataFrame(lines, LINE_SCHEMA)
    found = intake.lines()
    columns = [c for c in found.columns if c != "reason"]
    good = {tuple(r) for r in conform(parse_lines(table)).select(columns).collect()}
    bad = {tuple(r) for r in bad_lines(table).select("batch_file", "line_no", "reason").collect()}
    assert found.count() == len(good) + len(bad) and len(os.listdir(f"{scratch}/out/readings")) >= 4
    assert {tuple(r) for r in found.where("reason IS NULL").select(columns).collect()} == good
    assert {tuple(r) for r in found.where(F.col("reason").isNotNull()).select("batch_file", "line_no", "reason").collect()} == bad
