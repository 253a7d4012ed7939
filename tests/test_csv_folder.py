"""Reading a folder of CSV files, each under its own header."""

import os

import pytest
from pyspark.sql import functions as F

from crashwx.sources.csv_files import read_csv_folder
from crashwx.sources.sinks import write_csv


def _write(path, text, bom=False):
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as f:
        f.write(text)


def test_headers_align_by_name_and_extras_are_ignored(spark, scratch):
    # Made-up batch files: different column orders, a BOM, quoting, missing tokens.
    _write(os.path.join(scratch, "a.csv"), 'STATION,NAME,PRCP\nS1,"A, ""B""",NA\nS1,X,0.5\n',
           bom=True)
    _write(os.path.join(scratch, "b.csv"), '"PRCP","TMAX","STATION"\n"1.25","",S2\n')
    _write(os.path.join(scratch, "c.csv"), "STATION,NAME,PRCP\nS1,X,0.5\n")
    _write(os.path.join(scratch, "notes.txt"), "a note\n")
    os.makedirs(os.path.join(scratch, "archive"))
    _write(os.path.join(scratch, "archive", "a.csv"), "STATION\nS9\n")
    df = read_csv_folder(spark, scratch)
    assert set(df.columns) == {"batch_file", "station", "name", "prcp", "tmax", "_corrupt_record"}
    rows = sorted((r["station"], r["name"], r["prcp"], r["tmax"]) for r in df.collect())
    assert rows == [("S1", "A, \"B\"", None, None), ("S1", "X", 0.5, None),
                    ("S1", "X", 0.5, None), ("S2", None, 1.25, None)]


def test_empty_folder_is_an_error(spark, scratch):
    with pytest.raises(ValueError):
        read_csv_folder(spark, scratch)


def test_written_csv_reads_back(spark, scratch):
    df = spark.createDataFrame([("A, \"B\"", 1.5), (None, None)], "name string, v double")
    write_csv(df, f"{scratch}/out")
    back = spark.read.option("header", True).option("escape", '"').schema(df.schema).csv(
        f"{scratch}/out")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(ValueError):
        write_csv(back.where(F.lit(True)), f"{scratch}/out")


def test_folder_preparation_matches_the_line_table_preparation(spark, scratch):
    """Writing the stored batch lines out as files and preparing the folder gives the same
    readings as preparing the line table."""
    from collections import defaultdict

    from crashwx.plans.readings import prepare_readings, prepare_readings_from_folder
    from crashwx.sources import tables
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines = tables.weather_batch_lines(spark, folder)
    files = defaultdict(dict)
    for r in lines.collect():
        files[r["batch_file"]][r["line_no"]] = r["line"]
    for name, content in files.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(content[i] for i in sorted(content)) + "\n")
    from_lines = prepare_readings(lines).drop("batch_file", "line_no")
    from_files = prepare_readings_from_folder(spark, scratch).drop("batch_file", "line_no")
    assert from_lines.exceptAll(from_files).count() == 0
    assert from_files.exceptAll(from_lines).count() == 0


def test_command_line_enrichment(spark, scratch):
    from crashwx.__main__ import main
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = f"{scratch}/enriched"
    main(["--crashes", f"{folder}/crashes.parquet", "--readings",
          f"{folder}/station_days.parquet", "--output", out, "--preset", "sentinel",
          "--threshold", "0.95", "--partition-by-year"])
    written = spark.read.parquet(out)
    assert written.count() == spark.read.parquet(f"{folder}/crashes.parquet").count()
    assert "crash_year" in written.columns and "weather_source" in written.columns


def test_command_line_starts_from_a_csv_folder(spark, scratch):
    from crashwx.__main__ import main
    # Made-up batch file: one complete station on one day.
    os.makedirs(f"{scratch}/landing")
    _write(f"{scratch}/landing/a+b.csv", "NAME,DATE,LATITUDE,LONGITUDE,PRCP,SNOW,TMAX,TMIN\n"
           "Hill,2020-01-01,40.7,-74.0,0.5,0,40,30\n")
    spark.sql("SELECT 1L AS collision_id, DATE'2020-01-01' AS crash_date, 40.71D AS latitude, -74.0D AS longitude "
              "UNION ALL SELECT 2L, DATE'2020-01-01', NULL, NULL").write.parquet(f"{scratch}/crashes")
    main(["--crashes", f"{scratch}/crashes", "--weather-csv", f"{scratch}/landing", "--output", f"{scratch}/run"])
    rows = spark.table("enriched_crashes").orderBy("collision_id").collect()
    assert [(r["closest_station"], r["avg_temp"], r["weather_source"]) for r in rows] == [
        ("Hill", 35.0, "station"), (None, 35.0, "daily_mean")]


def test_folder_lines_parse_and_quarantine_like_the_line_table(spark, scratch):
    """Files written from the stored lines give the same good rows and the same bad lines."""
    from collections import defaultdict

    from crashwx.sources import tables
    from crashwx.sources.batch_lines import bad_lines, parse_lines
    from crashwx.sources.csv_files import landing_lines
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines = tables.weather_batch_lines(spark, folder)
    files = defaultdict(dict)
    for r in lines.collect():
        files[r["batch_file"]][r["line_no"]] = r["line"]
    for name, content in files.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(content[i] for i in sorted(content)) + "\n")
    checked = landing_lines(spark, scratch)
    got = parse_lines(None, checked=checked).drop("line_no")
    want = parse_lines(lines).drop("line_no")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    got_bad = bad_lines(None, checked=checked).drop("line_no")
    want_bad = bad_lines(lines).drop("line_no")
    assert got_bad.exceptAll(want_bad).count() == 0 and want_bad.exceptAll(got_bad).count() == 0
