"""Batch-file parsing against a plain-Python parser, on stored lines and on made-up odd lines."""

import csv
import io
import re

import pytest

from crashwx.plans.readings import conform
from crashwx.schema import BATCH_CODES
from crashwx.sources.batch_lines import bad_lines, inventory, parse_lines
from crashwx.sources import tables

DECIMAL = re.compile(r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$")
FIELD = r'"(?:[^"]|"")*"|[^",]*'
WELL_FORMED = re.compile(rf"^(?:{FIELD})(?:,(?:{FIELD}))*$")
MISSING = {"", "NA", "NULL"}


def brute_force(rows):
    """(good rows by (file, line_no), bad reasons by (file, line_no)) from raw lines."""
    files = {}
    for f, n, line in rows:
        if f.endswith(".csv") and "/" not in f:
            files.setdefault(f, {})[n] = line
    good, bad = {}, {}
    for f, lines in files.items():
        if 1 not in lines:
            continue
        head = next(csv.reader([lines[1].removeprefix("﻿")]))
        for n, line in lines.items():
            if n == 1 or line == "":
                continue
            if not WELL_FORMED.match(line):
                bad[(f, n)] = "unclosed_quote"
                continue
            fields = next(csv.reader(io.StringIO(line))) if line else [""]
            if len(fields) != len(head):
                bad[(f, n)] = "field_count"
                continue
            if any(h not in ("STATION", "NAME", "DATE") and v not in MISSING
                   and not DECIMAL.match(v) for h, v in zip(head, fields)):
                bad[(f, n)] = "bad_number"
                continue
            values = {h: (None if v in MISSING else v) for h, v in zip(head, fields)}
            good[(f, n)] = values
    return good, bad


@pytest.fixture(scope="module")
def small_lines(spark):
    import os
    return tables.weather_batch_lines(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def test_parse_and_quarantine_agree_with_python(spark, small_lines):
    good, bad = brute_force([tuple(r) for r in small_lines.collect()])
    parsed = {(r["batch_file"], r["line_no"]): r for r in parse_lines(small_lines).collect()}
    quarantined = {(r["batch_file"], r["line_no"]): r["reason"]
                   for r in bad_lines(small_lines).collect()}
    assert quarantined == bad
    assert set(parsed) == set(good)
    for key, values in good.items():
        row = parsed[key]
        for code in BATCH_CODES:
            name = "date_text" if code == "DATE" else code.lower()
            v = values.get(code)
            if code in ("STATION", "NAME", "DATE") or v is None:
                assert row[name] == v, (key, code)
            else:
                assert row[name] == float(v), (key, code)


def test_odd_lines(spark):
    # Made-up file contents exercising quoting, missing tokens, BOM and malformed lines.
    lines = [
        ("a.csv", 1, "﻿STATION,NAME,DATE,PRCP"),
        ("a.csv", 2, 'S1,"A, ""B""",2020-03-04,NA'),
        ("a.csv", 3, 'S1,"open quote,2020-03-04,1'),
        ("a.csv", 4, "S1,X,2020-03-04"),
        ("a.csv", 5, "S1,X,2020-03-04,1.5e3"),
        ("a.csv", 6, ""),
        ("a.csv", 7, "S1,X,3/4/2020,.5"),
        ("sub/a.csv", 1, "STATION"),
        ("sub/a.csv", 2, "S9"),
        ("note.txt", 1, "not a batch"),
        ("b.csv", 1, '"PRCP","STATION"'),
        ("b.csv", 2, '"0.25","S2"'),
    ]
    df = spark.createDataFrame(lines, "batch_file string, line_no int, line string")
    parsed = {(r["batch_file"], r["line_no"]): r for r in parse_lines(df).collect()}
    assert set(parsed) == {("a.csv", 2), ("a.csv", 7), ("b.csv", 2)}
    assert parsed[("a.csv", 2)]["name"] == 'A, "B"'
    assert parsed[("a.csv", 2)]["prcp"] is None
    assert parsed[("a.csv", 7)]["prcp"] == 0.5
    assert parsed[("b.csv", 2)]["station"] == "S2" and parsed[("b.csv", 2)]["prcp"] == 0.25
    assert parsed[("b.csv", 2)]["name"] is None
    reasons = {(r["batch_file"], r["line_no"]): r["reason"] for r in bad_lines(df).collect()}
    assert reasons == {("a.csv", 3): "unclosed_quote", ("a.csv", 4): "field_count",
                       ("a.csv", 5): "bad_number"}
    dates = {r["line_no"]: r["obs_date"] for r in conform(parse_lines(df)).collect()
             if r["batch_file"] == "a.csv"}
    assert str(dates[2]) == "2020-03-04" and str(dates[7]) == "2020-03-04"
    inv = {r["batch_file"]: r for r in inventory(df).collect()}
    assert set(inv) == {"a.csv", "b.csv"}
    assert inv["a.csv"]["columns"] == ["STATION", "NAME", "DATE", "PRCP"]
    assert inv["a.csv"]["has_bom"] and not inv["b.csv"]["has_bom"]
    assert (inv["a.csv"]["data_lines"], inv["a.csv"]["bad_lines"]) == (5, 3)
    assert inv["a.csv"]["stations"] == 1
    assert (inv["a.csv"]["first_date_text"], inv["a.csv"]["last_date_text"]) == (
        "2020-03-04", "3/4/2020")
