"""Parsing downloaded station CSV files held as a table of lines.

The landing folder is stored as one row per line: ``batch_file``, ``line_no`` (1 = header) and
``line``. Each top-level ``.csv`` file is parsed under its own header, entirely with Spark
expressions: the header rows (one per file) are split into name arrays and broadcast when
measured small; every data line is tokenised with a regular expression, checked, and its fields
looked up by header name. Files never pass whole through one task or the driver.

A field is either a double-quoted text (commas allowed, a doubled quote is one quote) or a run
of characters without comma, in which every quote is closed. Empty, ``NA`` and ``NULL`` are missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashwx.operators.sizing import materialize, spread
from crashwx.schema import BATCH_CODES, MISSING_TOKENS, TEXT_CODES

# A comma is put before each line, so that every field, an empty first one too, follows a comma. The
# possessive quantifiers keep the matcher from recursing, however long a field is.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"(?=,|$)'
_PLAIN = r'[^",]*+(?:"[^",]*+"[^",]*+)*+'
# A whole line of well-formed fields.
_WELL_FORMED = rf"^(?:,(?:{_QUOTED}|{_PLAIN}))*+$"
# One field per match; group 1 is the raw field text. An unclosed quote runs to the next comma.
_TOKEN = rf",({_QUOTED}|[^,]*+)"
# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
_DECIMAL = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$"
_BOM = "﻿"

# Header files up to this many are broadcast to the data lines.
MAX_BROADCAST_FILES = 200_000


def is_batch_file(path: Column) -> Column:
    """Top-level ``.csv`` files only: no sub-folder, no other extension."""
    return path.endswith(".csv") & ~path.contains("/")


def split_fields(line: Column) -> Column:
    """The raw (still quoted) fields of a CSV line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_TOKEN), 1)


def unquote(field: Column) -> Column:
    """Strip enclosing double quotes and turn doubled quotes into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def batch_headers(lines: DataFrame) -> DataFrame:
    """One row per batch file: ``batch_file``, ``columns`` (header names in order), ``has_bom``."""
    head = lines.where(is_batch_file(F.col("batch_file")) & (F.col("line_no") == 1))
    bom = F.col("line").startswith(_BOM)
    text = F.when(bom, F.expr("substring(line, 2)")).otherwise(F.col("line"))
    return head.select("batch_file", F.transform(split_fields(text), unquote).alias("columns"),
                       bom.alias("has_bom")).dropDuplicates(["batch_file"])


def _checked(lines: DataFrame, codes: Sequence[str] = BATCH_CODES) -> DataFrame:
    """Data lines of batch files with their header, fields and ``reason`` (NULL when good)."""
    data = lines.where(is_batch_file(F.col("batch_file")) & (F.col("line_no") > 1))
    return check_lines(data, batch_headers(lines), codes)


def check_lines(data: DataFrame, heads: DataFrame,
                codes: Sequence[str] = BATCH_CODES) -> DataFrame:
    """Check data lines (``batch_file``, ``line_no``, ``line``) against their file's header.

    Everything that depends only on the header (the position of each code, which positions
    must hold numbers) is computed once per file on the small header table; each line then
    needs one tokenisation and direct array lookups. Empty lines are skipped.
    """
    numeric = F.transform(F.col("columns"), lambda c: ~c.isin(*TEXT_CODES))
    heads = heads.select(
        F.col("batch_file").alias("__file"), "columns", "has_bom",
        numeric.alias("__numeric"),
        *[F.array_position(F.col("columns"), F.lit(c)).cast("int").alias(f"__pos_{i}")
          for i, c in enumerate(codes)])
    headers = materialize(heads, MAX_BROADCAST_FILES)
    data = spread(data.where(F.col("line") != ""))
    df = data.join(headers.for_join(), F.col("batch_file") == F.col("__file"), "inner")
    df = df.withColumn("fields", F.transform(split_fields(F.col("line")), unquote))
    numeric_bad = F.exists(
        F.arrays_zip(F.col("__numeric").alias("n"), F.col("fields").alias("v")),
        lambda z: z["n"] & ~z["v"].isin(*MISSING_TOKENS) & ~z["v"].rlike(_DECIMAL))
    reason = (F.when(~F.concat(F.lit(","), F.col("line")).rlike(_WELL_FORMED), F.lit("unclosed_quote"))
              .when(F.size("fields") != F.size("columns"), F.lit("field_count"))
              .when(numeric_bad, F.lit("bad_number")))
    return df.withColumn("reason", reason).drop("__file", "__numeric")


def _value(codes: Sequence[str], code: str) -> Column:
    pos = F.col(f"__pos_{list(codes).index(code)}")
    v = F.when(pos > 0, F.try_element_at(F.col("fields"), F.greatest(pos, F.lit(1))))
    return F.when(~v.isin(*MISSING_TOKENS), v)


def output_name(code: str) -> str:
    """Column name of a header code in parsed output: lower case, ``DATE`` as ``date_text``."""
    return "date_text" if code == "DATE" else code.lower()


def parse_lines(lines: DataFrame, codes: Sequence[str] = BATCH_CODES,
                checked: DataFrame | None = None) -> DataFrame:
    """One typed row per well-formed data line; text codes stay strings, others are doubles.

    ``checked`` takes lines already checked by :func:`check_lines` (as for files read
    directly); otherwise ``lines`` is a table of file lines.
    """
    checked = checked if checked is not None else _checked(lines, codes)
    good = checked.where(F.col("reason").isNull())
    cols = []
    for code in codes:
        v = _value(codes, code)
        cols.append((v if code in TEXT_CODES else v.try_cast("double")).alias(output_name(code)))
    return good.select("batch_file", "line_no", *cols)


def bad_lines(lines: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Malformed data lines with the first reason that applies and the original text."""
    checked = checked if checked is not None else _checked(lines)
    return (checked.where(F.col("reason").isNotNull())
            .select("batch_file", "line_no", "reason", "line"))


def inventory(lines: DataFrame) -> DataFrame:
    """Per batch file: header, BOM, data and bad line counts, stations and date-text range."""
    checked = _checked(lines)
    good = F.col("reason").isNull()
    station = F.when(good, _value(BATCH_CODES, "STATION"))
    day = F.when(good, _value(BATCH_CODES, "DATE"))
    per_file = (checked.groupBy(F.col("batch_file").alias("__file"))
                .agg(F.count(F.lit(1)).alias("data_lines"),
                     F.count_if(~good).alias("bad_lines"),
                     F.count_distinct(station).alias("stations"),
                     F.min(day).alias("first_date_text"), F.max(day).alias("last_date_text")))
    heads = batch_headers(lines)
    return (heads.join(per_file, F.col("batch_file") == F.col("__file"), "left")
            .select("batch_file", "columns", "has_bom",
                    F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
                    F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"),
                    F.coalesce("stations", F.lit(0)).alias("stations"),
                    "first_date_text", "last_date_text"))


def header_codes(lines: DataFrame) -> list[str]:
    """All distinct header names over the batch files: known codes first, in their order.

    The distinct names are few (bounded by the codes in use), so they are collected.
    """
    names = {r[0] for r in batch_headers(lines).select(F.explode("columns")).distinct().collect()}
    known = [c for c in BATCH_CODES if c in names]
    return known + sorted(n for n in names if n not in BATCH_CODES and n)
