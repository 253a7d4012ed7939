"""Turning raw weather batches into the qualified-readings table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashwx.functions.dates import parse_date_text
from crashwx.operators.quality import qualified_readings
from crashwx.operators.sizing import stage
from crashwx.schema import MEASURES, QUALIFY_THRESHOLD, REQUIRED, SOURCE_CODES, TEXT_CODES
from crashwx.sources.batch_lines import output_name, parse_lines
from crashwx.sources.csv_files import landing_lines

CONFORMED_COLUMNS = ("batch_file", "line_no", "station_id", "station_name", "obs_date",
                     "latitude", "longitude", "elevation", *MEASURES)


def conform(parsed: DataFrame, codes: dict[str, str] = SOURCE_CODES) -> DataFrame:
    """Map parsed source-code columns to the reading schema and parse the date text.

    A code missing from every input file gives a NULL column; ``batch_file`` and ``line_no``
    are kept when present.
    """
    present = set(parsed.columns)

    def source(code: str):
        name = output_name(code)
        return F.col(name) if name in present else F.lit(None).cast(
            "string" if code in TEXT_CODES else "double")

    renamed = [source(code).alias(name) for code, name in codes.items()]
    keep = [c for c in ("batch_file", "line_no") if c in present]
    out = parsed.select(*keep, *renamed, parse_date_text(source("DATE")).alias("obs_date"))
    return out.select(*[c for c in CONFORMED_COLUMNS if c in out.columns])


def prepare_readings(lines: DataFrame, threshold: float = QUALIFY_THRESHOLD,
                     required: Sequence[str] = REQUIRED) -> DataFrame:
    """Parse every batch file, conform the rows, score stations and keep the qualified ones.

    The conformed rows are staged once: scoring and the final selection both read them, and
    parsing is the expensive part.
    """
    conformed = stage(conform(parse_lines(lines)), "conformed_readings")
    return qualified_readings(conformed, threshold, required)


def prepare_readings_from_folder(spark: SparkSession, folder: str,
                                 threshold: float = QUALIFY_THRESHOLD,
                                 required: Sequence[str] = REQUIRED) -> DataFrame:
    """The same preparation, by the same rules, over a folder of CSV files.

    Malformed lines are left out; :func:`crashwx.sources.batch_lines.bad_lines` lists them.
    """
    good = parse_lines(None, checked=landing_lines(spark, folder))
    conformed = stage(conform(good), "conformed_readings")
    return qualified_readings(conformed, threshold, required)
