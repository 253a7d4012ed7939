"""Parsing of date text in the formats found in downloaded station files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO day, optionally followed by a time of day that is dropped.
_ISO_DAY = r"^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$"


def parse_date_text(c: Column | str, strict: bool = False) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd`` plus a time, or ``M/d/yyyy`` into a date.

    Missing stays missing. Other text, and impossible dates, give NULL, or with ``strict`` fail
    the job naming the value (whatever the session's ANSI mode).
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.trim(c)
    iso = F.try_to_date(F.regexp_extract(text, _ISO_DAY, 1), "yyyy-MM-dd")
    us = F.when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(text, "M/d/yyyy"))
    parsed = F.coalesce(iso, us)
    if strict:
        bad = F.raise_error(F.concat(F.lit("unparseable date text: "), c))
        return F.when(c.isNotNull() & parsed.isNull(), bad.cast("date")).otherwise(parsed)
    return parsed
