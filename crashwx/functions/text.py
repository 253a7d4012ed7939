"""Text normalisation for names typed by hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_text(c: Column | str) -> Column:
    """Trim white space at both ends, collapse inner runs to one blank, upper-case.

    Returns NULL for NULL and the empty string for blank input, so callers decide whether
    blank means "unknown" or "left out".
    """
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.upper(F.regexp_replace(trimmed, r"\s+", " "))


def blank_to_null(c: Column) -> Column:
    """NULL for an empty string, else the value."""
    return F.when(c != "", c)
