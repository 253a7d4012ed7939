"""Column expressions shared by the operators; all are built-in Spark expressions."""

from crashwx.functions.dates import parse_date_text
from crashwx.functions.geo import haversine_km, in_box, in_window
from crashwx.functions.nulls import is_missing, nan_to_null
from crashwx.functions.text import fold_text

__all__ = [
    "fold_text", "haversine_km", "in_box", "in_window", "is_missing", "nan_to_null",
    "parse_date_text",
]
