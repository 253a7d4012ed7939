"""crashwx: enrich dated, geolocated road-crash records with daily weather-station readings.

The library is a set of composable ``DataFrame -> DataFrame`` operators built from Spark's own
expressions (``crashwx.operators``), column-level helpers (``crashwx.functions``), readers and
writers (``crashwx.sources``), end-to-end enrichment plans (``crashwx.plans``), Structured
Streaming jobs (``crashwx.streaming``) and ready-made jobs over a folder of tables
(``crashwx.jobs``).
"""

__version__ = "0.1.0"
