"""Command line: enrich stored crashes with station weather.

    python -m crashwx \\
        --crashes s3://bucket/crashes --readings s3://bucket/station_days \\
        --output s3://bucket/enriched [--preset sentinel] [--threshold 0.95] \\
        [--after 2012-12-31 --before 2024-01-01] [--box 40 41 -74.5 -73] \\
        [--assignments s3://bucket/match_file] [--partition-by-year]

or start from a folder of downloaded station CSV files, and find the readings, the matches and the
enriched crashes as named tables, stored under the output folder:

    python -m crashwx --crashes s3://bucket/crashes --weather-csv s3://bucket/landing \\
        --output s3://bucket/weather_run
"""

from __future__ import annotations

import argparse
import datetime as dt

from crashwx.schema import QUALIFY_THRESHOLD, STUDY_BOX, STUDY_WINDOW, Box, DateWindow


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="crashwx", description=__doc__.splitlines()[0])
    p.add_argument("--crashes", required=True, help="Parquet crash records")
    weather = p.add_mutually_exclusive_group(required=True)
    weather.add_argument("--readings", help="Parquet station-day readings")
    weather.add_argument("--weather-csv", help="folder of downloaded station CSV files")
    p.add_argument("--output", required=True, help="where to write the enriched crashes")
    p.add_argument("--preset", choices=("zero_fill", "sentinel"), default="zero_fill")
    p.add_argument("--threshold", type=float, default=QUALIFY_THRESHOLD)
    p.add_argument("--after", type=dt.date.fromisoformat, default=STUDY_WINDOW.after,
                   help="first excluded day before the window")
    p.add_argument("--before", type=dt.date.fromisoformat, default=STUDY_WINDOW.before,
                   help="first excluded day after the window")
    p.add_argument("--box", type=float, nargs=4,
                   default=(STUDY_BOX.lat_min, STUDY_BOX.lat_max, STUDY_BOX.lon_min,
                            STUDY_BOX.lon_max),
                   metavar=("LAT_MIN", "LAT_MAX", "LON_MIN", "LON_MAX"))
    p.add_argument("--assignments", help="imported match file (Parquet) to use instead of a "
                                         "fresh nearest-station match")
    p.add_argument("--partition-by-year", action="store_true")
    args = p.parse_args(argv)
    if args.weather_csv and (args.preset != "zero_fill" or args.assignments or args.partition_by_year):
        p.error("--weather-csv takes no --preset, --assignments or --partition-by-year")
    return args


def main(argv=None) -> None:
    from pyspark.sql import SparkSession

    from crashwx.plans.enrich import run_enrichment
    from crashwx.plans.from_batches import enrich_from_readings
    from crashwx.plans.readings import prepare_readings_from_folder

    args = parse_args(argv)
    spark = SparkSession.builder.appName("crashwx-enrich").getOrCreate()
    window, box = DateWindow(args.after, args.before), Box(*args.box)
    if args.weather_csv:
        readings = prepare_readings_from_folder(spark, args.weather_csv, args.threshold)
        enrich_from_readings(spark, readings, spark.read.parquet(args.crashes), args.output, window, box)
        return
    run_enrichment(spark, args.crashes, args.readings, args.output, preset=args.preset,
                   threshold=args.threshold, window=window, box=box, assignments_path=args.assignments,
                   partition_by_year=args.partition_by_year)


if __name__ == "__main__":
    main()
