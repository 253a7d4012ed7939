"""Report jobs: coverage, trends, conditions, streets, vehicles, profiles and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashwx.functions.geo import inside_box
from crashwx.functions.text import fold_text
from crashwx.jobs.common import cleaned, latest_crashes
from crashwx.jobs.enrichment import enriched_latest
from crashwx.operators import reports as rp
from crashwx.operators.calendar import calendar_days
from crashwx.operators.episodes import episodes
from crashwx.operators.impute import daily_means
from crashwx.operators.regression import ols_fit
from crashwx.operators.sizing import materialize, stage
from crashwx.plans.monthly_summaries import MonthlySummaries, trailing
from crashwx.schema import SOURCE_DAILY_MEAN, SOURCE_STATION, STUDY_WINDOW
from crashwx.sources import tables
from crashwx.sources.workspace import fresh_work_path

WITH_WEATHER = (SOURCE_STATION, SOURCE_DAILY_MEAN)
RATIO_CONDITIONS = ("precipitation", "snowfall", "fog", "thunder", "sleet", "high_winds")
REGRESSION_TERMS = ("precipitation", "snowfall", "avg_temp", "fog", "thunder")
MAX_BROADCAST_DAYS = 1_000_000


def _enriched(spark, folder):
    return enriched_latest(spark, folder,
                           keep=("persons_injured", "persons_killed", "contributing_factors"))


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many current crashes got station weather, a daily mean, defaults or nothing."""
    return rp.coverage(enriched_latest(spark, folder))


def crashes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes, injuries and deaths per year and month."""
    return rp.counts_by_month(latest_crashes(spark, folder, "crash_date", "persons_injured",
                                             "persons_killed"))


def crashes_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes with and without each condition, among crashes with their own station's weather."""
    e = enriched_latest(spark, folder).where(F.col("weather_source") == SOURCE_STATION)
    return rp.counts_by_condition(e)


def crashes_by_temperature_band(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes and injuries per ten-degree band of the day's average temperature."""
    e = _enriched(spark, folder).where(F.col("weather_source").isin(*WITH_WEATHER))
    band = (F.floor(F.col("avg_temp") / 10) * 10).cast("int")
    return (e.groupBy(band.alias("band_low"))
            .agg(F.count(F.lit(1)).alias("crashes"),
                 F.coalesce(F.sum("persons_injured"), F.lit(0)).cast("bigint").alias("injured")))


def injuries_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Injury counts and rates with and without each weather condition."""
    e = _enriched(spark, folder).where(F.col("weather_source").isin(*WITH_WEATHER))
    return rp.injuries_by_condition(e)


def factors_by_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Contributing-factor entries on wet and dry days."""
    e = _enriched(spark, folder).where(F.col("weather_source").isin(*WITH_WEATHER))
    e = e.withColumn("wet", F.coalesce(F.col("precipitation") > 0, F.lit(False)))
    entries = rp.entry_counts(e, "contributing_factors", "factor", drop_empty=False, by=["wet"])
    return entries.groupBy("factor", "wet").agg(F.count(F.lit(1)).alias("entries"))


def _daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return (latest_crashes(spark, folder, "crash_date").where(F.col("crash_date").isNotNull())
            .groupBy(F.col("crash_date").alias("day")).agg(F.count(F.lit(1)).alias("crashes")))


def _weather_days(spark: SparkSession, folder: str):
    means = daily_means(cleaned(spark, folder), STUDY_WINDOW).withColumnRenamed("obs_date", "day")
    return materialize(means, MAX_BROADCAST_DAYS)


def daily_crash_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every study day: crashes beside the day's mean weather (NULL when no station reported)."""
    days = calendar_days(spark, STUDY_WINDOW.first_day, STUDY_WINDOW.last_day)
    means = _weather_days(spark, folder).for_join()
    return (days.join(_daily_counts(spark, folder), "day", "left").join(means, "day", "left")
            .select("day", F.coalesce("crashes", F.lit(0)).alias("crashes"),
                    "precipitation", "snowfall", "avg_temp", "max_temp", "min_temp"))


def _weather_day_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Study days with a means row, with their crash count (0 if none)."""
    means = _weather_days(spark, folder).df
    counts = _daily_counts(spark, folder)
    return (means.join(counts, "day", "left")
            .withColumn("crashes", F.coalesce("crashes", F.lit(0)).cast("bigint")))


def wet_day_crash_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Average crashes per day on days with and without each condition."""
    rows = rp.condition_rows(_weather_day_samples(spark, folder), RATIO_CONDITIONS, ["crashes"])
    return (rows.groupBy("condition", "present")
            .agg(F.count(F.lit(1)).alias("days"), F.sum("crashes").alias("crashes"))
            .withColumn("per_day", F.col("crashes") / F.col("days")))


def crash_count_weather_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares effect of each day-mean weather measure on the day's crash count."""
    coef, n = ols_fit(_weather_day_samples(spark, folder), "crashes", REGRESSION_TERMS)
    rows = [(t, float(b), int(n)) for t, b in coef.items()]
    return spark.createDataFrame(rows, "term string, coefficient double, n_days bigint")


def weather_adjusted_months(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes per day for each calendar month, as counted and with weather held equal.

    A least-squares fit gives every month its own level beside linear weather effects; the adjusted
    figure is a month's level at the mean weather of all days.
    """
    days = stage(_weather_day_samples(spark, folder).select(
        F.month("day").alias("month"), "crashes", *REGRESSION_TERMS), "weather_day_samples")
    months = [f"month_{m}" for m in range(1, 13)]
    flagged = days.select("crashes", *REGRESSION_TERMS, *[
        (F.col("month") == i).cast("double").alias(m) for i, m in enumerate(months, 1)])
    effects, _ = ols_fit(flagged, "crashes", [*months, *REGRESSION_TERMS], intercept=False)
    typical = days.agg(*[F.avg(t).alias(t) for t in REGRESSION_TERMS]).first()
    weather = sum(effects[t] * (typical[t] or 0.0) for t in REGRESSION_TERMS)
    level = F.element_at(F.array(*[F.lit(effects[m] + weather) for m in months]), F.col("month"))
    return (days.groupBy("month").agg(F.count(F.lit(1)).alias("days"), F.avg("crashes").alias("per_day"))
            .withColumn("adjusted_per_day", level))


def crashes_by_borough_month(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes per normalised district and month; unknown districts grouped together."""
    c = latest_crashes(spark, folder, "crash_date", "borough").where(
        F.col("crash_date").isNotNull())
    return (c.groupBy(rp.district().alias("district"), F.year("crash_date").alias("year"),
                      F.month("crash_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("crashes")))


def top_streets(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` streets with the most crashes, spelling variants merged."""
    per = (latest_crashes(spark, folder, "on_street").select(rp.street().alias("street"))
           .where(F.col("street").isNotNull())
           .groupBy("street").agg(F.count(F.lit(1)).alias("crashes")))
    return rp.top_k(per, "street", "crashes", k)


def vehicle_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles and crashes per normalised vehicle type."""
    latest = latest_crashes(spark, folder, "vehicle_types")
    types = F.transform("vehicle_types", fold_text)
    # A crash counts for a type at the type's first entry, so no task has to remember pairs of type and crash.
    entries = latest.select(types.alias("types")).select("types", F.posexplode("types").alias("at", "vehicle_type"))
    first = F.array_position("types", F.col("vehicle_type")) == F.col("at") + 1
    return (entries.where("vehicle_type <> ''").groupBy("vehicle_type")
            .agg(F.count(F.lit(1)).alias("vehicles"), F.count_if(first).alias("crashes")))


def month_of_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average crashes per day for each calendar month over the study years."""
    days = (calendar_days(spark, STUDY_WINDOW.first_day, STUDY_WINDOW.last_day)
            .groupBy(F.month("day").alias("month")).agg(F.count(F.lit(1)).cast("int")
                                                        .alias("days")))
    c = latest_crashes(spark, folder, "crash_date").where(
        (F.col("crash_date") >= F.lit(STUDY_WINDOW.first_day))
        & (F.col("crash_date") <= F.lit(STUDY_WINDOW.last_day)))
    per = c.groupBy(F.month("crash_date").alias("month")).agg(F.count(F.lit(1)).alias("crashes"))
    return (days.join(per, "month", "left")
            .select("month", F.coalesce("crashes", F.lit(0)).alias("crashes"), "days",
                    (F.coalesce("crashes", F.lit(0)) / F.col("days")).alias("per_day")))


def hour_of_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes per weekday (1 = Monday) and hour of day."""
    c = latest_crashes(spark, folder, "crash_date", "crash_time").select(
        (F.weekday("crash_date") + 1).alias("weekday"), rp.hour_of_day().alias("hour"))
    return (c.where(F.col("weekday").isNotNull() & F.col("hour").isNotNull())
            .groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("crashes")))


def crash_heatmap_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes per 0.01-degree grid cell and year inside the study box."""
    c = latest_crashes(spark, folder, "crash_date", "latitude", "longitude").where(
        F.col("crash_date").isNotNull() & inside_box("latitude", "longitude"))
    return (c.groupBy(F.year("crash_date").alias("year"),
                      F.floor(F.col("latitude") * 100).cast("int").alias("cell_lat"),
                      F.floor(F.col("longitude") * 100).cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("crashes")))


def approx_distinct_streets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct streets per district (HyperLogLog++), with exact row counts."""
    c = (tables.crashes(spark, folder)
         .select(rp.district().alias("district"), rp.street().alias("street"))
         .where(F.col("street").isNotNull()))
    return c.groupBy("district").agg(F.approx_count_distinct("street", 0.01).alias("streets"),
                                     F.count(F.lit(1)).alias("rows"))


def snow_episode_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Crashes during each spell of snow, and those that ordinary days of the same weekdays around it lead to expect."""
    weather = daily_means(cleaned(spark, folder), STUDY_WINDOW, measures=("snowfall",))
    counts = latest_crashes(spark, folder, "crash_date").groupBy(F.col("crash_date").alias("obs_date")).agg(
        F.count("*").alias("crashes"))
    days = weather.join(counts, "obs_date", "left").fillna(0, ["crashes"])
    return episodes(stage(days, "snow-days"), "snowfall")


def trailing_year_corners(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Month by month, the records, street corners and delays of the past twelve months.

    ``state`` is where the monthly summaries are kept; a run with the same one reads new records only.
    """
    summaries = MonthlySummaries(spark, state or fresh_work_path(spark, "monthly-summaries"))
    summaries.add(tables.crashes(spark, folder))
    return trailing(summaries.read())
