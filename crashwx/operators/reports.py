"""Aggregate reports over (enriched) crashes: the tables behind the dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashwx.functions.text import fold_text
from crashwx.schema import CONDITIONS


def district(borough: str = "borough") -> Column:
    """Folded district name; NULL, empty or blank becomes ``UNKNOWN``."""
    f = fold_text(borough)
    return F.when(f.isNull() | (f == ""), F.lit("UNKNOWN")).otherwise(f)


def street(name: str = "on_street") -> Column:
    """Folded street name; NULL for NULL, empty or blank."""
    f = fold_text(name)
    return F.when(f != "", f)


def with_share(df: DataFrame, count: str, name: str = "share") -> DataFrame:
    """Adds ``count / sum(count)``; used on small, already aggregated tables only."""
    return df.withColumn(name, F.col(count) / F.sum(count).over(Window.partitionBy()))


def coverage(enriched: DataFrame) -> DataFrame:
    """Crashes and share per weather source."""
    per = enriched.groupBy("weather_source").agg(F.count(F.lit(1)).alias("crashes"))
    return with_share(per, "crashes")


def counts_by_month(crashes: DataFrame, date: str = "crash_date") -> DataFrame:
    """Crashes and casualties per year and month of ``date``; undated rows left out."""
    return (crashes.where(F.col(date).isNotNull())
            .groupBy(F.year(date).alias("year"), F.month(date).alias("month"))
            .agg(F.count(F.lit(1)).alias("crashes"),
                 F.coalesce(F.sum("persons_injured"), F.lit(0)).cast("bigint").alias("injured"),
                 F.coalesce(F.sum("persons_killed"), F.lit(0)).cast("bigint").alias("killed")))


def condition_rows(df: DataFrame, conditions: Sequence[str] = CONDITIONS,
                   keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and condition: ``condition``, ``present`` (value > 0), ``keep``.

    Built with ``inline`` over a literal-sized array, so it stays in the scanning task.
    """
    items = F.array(*[F.struct(F.lit(c).alias("condition"),
                               F.coalesce(F.col(c) > 0, F.lit(False)).alias("present"))
                      for c in conditions])
    return df.select(*keep, F.inline(items))


def counts_by_condition(enriched: DataFrame, conditions: Sequence[str] = CONDITIONS) -> DataFrame:
    """Rows with and without each condition, and the share with it."""
    per = (condition_rows(enriched, conditions).groupBy("condition")
           .agg(F.count_if("present").alias("with_condition"),
                F.count_if(~F.col("present")).alias("without_condition")))
    return per.withColumn("share", F.col("with_condition")
                          / (F.col("with_condition") + F.col("without_condition")))


def injuries_by_condition(enriched: DataFrame,
                          conditions: Sequence[str] = CONDITIONS) -> DataFrame:
    """Crashes, injuries, deaths and injury rate with and without each condition."""
    rows = condition_rows(enriched, conditions, ["persons_injured", "persons_killed"])
    return (rows.groupBy("condition", "present")
            .agg(F.count(F.lit(1)).alias("crashes"),
                 F.coalesce(F.sum("persons_injured"), F.lit(0)).cast("bigint").alias("injured"),
                 F.coalesce(F.sum("persons_killed"), F.lit(0)).cast("bigint").alias("killed"))
            .withColumn("injury_rate", F.col("injured") / F.col("crashes"))
            .select("condition", "present", "crashes", "injured", "killed", "injury_rate"))


def top_k(df: DataFrame, key: str, count: str, k: int) -> DataFrame:
    """The ``k`` keys with the largest ``count`` (ties by key), with ``rank`` 1..k.

    ``orderBy().limit()`` plans a per-partition top-k merged in one step, not a global sort;
    the rank window then runs over at most ``k`` rows.
    """
    top = df.orderBy(F.desc(count), F.asc(key)).limit(k)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc(count), F.asc(key))))


def entry_counts(df: DataFrame, array_col: str, out: str, drop_empty: bool,
                 by: Sequence[str] = ()) -> DataFrame:
    """Folded entries of an array column with the row columns ``by`` (one row per entry)."""
    e = df.select(*by, F.explode(array_col).alias("__e"))
    e = e.where(F.col("__e").isNotNull()).withColumn(out, fold_text("__e")).drop("__e")
    return e.where(F.col(out) != "") if drop_empty else e


def hour_of_day(text: str = "crash_time") -> Column:
    """Hour of an ``H:MM`` or ``HH:MM`` time text in 0..23, else NULL."""
    m = F.regexp_extract(F.col(text), r"^(\d{1,2}):\d{2}$", 1)
    h = F.when(m != "", m.cast("int"))
    return F.when((h >= 0) & (h <= 23), h)
