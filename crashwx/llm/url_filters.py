"""Filtering page captures by dated block lists, as the lists stood on the day of each fetch.

A list entry says that from a date on a host, with everything below it, is blocked or allowed. The
entries of a host become validity intervals, each ending where the next begins. A capture is judged
by the interval that holds its fetch date, of the longest listed host that covers it.

Days and hosts are joined, not captures: a host with a third of all pages asks once a day. Captures
with a null URL, a URL without a host or no date are not blocked. If a host is both blocked and allowed
on one date, it is blocked. Entries without host or date are ignored. Columns of the same names as
the result's (``host``, ``rule``, ``blocked``) are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Scheme, user and then the host, in brackets or up to its port. Like browsers, a backslash counts as a slash.
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?[/\\]{2}(?:[^/\\?#]*@)?(\[[^\]/\\?#]*\]|[^\s:/\\?#]*)"


def url_host(url: Column) -> Column:
    """The host of a URL in lower case, null if there is none.

    Only the part before the path is read, since crawled URLs often hold characters in their paths
    and queries, or underscores in their hosts, for which a strict parser refuses them.
    """
    return F.nullif(F.lower(F.regexp_replace(F.regexp_extract(url, _HOST, 1), r"\.$", "")), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals (rule, blocked, since, until) from entries (host, listed_on, blocked)."""
    by_host = Window.partitionBy("rule").orderBy("since")
    return (entries.filter("host IS NOT NULL AND listed_on IS NOT NULL")
            .groupBy(F.lower("host").alias("rule"), F.to_date("listed_on").alias("since"))
            .agg(F.max(F.coalesce("blocked", F.lit(False))).alias("blocked"))
            .withColumn("until", F.lead("since").over(by_host)))


def judge_captures(captures: DataFrame, entries: DataFrame, url_column: str = "url",
                   date_column: str = "fetched_on") -> DataFrame:
    """Add ``host``, the listed host that decided (``rule``, null for none) and ``blocked``."""
    pages = captures.drop("rule", "blocked").withColumn("host", url_host(F.col(url_column)))
    day = F.to_date(F.col(date_column))
    labels = F.split("host", r"\.")
    asked = (pages.filter(F.col("host").isNotNull() & day.isNotNull()).groupBy("host", day.alias("day")).agg(F.lit(1).alias("one"))
             .select("host", "day", F.explode_outer(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
                 F.slice(labels, i, F.size(labels)), "."))).alias("rule")))
    active = (F.col("a.rule") == F.col("v.rule")) & (F.col("day") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("day") < F.col("until")))
    found = (asked.alias("a").join(validity(entries).alias("v"), active)
             .groupBy("host", "day").agg(F.max(F.struct(F.length("a.rule"), "a.rule", "blocked")).alias("best"))
             .select("host", "day", "best.rule", "best.blocked").alias("f"))
    return (pages.alias("p").join(found, (F.col("p.host") == F.col("f.host")) & (F.to_date(F.col(f"p.{date_column}")) == F.col("f.day")), "left")
            .select("p.*", "f.rule", F.coalesce("f.blocked", F.lit(False)).alias("blocked")))
