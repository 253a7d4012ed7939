"""Misspelt street names, each led to the street it stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashwx.operators.chains import chain_ends

#: Shorter words differ by one letter too easily, and numbered streets always do.
MIN_WORD = 5


def one_edit_apart(a: Column, b: Column) -> Column:
    """True if inserting, deleting or replacing one character, or swapping two neighbours, makes ``a`` into ``b``."""
    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
                        F.substring(a, i + 2, F.length(a))) == b

    # The distance stops counting at 2; a swap costs 2 there, between words of one length.
    distance = F.levenshtein(a, b, 2)
    swap = (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.length(a) - 1), swapped)
    return (distance == 1) | ((distance == 2) & swap)


def _spellings(streets: DataFrame) -> DataFrame:
    """One row for each long word of a street and each way to leave out one of its characters, or none.

    Two words one edit apart always share such a form. Only the alphabet limits how many words share one, so no
    key of the join grows with the number of streets.
    """
    words = F.split("street", " ")
    usable = (F.length("word") >= MIN_WORD) & ~F.col("word").rlike(r"\p{Nd}")
    other_words = F.concat_ws(" ", F.slice("words", F.lit(1), F.col("pos")), F.lit(""),
                              F.slice("words", F.col("pos") + 2, F.size("words")))
    without = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.xxhash64(F.concat(
        F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word")))))
    return (streets.withColumn("words", words).select("*", F.posexplode("words").alias("pos", "word")).where(usable)
            .select("street", "crashes", "pos", "word", other_words.alias("others"),
                    F.explode(F.array_distinct(F.array_append(without, F.xxhash64("word")))).alias("form")))


def group_misspellings(streets: DataFrame, min_ratio: int = 10) -> DataFrame:
    """``street``, ``crashes``, its ``street_group`` and that group's ``group_crashes``, one row per street.

    ``streets`` holds distinct folded names with their crashes. A name is a misspelling of one that differs in a
    single word by a single edit and has at least ``min_ratio`` times its crashes; of several, the one with most
    crashes, then the smaller name. Misspellings of misspellings follow to the last name.
    """
    forms = _spellings(streets)
    right = forms.select(*[F.col(c).alias(f"right_{c}") for c in forms.columns])
    same_place = [F.col(c) == F.col(f"right_{c}") for c in ("form", "pos", "others")]
    pairs = forms.join(right, [*same_place, F.col("right_crashes") >= min_ratio * F.col("crashes"),
                               one_edit_apart(F.col("word"), F.col("right_word"))])
    best = F.min(F.struct((-F.col("right_crashes")).alias("order"), F.col("right_street").alias("name")))
    links = pairs.groupBy("street").agg(best["name"].alias("stands_for"))
    named = (streets.join(chain_ends(links, "street", "stands_for"), "street", "left")
             .select("street", "crashes", F.coalesce("end", "street").alias("street_group")))
    totals = named.groupBy("street_group").agg(F.sum("crashes").alias("group_crashes"))
    return named.join(totals, "street_group").select("street", "crashes", "street_group", "group_crashes")
