"""Reading a landing folder of station CSV files directly, each under its own header.

Spark's CSV reader applies one header to every file of a read and aligns columns by position,
so files are grouped by their header line and each group is read in one distributed scan with
that header's schema; the groups are then stacked by column name. Only the header lines (one per
file) are read on the driver; the plan grows with the number of distinct headers, not files.
Rows Spark cannot parse under their header are kept aside in ``_corrupt_record``.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crashwx.schema import MISSING_TOKENS, TEXT_CODES
from crashwx.operators.groups import union_all
from crashwx.sources.batch_lines import check_lines, output_name

CORRUPT = "_corrupt_record"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_batch_files(spark: SparkSession, folder: str, suffix: str = ".csv") -> list[str]:
    """Top-level files of ``folder`` ending in ``suffix`` (sub-folders and other files skipped)."""
    p, fs = _fs(spark, folder)
    return sorted(st.getPath().toString() for st in fs.listStatus(p)
                  if st.isFile() and st.getPath().getName().endswith(suffix))


def _file_name() -> Column:
    """The name of the file a row comes from; a plus sign in it stands for itself."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names of one file's first line (byte-order mark dropped, quotes removed)."""
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        first = reader.readLine() or ""
    finally:
        stream.close()
    return tuple(next(csv.reader(io.StringIO(first.removeprefix("﻿")))))


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All top-level CSV files of ``folder`` stacked by column name.

    Columns are ``batch_file`` (the file's name), the header codes in lower case (``DATE`` as
    ``date_text``; ``STATION``, ``NAME`` and ``DATE`` stay text and every other code is a
    double) and ``_corrupt_record`` (the raw line of a row Spark could not parse under its
    header, else NULL). Empty, ``NA`` and ``NULL`` are missing. A folder without CSV files is an
    error.
    """
    files = list_batch_files(spark, folder)
    if not files:
        raise ValueError(f"no CSV file in {folder!r}")
    groups: dict[tuple[str, ...], list[str]] = {}
    for f in files:
        groups.setdefault(read_header(spark, f), []).append(f)
    frames = []
    for header, paths in groups.items():
        schema = StructType([StructField(h, StringType()) for h in header]
                            + [StructField(CORRUPT, StringType())])
        raw = (spark.read.option("header", True).option("escape", '"')
               .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
               .schema(schema).csv(paths))
        cols = []
        for h in header:
            v = F.when(~F.col(h).isin(*MISSING_TOKENS), F.col(h))
            cols.append((v if h in TEXT_CODES else v.try_cast("double")).alias(output_name(h)))
        name = _file_name().alias("batch_file")
        frames.append(raw.select(name, *cols, CORRUPT))
    return union_all(frames)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """One CSV file (or a folder of files sharing one header) with a header row.

    Quoted fields may hold commas, a doubled quote is one quote, and empty, ``NA`` and ``NULL``
    are missing in every column. Without a ``schema`` types are inferred after the missing
    tokens are removed, so a numeric column with ``NA`` stays numeric.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is not None:
        raw = reader.schema(StructType([StructField(f.name, StringType())
                                        for f in schema.fields])).csv(path)
        return raw.select(*[F.when(~F.col(f.name).isin(*MISSING_TOKENS), F.col(f.name))
                            .try_cast(f.dataType).alias(f.name) for f in schema.fields])
    raw = reader.option("inferSchema", False).csv(path)
    cleaned = raw.select(*[F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(c)
                           for c in raw.columns])
    # One pass decides every column: numeric when no present value fails to parse.
    fails = cleaned.agg(*[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("double").isNull())
                          .alias(f"c{i}") for i, c in enumerate(cleaned.columns)]).first()
    numeric = [c for i, c in enumerate(cleaned.columns) if fails[f"c{i}"] == 0]
    return cleaned.select(*[F.col(c).try_cast("double").alias(c) if c in numeric else F.col(c)
                            for c in cleaned.columns])


def landing_lines(spark: SparkSession, folder: str):
    """The data lines of the folder's CSV files checked against each file's header.

    Lines are read with Spark's distributed text reader (files split across tasks as usual);
    a file's header line is recognised by its text, and line numbers are not known (NULL).
    Feed the result to :func:`crashwx.sources.batch_lines.parse_lines` or ``bad_lines`` as
    ``checked`` to get typed rows or the malformed lines with their reason.
    """
    files = list_batch_files(spark, folder)
    if not files:
        raise ValueError(f"no CSV file in {folder!r}")
    heads = spark.createDataFrame(
        [(f.rsplit("/", 1)[-1], list(read_header(spark, f)), _first_line(spark, f))
         for f in files], "batch_file string, columns array<string>, header string")
    text = (spark.read.text(files)
            .select(_file_name().alias("batch_file"),
                    F.regexp_replace("value", "^﻿", "").alias("line")))
    data = (text.join(F.broadcast(heads.select("batch_file", "header")), "batch_file")
            .where(F.col("line") != F.col("header"))
            .select("batch_file", F.lit(None).cast("int").alias("line_no"), "line"))
    return check_lines(data, heads.select("batch_file", "columns",
                                          F.lit(False).alias("has_bom")))


def _first_line(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return (reader.readLine() or "").removeprefix("﻿")
    finally:
        stream.close()
