"""Writers that replace earlier output but refuse to overwrite their own input."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from crashwx.operators.sizing import stage


def _qualified(spark: SparkSession, path: str, encoded: bool = False) -> str:
    """``path`` with its file system and full folder; ``encoded`` for the URIs Spark reports."""
    jvm = spark.sparkContext._jvm
    raw = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path) if encoded else path)
    fs = raw.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(raw).toString().rstrip("/")


def refuse_self_overwrite(df: DataFrame, path: str, inputs: Iterable[str] = ()) -> None:
    """Raise before anything is deleted when ``path`` holds, or lies in, an input of ``df``.

    ``inputs`` names the original tables of a result that was staged on the way, since its plan
    then shows only the staged files.
    """
    spark = df.sparkSession
    dest = _qualified(spark, path)
    sources = [_qualified(spark, f, encoded=True) for f in df.inputFiles()]
    for src in [*sources, *(_qualified(spark, p) for p in inputs)]:
        if f"{src}/".startswith(f"{dest}/") or f"{dest}/".startswith(f"{src}/"):
            raise ValueError(f"refusing to overwrite {path!r}: it is an input of this result")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite", dynamic: bool = False, fmt: str = "parquet",
                inputs: Iterable[str] = ()) -> None:
    """Write ``df`` as a table folder, replacing earlier output.

    ``dynamic=True`` replaces only the partitions present in ``df`` and keeps the others.
    """
    refuse_self_overwrite(df, path, inputs)
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.save(path)


def _partition_digests(df: DataFrame, column: str) -> dict:
    """For every value of ``column``, a digest of its rows in any order; doubles count to nine decimals."""
    values = [F.round(f.name, 9) if isinstance(f.dataType, DoubleType) else F.col(f.name)
              for f in sorted(df.schema.fields, key=lambda f: f.name) if f.name != column]
    # Nulls are marked, since a hash passes over them.
    row = F.xxhash64(*values, F.concat(*[value.isNull().cast("string") for value in values]))
    rows = df.groupBy(column).agg(F.count("*"), F.sum(row.cast("decimal(38,0)"))).collect()
    return {value: tuple(digest) for value, *digest in rows}


def replace_changed_partitions(df: DataFrame, path: str, column: str) -> list:
    """Store ``df`` partitioned by ``column``, a few distinct values, writing only partitions that differ.

    Partitions that ``df`` has no rows for any more are left empty. Returns the values written or emptied.
    """
    spark = df.sparkSession
    new = stage(df, "partitions")
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(root):
        write_table(new, path, partition_by=[column], inputs=df.inputFiles())
        return sorted(_partition_digests(new, column), key=str)
    digests, stored = _partition_digests(new, column), _partition_digests(spark.read.parquet(path), column)
    changed = [value for value, digest in digests.items() if stored.get(value) != digest]
    if changed:
        same = [F.col(column).eqNullSafe(F.lit(value)) for value in changed]
        write_table(new.where(F.array_contains(F.array(*same), True)), path, partition_by=[column], dynamic=True,
                    inputs=df.inputFiles())
    emptied = [value for value in stored if value not in digests]
    for value in emptied:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        new.limit(0).drop(column).write.mode("overwrite").parquet(f"{path}/{column}={name}")
    return sorted(changed + emptied, key=str)


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              inputs: Iterable[str] = ()) -> None:
    """Comma-separated UTF-8 with a header, doubled-quote escaping, replacing earlier output.

    ``single_file`` coalesces to one part file; only for results known to be small.
    """
    refuse_self_overwrite(df, path, inputs)
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""').csv(path))
