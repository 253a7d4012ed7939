"""Streaming maintenance of crash state from the feed of published records.

The feed is read with ``readStream``; every micro-batch is merged into a :class:`KeyedTable`
inside ``foreachBatch``. The merge keeps the newest version per collision (late, older records
never win and are never dropped), and it is idempotent, so when Spark replays a micro-batch
after a failure (its offsets are in the checkpoint but its commit is not) the table ends the
same. The stream checkpoint lives beside the table, under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashwx.operators.versions import latest_versions
from crashwx.plans.enrich import enrich, weather_days
from crashwx.plans.keyed_table import KeyedTable, path_exists, suggested_buckets
from crashwx.schema import ENRICHED_COLUMNS, QUALIFY_THRESHOLD

#: Files that one micro-batch takes at most, so that a backlog is worked off in portions.
MAX_FILES_PER_TRIGGER = 1000


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` as the streaming file source accepts it.

    The source lists folders; a single file is addressed through a glob matching only itself.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
              ) -> DataFrame:
    """The published crash records at ``path`` (Parquet files) as a stream in stored order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def run_upserts(feed: DataFrame, table: KeyedTable,
                transform: Callable[[DataFrame], DataFrame] | None = None,
                on_batch: Callable[[KeyedTable, int], None] | None = None,
                columns: Sequence[str] | None = None) -> None:
    """Drain ``feed`` (available-now trigger) into ``table``, one idempotent upsert per batch.

    ``columns`` limits a batch to the columns ``transform`` needs. It gets every record of the batch; the
    upsert keeps the newest of each collision.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns) if columns else batch
        table.upsert(transform(rows) if transform else rows)
        if on_batch:
            on_batch(table, batch_id)

    query = (feed.writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{table.path}/_stream_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _table(spark: SparkSession, path: str, feed_path: str) -> KeyedTable:
    return KeyedTable(spark, path, buckets=suggested_buckets(spark, feed_path))


def stream_current_state(spark: SparkSession, feed_path: str, schema, table_path: str,
                         max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Current state of every crash, maintained from the stream; returns the table."""
    table = _table(spark, table_path, feed_path)
    run_upserts(read_feed(spark, feed_path, schema, max_files_per_trigger), table)
    return table.read()


def stream_daily_counts(spark: SparkSession, feed_path: str, schema, table_path: str,
                        max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Collisions per crash day of their latest versions, corrected as records arrive.

    Each micro-batch reduces its records to the newest version per collision, looks up the
    stored version of just those collisions (only their hash buckets are read), and turns every
    newer version into a -1 on the day it leaves and a +1 on the day it joins; late, older
    versions change nothing. The summed changes are added to the previous counts snapshot (one
    row per day) and written as snapshot ``batch=<id>`` before the state is updated. A replayed
    batch finds its finished snapshot and only redoes the (idempotent) state update, so nothing
    is counted twice.
    """
    root = table_path.rstrip("/")
    state = _table(spark, f"{root}/state", feed_path)
    counts_root = f"{root}/daily_counts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest = latest_versions(batch, columns=["collision_id", "updated_at", "crash_date"])
        snapshot = f"{counts_root}/batch={batch_id:012d}"
        if not path_exists(spark, f"{snapshot}/_SUCCESS"):
            stored = state.lookup(latest).select(
                "collision_id", F.col("updated_at").alias("__old_at"),
                F.col("crash_date").alias("__old_date"))
            moved = (latest.join(stored, "collision_id", "left")
                     .where(F.col("__old_at").isNull() | (F.col("updated_at") > F.col("__old_at"))))
            changes = moved.select(F.inline(F.array(
                F.struct(F.col("__old_date").alias("crash_date"),
                         F.when(F.col("__old_at").isNotNull(), F.lit(-1)).alias("delta")),
                F.struct(F.col("crash_date").alias("crash_date"), F.lit(1).alias("delta")))))
            delta = (changes.where(F.col("crash_date").isNotNull() & F.col("delta").isNotNull())
                     .groupBy("crash_date").agg(F.sum("delta").alias("delta")))
            if batch_id > 0:
                prev = spark.read.parquet(f"{counts_root}/batch={batch_id - 1:012d}")
            else:
                prev = spark.createDataFrame([], "crash_date date, crashes long")
            merged = (prev.join(delta, "crash_date", "full_outer")
                      .select("crash_date", (F.coalesce("crashes", F.lit(0))
                                             + F.coalesce("delta", F.lit(0))).alias("crashes"))
                      .where(F.col("crashes") != 0))
            merged.write.mode("overwrite").parquet(snapshot)
        state.upsert(latest)

    query = (read_feed(spark, feed_path, schema, max_files_per_trigger).writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", f"{root}/_stream_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    last = spark.read.parquet(counts_root).agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{counts_root}/batch={int(last):012d}")


def stream_enriched(spark: SparkSession, feed_path: str, schema, readings: DataFrame,
                    table_path: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
                    **enrich_options) -> DataFrame:
    """Enriched current state of every crash, upserted as records are published."""
    table = _table(spark, table_path, feed_path)
    days = weather_days(readings, enrich_options.get("preset", "zero_fill"),
                        enrich_options.get("threshold", QUALIFY_THRESHOLD))

    def enrich_batch(records: DataFrame) -> DataFrame:
        out = enrich(records, readings, keep=("updated_at",), days=days, **enrich_options)
        return out.select(*ENRICHED_COLUMNS, "updated_at")

    run_upserts(read_feed(spark, feed_path, schema, max_files_per_trigger), table,
                transform=enrich_batch,
                columns=["collision_id", "updated_at", "crash_date", "latitude", "longitude"])
    return table.read().select(*ENRICHED_COLUMNS)
