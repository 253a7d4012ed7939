"""Taking in weather files line by line as they arrive.

Lines of all files come mixed and in any order, and a data line can only be read under its own file's header. Each
micro-batch therefore keeps the headers it brings, reads the lines whose header is known by then, and sets the others
aside until the batch that brings their header. Every batch writes to folders of its own number: one that
Spark repeats after a stop replaces what it wrote before, so no line is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashwx.operators.sizing import stage
from crashwx.plans.keyed_table import path_exists
from crashwx.plans.readings import CONFORMED_COLUMNS, conform
from crashwx.sources.batch_lines import bad_lines, batch_headers, check_lines, is_batch_file, parse_lines
from crashwx.streaming.crash_stream import MAX_FILES_PER_TRIGGER, read_feed

LINE_SCHEMA = "batch_file string, line_no int, line string"


class WeatherIntake:
    """Typed readings and quarantined lines under ``path``, fed by a stream of file lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _write(self, rows: DataFrame, kind: str, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{kind}/batch={batch:012d}")

    def _read(self, kind: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{kind}")

    def take(self, lines: DataFrame, batch: int) -> None:
        """Take in the lines of one micro-batch; repeating the last one changes nothing."""
        lines = stage(lines.where(is_batch_file(F.col("batch_file"))), "stream-lines")
        self._write(batch_headers(lines), "headers", batch)
        heads = (self._read("headers").where(F.col("batch") <= batch).groupBy("batch_file")
                 .agg(F.min_by(F.struct("columns", "has_bom"), "batch").alias("head"), F.min("batch").alias("since"))
                 .select("batch_file", "head.*", "since"))
        heads = stage(heads, "stream-headers")
        data = lines.where("line_no > 1 AND line != ''").select("batch_file", "line_no", "line")
        ready = data.join(heads, "batch_file", "left_semi")
        if path_exists(self.spark, f"{self.path}/waiting"):
            waited = self._read("waiting").where(F.col("batch") < batch).drop("batch")
            ready = ready.unionByName(waited.join(heads.where(F.col("since") == batch), "batch_file", "left_semi"))
        checked = stage(check_lines(ready, heads.drop("since")), "checked-lines")
        self._write(conform(parse_lines(None, checked=checked)), "readings", batch)
        self._write(bad_lines(None, checked=checked), "quarantine", batch)
        self._write(data.join(heads, "batch_file", "left_anti"), "waiting", batch)

    def run(self, source: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> None:
        """Take in all lines under ``source`` that no earlier run has taken."""
        feed = read_feed(self.spark, source, LINE_SCHEMA, max_files_per_trigger)
        (feed.writeStream.foreachBatch(self.take).option("checkpointLocation", f"{self.path}/_stream_checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    def lines(self) -> DataFrame:
        """Every line taken in, with its reading or the ``reason`` why it has none."""
        good = self._read("readings").withColumn("reason", F.lit(None).cast("string"))
        rows = good.unionByName(self._read("quarantine"), allowMissingColumns=True)
        return rows.select("batch_file", "line_no", "reason", *CONFORMED_COLUMNS[2:])
