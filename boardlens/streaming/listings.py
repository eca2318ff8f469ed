"""Parse listing lines that arrive as a stream into one set of records per document.

Lines of one document may arrive in many micro-batches, in any order and
repeated, and line numbers need not be dense, so a block can only be called
complete once its whole document is. Completeness is decided by event time:
every line carries its document's download time (``fetched_at``), and a
document is complete when the newest download time seen is more than ``delay``
later. ``flush()`` treats every remaining document as complete at the end of
the input.

Micro-batches take the even steps 0, 2, 4, ...; a flush takes the odd step after
the last batch. Each step ``n`` (idempotent when replayed after a restart):

1. stages its lines under ``staged/step=n`` (bucketed by document) and a
   per-document summary under ``docs/step=n``;
2. picks the complete documents that have lines newer than their last emission;
3. parses all their staged lines with the batch parser and writes the records to
   ``records/step=n`` and the emitted document ids to ``emitted/step=n``.

Lines may come after their document was emitted: it is then parsed again, and
its newest emission replaces the older ones in ``records()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boardlens.operators import blocks
from boardlens.fs import child_dirs, exists
from boardlens.sinks.folders import write_folders

LINES_SCHEMA = "doc_id STRING, line_no BIGINT, line STRING, fetched_at TIMESTAMP"


class ListingStreamParser:
    def __init__(self, spark: SparkSession, root: str, delay_seconds: int = 86400, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.delay_seconds = delay_seconds
        self.buckets = buckets

    def _table(self, name: str, before: int | None = None) -> DataFrame | None:
        path = f"{self.root}/{name}"
        if not exists(self.spark, path) or not any(d.startswith("step=") for d in child_dirs(self.spark, path)):
            return None
        df = self.spark.read.option("basePath", path).parquet(path)
        return df.where(F.col("step") < before) if before is not None else df

    def _stage(self, lines: DataFrame, step: int) -> None:
        bucket = F.pmod(F.xxhash64("doc_id"), F.lit(self.buckets))
        staged = lines.select("doc_id", "line_no", "line", "fetched_at").withColumn("bucket", bucket)
        write_folders(staged, "bucket", self.buckets, f"{self.root}/staged/step={step}", mode="overwrite")
        lines.groupBy("doc_id").agg(F.max("fetched_at").alias("fetched_at")).write.mode("overwrite").parquet(
            f"{self.root}/docs/step={step}"
        )

    def _emit(self, ready: DataFrame, step: int) -> None:
        staged = self._table("staged", before=step + 1)
        ready = ready.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(self.buckets)))
        # Joining on the bucket partition column lets Spark prune staged buckets.
        lines = staged.join(ready.select("doc_id", "bucket"), ["bucket", "doc_id"], "left_semi")
        records = blocks.dated_records(lines.select("doc_id", "line_no", "line", "fetched_at"))
        records.write.mode("overwrite").parquet(f"{self.root}/records/step={step}")
        ready.select("doc_id").write.mode("overwrite").parquet(f"{self.root}/emitted/step={step}")

    def _last_emissions(self, before: int | None = None) -> DataFrame | None:
        emitted = self._table("emitted", before)
        return None if emitted is None else emitted.groupBy("doc_id").agg(F.max("step").alias("emitted_at"))

    def _pending_docs(self, step: int) -> DataFrame:
        """Documents with lines staged since their last emission before ``step``."""
        docs = self._table("docs", before=step + 1).groupBy("doc_id").agg(
            F.max("fetched_at").alias("fetched_at"), F.max("step").alias("staged_at")
        )
        emitted = self._last_emissions(before=step)
        if emitted is None:
            return docs
        return docs.join(emitted, "doc_id", "left").where("emitted_at IS NULL OR staged_at > emitted_at")

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Stage one micro-batch of lines and emit the documents it completes."""
        step = 2 * batch_id
        self._stage(lines, step)
        docs = self._table("docs", before=step + 1)
        newest = docs.agg(F.max("fetched_at")).first()[0]
        if newest is None:
            return
        cutoff = F.lit(newest) - F.expr(f"INTERVAL {self.delay_seconds} SECONDS")
        ready = self._pending_docs(step).where(F.col("fetched_at") < cutoff).select("doc_id")
        self._emit(ready, step)

    def flush(self) -> None:
        """Emit every document with lines not emitted yet; the stream may go on afterwards."""
        steps = [int(d.removeprefix("step=")) for d in child_dirs(self.spark, f"{self.root}/docs") if d.startswith("step=")]
        if steps:
            step = max(steps) + 1
            self._emit(self._pending_docs(step).select("doc_id"), step)

    def start(self, landing: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
        """Start the stream over a landing folder (by default, process what is there and stop)."""
        reader = self.spark.readStream.schema(LINES_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(landing).writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def records(self) -> DataFrame:
        """The records emitted so far, of each document those of its newest emission."""
        return self.dated_records().select(*blocks.RECORD_COLUMNS)

    def dated_records(self) -> DataFrame:
        """:meth:`records` with the ``fetched_at`` of their document."""
        columns = (*blocks.RECORD_COLUMNS, "fetched_at")
        table = self._table("records")
        if table is None:
            types = {"block": "BIGINT", "fetched_at": "TIMESTAMP"}
            return self.spark.createDataFrame([], ", ".join(f"`{c}` {types.get(c, 'STRING')}" for c in columns))
        newest = self._last_emissions().withColumnRenamed("emitted_at", "step")
        return table.select("step", *columns).join(newest, ["doc_id", "step"], "left_semi").select(*columns)
