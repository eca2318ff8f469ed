"""Load the records of each downloaded listing file in one piece, once all its lines have come.

The download log says how many lines a file has and whether it arrived whole. The lines
come as a stream, in any order and also repeated. Which line numbers a file has is kept in
bitmaps, so every batch costs as much as its own lines, and a repeated line counts once. A
file is parsed when its last line is there. Its records become visible together, by the
entry in the status table that is written after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boardlens.operators import blocks
from boardlens.operators.merged_table import MergedTable
from boardlens.session import stored
from boardlens.sinks.folders import write_folders
from boardlens.streaming.listings import LINES_SCHEMA


class ArrivedLines(MergedTable):
    """Bitmaps of the line numbers that came, one for each span of numbers of each file."""

    def merge(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("doc_id", "span").agg(F.bitmap_or_agg("lines").alias("lines"))


class FileStatus(MergedTable):
    """Whether each file is loaded, and the batch whose records hold it; the newest entry counts."""

    def merge(self, rows: DataFrame) -> DataFrame:
        newest = F.max(F.struct("batch", "loaded")).alias("s")
        return rows.groupBy("doc_id").agg(newest).select("doc_id", "s.batch", "s.loaded")


class DownloadLoader:
    """The records of finished downloads, stored under one root folder.

    ``downloads`` has doc_id, lines and exit_code (0: complete); a file may have several
    rows, one for each piece of it.
    """

    def __init__(self, spark: SparkSession, root: str, downloads: DataFrame, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.arrived = ArrivedLines(spark, self.root + "/arrived")
        self.status = FileStatus(spark, self.root + "/status")
        self.expected = downloads.groupBy("doc_id").agg(
            F.sum("lines").alias("expected"), F.bool_and(F.col("exit_code") == 0).alias("whole")
        )

    def _judged(self, bitmaps: DataFrame | None, how: str) -> DataFrame:
        """Files of the log with ``arrived`` lines and whether they are complete."""
        if bitmaps is None:
            counts = self.expected.select("doc_id", F.lit(0).cast("long").alias("arrived")).limit(0)
        else:
            counts = bitmaps.groupBy("doc_id").agg(F.sum(F.bitmap_count("lines")).alias("arrived"))
        known = self.expected.join(counts, "doc_id", how).withColumn("arrived", F.coalesce("arrived", F.lit(0).cast("long")))
        return known.withColumn("loaded", F.col("whole") & (F.col("arrived") == F.col("expected")))

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Take in the lines of batch ``batch_id`` (from 0) and load the files that they complete."""
        version, staged = batch_id + 1, f"{self.root}/staged"
        bucket = F.pmod(F.xxhash64("doc_id"), F.lit(self.buckets)).alias("bucket")
        write_folders(lines.select("doc_id", "line_no", "line", bucket), "bucket", self.buckets, f"{staged}/batch={version}", mode="overwrite")
        came = lines.groupBy("doc_id", F.bitmap_bucket_number("line_no").alias("span")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("lines")
        )
        self.arrived.upsert(came, version)
        touched = self.arrived.current(before=version + 1).join(lines.select("doc_id").distinct(), "doc_id", "left_semi")
        judged = self._judged(touched, "inner").select("doc_id", F.lit(version).alias("batch"), "loaded")
        before = self.status.current(before=version)
        if before is not None:
            judged = judged.join(before.select("doc_id", F.col("loaded").alias("was")), "doc_id", "left")
        else:
            judged = judged.withColumn("was", F.lit(False))
        changed = stored(judged.where(F.col("loaded") != F.coalesce("was", F.lit(False))).drop("was"), "changed-files")
        finished = changed.where("loaded").select("doc_id", bucket)
        every_line = self.spark.read.parquet(staged).where(F.col("batch") <= version)
        complete = every_line.join(finished, ["bucket", "doc_id"], "left_semi").select("doc_id", "line_no", "line")
        blocks.listing_records(complete).write.mode("overwrite").parquet(f"{self.root}/records/batch={version}")
        self.status.upsert(changed, version)

    def start(self, landing: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
        """Process what the landing folder of lines has got, then stop."""
        reader = self.spark.readStream.schema(LINES_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(landing).writeStream.foreachBatch(self.process_batch)
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    def records(self) -> DataFrame:
        """The records of all loaded files, after at least one batch."""
        loaded = self.status.current().where("loaded").select("doc_id", "batch")
        return self.spark.read.parquet(f"{self.root}/records").join(loaded, ["doc_id", "batch"], "left_semi").select(*blocks.RECORD_COLUMNS)

    def summary(self) -> DataFrame:
        """Each file of the download log: doc_id, expected and arrived lines, whether it is loaded, and its records."""
        counts = self.records().groupBy("doc_id").agg(F.count(F.lit(1)).alias("records"))
        judged = self._judged(self.arrived.current(), "left").join(counts, "doc_id", "left")
        return judged.select("doc_id", "expected", "arrived", "loaded", F.coalesce("records", F.lit(0).cast("long")).alias("records"))
