"""Streaming jobs over the record feed and index pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boardlens.functions.links import link_tokens
from boardlens.operators import enrich, reports
from boardlens.operators.directory import BoardDirectory
from boardlens.operators.directory_starts import DirectoryStarts

FEED_SCHEMA = "line_id BIGINT, source STRING, written_at TIMESTAMP, body STRING"
PAGES_SCHEMA = "page_id BIGINT, fetched_at TIMESTAMP, url STRING, html STRING"


def read_landing(spark: SparkSession, landing: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files of a landing folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _overwrite_table(path: str):
    """foreachBatch sink that replaces a small table with the batch (idempotent on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def ingest_records(spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Append typed records (line_id + nine fields) to a Parquet table.

    The file sink commits each micro-batch in its metadata log, so a restart
    after a stop neither loses nor repeats rows.
    """
    feed = read_landing(spark, landing, FEED_SCHEMA, files_per_batch)
    records = enrich.parse_records(feed.select("line_id", "body"))
    return _run(records.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint, available_now)


def starts_per_year(spark: SparkSession, landing: str, lookup: DataFrame, table: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep a per-start count table current as feed lines arrive.

    The running counts live in the checkpointed state store; every batch
    rewrites the (small) count table from the complete state.
    """
    feed = read_landing(spark, landing, FEED_SCHEMA, files_per_batch)
    enriched = enrich.enrich_feed(feed.select("line_id", "body"), lookup)
    counts = reports.starts_per_year(enriched)
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_table(table))
    return _run(writer, checkpoint, available_now)


def daily_record_counts(spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Lines per UTC day of writing; late lines update their own day."""
    feed = read_landing(spark, landing, FEED_SCHEMA, files_per_batch)
    counts = feed.groupBy(F.window("written_at", "1 day")).agg(F.count(F.lit(1)).alias("lines"))
    shaped = counts.select(F.col("window.start").alias("window_start"), "lines")
    writer = shaped.writeStream.outputMode("complete").foreachBatch(_overwrite_table(table))
    return _run(writer, checkpoint, available_now)


def watermark_daily_counts(spark: SparkSession, landing: str, table: str, checkpoint: str, delay: str = "2 days", available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Lines per UTC day, each day written once the watermark passes its end.

    Lines arriving more than ``delay`` behind the newest write time seen are
    dropped, and state for finished days is released, so state stays bounded.
    """
    feed = read_landing(spark, landing, FEED_SCHEMA, files_per_batch)
    counts = (
        feed.withWatermark("written_at", delay)
        .groupBy(F.window("written_at", "1 day"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "lines")
    )
    return _run(counts.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint, available_now)


def merge_board_directory(spark: SparkSession, landing: str, directory_root: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Upsert each micro-batch of feed lines into the board directory by phone.

    Upserts keep the newest row per phone whatever the order, so a replayed
    batch changes nothing and older lines never overwrite newer ones.
    """
    feed = read_landing(spark, landing, FEED_SCHEMA, files_per_batch)
    table = BoardDirectory(spark, directory_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert_feed(batch.select("line_id", "written_at", "body"))

    return _run(feed.writeStream.foreachBatch(upsert), checkpoint, available_now)


def directory_starts(spark: SparkSession, landing: str, root: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep start counts current in which each board counts once, by its newest record.

    Read them with :meth:`DirectoryStarts.counts` of the same ``root``.
    """
    feed = read_landing(spark, landing, FEED_SCHEMA, files_per_batch)
    table = DirectoryStarts(spark, root)

    def count(batch: DataFrame, batch_id: int) -> None:
        table.process_batch(batch.select("line_id", "written_at", "body"), batch_id)

    return _run(feed.writeStream.foreachBatch(count), checkpoint, available_now)


def new_link_codes(spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Per listing code: the first page (by fetch time, then page id) and pages listing it.

    Each fetched page is one row with its own page_id, and the file source
    hands every row over once, so repeats can only occur inside a page: they
    are removed per row (array_distinct) and no per-page state is kept. The
    only state is one running aggregate per code.
    """
    pages = read_landing(spark, landing, PAGES_SCHEMA, files_per_batch)
    per_page = pages.select(
        "page_id", "fetched_at", F.explode(F.array_distinct(link_tokens(F.col("html")))).alias("code")
    )
    codes = per_page.groupBy("code").agg(
        F.min(F.struct("fetched_at", "page_id")).alias("first"), F.count(F.lit(1)).alias("pages")
    )
    shaped = codes.select(
        "code", F.col("first.page_id").alias("first_page_id"), F.col("first.fetched_at").alias("first_seen"), "pages"
    )
    writer = shaped.writeStream.outputMode("complete").foreachBatch(_overwrite_table(table))
    return _run(writer, checkpoint, available_now)
