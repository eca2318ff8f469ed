"""Trace records to the listing files they came from while both arrive as streams.

Listing files are parsed as they become complete, and records are stored as they come.
A record's row is written, once, when both inputs are ``max_age`` past it, so files may
come that late and still count. Each run joins the records that are due with the listing
records young enough to match one of them; older ones are not read again. So a run costs
as much as its own records and the files of their time, and nothing is kept in memory
between runs. Both inputs have to arrive in order of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.fs import child_dirs, is_complete_output
from boardlens.functions.records import parse_record
from boardlens.operators.origins import newest_origins
from boardlens.streaming.listings import ListingStreamParser

FEED_SCHEMA = "line_id BIGINT, written_at TIMESTAMP, body STRING"
TRACED_SCHEMA = "line_id BIGINT, doc_id STRING, block BIGINT"
#: The end of the input, in microseconds (year 9000); every real row is older.
END = 221_845_392_000_000_000


class RecordTracer:
    """A tracing stream with its progress and results under one root folder."""

    def __init__(self, spark: SparkSession, root: str, max_age: str = "90 days", delay_seconds: int = 86400):
        self.spark = spark
        self.root = root.rstrip("/")
        self.max_age = max_age
        self.parser = ListingStreamParser(spark, self.root + "/listings", delay_seconds)

    def _store(self, records: DataFrame, batch_id: int) -> None:
        """Keep the records of a batch that have a phone; a repeated batch replaces itself."""
        parsed = records.select("line_id", "written_at", parse_record(F.col("body"))["phone"].alias("phone"))
        parsed.where("phone <> ''").write.mode("overwrite").parquet(f"{self.root}/feed/batch={batch_id}")

    def _take_in(self, feed_landing: str) -> None:
        feed = self.spark.readStream.schema(FEED_SCHEMA).parquet(feed_landing)
        writer = feed.writeStream.foreachBatch(self._store).option("checkpointLocation", self.root + "/progress")
        writer.trigger(availableNow=True).start().awaitTermination()

    def _steps(self) -> list[tuple[int, int]]:
        """The finished steps in order: each wrote the records up to a batch and before a time."""
        done = [d for d in child_dirs(self.spark, self.root + "/traced") if is_complete_output(self.spark, f"{self.root}/traced/{d}")]
        return sorted(tuple(int(n) for n in d.split("-")) for d in done)

    def _micros(self, rows: DataFrame, time: F.Column) -> int | None:
        return rows.agg(F.unix_micros(time)).first()[0]

    def _due(self) -> int | None:
        """The time before which records are ``max_age`` behind both inputs."""
        listed = self.parser.dated_records()
        past = [
            self._micros(rows, F.max(time) - F.expr(f"INTERVAL {self.max_age}"))
            for rows, time in ((self.spark.read.parquet(self.root + "/feed"), "written_at"), (listed, "fetched_at"))
        ]
        return None if None in past else min(past)

    def _trace(self, until: int | None) -> None:
        """Write the rows of the records before ``until`` that no earlier step wrote."""
        if until is None:
            return
        batch = max(int(d.removeprefix("batch=")) for d in child_dirs(self.spark, self.root + "/feed"))
        last_batch, last_until = max(self._steps(), default=(-1, 0))
        until = max(until, last_until)
        time = lambda micros: F.timestamp_micros(F.lit(micros))
        stored = self.spark.read.parquet(self.root + "/feed").where(F.col("written_at") < time(until))
        waited = stored.where((F.col("batch") <= last_batch) & (F.col("written_at") >= time(last_until)))
        due = waited.union(stored.where(F.col("batch") > last_batch))
        oldest = self._micros(due, F.min("written_at"))
        if oldest is not None:
            young = F.col("fetched_at") >= time(oldest) - F.expr(f"INTERVAL {self.max_age}")
            rows = newest_origins(due, self.parser.dated_records().where(young), self.max_age)
            rows = rows.dropDuplicates(["line_id", "written_at"]).select("line_id", "doc_id", "block")
            rows.write.mode("overwrite").parquet(f"{self.root}/traced/{batch}-{until}")

    def run(self, feed_landing: str, lines_landing: str) -> None:
        """Take in what both landing folders have got since the last run, then stop."""
        self.parser.start(lines_landing, self.root + "/listings-progress").awaitTermination()
        self._take_in(feed_landing)
        self._trace(self._due())

    def finish(self, feed_landing: str) -> None:
        """End the input: write the rows of all records that still waited for listing files."""
        self.parser.flush()
        self._take_in(feed_landing)
        self._trace(END)

    def traced(self) -> DataFrame:
        """The rows written so far: line_id, and doc_id and block of its origin, NULL without one."""
        paths = [f"{self.root}/traced/{batch}-{until}" for batch, until in self._steps()]
        if not paths:
            return self.spark.createDataFrame([], TRACED_SCHEMA)
        return self.spark.read.schema(TRACED_SCHEMA).parquet(*paths)
