"""Start counts of a board directory, kept current by corrections instead of recounts.

Of each batch only the boards with a newer record change anything. Each such board is
written down with the start it had before: that is one board less in the old group and
one more in the new. The counts after a batch are those before it plus these
corrections. A batch that is repeated after a failure starts from the state before it
again, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.functions.records import area_code
from boardlens.operators.directory import directory_rows
from boardlens.operators.merged_table import MergedTable


class LatestStarts(MergedTable):
    """The start of each board's newest record, and the start that it replaced."""

    def merge(self, rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c != "phone"]
        newest = F.max_by(F.struct(*rest), F.struct("written_at", "line_id")).alias("r")
        return rows.groupBy("phone").agg(newest).select("phone", "r.*")


class DirectoryStarts:
    """Boards per (start, area code) of their newest record, stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 50):
        self.spark = spark
        self.boards = LatestStarts(spark, root.rstrip("/") + "/boards", compact_after)
        self.root = root.rstrip("/") + "/counts"

    def process_batch(self, feed: DataFrame, batch_id: int) -> None:
        """Count feed rows (line_id, written_at, body) of batch ``batch_id`` (from 0, without gaps)."""
        version = batch_id + 1
        batch = self.boards.merge(directory_rows(feed).select("phone", "line_id", "written_at", "start"))
        before = self.boards.current(before=version)
        if before is None:
            changed = batch.withColumn("old_start", F.lit(None).cast("string"))
        else:
            old = before.select("phone", F.struct("written_at", "line_id").alias("old_at"), F.col("start").alias("old_start"))
            newer = F.col("old_at").isNull() | (F.struct("written_at", "line_id") > F.col("old_at"))
            changed = batch.join(old, "phone", "left").where(newer).drop("old_at")
        self.boards.upsert(changed, version)
        written = self.spark.read.parquet(self.boards.path(version))
        code = area_code(F.col("phone")).alias("area_code")
        counts = written.select("start", code, F.lit(1).alias("boards")).union(
            written.select("old_start", code, F.lit(-1).alias("boards"))
        )
        if version > 1:
            counts = counts.union(self.spark.read.parquet(f"{self.root}/v={version - 1}"))
        counts = counts.where("start IS NOT NULL").groupBy("start", "area_code").agg(F.sum("boards").alias("boards"))
        counts.where("boards <> 0").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/v={version}")

    def counts(self, lookup: DataFrame) -> DataFrame | None:
        """Boards per (start, state_code) after the last batch, None before the first; one per matching lookup row."""
        last = self.boards.versions()[-1:]
        if not last:
            return None
        counts = self.spark.read.parquet(f"{self.root}/v={last[0]}")
        labelled = counts.join(lookup.select("area_code", "state_code"), "area_code")
        return labelled.groupBy("start", "state_code").agg(F.sum("boards").alias("boards"))
