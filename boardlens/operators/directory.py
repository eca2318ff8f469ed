"""A board directory keyed by phone, maintained by idempotent upserts.

The directory holds one row per phone: the fields of the record with the
latest ``written_at`` (ties: larger ``line_id``). Merging is "union, then keep
the latest row per phone", computed with a partial ``max_by`` aggregation, so
a phone listed on a large share of rows is combined map-side. The result does
not depend on batch order, and merging rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.functions.records import RECORD_FIELDS, parse_record
from boardlens.operators.merged_table import MergedTable

DIRECTORY_COLUMNS = (
    "phone", "line_id", "written_at", "city", "state", "end", "start", "name", "software", "sysop",
)


def directory_rows(feed: DataFrame) -> DataFrame:
    """Feed rows (line_id, written_at, body) as candidate directory rows.

    Bodies that are not one JSON object and records without phone are skipped.
    """
    parsed = feed.select("line_id", "written_at", parse_record(F.col("body")).alias("p"))
    rows = parsed.where(F.col("p").isNotNull()).select(
        "line_id", "written_at", *[F.col("p").getField(f).alias(f) for f in RECORD_FIELDS]
    )
    return rows.where(F.col("phone").isNotNull() & (F.col("phone") != "")).select(*DIRECTORY_COLUMNS)


def latest_per_phone(rows: DataFrame) -> DataFrame:
    """One row per phone: the newest by (written_at, line_id)."""
    rest = [c for c in DIRECTORY_COLUMNS if c != "phone"]
    newest = F.max_by(F.struct(*rest), F.struct("written_at", "line_id")).alias("r")
    return rows.groupBy("phone").agg(newest).select("phone", *[F.col(f"r.{c}").alias(c) for c in rest])


class BoardDirectory(MergedTable):
    """The directory stored under one root folder, compacted after every ``compact_after`` upserts."""

    def merge(self, rows: DataFrame) -> DataFrame:
        return latest_per_phone(rows)

    def upsert_feed(self, feed: DataFrame) -> int:
        """Merge record-feed rows (line_id, written_at, body)."""
        return self.upsert(directory_rows(feed))
