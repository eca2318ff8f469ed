"""The history of a board directory: every version of each board's record and when it held.

A version is a run of a phone's records, in order of writing, that agree in all
fields. A late record may fall into the middle of a run and split it, so the table
keeps the records themselves; sorted by phone, their repeated values take little
room. The versions are worked out on reading: first within months of each phone, so
that a phone with a large share of all records is spread over tasks, then from the
few runs that are left.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardlens.functions.records import RECORD_FIELDS
from boardlens.operators.directory import DIRECTORY_COLUMNS, directory_rows, latest_per_phone
from boardlens.operators.merged_table import MergedTable

FIELDS = tuple(f for f in RECORD_FIELDS if f != "phone")


def _runs(rows: DataFrame, *within: str) -> DataFrame:
    """Fold neighbouring rows with equal fields: (at, records, fields) per run, in each group ``within``."""
    along = Window.partitionBy(*within).orderBy("at")
    changed = ~F.lag("fields").over(along).eqNullSafe(F.col("fields"))
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = rows.withColumn("changed", changed.cast("long")).withColumn("run", F.sum("changed").over(so_far))
    return numbered.groupBy(*within, "run").agg(
        F.min("at").alias("at"), F.sum("records").alias("records"), F.min("fields").alias("fields")
    )


def board_versions(records: DataFrame) -> DataFrame:
    """The versions of each board from directory-shaped records, repeated ones counted once.

    Columns: phone, version (from 1), valid_from, valid_to (NULL for the last),
    records, and the seven fields.
    """
    month = F.date_trunc("month", "written_at").alias("month")
    dated = records.select(
        "phone", month, F.struct("written_at", "line_id").alias("at"), F.lit(1).alias("records"), F.struct(*FIELDS).alias("fields")
    )
    monthly = _runs(dated.repartition("phone", "month").distinct(), "phone", "month")
    versions = _runs(monthly.select("phone", "at", "records", "fields"), "phone")
    following = F.lead("at.written_at").over(Window.partitionBy("phone").orderBy("run"))
    return versions.select(
        "phone", F.col("run").cast("int").alias("version"), F.col("at.written_at").alias("valid_from"),
        following.alias("valid_to"), "records", "fields.*",
    )


class BoardHistory(MergedTable):
    """The records of all boards stored under one root folder."""

    def merge(self, rows: DataFrame) -> DataFrame:
        return rows.select(*DIRECTORY_COLUMNS).distinct()

    def upsert_feed(self, feed: DataFrame) -> int:
        """Merge record-feed rows (line_id, written_at, body), in any order and as often as you like."""
        return self.upsert(directory_rows(feed))

    def versions_of_boards(self) -> DataFrame | None:
        """Every version of every board (see :func:`board_versions`), None before the first merge."""
        records = self.current()
        return None if records is None else board_versions(records)

    def as_of(self, time: datetime.datetime) -> DataFrame | None:
        """The directory as it stood at a time: of each board the newest record written by then."""
        records = self.current()
        return None if records is None else latest_per_phone(records.where(F.col("written_at") <= F.lit(time)))
