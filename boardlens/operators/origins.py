"""The listing file and block that each record most likely came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_origins(records: DataFrame, listed: DataFrame, max_age: str | None = None) -> DataFrame:
    """``records`` (line_id, written_at, phone) with doc_id and block of their origin, NULL without one.

    That is the newest download listing the record's phone that is no newer than the
    record, nor older than ``max_age`` before it (ties: the larger doc_id, then the larger
    block). Downloads become periods per phone, a few each, so a record meets one period
    at most and a phone with many records can be split between tasks.
    """
    newest = listed.groupBy("phone", "fetched_at").agg(F.max(F.struct("doc_id", "block")).alias("origin"))
    following = F.lead("fetched_at").over(Window.partitionBy("phone").orderBy("fetched_at"))
    periods = newest.select(F.col("phone").alias("listed_phone"), "fetched_at", following.alias("until"), "origin")
    within = (F.col("written_at") >= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("written_at") < F.col("until")))
    if max_age:
        within &= F.col("fetched_at") >= F.col("written_at") - F.expr(f"INTERVAL {max_age}")
    traced = records.join(periods, (F.col("phone") == F.col("listed_phone")) & within, "left")
    return traced.select("line_id", "written_at", "origin.doc_id", "origin.block")
