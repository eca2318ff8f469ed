"""Access to the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def record_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON-lines record feed: line_id, source, written_at, body."""
    return read_table(spark, tables_dir, "record_feed")


def area_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-code lookup: area_code, state_code."""
    return read_table(spark, tables_dir, "area_codes")


def listing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloaded listing files as lines: doc_id, line_no, line, fetched_at."""
    return read_table(spark, tables_dir, "listing_lines")


def index_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched index pages: page_id, fetched_at, url, html."""
    return read_table(spark, tables_dir, "index_pages")
