"""Jobs about boards over time: directory history, monthly lists, daily summaries and the drill-down of starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.functions.records import RECORD_FIELDS, parse_record
from boardlens.operators import blocks, catalogue, daily_phones, enrich, monthly_lists, reports
from boardlens.operators.directory import directory_rows
from boardlens.operators.history import BoardHistory
from boardlens.session import stored, work_path
from boardlens.sources.tables import area_codes, listing_lines, read_table, record_feed


def board_directory_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each board's record with the time it held, from a new history table of the feed."""
    history = BoardHistory(spark, work_path(spark, "history"))
    history.upsert_feed(record_feed(spark, tables_dir).select("line_id", "written_at", "body"))
    return history.versions_of_boards()


def board_presence_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unbroken periods of each phone in the monthly lists."""
    return monthly_lists.presence_periods(read_table(spark, tables_dir, "monthly_lists").select("issued_at", "phone"))


def trace_boards_across_area_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded board behind each monthly-list entry, also under a new area code or a misspelled name."""
    entries = read_table(spark, tables_dir, "monthly_lists").select("entry_id", "phone", "name")
    record = parse_record(F.col("body"))
    boards = record_feed(spark, tables_dir).select(record["phone"].alias("phone"), record["name"].alias("name"))
    return monthly_lists.trace_entries(entries, boards)


def distinct_phones_per_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily summaries of the feed, and answer from them every span of 30 days per region."""
    feed = record_feed(spark, tables_dir).select("written_at", parse_record(F.col("body"))["phone"].alias("phone"))
    labelled = enrich.join_area_state(enrich.with_area_code(feed), area_codes(spark, tables_dir))
    return daily_phones.phones_in_rolling_spans(stored(daily_phones.daily_summaries(labelled), "daily-phones"), days=30)


def starts_with_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board starts by year, region and software with every subtotal."""
    feed = record_feed(spark, tables_dir).select("line_id", "body")
    return reports.starts_with_subtotals(enrich.enrich_feed(feed, area_codes(spark, tables_dir)))


def build_board_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one best record per board, merged from the listing files and the feed, as a table; returns it."""
    listed = blocks.dated_records(listing_lines(spark, tables_dir)).withColumnRenamed("fetched_at", "dated")
    fed = directory_rows(record_feed(spark, tables_dir).select("line_id", "written_at", "body"))
    return stored(catalogue.best_records(listed, fed.withColumnRenamed("written_at", "dated")), "catalogue")
