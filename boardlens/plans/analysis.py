"""The analysis entry point: enrich records and write the three reports of a run.

A run writes, under ``<root>/<run_id>/``: ``mod_bbs_area_code_state_duration``
(every enriched row), ``starts_per_year`` and ``starts_per_year_per_state``, in
that order, as JSON lines with NULL fields left out. ``run_id`` is the run's
start time in epoch milliseconds unless given. The records are parsed and joined
once, for the dump. The counts per year and region are taken from the written dump,
those per year from these, so no run holds the enriched rows in memory or counts
them twice.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.operators import enrich, reports
from boardlens.fs import exists, is_complete_output
from boardlens.sinks.jsonl import write_report
from boardlens.session import stored, work_path
from boardlens.sources.csv_lookup import read_lookup_csv
from boardlens.sources.json_records import read_json_records
from boardlens.sources.json_report import COUNT_REPORT_SCHEMAS, read_report
from boardlens.sources.tables import area_codes, record_feed

DUMP = "mod_bbs_area_code_state_duration"
REPORT_NAMES = (DUMP, "starts_per_year", "starts_per_year_per_state")
DUMP_SCHEMA = (
    "area_code STRING, city STRING, state STRING, end STRING, start STRING, name STRING, phone STRING,"
    " software STRING, sysop STRING, duration INT, state_code STRING"
)


def new_run_id() -> str:
    """A run id: the current time in epoch milliseconds."""
    return str(int(time.time() * 1000))


def report_frames(enriched: DataFrame) -> dict[str, tuple[DataFrame, bool]]:
    """The three reports of a run, in writing order, each with whether it is written as one file."""
    return {
        DUMP: (enriched, False),
        "starts_per_year": (reports.starts_per_year(enriched), True),
        "starts_per_year_per_state": (reports.starts_per_year_per_state(enriched), True),
    }


def report_row_counts(spark: SparkSession, root: str, run_id: str, written: dict[str, bool] | None = None) -> DataFrame:
    """(report, rows[, written]) read back from the run folder's files."""
    parts = []
    for name in REPORT_NAMES:
        counted = spark.read.text(f"{root.rstrip('/')}/{run_id}/{name}").agg(F.count(F.lit(1)).alias("rows"))
        row = counted.select(F.lit(name).alias("report"), "rows")
        if written is not None:
            row = row.withColumn("written", F.lit(written[name]))
        parts.append(row)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _write_reports(records: DataFrame, lookup: DataFrame, root: str, run_id: str, names, mode: str = "errorifexists") -> None:
    """Write the named reports of a run, the dump first; the others are counted from it."""
    spark = records.sparkSession
    if DUMP in names:
        write_report(enrich.enrich(records, lookup), root, run_id, DUMP, single_file=False, mode=mode)
    if set(names) == {DUMP} or not names:
        return
    dump = read_report(spark, f"{root.rstrip('/')}/{run_id}/{DUMP}", DUMP_SCHEMA)
    per_region = stored(reports.starts_per_year_per_state(dump), "region-starts")
    counts = {"starts_per_year": reports.starts_per_year_from_states(per_region), "starts_per_year_per_state": per_region}
    for name, report in counts.items():
        if name in names:
            write_report(report, root, run_id, name, mode=mode)


def run_reports_from_records(
    spark: SparkSession, records: DataFrame, lookup: DataFrame, root: str, run_id: str | None = None
) -> str:
    """Enrich ``records`` and write the three reports; returns the run id.

    Every report path is checked before anything is written, so an existing
    report makes the run fail without writing.
    """
    run_id = run_id or new_run_id()
    for name in REPORT_NAMES:
        if exists(spark, f"{root.rstrip('/')}/{run_id}/{name}"):
            raise FileExistsError(f"report path already exists: {root}/{run_id}/{name}")
    _write_reports(records, lookup, root, run_id, REPORT_NAMES)
    return run_id


def resume_run(spark: SparkSession, records: DataFrame, lookup: DataFrame, root: str, run_id: str) -> dict[str, bool]:
    """Finish a stopped run: write reports that are missing or partly written.

    A report is complete when its write committed (Spark's _SUCCESS marker).
    Complete reports are kept untouched; a partly written one is replaced by
    an overwriting write. Returns, per report, whether this call wrote it.
    """
    todo = {name: not is_complete_output(spark, f"{root.rstrip('/')}/{run_id}/{name}") for name in REPORT_NAMES}
    _write_reports(records, lookup, root, run_id, [name for name in REPORT_NAMES if todo[name]], mode="overwrite")
    return todo


def run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the analysis over the record feed into a fresh report root; rows per report."""
    root = work_path(spark, "reports")
    records = enrich.parse_records(record_feed(spark, tables_dir).select("line_id", "body"))
    run_id = run_reports_from_records(spark, records, area_codes(spark, tables_dir), root)
    return report_row_counts(spark, root, run_id)


def sink_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write starts_per_year as a one-file report and return its data lines."""
    root = work_path(spark, "report")
    enriched = enrich.enrich_feed(record_feed(spark, tables_dir).select("line_id", "body"), area_codes(spark, tables_dir))
    path = write_report(reports.starts_per_year(enriched), root, new_run_id(), "starts_per_year")
    return spark.read.text(path).select(F.col("value").alias("line"))


def run_reports_from_files(
    spark: SparkSession, records_path: str, lookup_path: str, root: str, run_id: str | None = None
) -> str:
    """Run the analysis on raw files: JSON-lines records and the lookup CSV; returns the run id.

    Fails without writing when an input is missing or a report path exists.
    """
    for path in (records_path, lookup_path):
        if not exists(spark, path):
            raise FileNotFoundError(path)
    return run_reports_from_records(
        spark, read_json_records(spark, records_path), read_lookup_csv(spark, lookup_path), root, run_id
    )


def written_reports(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """All rows of a run's three reports, with the ``report`` they are from; columns a report lacks are NULL."""
    rows = None
    for name, schema in {DUMP: DUMP_SCHEMA, **COUNT_REPORT_SCHEMAS}.items():
        report = read_report(spark, f"{root.rstrip('/')}/{run_id}/{name}", schema).withColumn("report", F.lit(name))
        rows = report if rows is None else rows.unionByName(report, allowMissingColumns=True)
    return rows.select("report", *[c for c in rows.columns if c != "report"])


def export_written_report(spark: SparkSession, path: str) -> DataFrame:
    """A written start-count report as one row: its name and one JSON array for charts."""
    name = path.rstrip("/").rpartition("/")[2]
    report = read_report(spark, path, COUNT_REPORT_SCHEMAS[name])
    return reports.chart_payload(report, tuple(report.columns)).select(F.lit(name).alias("report"), "payload")


def report_changes_between_runs(spark: SparkSession, earlier_run: str, later_run: str) -> DataFrame:
    """Start counts per region that differ between the written reports of two run folders."""
    name = "starts_per_year_per_state"
    before, after = (
        read_report(spark, f"{run.rstrip('/')}/{name}", COUNT_REPORT_SCHEMAS[name]) for run in (earlier_run, later_run)
    )
    return reports.count_changes(before, after)
