"""JSON-lines sinks for parsed records and count reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Blocks of a document that share a file, when each document has its own folder.
BLOCKS_PER_FILE = 1 << 18

# Keys of a written record line, in the order they are written.
RECORD_JSON_KEYS = ("city", "end", "name", "phone", "software", "start", "state", "sysop")


def record_json(keys: tuple[str, ...] = RECORD_JSON_KEYS):
    """One compact JSON object per record, every key present, NULL as null."""
    return F.to_json(F.struct(*[F.col(k) for k in keys]), {"ignoreNullFields": "false"})


def write_records_jsonl(
    records: DataFrame, path: str, append: bool = False, by_document: bool = False, keys: tuple[str, ...] = RECORD_JSON_KEYS
) -> None:
    """Write records as JSON lines with the given keys into ``path``.

    The folder must not exist unless ``append`` is set; writes are parallel
    (one part file per task). With ``by_document`` the lines of each document
    go to their own ``doc_id=...`` sub-folder, in one file unless the document is huge.
    """
    mode = "append" if append else "errorifexists"
    if by_document:
        together = records.repartition("doc_id", F.floor(F.col("block") / BLOCKS_PER_FILE))
        together.select("doc_id", record_json(keys).alias("value")).write.mode(mode).partitionBy("doc_id").text(path)
    else:
        records.select(record_json(keys).alias("value")).write.mode(mode).text(path)


def read_back_record_lines(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Written lines of a per-document record folder, matched to their records.

    Lines and records are paired within a document by their JSON text; equal
    texts are paired in block order, so each record gets exactly one line.
    """
    lines = spark.read.schema("value STRING, doc_id STRING").text(path).select("doc_id", F.col("value").alias("json"))
    keyed = records.select("doc_id", "block", record_json().alias("expected"))
    nth_line = F.row_number().over(Window.partitionBy("doc_id", "json").orderBy("json"))
    nth_rec = F.row_number().over(Window.partitionBy("doc_id", "expected").orderBy("block"))
    left = lines.withColumn("nth", nth_line)
    right = keyed.withColumn("nth", nth_rec)
    return left.join(
        right, (left.doc_id == right.doc_id) & (left.json == right.expected) & (left.nth == right.nth)
    ).select(left.doc_id, right.block, left.json)


def write_report(report: DataFrame, root: str, run_id: str, name: str, single_file: bool = True, mode: str = "errorifexists") -> str:
    """Write a report as JSON lines under ``<root>/<run_id>/<name>``; returns the path.

    NULL fields are left out of each line. A count report is small (bounded by
    its distinct keys), so by default it is written as one file; large reports
    (the enriched dump) are written in parallel. An existing path is an error
    unless ``mode`` says otherwise.
    """
    path = f"{root.rstrip('/')}/{run_id}/{name}"
    out = report.coalesce(1) if single_file else report
    out.write.mode(mode).json(path)
    return path
