"""Behaviour that matters on large inputs: hot documents and keys, scan spreading."""

import datetime
import os
import re

import pytest
from pyspark.sql import functions as F

from boardlens.fs import data_files
from boardlens.functions.rules import SEPARATOR
from boardlens.operators import blocks
from boardlens.operators.components import connected_components
from boardlens.operators.directory import BoardDirectory
from boardlens.plans import listing_jobs
from boardlens.sinks import folders
from boardlens.sinks.jsonl import write_records_jsonl
from boardlens.sources.tables import read_table
from boardlens.streaming import feed as streams
from tests.conftest import tables_dir


def hot_document(spark, blocks_count=3000):
    # One made-up listing file far larger than the others.
    rows, n = [], 0
    for b in range(blocks_count):
        for line in (f" 512-555-{b % 10000:04d} | Board {b}", f"              | Town, TX ({1980 + b % 20})", SEPARATOR):
            n += 1
            rows.append(("hot.txt", n, line))
    rows += [("small.txt", 1, " 212-555-0001 | Small"), ("small.txt", 2, SEPARATOR)]
    return spark.createDataFrame(rows, "doc_id string, line_no long, line string")


def test_hot_document_is_spread_over_many_tasks(spark):
    lines = hot_document(spark)
    # AQE would rightly merge this small shuffle into one partition; look at the raw split.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cleaned = blocks.clean_lines(lines, chunk_lines=500)
        per_partition = cleaned.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(per_partition) >= 4
    assert max(r["count"] for r in per_partition) < 0.5 * lines.count()
    small_chunks = {tuple(r) for r in blocks.listing_records(lines, chunk_lines=500).collect()}
    one_chunk = {tuple(r) for r in blocks.listing_records(lines).collect()}
    assert small_chunks == one_chunk
    assert len(one_chunk) == 3001


def test_listing_lines_are_scanned_once_per_parse(spark):
    lines = read_table(spark, tables_dir("sf0.001"), "listing_lines")
    for parsed in (blocks.listing_records(lines), blocks.segment(lines), blocks.dated_records(lines)):
        execution = parsed._jdf.queryExecution()
        execution.toRdd().count()
        final_plan = execution.executedPlan().toString().split("== Initial Plan ==")[0]
        assert final_plan.count("FileScan") == 1


def test_hot_phone_component(spark):
    # A third of the nodes share one phone; the rest form pairs.
    pairs = [(i, "hot") for i in range(0, 300)] + [(i, f"k{i // 2}") for i in range(300, 900)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "node long, key string")).collect()}
    assert all(got[i] == 0 for i in range(300))
    assert all(got[i] == (i // 2) * 2 for i in range(300, 900))


def test_streamed_directory_keeps_newest_row_per_phone(spark, scratch_dir):
    base = os.path.join(scratch_dir, "stream-directory")
    landing, root, cp = base + "/landing", base + "/dir", base + "/cp"
    t0 = datetime.datetime(2026, 5, 1)
    ddl = "line_id long, source string, written_at timestamp, body string"

    def row(line_id, hours, name):
        # Made-up board record for the test.
        return (line_id, "runs/1/output.json", t0 + datetime.timedelta(hours=hours), '{"phone":"512-555-0001","name":"%s"}' % name)

    spark.createDataFrame([row(1, 5, "newest"), row(2, 1, "old")], ddl).write.mode("append").parquet(landing)
    streams.merge_board_directory(spark, landing, root, cp).awaitTermination()
    spark.createDataFrame([row(3, 2, "late but older"), row(4, 5, "tie, larger id")], ddl).write.mode("append").parquet(landing)
    streams.merge_board_directory(spark, landing, root, cp).awaitTermination()
    rows = BoardDirectory(spark, root).current().collect()
    assert [(r.phone, r.line_id, r.name) for r in rows] == [("512-555-0001", 4, "tie, larger id")]


def test_directory_skips_a_snapshot_left_by_a_failed_write(spark, scratch_dir):
    root = os.path.join(scratch_dir, "dir-with-failed-write")
    table = BoardDirectory(spark, root)
    ddl = "line_id long, source string, written_at timestamp, body string"
    # A made-up board record for the test.
    rows = [(1, "runs/1/output.json", datetime.datetime(2026, 1, 1), '{"phone":"212-555-0001","name":"A"}')]
    table.upsert_feed(spark.createDataFrame(rows, ddl))
    # A snapshot folder without _SUCCESS, as a write that died midway leaves it.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(root + "/v=0000000002")
    assert table.versions() == [1]
    assert table.upsert_feed(spark.createDataFrame(rows, ddl)) == 3
    assert table.versions() == [1, 3]
    assert table.current().count() == 1


def test_lines_of_a_task_do_not_grow_with_the_input(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 300)
    lines = hot_document(spark)
    cleaned = blocks.clean_lines(lines, chunk_lines=50)
    sizes = [r["count"] for r in cleaned.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert len(sizes) > 20 and max(sizes) < 1000
    assert {tuple(r) for r in blocks.listing_records(lines, chunk_lines=50).collect()} == {
        tuple(r) for r in blocks.listing_records(lines).collect()
    }


@pytest.mark.parametrize("job, rows", [
    (listing_jobs.phone_history_across_crawls, 401),
    (listing_jobs.reconcile_listings_with_feed, 601),
    (listing_jobs.listing_changes_between_crawls, 1),
])
def test_phones_of_a_task_do_not_grow_with_the_input(spark, scratch_dir, monkeypatch, job, rows):
    tables = os.path.join(scratch_dir, job.__name__)
    lines = hot_document(spark, 400).withColumn("fetched_at", F.lit(datetime.datetime(2026, 5, 1)))
    # An earlier download of the same files, without their first boards.
    earlier = lines.where("line_no > 30").withColumns(
        {"doc_id": F.concat(F.lit("old/"), "doc_id"), "fetched_at": F.lit(datetime.datetime(2026, 4, 1))}
    )
    lines.union(earlier).write.parquet(tables + "/listing_lines.parquet")
    # Made-up board records, every second one of a listed phone.
    body = F.format_string('{"phone":"512-555-%04d","name":"Board %d"}', F.col("id") * 2, F.col("id") * 2)
    feed = spark.range(400).select(
        F.col("id").alias("line_id"), F.lit("a").alias("source"),
        F.lit(datetime.datetime(2026, 5, 2)).alias("written_at"), body.alias("body"),
    )
    feed.write.parquet(tables + "/record_feed.parquet")
    expected = sorted(map(str, job(spark, tables).collect()))
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 50)
    dealt = job(spark, tables)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(phone#\d+, [^)]*\), REPARTITION_BY_NUM", plan)
    assert len(expected) == rows and sorted(map(str, dealt.collect())) == expected


def test_rows_sorted_by_folder_do_not_grow_with_the_input(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(folders, "ROWS_PER_TASK", 300)
    path = os.path.join(scratch_dir, "folders")
    rows = spark.range(9000).withColumn("kind", F.col("id") % 4).coalesce(1)
    folders.write_folders(rows, "kind", 4, path)
    written = spark.read.parquet(path)
    task = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1)
    assert max(r["count"] for r in written.groupBy(task.alias("task")).count().collect()) < 2000
    assert sorted(tuple(r) for r in written.select("id", "kind").collect()) == [(n, n % 4) for n in range(9000)]


def test_each_document_gets_one_file_of_records(spark, scratch_dir):
    path = os.path.join(scratch_dir, "records-by-document")
    records = blocks.listing_records(hot_document(spark, 40)).repartition(8, "block")
    write_records_jsonl(records, path, by_document=True)
    files = {d: len(data_files(spark, f"{path}/{d}")) for d in os.listdir(path) if d.startswith("doc_id=")}
    assert files == {"doc_id=hot.txt": 1, "doc_id=small.txt": 1}
