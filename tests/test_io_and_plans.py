"""File sinks and readers, the report run, views, and the shape of physical plans."""

import json
import os

import pytest

from boardlens import fs
from boardlens.operators import blocks, enrich, reports
from boardlens.plans import analysis, catalog, feed_jobs, feed_sql, listing_jobs, listing_sql
from boardlens.sinks.jsonl import RECORD_JSON_KEYS, read_back_record_lines, write_records_jsonl, write_report
from boardlens.sources.csv_lookup import read_lookup_csv
from boardlens.sources.json_records import read_json_records
from boardlens.sources.json_report import COUNT_REPORT_SCHEMAS, read_report
from tests.compare import assert_same
from tests.conftest import duck, tables_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_jsonl_round_trip_with_nulls(spark, scratch_dir):
    records = spark.createDataFrame(
        [("d/1.txt", 0, "512-555-0101", "Ñame é", None, None, "1990", None, "sw", None),
         ("d/1.txt", 3, "512-555-0101", "Ñame é", None, None, "1990", None, "sw", None),
         ("d/2.txt", 1, "212-555-0102", 'quote " and \\ slash', "City", "NY", None, "1991", None, "op")],
        "doc_id string, block long, phone string, name string, city string, state string, start string, `end` string, software string, sysop string",
    )
    path = os.path.join(scratch_dir, "records_jsonl")
    write_records_jsonl(records, path, by_document=True)
    with pytest.raises(Exception):
        write_records_jsonl(records, path, by_document=True)
    back = read_back_record_lines(spark, records, path).collect()
    assert len(back) == 3
    for row in back:
        obj = json.loads(row.json)
        assert sorted(obj) == sorted(RECORD_JSON_KEYS)
    by_key = {(r.doc_id, r.block): json.loads(r.json) for r in back}
    assert by_key[("d/2.txt", 1)]["name"] == 'quote " and \\ slash'
    assert by_key[("d/1.txt", 3)]["city"] is None
    write_records_jsonl(records, path, append=True, by_document=True)
    assert spark.read.text(path).count() == 6


def test_records_jsonl_read_back_with_record_schema(spark, scratch_dir):
    records = blocks.listing_records(
        spark.createDataFrame([("d", 1, " 512-555-0101 | A"), ("d", 2, "-" * 14 + "+" + "-" * 59)], "doc_id string, line_no long, line string")
    )
    path = os.path.join(scratch_dir, "records_plain")
    write_records_jsonl(records, path)
    row = read_json_records(spark, path).first()
    assert (row.phone, row.name, row.city, row.duration) == ("512-555-0101", "A", None, None)


def test_report_sink_writes_one_file_and_refuses_existing_path(spark, scratch_dir):
    report = spark.createDataFrame([("1991", 2), ("Ståhl", 1), (None, 3)], "start string, count long").repartition(4)
    path = write_report(report, scratch_dir, "123", "starts_per_year")
    assert path.endswith("/123/starts_per_year")
    assert len(fs.data_files(spark, path)) == 1
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == sorted(['{"start":"1991","count":2}', '{"start":"Ståhl","count":1}', '{"count":3}'])
    with pytest.raises(Exception):
        write_report(report, scratch_dir, "123", "starts_per_year")
    assert sorted(r.value for r in spark.read.text(path).collect()) == lines
    back = read_report(spark, path, COUNT_REPORT_SCHEMAS["starts_per_year"])
    assert back.columns == ["start", "count"]
    assert sorted((r.start or "", r["count"]) for r in back.collect()) == [("", 3), ("1991", 2), ("Ståhl", 1)]


def test_run_reports_writes_three_reports_and_refuses_a_rerun(spark, scratch_dir):
    feed = spark.read.parquet(tables_dir("odd") + "/record_feed.parquet").select("line_id", "body")
    lookup = spark.read.parquet(tables_dir("odd") + "/area_codes.parquet")
    records = enrich.parse_records(feed)
    root = os.path.join(scratch_dir, "runs")
    run_id = analysis.run_reports_from_records(spark, records, lookup, root, run_id="42")
    counts = {r.report: r.rows for r in analysis.report_row_counts(spark, root, run_id).collect()}
    want = dict(duck("odd").execute(feed_sql.RUN_REPORTS_SQL).fetchall())
    assert counts == want
    dump_line = spark.read.text(f"{root}/42/{analysis.DUMP}").first().value
    assert "null" not in dump_line
    with pytest.raises(FileExistsError):
        analysis.run_reports_from_records(spark, records, lookup, root, run_id="42")


def test_resume_keeps_complete_reports_and_rewrites_partial_ones(spark, scratch_dir):
    feed = spark.read.parquet(tables_dir("odd") + "/record_feed.parquet").select("line_id", "body")
    lookup = spark.read.parquet(tables_dir("odd") + "/area_codes.parquet")
    records = enrich.parse_records(feed)
    root = os.path.join(scratch_dir, "resume")
    enriched = enrich.enrich(records, lookup)
    write_report(enriched, root, "7", analysis.DUMP, single_file=False)
    before = sorted(fs.data_files(spark, f"{root}/7/{analysis.DUMP}"))
    reports.starts_per_year(enriched).limit(2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").json(f"{root}/7/starts_per_year")
    written = analysis.resume_run(spark, records, lookup, root, "7")
    assert written == {analysis.DUMP: False, "starts_per_year": True, "starts_per_year_per_state": True}
    assert sorted(fs.data_files(spark, f"{root}/7/{analysis.DUMP}")) == before
    per_year = read_report(spark, f"{root}/7/starts_per_year", COUNT_REPORT_SCHEMAS["starts_per_year"])
    assert_same(per_year, duck("odd"), feed_sql.STARTS_PER_YEAR_SQL)
    assert analysis.resume_run(spark, records, lookup, root, "7") == {name: False for name in analysis.REPORT_NAMES}


def test_lookup_csv_keeps_spaces_and_reads_empty_as_null(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lookup.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("212,NY\n 500,AL\n285,\n800,Toll Free")
    got = sorted(tuple(r) for r in read_lookup_csv(spark, path).collect())
    assert got == [(" 500", "AL"), ("212", "NY"), ("285", None), ("800", "Toll Free")]


def test_global_views_are_rebound_to_enriched_rows(spark):
    result = catalog.global_view_sql(spark, tables_dir("odd"))
    assert_same(result, duck("odd"), feed_sql.ENRICH_RECORDS_SQL)
    other = spark.newSession()
    assert other.sql("SELECT count(*) FROM global_temp.area_code_state").first()[0] > 0
    assert "state_code" in other.table("global_temp.bbs").columns


def test_listings_to_reports_law(spark):
    assert_same(listing_jobs.listings_to_reports(spark, tables_dir("odd")), duck("odd"), listing_sql.LISTINGS_TO_REPORTS_SQL)


def test_lookup_join_is_broadcast_and_runs_without_python(spark):
    df = feed_jobs.starts_per_year_per_state(spark, tables_dir("sf0.01"))
    df.collect()
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feed_scan_reads_only_needed_columns(spark):
    df = feed_jobs.starts_per_year(spark, tables_dir("sf0.01"))
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_id:bigint,body:string>" in scan or "ReadSchema: struct<body:string>" in scan


def test_parser_plan_partitions_every_window_and_uses_no_python(spark):
    df = listing_jobs.parse_listings_records(spark, tables_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in text
    for line in text.splitlines():
        if "Window [" in line and "windowspecdefinition" in line:
            assert "windowspecdefinition(doc_id" in line


def test_sample_uses_partial_top_n_before_the_shuffle(spark):
    df = feed_jobs.sample_records_per_state(spark, tables_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_listing_parse_shuffles_lines_once(spark):
    lines = spark.read.parquet(tables_dir("sf0.01") + "/listing_lines.parquet").select("doc_id", "line_no", "line")
    text = plan_text(blocks.listing_records(lines))
    assert text.count("REPARTITION_BY_COL") == 1
    assert "EvalPython" not in text


def test_document_stats_shuffle_lines_once(spark):
    lines = spark.read.parquet(tables_dir("sf0.01") + "/listing_lines.parquet")
    assert plan_text(blocks.document_stats(lines)).count("REPARTITION_BY_COL") == 1
