"""Streaming jobs: restarts, out-of-order and repeated input, late data."""

import datetime
import os

from pyspark.sql import functions as F

from boardlens.functions.rules import SEPARATOR
from boardlens.operators import blocks, enrich
from boardlens.streaming import feed as streams
from boardlens.streaming.downloads import DownloadLoader
from boardlens.streaming.listings import ListingStreamParser
from boardlens.streaming.tracing import RecordTracer
from tests.test_fixtures import F1, F1_RECORDS, FIELDS

FEED_DDL = "line_id long, source string, written_at timestamp, body string"
T0 = datetime.datetime(2026, 3, 1)


def land(spark, rows, ddl, landing):
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(landing)


def feed_rows(ids, day=0):
    # Made-up board records for the test.
    return [
        (i, "runs/1/output.json", T0 + datetime.timedelta(days=day, hours=i % 24),
         '{"phone":"512-555-%04d","name":"B%d","start":"%d","end":null}' % (i % 50, i, 1980 + i % 7))
        for i in ids
    ]


def test_ingest_survives_a_restart_without_loss_or_repeats(spark, scratch_dir):
    base = os.path.join(scratch_dir, "ingest")
    landing, table, cp = base + "/landing", base + "/table", base + "/cp"
    land(spark, feed_rows(range(0, 40)), FEED_DDL, landing)
    land(spark, feed_rows(range(40, 80)), FEED_DDL, landing)
    streams.ingest_records(spark, landing, table, cp, files_per_batch=1).awaitTermination()
    land(spark, feed_rows(range(80, 120)), FEED_DDL, landing)
    streams.ingest_records(spark, landing, table, cp, files_per_batch=1).awaitTermination()
    streams.ingest_records(spark, landing, table, cp, files_per_batch=1).awaitTermination()
    got = spark.read.parquet(table)
    assert got.count() == 120
    assert got.select("line_id").distinct().count() == 120
    assert got.where(F.col("phone").isNull()).count() == 0


def test_start_counts_stay_exact_across_restarts(spark, scratch_dir):
    base = os.path.join(scratch_dir, "starts")
    landing, table, cp = base + "/landing", base + "/table", base + "/cp"
    lookup = spark.createDataFrame([("512", "TX")], "area_code string, state_code string")
    land(spark, feed_rows(range(0, 30)), FEED_DDL, landing)
    streams.starts_per_year(spark, landing, lookup, table, cp).awaitTermination()
    land(spark, feed_rows(range(30, 70)), FEED_DDL, landing)
    streams.starts_per_year(spark, landing, lookup, table, cp).awaitTermination()
    got = {r.start: r["count"] for r in spark.read.parquet(table).collect()}
    want = {}
    for i in range(70):
        want[str(1980 + i % 7)] = want.get(str(1980 + i % 7), 0) + 1
    assert got == want


def test_watermark_drops_lines_that_arrive_too_late(spark, scratch_dir):
    base = os.path.join(scratch_dir, "watermark")
    landing, table, cp = base + "/landing", base + "/table", base + "/cp"
    # Spark filters late rows against the watermark of the previous micro-batch,
    # so the late file lands two batches after the jump to day 10.
    land(spark, feed_rows(range(0, 10), day=0), FEED_DDL, landing)
    land(spark, feed_rows(range(10, 20), day=10), FEED_DDL, landing)
    land(spark, feed_rows(range(20, 25), day=11), FEED_DDL, landing)
    land(spark, feed_rows(range(25, 30), day=1), FEED_DDL, landing)
    land(spark, feed_rows(range(30, 35), day=20), FEED_DDL, landing)
    land(spark, feed_rows(range(35, 40), day=0), FEED_DDL, landing)
    streams.watermark_daily_counts(spark, landing, table, cp, delay="2 days", files_per_batch=1).awaitTermination()
    rows = spark.read.parquet(table).collect()
    got = {r.window_start.date(): r.lines for r in rows}
    assert len(got) == len(rows)
    assert datetime.date(2026, 3, 2) not in got
    assert got[datetime.date(2026, 3, 1)] == 10
    assert got[datetime.date(2026, 3, 11)] == 10
    assert got[datetime.date(2026, 3, 12)] == 5


def listing_rows(doc, lines, fetched):
    return [(doc, i + 1, line, fetched) for i, line in enumerate(lines)]


def test_stream_parser_handles_out_of_order_repeated_lines(spark, scratch_dir):
    base = os.path.join(scratch_dir, "stream-parse")
    landing, cp = base + "/landing", base + "/cp"
    ddl = "doc_id string, line_no long, line string, fetched_at timestamp"
    a = listing_rows("crawl-1/512.txt", F1, T0)
    b = listing_rows("crawl-1/212.txt", F1[::-1], T0 + datetime.timedelta(hours=1))
    later = listing_rows("crawl-2/512.txt", F1, T0 + datetime.timedelta(days=3))
    land(spark, a[10:][::-1] + b[:5], ddl, landing)
    land(spark, a[:10] + a[3:8] + b[5:], ddl, landing)
    parser = ListingStreamParser(spark, base + "/out", delay_seconds=86400)
    parser.start(landing, cp, files_per_batch=1).awaitTermination()
    assert parser.records().count() == 0
    land(spark, later, ddl, landing)
    parser.start(landing, cp, files_per_batch=1).awaitTermination()
    emitted = {r.doc_id for r in parser.records().select("doc_id").distinct().collect()}
    assert emitted == {"crawl-1/512.txt", "crawl-1/212.txt"}
    parser.flush()
    got = parser.records()
    batch = blocks.listing_records(spark.createDataFrame(a + b + later, ddl).select("doc_id", "line_no", "line"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in batch.collect())
    per_doc = {}
    for r in got.collect():
        per_doc.setdefault(r.doc_id, set()).add(tuple(r[f] for f in FIELDS))
    assert per_doc["crawl-1/512.txt"] == F1_RECORDS
    assert got.groupBy("doc_id", "block").count().where("count > 1").count() == 0


def test_stream_parser_takes_late_lines_and_goes_on_after_a_flush(spark, scratch_dir):
    ddl = "doc_id string, line_no long, line string, fetched_at timestamp"
    old = listing_rows("crawl-1/512.txt", F1, T0)
    new = listing_rows("crawl-2/512.txt", F1, T0 + datetime.timedelta(days=3))
    parser = ListingStreamParser(spark, os.path.join(scratch_dir, "late-lines"), buckets=2)

    def same_as_batch(rows):
        batch = blocks.listing_records(spark.createDataFrame(rows, ddl).select("doc_id", "line_no", "line"))
        return sorted(map(str, parser.records().collect())) == sorted(map(str, batch.collect()))

    parser.process_batch(spark.createDataFrame(old[:12] + new[:5], ddl), 0)
    parser.flush()
    assert same_as_batch(old[:12] + new[:5])
    parser.process_batch(spark.createDataFrame(old[12:], ddl), 1)
    assert same_as_batch(old + new[:5])
    parser.process_batch(spark.createDataFrame(new[5:], ddl), 2)
    parser.flush()
    parser.flush()
    assert same_as_batch(old + new)


def test_new_link_codes_first_page_and_page_counts(spark, scratch_dir):
    base = os.path.join(scratch_dir, "codes")
    landing, table, cp = base + "/landing", base + "/table", base + "/cp"
    ddl = "page_id long, fetched_at timestamp, url string, html string"
    land(spark, [(2, T0 + datetime.timedelta(days=1), "u", '<a href="1/201.txt">201.txt</a> 305.txt')], ddl, landing)
    land(spark, [(1, T0, "u", "201.txt 201.txt"), (3, T0, "u", None)], ddl, landing)
    streams.new_link_codes(spark, landing, table, cp, files_per_batch=1).awaitTermination()
    land(spark, [(4, T0 - datetime.timedelta(days=1), "u", "305.txt")], ddl, landing)
    streams.new_link_codes(spark, landing, table, cp, files_per_batch=1).awaitTermination()
    got = {r.code: (r.first_page_id, r.pages) for r in spark.read.parquet(table).collect()}
    assert got == {"201": (1, 2), "305": (4, 2)}


def test_separator_constant_is_the_listing_separator():
    assert SEPARATOR == "-" * 14 + "+" + "-" * 59
    assert enrich.ENRICHED_COLUMNS[-1] == "state_code"


def test_records_are_traced_once_while_listings_arrive(spark, scratch_dir):
    """Made-up boards: crawls of one file, records before, between and long after them."""
    base = os.path.join(scratch_dir, "traced")
    day = lambda n: datetime.datetime(2026, 1, 1) + datetime.timedelta(days=n)
    lines = lambda crawl, at: [(f"{crawl}/512.txt", n, text, day(at)) for n, text in enumerate(
        [SEPARATOR, " 512-555-0001 | A", SEPARATOR, " 512-555-0002 | B", SEPARATOR, " 512-555-0002 | B again", SEPARATOR])]
    record = lambda i, at, phone: (i, "run", day(at), '{"phone":"512-555-%04d"}' % phone)

    def land(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}")

    steps = [
        ([record(1, 5, 1), record(2, 12, 1), record(3, 12, 2)], lines("a", 10)),
        ([record(4, 25, 1), record(5, 25, 3), (6, "run", day(25), "not json")], lines("b", 20) + lines("c", 20)),
        ([record(7, 110, 2), record(8, 111, 2)], lines("d", 112)),
        ([record(9, 230, 1)], lines("e", 231) + lines("f", 233)),
    ]
    written = []
    for feed, listing in steps:
        land("feed", feed, "line_id long, source string, written_at timestamp, body string")
        land("lines", listing, "doc_id string, line_no long, line string, fetched_at timestamp")
        # A new object continues from what is stored.
        RecordTracer(spark, f"{base}/work").run(f"{base}/feed", f"{base}/lines")
        written.append(RecordTracer(spark, f"{base}/work").traced().count())
    tracer = RecordTracer(spark, f"{base}/work")
    tracer.finish(f"{base}/feed")
    assert written == [0, 0, 0, 7]
    assert sorted(map(tuple, tracer.traced().collect())) == [
        (1, None, None), (2, "a/512.txt", 1), (3, "a/512.txt", 3), (4, "c/512.txt", 1), (5, None, None), (7, "c/512.txt", 3), (8, None, None), (9, None, None)]


def test_a_file_is_loaded_whole_when_its_last_line_has_come(spark, scratch_dir):
    """Made-up downloads: one in two pieces, one broken off, one that outgrows its log entry."""
    def lines(doc_id, first, last):
        board = [f" 512-555-{n:04d} | B{n}" if n % 2 else SEPARATOR for n in range(first, last)]
        return spark.createDataFrame([(doc_id, n, text, T0) for n, text in enumerate(board, first)], "doc_id string, line_no long, line string, fetched_at timestamp")

    log = [("a", 60, 0), ("a", 40, 0), ("b", 10, 18), ("c", 4, 0), ("none", 0, 22)]
    loader = DownloadLoader(spark, scratch_dir + "/downloads", spark.createDataFrame(log, "doc_id string, lines long, exit_code int"))
    loader.process_batch(lines("a", 0, 50).union(lines("b", 0, 10)).union(lines("c", 0, 4)).union(lines("unknown", 0, 4)), 0)
    assert {r.doc_id for r in loader.records().collect()} == {"c"}
    loader.process_batch(lines("a", 40, 99).union(lines("c", 0, 2)), 1)
    assert {r.doc_id for r in loader.records().collect()} == {"c"}
    for _ in range(2):  # The second time as after a restart.
        loader.process_batch(lines("a", 99, 100).union(lines("c", 4, 6)), 2)
    rows = loader.records().collect()
    assert {r.doc_id for r in rows} == {"a"} and sorted(r.block for r in rows) == list(range(1, 50))
    assert sorted(map(tuple, loader.summary().collect())) == [
        ("a", 100, 100, True, 49), ("b", 10, 10, False, 0), ("c", 4, 6, False, 0), ("none", 0, 0, False, 0)]


def test_tracing_keeps_no_state_between_runs(spark, scratch_dir):
    """Made-up boards; records are stored by batch, and a late one is still written once."""
    base = os.path.join(scratch_dir, "traced-late")
    record = lambda i, at: (i, "run", T0 + datetime.timedelta(days=at), '{"phone":"512-555-0101"}')
    listing = lambda crawl, at: listing_rows(f"{crawl}/512.txt", [" 512-555-0101 | A", SEPARATOR], T0 + datetime.timedelta(days=at))
    tracer = RecordTracer(spark, f"{base}/work", max_age="10 days")
    steps = [([record(1, 1), record(2, 20)], listing("a", 0) + listing("b", 19) + listing("c", 21)), ([record(3, 2), record(4, 40)], listing("d", 41))]
    for feed, lines in steps:
        land(spark, feed, FEED_DDL, f"{base}/feed")
        land(spark, lines, "doc_id string, line_no long, line string, fetched_at timestamp", f"{base}/lines")
        tracer.run(f"{base}/feed", f"{base}/lines")
    tracer.finish(f"{base}/feed")
    assert sorted(map(tuple, tracer.traced().collect())) == [
        (1, "a/512.txt", 0), (2, "b/512.txt", 0), (3, "a/512.txt", 0), (4, None, None)]
    assert not os.path.exists(f"{base}/work/progress/state")
