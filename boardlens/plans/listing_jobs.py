"""Jobs over downloaded listing lines: rule extraction, blocks and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardlens.functions.records import parse_record
from boardlens.functions.rules import LISTING_RULES
from boardlens.operators import blocks, enrich, reports
from boardlens.operators.enrich import parse_records as parse_feed_records
from boardlens.operators.origins import newest_origins
from boardlens.fs import qualified_path
from boardlens.session import stored, work_path
from boardlens.plans.analysis import run_reports_from_records
from boardlens.sinks.jsonl import RECORD_JSON_KEYS, read_back_record_lines, write_records_jsonl
from boardlens.sources.json_records import read_json_records
from boardlens.sources.json_report import COUNT_REPORT_SCHEMAS, read_report
from boardlens.sources.tables import area_codes, listing_lines, record_feed
from boardlens.sources.text_docs import scan_lines

_RULES = {r.name: r for r in LISTING_RULES}


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_lines(spark, tables_dir).select("doc_id", "line_no", "line")


def _matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.add_rule_matches(blocks.clean_lines(_lines(spark, tables_dir)))


def _group(rule: str, index: int):
    return _RULES[rule].group(F.col("line"), index)


def _flag(rule: str):
    return F.col(f"_m_{rule}")


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct line, the record fields the line sets on its own."""
    fields = blocks.extract_fields(blocks.clean_lines(_lines(spark, tables_dir)))
    return fields.select("doc_id", "line_no", "phone", "name", "city", "state", "start", "end", "software", "sysop")


def extract_phone_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone and board name of every distinct line the phone rule matches."""
    return _matched(spark, tables_dir).where(_flag("phone_name")).select(
        "doc_id", "line_no", _group("phone_name", 1).alias("phone"), _group("phone_name", 2).alias("name")
    )


def extract_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City, reported state and years of every distinct line a place rule matches."""
    rng, one = _flag("place_range"), _flag("place_year")
    return _matched(spark, tables_dir).where(rng | one).select(
        "doc_id",
        "line_no",
        F.when(rng, _group("place_range", 1)).otherwise(_group("place_year", 1)).alias("city"),
        F.when(rng, _group("place_range", 2)).otherwise(_group("place_year", 2)).alias("state"),
        F.when(rng, _group("place_range", 3)).otherwise(_group("place_year", 3)).alias("start"),
        F.when(rng, _group("place_range", 4)).alias("end"),
    )


def extract_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start (and end) year of every distinct line ending in a bracketed year or range."""
    rng, one = _flag("year_range"), _flag("year")
    return _matched(spark, tables_dir).where(rng | one).select(
        "doc_id",
        "line_no",
        F.when(rng, _group("year_range", 1)).otherwise(_group("year", 1)).alias("start"),
        F.when(rng, _group("year_range", 2)).alias("end"),
    )


def extract_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Software and sysop values of every distinct labelled line."""
    sw, so = _flag("software"), _flag("sysop")
    return _matched(spark, tables_dir).where(sw | so).select(
        "doc_id", "line_no", F.when(sw, _group("software", 1)).alias("software"), F.when(so, _group("sysop", 1)).alias("sysop")
    )


def segment_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block number and separator flag of every distinct line."""
    return blocks.segment(_lines(spark, tables_dir)).select("doc_id", "line_no", "block", "is_separator")


def assemble_records(spark: SparkSession, tables_dir: str, keep_unterminated: bool = True) -> DataFrame:
    """Records of every block with a phone, closed or not, with ``closed``."""
    records = blocks.parse_records(_lines(spark, tables_dir), keep_unterminated=keep_unterminated)
    return records.select(*blocks.RECORD_COLUMNS, "closed")


def parse_listings_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed blocks with a phone, as board records (no files written)."""
    return blocks.listing_records(_lines(spark, tables_dir))


def parse_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse listing lines into records, write them as JSON lines, return the records.

    The lines also name each record's file and block. They are written once, to a
    fresh folder, and the returned DataFrame reads them, so nothing is parsed again.
    """
    out = work_path(spark, "records")
    records = parse_listings_records(spark, tables_dir)
    write_records_jsonl(records, out, keys=("doc_id", "block", *RECORD_JSON_KEYS))
    return spark.read.schema(records.schema).json(out)


def sink_records_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write records as JSON lines (one folder per document) and read the lines back."""
    out = work_path(spark, "records-jsonl")
    records = parse_listings_records(spark, tables_dir)
    staged = out + "/_table"
    records.write.parquet(staged)
    table = spark.read.parquet(staged)
    write_records_jsonl(table, out + "/jsonl", by_document=True)
    return read_back_record_lines(spark, table, out + "/jsonl")


def latest_listing_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the newest download of each listing file name."""
    lines = listing_lines(spark, tables_dir)
    docs = lines.groupBy("doc_id").agg(F.max("fetched_at").alias("fetched_at"))
    name = F.regexp_extract(F.col("doc_id"), r"([^/]*)$", 1)
    newest = docs.groupBy(name.alias("file_name")).agg(
        F.max(F.struct("fetched_at", "doc_id")).alias("newest")
    ).select(F.col("newest.doc_id").alias("doc_id"))
    current_lines = lines.select("doc_id", "line_no", "line").join(newest, "doc_id", "left_semi")
    return blocks.listing_records(current_lines)


def dedupe_listing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing lines with repeated copies removed (one row per doc_id, line_no)."""
    lines = listing_lines(spark, tables_dir)
    return lines.dropDuplicates(["doc_id", "line_no", "line", "fetched_at"]).select("doc_id", "line_no", "line", "fetched_at")


def parse_stats_per_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, separators, parsed records, unclosed end, fetch time."""
    stats = blocks.document_stats(listing_lines(spark, tables_dir))
    return stats.select(
        "doc_id", F.col("lines").cast("long").alias("lines"), "separators", "records", "unclosed", "fetched_at"
    )


def rule_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines each line rule matches (separator first), to watch parse coverage."""
    return blocks.rule_match_counts(_lines(spark, tables_dir))


def boards_per_sysop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators with two or more distinct phones among parsed records."""
    records = parse_listings_records(spark, tables_dir).where(F.col("sysop").isNotNull() & (F.col("sysop") != ""))
    phone = F.when(F.col("phone") != "", F.col("phone"))
    return (
        records.groupBy("sysop")
        .agg(F.count_distinct(phone).alias("boards"), F.count(F.lit(1)).alias("records"))
        .where(F.col("boards") >= 2)
    )


def phone_history_across_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phone: documents and records listing it, first and last fetch, names.

    The records of each phone and document, and the names of each phone, are grouped first, in
    tasks that do not grow with the input; a phone with many records is shared by several.
    """
    records = stored(
        blocks.dated_records(listing_lines(spark, tables_dir)).select("phone", "doc_id", "name", "fetched_at"), "dated-records"
    )
    nothing = F.lit(None)
    listed = records.withColumn("name", nothing.cast("string")).unionByName(
        records.where("name IS NOT NULL").withColumns({"doc_id": nothing.cast("string"), "fetched_at": nothing.cast("timestamp")})
    )
    keys = ("phone", "doc_id", "name")
    grouped = blocks.dealt(listed, 2 * records.count(), *keys).groupBy(*keys).agg(
        F.count("doc_id").alias("records"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )
    return grouped.groupBy("phone").agg(
        F.count("doc_id").alias("docs"),
        F.sum("records").alias("records"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("name").alias("names"),
    )


def reconcile_listings_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone by phone: records in listings, records in the feed, and a shared name.

    Both sides are tagged, unioned and stored, then counted per (phone, name), in
    tasks that do not grow with the input, and per phone, so each side is parsed once.
    """
    listed = parse_listings_records(spark, tables_dir).select(
        "phone", "name", F.lit(1).alias("l"), F.lit(0).alias("f")
    )
    fed = parse_feed_records(record_feed(spark, tables_dir).select("line_id", "body")).where(
        F.col("phone").isNotNull() & (F.col("phone") != "")
    ).select("phone", "name", F.lit(0).alias("l"), F.lit(1).alias("f"))
    both = stored(listed.unionByName(fed), "phones-and-names")
    per_name = blocks.dealt(both, both.count(), "phone", "name").groupBy("phone", "name").agg(
        F.sum("l").alias("l"), F.sum("f").alias("f")
    )
    shared = F.col("name").isNotNull() & (F.col("l") > 0) & (F.col("f") > 0)
    return per_name.groupBy("phone").agg(
        F.sum("l").cast("long").alias("in_listings"),
        F.sum("f").cast("long").alias("in_feed"),
        F.max(shared).alias("same_name"),
    )


def listings_to_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing lines to per-year and per-region start counts, through written files.

    The parse step writes records as JSON lines; the analysis step reads them
    back with the record schema, enriches them and writes its three reports.
    The result is the per-(start, state_code) report read from its file.
    """
    out = work_path(spark, "listing-flow")
    write_records_jsonl(parse_listings_records(spark, tables_dir), out + "/records")
    records = read_json_records(spark, out + "/records").withColumn("line_id", F.lit(None).cast("long"))
    run_id = run_reports_from_records(spark, records, area_codes(spark, tables_dir), out + "/reports")
    return read_report(spark, f"{out}/reports/{run_id}/starts_per_year_per_state", COUNT_REPORT_SCHEMAS["starts_per_year_per_state"])


def listing_changes_between_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones added, removed and kept between consecutive downloads of each listing file.

    Downloads of one file name (the text after the last '/' of doc_id) are
    ordered by fetched_at, then doc_id. For every download with an earlier
    one: added = distinct phones of its records absent from the previous
    download's records, removed = the reverse, kept = phones in both.
    """
    lines = listing_lines(spark, tables_dir)
    docs = lines.groupBy("doc_id").agg(F.max("fetched_at").alias("fetched_at")).withColumn(
        "file_name", F.regexp_extract(F.col("doc_id"), r"([^/]*)$", 1)
    )
    order = Window.partitionBy("file_name").orderBy("fetched_at", "doc_id")
    pairs = docs.select("doc_id", F.lag("doc_id").over(order).alias("previous_doc_id")).where(
        F.col("previous_doc_id").isNotNull()
    )
    listed = stored(
        blocks.listing_records(lines.select("doc_id", "line_no", "line")).select(F.col("doc_id").alias("key"), "phone"), "listed-phones"
    )
    count = listed.count()
    phones = blocks.dealt(listed, count, "phone", "key").distinct()
    # Each download takes part twice: as the newer side of its own pair and as
    # the older side of the next one; one join tags every phone with its roles.
    roles = pairs.select(F.col("doc_id").alias("key"), "doc_id", "previous_doc_id", F.lit(True).alias("newer")).unionByName(
        pairs.select(F.col("previous_doc_id").alias("key"), "doc_id", "previous_doc_id", F.lit(False).alias("newer"))
    )
    # Both groupings are dealt out by their number of rows, so a task's share does not grow with the input.
    compared = blocks.dealt(phones.join(roles, "key"), 2 * count, "phone", "doc_id")
    per_phone = compared.groupBy("doc_id", "previous_doc_id", "phone").agg(
        F.max(F.col("newer")).alias("in_now"), F.max(~F.col("newer")).alias("in_before")
    )
    counts = per_phone.groupBy("doc_id", "previous_doc_id").agg(
        F.count(F.when(F.col("in_now") & ~F.col("in_before"), 1)).alias("added"),
        F.count(F.when(F.col("in_before") & ~F.col("in_now"), 1)).alias("removed"),
        F.count(F.when(F.col("in_now") & F.col("in_before"), 1)).alias("kept"),
    )
    zero = F.lit(0).cast("long")
    return pairs.join(counts, ["doc_id", "previous_doc_id"], "left").select(
        "doc_id", "previous_doc_id",
        F.coalesce("added", zero).alias("added"), F.coalesce("removed", zero).alias("removed"),
        F.coalesce("kept", zero).alias("kept"),
    )


def parse_listing_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Parse every listing file below ``folder`` and write the records as JSON lines to ``out``.

    A large file is read and parsed by several tasks.
    Returns the written records, read back. ``out`` must be new and outside ``folder``.
    """
    if f"{qualified_path(spark, out)}/".startswith(f"{qualified_path(spark, folder)}/"):
        raise ValueError("records must be written outside the folder of listing files")
    write_records_jsonl(blocks.listing_records(scan_lines(spark, folder)), out)
    return read_json_records(spark, out).select("phone", "name", "city", "state", "start", "end", "software", "sysop")


def trace_records_to_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing file and block each feed record most likely came from, NULL if there is none."""
    listed = blocks.dated_records(listing_lines(spark, tables_dir))
    feed = record_feed(spark, tables_dir).select("line_id", "written_at", parse_record(F.col("body"))["phone"].alias("phone"))
    return newest_origins(feed.where("phone <> ''"), listed).select("line_id", "doc_id", "block")
