"""Hand-written inputs with known answers: listing rules, enrichment, JSON bodies, links."""

import os

import pytest
from pyspark.sql import functions as F

from boardlens.functions.rules import SEPARATOR
from boardlens.operators import blocks, enrich, links, reports
from boardlens.sources import text_docs

# A listing document; the boards, phones and people are made up for the test.
F1 = [
    "Listing header, no phone",
    SEPARATOR,
    " 512-555-0101 | Alpha Board",
    "              | Austin, TX (1988-1994)",
    "     SOFTWARE | BoardWare",
    "        SYSOP | Pat Doe",
    SEPARATOR,
    " 512-555-0102 | Beta Board",
    "              | Ames, IA (1991)",
    SEPARATOR,
    " 212-555-0103 | Gamma Board",
    "              | (1991-1991)",
    SEPARATOR,
    " 212-555-0104 | Delta Board",
    "              | New York, NY",
    SEPARATOR,
    " 800-555-0105 | Old Name",
    " 800-555-0106 | Left | Right",
    "              | Salem, Marion, OR USA (1985-1990)",
    "     SOFTWARE | Relay (1993)",
    SEPARATOR,
    SEPARATOR,
    "512-555-0107  | No leading character",
    "              | Waco, TX (1990)",
    SEPARATOR,
    " 999-555-0108 | Unknown Code",
    "              | (1988)",
    SEPARATOR,
    " 512-555-0109 | Unterminated",
    "              | Austin, TX (1992)",
]

F1_RECORDS = {
    ("512-555-0101", "Alpha Board", "Austin", "TX", "1988", "1994", "BoardWare", "Pat Doe"),
    ("512-555-0102", "Beta Board", "Ames", "IA", "1991", None, None, None),
    ("212-555-0103", "Gamma Board", None, None, "1991", "1991", None, None),
    ("212-555-0104", "Delta Board", None, None, None, None, None, None),
    ("800-555-0106", "Right", "Salem, Marion", "OR", "1993", "1990", "Relay (1993)", None),
    ("999-555-0108", "Unknown Code", None, None, "1988", None, None, None),
}

FIELDS = ["phone", "name", "city", "state", "start", "end", "software", "sysop"]


def lines_df(spark, docs):
    rows = [(doc, i + 1, line) for doc, lines in docs.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "doc_id string, line_no long, line string")


def parsed(spark, docs, **kw):
    return {tuple(r[f] for f in FIELDS) for r in blocks.parse_records(lines_df(spark, docs), **kw).collect()}


def test_f1_records(spark):
    assert parsed(spark, {"f1": F1}) == F1_RECORDS


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 7, 1 << 18])
def test_records_do_not_depend_on_chunk_size(spark, chunk_lines):
    docs = {"a": F1, "b": F1[::-1], "c": F1 + F1}
    assert parsed(spark, docs, chunk_lines=chunk_lines) == parsed(spark, docs)


def test_unterminated_block_kept_on_request(spark):
    got = parsed(spark, {"f1": F1}, keep_unterminated=True)
    assert ("512-555-0109", "Unterminated", "Austin", "TX", "1992", None, None, None) in got
    assert len(got) == 7


def test_crlf_and_repeated_rows_give_same_records(spark):
    rows = [("d", i + 1, line + "\r") for i, line in enumerate(F1)]
    rows += rows[3:9]  # a slice stored twice
    df = spark.createDataFrame(rows[::-1], "doc_id string, line_no long, line string")
    got = {tuple(r[f] for f in FIELDS) for r in blocks.parse_records(df).collect()}
    assert got == F1_RECORDS


def test_sparse_line_numbers(spark):
    rows = [("d", (i + 1) * 1000 + 7, line) for i, line in enumerate(F1)]
    df = spark.createDataFrame(rows, "doc_id string, line_no long, line string")
    got = {tuple(r[f] for f in FIELDS) for r in blocks.parse_records(df, chunk_lines=5000).collect()}
    assert got == F1_RECORDS


def field_row(spark, line):
    df = spark.createDataFrame([("d", 1, line)], "doc_id string, line_no long, line string")
    return blocks.extract_fields(df).first().asDict()


def test_whitespace_sensitive_lines(spark):
    assert field_row(spark, "   SYSOP | \tPat\t ")["sysop"] == "Pat"
    assert field_row(spark, "   SYSOP | ")["sysop"] == ""
    assert field_row(spark, "   SYSOP |")["sysop"] is None
    row = field_row(spark, "  | Austin, TX (1990) ")
    assert row["city"] is None and row["start"] is None
    row = field_row(spark, "  | Austin, tx (1990)")
    assert row["start"] == "1990" and row["city"] is None
    assert field_row(spark, "  512-555-0101 | X")["phone"] is None
    row = field_row(spark, "*512-555-0101 | X (1990)")
    assert (row["phone"], row["name"], row["start"]) == ("512-555-0101", "X (1990)", "1990")


def test_damaged_separator_merges_blocks(spark):
    doc = [" 512-555-0101 | A", SEPARATOR + " ", " 512-555-0102 | B", SEPARATOR]
    assert parsed(spark, {"d": doc}) == {("512-555-0102", "B", None, None, None, None, None, None)}


def test_long_line_is_handled(spark):
    long_name = "x, AB " * 2000
    doc = [" 512-555-0101 | " + long_name, "              | " + long_name + "(1990)", SEPARATOR]
    got = parsed(spark, {"d": doc})
    assert len(got) == 1 and next(iter(got))[4] == "1990"


LOOKUP = [("212", "NY"), ("512", "TX"), ("800", "Toll Free")]


def f1_enriched(spark):
    records = blocks.parse_records(lines_df(spark, {"f1": F1})).withColumn("line_id", F.col("block"))
    lookup = spark.createDataFrame(LOOKUP, "area_code string, state_code string")
    return enrich.enrich(records.withColumn("duration", F.lit(None).cast("int")), lookup)


def test_f2_enrichment_and_reports(spark):
    enriched = f1_enriched(spark)
    got = {(r.phone, r.area_code, r.duration, r.state_code) for r in enriched.collect()}
    assert got == {
        ("512-555-0101", "512", 6, "TX"),
        ("512-555-0102", "512", 1, "TX"),
        ("212-555-0103", "212", 0, "NY"),
        ("212-555-0104", "212", 1, "NY"),
        ("800-555-0106", "800", -3, "Toll Free"),
    }
    per_year = {tuple(r) for r in reports.starts_per_year(enriched).collect()}
    assert per_year == {("1988", 1), ("1991", 2), ("1993", 1)}
    per_state = {tuple(r) for r in reports.starts_per_year_per_state(enriched).collect()}
    assert per_state == {("1988", "TX", 1), ("1991", "NY", 1), ("1991", "TX", 1), ("1993", "Toll Free", 1)}
    payload = reports.chart_payload(reports.starts_per_year(enriched), ("start", "count")).first()[0]
    assert payload == '[{"start":"1988","count":1},{"start":"1991","count":2},{"start":"1993","count":1}]'


def test_chart_payload_orders_missing_state_first_and_empty_is_brackets(spark):
    report = spark.createDataFrame(
        [("1990", "TX", 2), ("1990", None, 1), ("1989", "AB", 3)], "start string, state_code string, count long"
    )
    payload = reports.chart_payload(report, ("start", "state_code", "count")).first()[0]
    assert payload == ('[{"start":"1989","state_code":"AB","count":3},{"start":"1990","count":1},'
                       '{"start":"1990","state_code":"TX","count":2}]')
    empty = report.where("false")
    assert reports.chart_payload(empty, ("start", "count")).first()[0] == "[]"


def test_f4_dirty_json_bodies(spark):
    bodies = [
        '{"phone":"512-555-0201","name":"a","start":1990,"end":1992,"duration":99,"extra":true}',
        '{"phone":"512-555-0202","name":"b","start":"1990","end":"soon"}',
        '{"phone":"512-555-0203","name":"c","start":null,"end":"1995"}',
        '{"name":"d","start":"1990"}',
        '{"phone":"51","name":"e","start":"1990"}',
        "not json",
        '{"phone":"512-555-0204","name":"f","start":"1990","end":"1993"} \r\n\t',
    ]
    feed = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "line_id long, body string")
    records = enrich.parse_records(feed)
    assert records.count() == 7
    lookup = spark.createDataFrame(LOOKUP, "area_code string, state_code string")
    got = {(r.name, r.duration) for r in enrich.enrich(records, lookup).collect()}
    assert got == {("a", 2), ("b", 1), ("c", None), ("f", 3)}


def test_duration_rule_edge_cases(spark):
    from boardlens.functions.years import DURATION_SQL_FUNCTION, duration

    cases = [
        (" 1991 ", "1995", 4), ("1990", None, 1), (None, None, 1), (None, "1995", None), ("1990.5", "1995", None),
        ("1990", "199x", 1), ("1995", "1990", -5), ("+1990", "-1", -1991), ("19 90", "1995", None),
        ("1990", "99999999999", 1), ("", "1990", None),
    ]
    df = spark.createDataFrame([(s, e) for s, e, _ in cases], "start string, `end` string")
    got = [r[0] for r in df.select(duration(F.col("start"), F.col("end"))).collect()]
    assert got == [want for _, _, want in cases]
    spark.sql(DURATION_SQL_FUNCTION)
    df.createOrReplaceTempView("years_cases")
    via_sql = [r[0] for r in spark.sql("SELECT start_end_determination(start, `end`) FROM years_cases").collect()]
    assert via_sql == got


def test_f5_link_tokens_and_manifest(spark):
    html = '<a href="201/201.txt">201.txt</a> <a href="7.txt">x</a> 1234.txt 007.txt notes.txt 305.TXT'
    pages = spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string")
    tokens = [r.code for r in links.link_codes(pages).orderBy("page_id", "pos").collect()]
    assert tokens == ["201", "201", "7", "234", "007"]
    manifest = {tuple(r) for r in links.manifest(links.link_codes(pages)).collect()}
    assert ("201", "http://listings.example/201/201.txt", "downloads/201.txt") in manifest
    assert {m[0] for m in manifest} == {"007", "201", "234", "7"}


def test_scan_text_docs_reads_nested_files_whole(spark, scratch_dir):
    root = os.path.join(scratch_dir, "docs")
    os.makedirs(os.path.join(root, "crawl-1"))
    with open(os.path.join(root, "crawl-1", "512.txt"), "wb") as out:
        out.write("a\r\nb é\n\nc".encode("utf-8"))
    with open(os.path.join(root, "top.txt"), "wb") as out:
        out.write(b"x\n")
    got = {r.doc_id: r.text for r in text_docs.scan_text_docs(spark, root).collect()}
    assert got == {"crawl-1/512.txt": "a\r\nb é\n\nc", "top.txt": "x\n"}


def test_split_lines_accepts_every_line_end(spark):
    docs = spark.createDataFrame([("lf", "a\nb\n\nc"), ("crlf", "a\r\nb\r\n\r\nc"), ("cr", "a\rb\r\rc")], "doc_id string, text string")
    got = {}
    for r in text_docs.split_lines(docs).collect():
        got.setdefault(r.doc_id, []).append((r.line_no, r.line))
    for doc in ("lf", "crlf", "cr"):
        assert sorted(got[doc]) == [(1, "a"), (2, "b"), (3, ""), (4, "c")]


def test_scan_text_docs_handles_encoded_path_characters(spark, scratch_dir):
    root = os.path.join(scratch_dir, "odd root dir")
    os.makedirs(os.path.join(root, "crawl 2"))
    with open(os.path.join(root, "crawl 2", "5 1+2%41é.txt"), "w", encoding="utf-8") as out:
        out.write("line")
    got = {r.doc_id: r.text for r in text_docs.scan_text_docs(spark, "file://" + root + "/").collect()}
    assert got == {"crawl 2/5 1+2%41é.txt": "line"}


def test_scan_text_docs_decodes_a_named_charset(spark, scratch_dir):
    root = os.path.join(scratch_dir, "latin1 docs")
    os.makedirs(os.path.join(root, "crawl-9"))
    with open(os.path.join(root, "crawl-9", "617.txt"), "wb") as out:
        out.write("Montréal, QC (1990)\nSão Paulo".encode("latin-1"))
    got = {r.doc_id: r.text for r in text_docs.scan_text_docs(spark, root, encoding="ISO-8859-1").collect()}
    assert got == {"crawl-9/617.txt": "Montréal, QC (1990)\nSão Paulo"}
